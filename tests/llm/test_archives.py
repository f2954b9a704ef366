"""The archives themselves, byte by byte, and what their query reports."""

import glob
import gzip
import hashlib
import re

from postlytics.llm import archives

SCHEMA = "page_id long, url string, html string, payload string"
LONG = "<p>made-up page</p>" * 10
PAGES = [(3, "http://a.example/x y", LONG, "-"), (1, "http://a.example/", LONG, "-"), (2, None, None, "-"), (4, "not a url", "short", "-"),
         (5, "http://b.example/", "short", "-"), (6, "http://b.example/é", "WARC/1.1\r\n\r\n" + LONG, "-")]


def test_every_record_has_the_headers_that_the_format_requires(spark, tmp_path):
    archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), f"{tmp_path}/warc")
    content = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/warc/*.gz"))
    ids, kinds = [], []
    while content:
        head, _, rest = content.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert first == "WARC/1.1"
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
        assert ("WARC-Profile" in headers) == (headers["WARC-Type"] == "revisit")
        ids.append(headers["WARC-Record-ID"])
        kinds.append(headers["WARC-Type"])
        content = rest[int(headers["Content-Length"]) :]
        assert content[:4] == b"\r\n\r\n"
        content = content[4:]
    assert len(ids) == len(set(ids)) == 3 * len(PAGES)
    assert kinds.count("revisit") == 1


def test_pages_equal_hashes_taken_by_hand(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = archives.archived_pages(spark, str(tmp_path)).drop("url").collect()
    want = set()
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, h, _ in PAGES if (h or "").encode() == data)
        again = len(data) >= 100 and first != page_id
        want.add((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert len(got) == len(PAGES) and {tuple(r) for r in got} == want


def test_records_about_files_are_no_captures(spark):
    records = spark.createDataFrame([("<a>", "response", None), ("<i>", "warcinfo", None), ("<q>", "request", "<a>")],
                                    "record_id string, record_type string, concurrent_to string")
    capture, = archives.assemble_captures(records).collect()
    assert (capture.capture_id, capture.request.record_id, capture.metadata) == ("<a>", "<q>", None)
