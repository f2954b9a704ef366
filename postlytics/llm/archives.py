"""WARC archives of web pages: written, read back, and assembled into one nested row per capture."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.session import run_folder

LINE = "\r\n"
#: Shorter payloads are stored again each time.
REVISIT_BYTES = 100
#: What a revisit record says about itself: its payload has the digest of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
CAPTURES_PER_FILE = 20_000
RECORD = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, fields map<string, string>, payload binary"
)


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A WARC record; headers with a null value are left out. The writer ends it with two line breaks."""
    lines = [F.lit("WARC/1.1")] + [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(LINE, *lines, length), F.lit(LINE * 2), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write request, response (or revisit) and metadata records of each (page_id, url, html) row to ``folder``.

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the smallest
    ``page_id`` (null first) is stored; the others become revisit records that
    refer to it. A null ``html`` is an empty payload. Blanks and control
    characters in a ``url`` become ``%20``. Repeated rows are separate
    captures. Records bear the time of writing. ``pages`` is read twice and must
    keep its row order, as stored tables do.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"), payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    originals = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min(F.struct("page_id", "row"))["row"].alias("original"), F.count("*").alias("n"))
        .filter("n > 1").select(F.col("digest").alias("shared"), "original")
    )
    known = rows.join(originals, F.col("digest") == F.col("shared"), "left")
    stored_id = F.concat(F.lit("<urn:sha256:"), "digest", F.lit(">"))

    def new_id() -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))

    revisit = F.coalesce(F.col("original") != F.col("row"), F.lit(False))
    known = known.withColumn("revisit", revisit).withColumn(
        "record_id", F.when(F.col("original") == F.col("row"), stored_id).otherwise(new_id())
    )
    digest = F.concat(F.lit("sha256:"), "digest")
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(LINE * 2),
    )
    host = F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit(""))
    path = F.coalesce(F.expr("try_parse_url(url, 'FILE')"), F.lit("/"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    date = {"WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    about = {**date, "WARC-Concurrent-To": F.col("record_id"), "WARC-Target-URI": F.col("url")}
    records = [
        _record(
            {"WARC-Type": F.lit("request"), "WARC-Record-ID": new_id(), **about, "Content-Type": F.lit("application/http; msgtype=request")},
            F.concat(F.lit("GET "), path, F.lit(f" HTTP/1.1{LINE}Host: "), host, F.lit(LINE * 2)),
        ),
        _record(
            {
                "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
                "WARC-Record-ID": F.col("record_id"),
                **date,
                "WARC-Target-URI": F.col("url"),
                "WARC-Profile": F.when(F.col("revisit"), SAME_PAYLOAD),
                "WARC-Refers-To": F.when(F.col("revisit"), stored_id),
                "WARC-Payload-Digest": digest,
                "Content-Type": F.lit("application/http; msgtype=response"),
            },
            F.concat(head, F.when(F.col("revisit"), "").otherwise(F.col("payload"))),
        ),
        _record(
            {"WARC-Type": F.lit("metadata"), "WARC-Record-ID": new_id(), **about, "Content-Type": F.lit("application/warc-fields")},
            F.concat_ws(
                "",
                F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)),
                F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string"), F.lit(LINE)),
            ),
        ),
    ]
    lines = known.select(F.explode(F.array(*records)).alias("value"))
    lines.write.option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(folder, compression="gzip", lineSep=LINE * 2)


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one open archive; blocks are cut by their stated length, whatever they hold."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        kind = headers.get("content-type", "")
        fields = []
        if kind.startswith("application/warc-fields"):
            pairs = (x.partition(":") for x in block.decode("utf-8", "replace").splitlines() if x)
            fields = [(name.strip(), value.strip()) for name, _, value in pairs]
        elif kind.startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest"),
            "fields": fields,
            "payload": block,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the plain or gzipped WARC files in ``folder``, one task per file or more.

    A task holds one file as stored, up to Spark's 2 GB, and unpacks it record by record.
    """
    schema = pa.schema(
        [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "concurrent_to", "refers_to", "payload_digest")]
        + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                stream, held, size = io.BytesIO(memoryview(content.as_buffer())), [], 0
                packed = stream.read(2) == b"\x1f\x8b"
                stream.seek(0)
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=stream)) if packed else stream):
                    held.append(record)
                    size += len(record["payload"])
                    if size > BATCH_BYTES or len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and its ``request``, ``response`` and ``metadata`` records.

    Requests and metadata name their response in ``concurrent_to``. A missing
    record is null; of repeated ones any one counts. Records of other types,
    such as those that describe a file, belong to no capture.
    """
    kind = F.col("record_type")
    record = F.struct(*records.columns)
    roles = {
        "request": kind == "request",
        "response": kind.isin("response", "revisit"),
        "metadata": kind == "metadata",
    }
    records = records.filter(kind.isin("request", "response", "revisit", "metadata"))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.first(F.when(is_role, record), ignorenulls=True).alias(role) for role, is_role in roles.items()]
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and tell what was stored for each page."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    records = read_archives(spark, folder).withColumn("sha256", F.sha2("payload", 256)).drop("payload")
    captures = assemble_captures(records)
    page_id = F.col("metadata.fields")["page-id"].cast("long")
    stored = captures.select(
        "capture_id", page_id.alias("page_id"), F.col("metadata.fields")["payload-bytes"].cast("long").alias("payload_bytes"),
        F.when(F.col("response.record_type") == "response", F.col("response.sha256"))
        .otherwise(F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        "response.record_type", F.col("response.refers_to").alias("original"), F.col("response.target_uri").alias("url"),
    )
    originals = stored.filter("capture_id like '<urn:sha256:%'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to")
    )
    return stored.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
