"""Post time parsing and UTC calendar parts that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times are written like ``Sun Nov 01 00:00:57 +0000 2026``. Spark's
# parser rejects a day-name field, so the three-letter day and its space are
# checked by pattern and the rest is parsed with a numeric offset.
POST_TIME_REST = "MMM dd HH:mm:ss Z yyyy"
_DAY_PREFIX = r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(text: Column | str) -> Column:
    """Parse a post time to a UTC instant; null when it does not parse."""
    t = _col(text)
    return F.when(
        t.rlike(_DAY_PREFIX),
        F.try_to_timestamp(F.substring(t, 5, 1 << 20), F.lit(POST_TIME_REST)),
    )


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, of an instant in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def utc_minute_key(ts: Column | str) -> Column:
    """An instant written as the number ``yyyyMMddHHmm`` in UTC."""
    secs = F.unix_seconds(_col(ts))
    day = utc_date(_col(ts))
    sod = F.pmod(secs, F.lit(86400))
    hh = F.floor(sod / 3600)
    mm = F.floor(F.pmod(sod, F.lit(3600)) / 60)
    return (
        F.year(day).cast("bigint") * 100000000
        + F.month(day) * 1000000
        + F.dayofmonth(day) * 10000
        + hh * 100
        + mm
    ).cast("bigint")
