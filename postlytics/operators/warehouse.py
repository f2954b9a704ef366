"""Partitioned catalog tables for flat tweets, places and users.

Tables are Spark data source tables (Parquet) partitioned by a key column.
A batch load overwrites only its own static partition, so a retried or
repeated load of the same key replaces rows instead of duplicating them;
an append adds rows and leaves the rest alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.time import utc_date
from postlytics.operators import entities

TWEETS_DDL = (
    "created_at TIMESTAMP, tweet_id_str STRING, text STRING, in_reply_to STRING, "
    "is_retweeted BOOLEAN, user_id STRING, place_id STRING, partition_key BIGINT"
)
PLACES_DDL = (
    "place_id STRING, country_code STRING, country STRING, name STRING, full_name STRING, "
    "place_type STRING, partition_key BIGINT"
)
USERS_DDL = (
    "created_at TIMESTAMP, user_id STRING, location STRING, name STRING, description STRING, "
    "followers_count BIGINT, friends_count BIGINT, favourites_count BIGINT, screen_name STRING, "
    "listed_count BIGINT"
)
UNIQUE_USERS_DDL = "user_id STRING, name STRING, description STRING, screen_name STRING"


def ensure_tables(spark: SparkSession, db: str) -> None:
    """Create the database and its four tables when they do not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.tweets ({TWEETS_DDL}) USING parquet PARTITIONED BY (partition_key)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.places ({PLACES_DDL}) USING parquet PARTITIONED BY (partition_key)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.users ({USERS_DDL}, partition_key BIGINT) "
        "USING parquet PARTITIONED BY (partition_key)"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.unique_users ({UNIQUE_USERS_DDL}) USING parquet")


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the catalog tables of ``db``, temporary views left out."""
    return [r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect() if not r.isTemporary]


def _view(df: DataFrame) -> str:
    name = f"batch_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    return name


def write_partition(df: DataFrame, table: str, key: int, columns: list[str], overwrite: bool) -> None:
    """Insert ``df`` into static partition ``partition_key = key`` of ``table``."""
    spark = df.sparkSession
    view = _view(df.select(*columns))
    verb = "OVERWRITE" if overwrite else "INTO"
    spark.sql(f"INSERT {verb} TABLE {table} PARTITION (partition_key = {int(key)}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def append_partition(df: DataFrame, table: str, key: int | None = None) -> None:
    """Append flat tweets to partition ``key``, or to a table without partitions; existing rows are kept."""
    if key is None:
        df.select(*entities.TWEET_COLUMNS).write.insertInto(table)
    else:
        write_partition(df, table, key, entities.TWEET_COLUMNS, overwrite=False)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` with ``df``."""
    spark = df.sparkSession
    view = _view(df)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def ingest_batch(batch: DataFrame, db: str, key: int) -> DataFrame:
    """Load parsed posts into partition ``key`` of tweets, places and users.

    ``batch`` is read once per table, each time only the columns needed; store
    it first when it is costly to parse. Each partition is overwritten, then ``unique_users`` is rebuilt from every users partition.
    Returns ``(table_name, rows)``: rows of partition ``key``, or of the whole
    ``unique_users`` table.
    """
    spark = batch.sparkSession
    ensure_tables(spark, db)
    write_partition(entities.extract_tweets(batch), f"{db}.tweets", key, entities.TWEET_COLUMNS, True)
    write_partition(entities.extract_places(batch), f"{db}.places", key, entities.PLACE_COLUMNS, True)
    write_partition(entities.extract_users(batch), f"{db}.users", key, entities.USER_COLUMNS, True)
    rebuild_unique_users(spark, db)
    return table_counts(spark, db, key)


def rebuild_unique_users(spark: SparkSession, db: str) -> None:
    """Overwrite ``unique_users`` with distinct identities over all user partitions."""
    users = spark.table(f"{db}.users")
    overwrite_table(entities.unique_users(users), f"{db}.unique_users")


def table_counts(spark: SparkSession, db: str, key: int) -> DataFrame:
    k = F.col("partition_key") == int(key)
    parts = [
        spark.table(f"{db}.{t}").filter(k).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in ("tweets", "places", "users")
    ]
    parts.append(
        spark.table(f"{db}.unique_users")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unique_users").alias("table_name"), "rows")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def users_by_signup_date(users: DataFrame, table: str) -> DataFrame:
    """Write user snapshots into ``table`` partitioned by account creation date.

    Partitions are created as dates appear; a null date goes to the default
    partition and reads back as null. Rows are gathered by date first, so that
    a date gets few files; adaptive execution splits a date with many rows.
    """
    spark = users.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({USERS_DDL}, created_at_date DATE) "
        "USING parquet PARTITIONED BY (created_at_date)"
    )
    dated = users.select(*entities.USER_COLUMNS, utc_date("created_at").alias("created_at_date"))
    view = _view(dated)
    spark.sql(f"INSERT INTO {table} PARTITION (created_at_date) "
              f"SELECT /*+ REBALANCE(created_at_date) */ * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def _digest_columns(df: DataFrame) -> list[Column]:
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return [F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")]


def multiset_digest(df: DataFrame) -> tuple[int, int]:
    """Row count and order-free sum of row hashes: equal multisets give equal digests."""
    r = df.agg(*_digest_columns(df)).first()
    return int(r["n"]), int(r["s"] or 0)


def digest_when_read(df: DataFrame) -> tuple[DataFrame, Callable[[], tuple[int, int]]]:
    """``df``, and a function that gives its ``multiset_digest`` after the first action on it.

    The digest is taken from the rows as they pass, so a table that is written
    anyway isn't read a second time for it.
    """
    seen = Observation()
    return df.observe(seen, *_digest_columns(df)), lambda: (int(seen.get["n"]), int(seen.get["s"] or 0))
