"""Text, delimited, Avro and SequenceFile sources and sinks.

Every writer takes an output folder chosen by the caller and writes it with
Spark's distributed writers: one file per task, no data through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro's data source class; its short name is not registered in every build.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Field separator of the flat warehouse text files (Ctrl-A) and null marker.
# A text that starts with a backslash gets one more, so none equals the marker.
CTRL_A = "\x01"
NULL_MARK = "\\N"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write rows as lines of their columns joined by ``sep``."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = CTRL_A, mode: str = "errorifexists") -> None:
    """Write rows as ``sep``-separated text with nulls marked and text quoted.

    Quoting keeps embedded separators and line breaks inside their field, the
    null marker keeps null apart from every text, and timestamps keep
    microseconds.
    """
    marked = [
        F.when(F.startswith(F.col(f.name), F.lit("\\")), F.concat(F.lit("\\"), F.col(f.name)))
        .otherwise(F.col(f.name))
        .alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*marked).write.mode(mode)
        .option("sep", sep)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def external_table(
    spark: SparkSession, name: str, schema: T.StructType, path: str, sep: str = CTRL_A
) -> DataFrame:
    """Declare files written by ``write_delimited`` in the catalog.

    The table ``<name>_text`` holds the fields as stored, the view ``name`` the
    values that were written.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"""CREATE TABLE {name}_text ({cols}) USING csv
            OPTIONS (sep '{_sql_escape(sep)}', nullValue '{_sql_escape(NULL_MARK)}',
                     emptyValue '', quote '"', escape '"', multiLine 'true',
                     ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
                     timestampFormat "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", encoding 'UTF-8',
                     mode 'FAILFAST')
            LOCATION '{path}'"""
    )
    values = ", ".join(
        f"if(startswith(`{f.name}`, '\\\\'), substr(`{f.name}`, 2), `{f.name}`) AS `{f.name}`"
        if isinstance(f.dataType, T.StringType)
        else f"`{f.name}`"
        for f in schema.fields
    )
    spark.sql(f"CREATE VIEW {name} AS SELECT {values} FROM {name}_text")
    return spark.table(name)


def _sql_escape(s: str) -> str:
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 32:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "".join(out)


def write_avro(df: DataFrame, path: str, codec: str = "deflate", schema_json: str | None = None,
               mode: str = "errorifexists") -> None:
    """Write Avro container files with a compression codec."""
    w = df.write.mode(mode).format(AVRO).option("compression", codec)
    if schema_json is not None:
        w = w.option("avroSchema", schema_json)
    w.save(path)


def read_avro(spark: SparkSession, path: str | Sequence[str], schema_json: str | None = None) -> DataFrame:
    """Read Avro files by their embedded schema, or by a reader schema."""
    r = spark.read.format(AVRO)
    if schema_json is not None:
        r = r.option("avroSchema", schema_json)
    paths = [path] if isinstance(path, str) else list(path)
    return r.load(paths)


def avro_table(spark: SparkSession, name: str, path: str, schema_json: str | None = None) -> DataFrame:
    """Declare a catalog table over Avro files and scan it."""
    opts = ""
    if schema_json is not None:
        opts = f"OPTIONS (avroSchema '{_sql_escape(schema_json)}')"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING `{AVRO}` {opts} LOCATION '{path}'")
    return spark.table(name)


def write_sequencefile(df: DataFrame, path: str) -> None:
    """Store rows as a Hadoop SequenceFile of (null key, JSON row text) records.

    Without Hive support Spark SQL has no SequenceFile table format, so rows
    are encoded as JSON text (nulls and every character preserved) and
    written with the distributed SequenceFile writer.
    """
    rows = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    rows.rdd.map(lambda r: (None, r[0])).saveAsSequenceFile(path)


def read_sequencefile(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read rows stored by ``write_sequencefile`` back with their schema."""
    raw = spark.sparkContext.sequenceFile(path).map(lambda kv: (kv[1],))
    js = spark.createDataFrame(raw, "j string")
    return js.select(F.from_json("j", schema).alias("r")).select("r.*")
