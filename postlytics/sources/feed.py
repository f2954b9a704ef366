"""Parsing raw feed messages (JSON text) into posts.

A message is parsed once into a VARIANT value; typed fields are then read
from it by path. A field counts as a string only when the JSON value is a
string, so ``{"text": 5}`` is not a post. Invalid, truncated, blank and null
messages parse to null and are rejected, never failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from postlytics.functions.time import parse_post_time


_END = "end of message"


def parsed_json(value: Column | str) -> Column:
    """The message as a VARIANT, or null when it is not one valid JSON value.

    The parser ignores what follows a value. So the message is read as the
    first of two array elements, the second being a mark that must be there.
    """
    v = F.col(value) if isinstance(value, str) else value
    marked = F.try_parse_json(F.concat(F.lit("["), v, F.lit(f', "{_END}"]')))
    whole = F.try_variant_get(marked, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))


def parse_messages(feed: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the message as VARIANT ``_v``, parsed once however often later filters and columns use it."""
    # Spark moves no filter below an explode, where it would parse the message again.
    return feed.select(*keep, F.explode(F.array(parsed_json("value"))).alias("_v"))


def json_type(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` (``STRING``, ``OBJECT``, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when ``v`` is an object holding ``key``, whatever its value."""
    keys = F.json_object_keys(F.to_json(v))
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def is_post(v: Column) -> Column:
    """A JSON object whose ``text`` is a string."""
    return F.coalesce(json_type(v, "$.text") == "STRING", F.lit(False))


def post_fields(v: Column) -> list[Column]:
    """The flat tweet columns of a parsed post, missing keys giving null."""
    return [
        parse_post_time(F.try_variant_get(v, "$.created_at", "string")).alias("created_at"),
        F.try_variant_get(v, "$.id_str", "string").alias("tweet_id_str"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        F.try_variant_get(v, "$.in_reply_to_status_id_str", "string").alias("in_reply_to"),
        F.try_variant_get(v, "$.retweeted", "boolean").alias("is_retweeted"),
        F.try_variant_get(v, "$.user.id_str", "string").alias("user_id"),
        F.try_variant_get(v, "$.place.id", "string").alias("place_id"),
    ]


def _distinct(kind: DataType) -> DataType:
    if isinstance(kind, ArrayType):
        return ArrayType(_distinct(kind.elementType), kind.containsNull)
    if not isinstance(kind, StructType):
        return kind
    taken, fields = {f.name.lower() for f in kind}, []
    seen = set()
    for field in kind:
        name, number = field.name, 2
        if name.lower() in seen:
            while f"{name}_{number}".lower() in taken:
                number += 1
            name = f"{name}_{number}"
            taken.add(name.lower())
        seen.add(name.lower())
        fields.append(StructField(name, _distinct(field.dataType), field.nullable))
    return StructType(fields)


def distinct_names(df: DataFrame) -> DataFrame:
    """``df`` with fields that differ only in case numbered, at every level, so that any session can name them."""
    renamed = _distinct(df.schema)
    if renamed == df.schema:
        return df
    return df.toDF(*renamed.names).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in renamed])
