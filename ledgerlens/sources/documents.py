"""Readers for chat documents exported as extended JSON.

Exported documents wrap ids as ``{"$oid": "..."}`` (or store them as plain text) and instants as
``{"$date": "..."}`` at any depth, including inside arrays. The raw schema is
derived from the typed schema (ids and instants become one-field structs) and the
wrappers are removed with built-in column expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, TimestampType

from ledgerlens.sources.schemas import CHAT_SCHEMA, MESSAGE_SCHEMA

OID, DATE = "$oid", "$date"
_WRAPPED_IDS = {"_id"}


def _raw_type(dtype: DataType, name: str = "") -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _raw_type(f.dataType, f.name), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_raw_type(dtype.elementType), True)
    if isinstance(dtype, TimestampType):
        return StructType([StructField(DATE, StringType(), True)])
    return dtype


def raw_schema(typed: StructType) -> StructType:
    """The extended-JSON layout of a typed document schema."""
    return _raw_type(typed)


def _unwrap(col: Column, dtype: DataType, name: str = "") -> Column:
    if isinstance(dtype, StructType):
        fields = [_unwrap(col.getField(f.name), f.dataType, f.name).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(col, lambda x: _unwrap(x, dtype.elementType))
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(col.getField(DATE))
    if name in _WRAPPED_IDS:
        # Declared as text, an {"$oid": ...} object arrives as its JSON text.
        wrapped = F.regexp_extract(col, r'"\$oid"\s*:\s*"([^"]*)"', 1)
        return F.when(col.startswith("{"), wrapped).otherwise(col)
    return col


def unwrap_documents(raw: DataFrame, typed: StructType) -> DataFrame:
    """Typed columns from extended-JSON columns read with ``raw_schema(typed)``."""
    return raw.select(*[_unwrap(F.col(f.name), f.dataType, f.name).alias(f.name) for f in typed.fields])


def readable(text: Column, *texts: str) -> Column:
    """Whether all of ``text`` is one JSON object that has text at the paths ``texts``, such as
    ``chat_id`` or ``_id["$oid"]``.

    A parser stops after the first value and would miss what follows it. Between brackets, the
    whole text must be the only element of an array. Objects that repeat a key don't count."""
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(whole, path, "variant"))
    checks = [kind("$[0]").startswith("OBJECT"), F.try_variant_get(whole, "$[1]", "variant").isNull(),
              *[kind(f"$[0].{path}") == "STRING" for path in texts]]
    return F.coalesce(reduce(Column.__and__, checks), F.lit(False))


def text_at(text: Column, path: str) -> Column:
    """The text at ``path`` of a JSON object, or null."""
    return F.try_variant_get(F.try_parse_json(text), f"$.{path}", "string")


def parse_documents(rows: DataFrame, text: str, typed: StructType) -> DataFrame:
    """Typed documents from a column of extended-JSON texts."""
    return unwrap_documents(rows.select(F.from_json(text, raw_schema(typed)).alias("d")).select("d.*"), typed)


def read_documents(spark: SparkSession, path: str, typed: StructType, multiline: bool = False) -> DataFrame:
    """Read extended-JSON documents (JSON Lines, or one array per file with
    ``multiline``) into the typed schema; fields may be missing or null."""
    raw = spark.read.schema(raw_schema(typed)).option("multiLine", multiline).json(path)
    return unwrap_documents(raw, typed)


def read_messages(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return read_documents(spark, path, MESSAGE_SCHEMA, multiline)


def read_chats(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return read_documents(spark, path, CHAT_SCHEMA, multiline)
