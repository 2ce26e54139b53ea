"""Declared schemas and readers for the tables the jobs work on.

Reading with a declared schema skips inference and lets Spark prune columns and push
filters into the Parquet scan.  Every column is nullable, as delivered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# raw fixed-width weather lines, one text line per row
WEATHER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# one row per cell version of a wide-column table
CELLS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# mutation log against a cell table
CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("delta", T.LongType()),
    T.StructField("check_family", T.StringType()),
    T.StructField("check_qualifier", T.BinaryType()),
    T.StructField("check_value", T.BinaryType()),
    T.StructField("sent_at", T.TimestampType()),
])

# read requests against a cell table
LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("min_ts", T.LongType()),
    T.StructField("max_ts", T.LongType()),
    T.StructField("max_versions", T.IntegerType()),
])

# access policy for cell reads
PROTECTED_KEYS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("placeholder_family", T.StringType()),
    T.StructField("placeholder_qualifier", T.BinaryType()),
    T.StructField("placeholder_value", T.BinaryType()),
])

# staff records
EMPLOYEES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("details", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("cag", T.StringType()),
])

ML_RECORDS = T.StructType([
    T.StructField("lab", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("value1", T.LongType()),
    T.StructField("value2", T.DoubleType()),
])

TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "weather_lines": WEATHER_LINES,
    "station_lines": WEATHER_LINES,
    "cells": CELLS,
    "changes": CHANGES,
    "lookups": LOOKUPS,
    "protected_keys": PROTECTED_KEYS,
    "employees": EMPLOYEES,
    "categories": CATEGORIES,
    "ml_records": ML_RECORDS,
    "texts": TEXTS,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_columns(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read only ``columns`` of a table, declaring just those fields."""
    full = SCHEMAS[name]
    schema = T.StructType([full[c] for c in columns])
    return spark.read.schema(schema).parquet(table_path(base, name))
