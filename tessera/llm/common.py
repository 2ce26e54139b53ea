"""Shared steps of the operators: reading tables, storing intermediates, safe names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir, ship_package

#: ASCII white space, the only characters that separate words, as a regular expression.
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of ``folder``; also makes this package importable on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared checkpoint folder and read back.

    The written table is computed once, survives lost executors and gives the planner
    its true size.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "tessera-llm", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document falls in: CRC-32 of its id as text (null id: of '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def packed_rows(docs: DataFrame, **derived: Column) -> DataFrame:
    """Each row as one struct column ``row``, beside the ``derived`` columns.

    Operators work on the derived columns and unpack ``row.*`` at the end, so columns of
    the caller's table can have any name.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[v.alias(k) for k, v in derived.items()])
