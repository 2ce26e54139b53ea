"""Tables whose files each hold a range of row keys, with an index of the ranges.

The index has the first and last key of every file.  A reader that knows which keys it wants opens only the
files that may hold them, so work on a few rows doesn't grow with the table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package
from tessera.sources.cell_store import KEY_FILTERS

#: A file's path, and its first and last row key.
Entry = tuple[str, bytes, bytes]
_INDEX = "path string, first binary, last binary"


def write_ranged(rows: DataFrame, path: str) -> list[Entry]:
    """Write ``rows`` in the order of their row keys; returns the index entries of the files.

    A row with very many cells may reach over several files.
    """
    order = [c for c in ("row_key", "family", "qualifier", "ts") if c in rows.columns]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.options(**KEY_FILTERS).mode("overwrite").parquet(path)
    ends = (rows.sparkSession.read.schema(rows.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("name"))
            .agg(F.min("row_key").alias("first"), F.max("row_key").alias("last")))
    return [(f"{path}/{r.name}", bytes(r.first), bytes(r.last)) for r in ends.select("name", "first", "last").collect()]


def save_index(spark: SparkSession, entries: Sequence[Entry], path: str) -> None:
    spark.createDataFrame(list(entries), _INDEX).coalesce(1).write.mode("overwrite").parquet(path)


def read_index(spark: SparkSession, path: str) -> list[Entry]:
    """The index at ``path``: one short entry for each file, as a file listing has."""
    return [(r["path"], bytes(r["first"]), bytes(r["last"])) for r in spark.read.schema(_INDEX).parquet(path).collect()]


def files_with(entries: Sequence[Entry], keys: DataFrame) -> list[Entry]:
    """The files that may hold one of the row keys in ``keys``; null keys are in none.

    Keys are counted off against the files where they lie: from each stretch between two files' first keys only the smallest
    key comes back.
    """
    entries = sorted(entries, key=lambda e: (e[1], e[2]))
    ship_package(keys.sparkSession)
    firsts = [e[1] for e in entries]
    place = F.arrow_udf(lambda column: pa.array([bisect_right(firsts, k) for k in column.to_pylist()], pa.int32()), "int")
    found = keys.where(F.col("row_key").isNotNull()).select("row_key").groupBy(place("row_key").alias("place")).agg(F.min("row_key").alias("least"))
    least = {r["place"]: bytes(r["least"]) for r in found.collect()}
    wanted, following = [], None
    for k in range(len(entries), 0, -1):
        # the smallest wanted key that is not before this file's first one
        following = least.get(k, following)
        if following is not None and following <= entries[k - 1][2]:
            wanted.append(entries[k - 1])
    return wanted[::-1]


def read_files(spark: SparkSession, entries: Sequence[Entry], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[e[0] for e in entries]) if entries else spark.createDataFrame([], schema)
