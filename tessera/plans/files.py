"""File-system jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import file_inventory as list_files


def file_inventory(spark: SparkSession, base: str, with_checksum: bool = False) -> DataFrame:
    """The Parquet files of the table folder: path, size and modification time.

    ``with_checksum`` adds a SHA-256 of their bytes, for checking a copy of the tables against its
    source.  It reads every file whole, so it suits files of up to some hundred megabytes.
    """
    return list_files(spark, base, "*.parquet", with_checksum=with_checksum)
