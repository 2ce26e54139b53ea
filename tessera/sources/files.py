"""File sources and sinks: tab-separated text, per-key folders, Avro, file listings, JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Avro is addressed by its file-format class; the short name is not registered here
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_tab_text(df: DataFrame, path: str, *cols: str | Column, mode: str = "errorifexists") -> None:
    """Write ``cols`` as ``a<TAB>b`` text lines.  The default mode fails if ``path`` exists."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_tab_text(spark: SparkSession, path: str, names: list[str], types: list[str]) -> DataFrame:
    """Read tab-separated text lines back into typed columns."""
    raw = spark.read.schema("value STRING").text(path)
    parts = F.split(F.col("value"), "\t")
    return raw.select(*[F.get(parts, i).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))])


def write_text_by_key(df: DataFrame, path: str, key: str, *cols: str, mode: str = "errorifexists") -> None:
    """One output folder per value of ``key``, each holding ``cols`` as tab-separated lines.

    The rows are rebalanced on ``key`` first: adaptive execution then gives each write
    task one key (splitting large keys into several tasks of the advisory size), so the
    folder count times the task count does not turn into millions of small files.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])
    (df.select(F.col(key), line.alias("value")).hint("rebalance", key)
     .write.mode(mode).partitionBy(key).text(path))


def write_avro(df: DataFrame, path: str, record_name: str, avro_schema: str | None = None,
               mode: str = "errorifexists") -> None:
    """Avro files whose records carry the name ``record_name``."""
    w = df.write.mode(mode).format(AVRO_FORMAT).option("recordName", record_name)
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    w.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def file_inventory(spark: SparkSession, root: str, glob: str = "*", with_content: bool = False,
                   with_checksum: bool = False, recursive: bool = True) -> DataFrame:
    """Files under ``root`` as a table of path, length and modification time.

    The listing itself is distributed by Spark's file index; file bytes are read only
    when ``with_content`` (the bytes) or ``with_checksum`` (their SHA-256) asks for them,
    since the ``content`` column is pruned otherwise.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", glob)
          .option("recursiveFileLookup", str(recursive).lower())
          .load(root))
    cols = [F.col("path"), F.col("length"), F.col("modificationTime").alias("modification_time")]
    if with_checksum:
        cols.append(F.sha2(F.col("content"), 256).alias("sha256"))
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """``select *`` of a database table over JDBC, split into ``partitions`` ranges of ``column``.

    Each partition issues its own range query, so the read runs in parallel; column
    labels come from the result metadata.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
