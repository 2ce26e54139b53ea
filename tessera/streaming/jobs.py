"""Structured Streaming versions of the ingest, yearly-maximum and change-log jobs.

Sources are file streams: new files landing in a folder are new input.  Progress lives
in the query's checkpoint folder, so a stopped query resumes where it left off.  Sinks
are ``foreachBatch`` writers that put each micro-batch under ``batch_id=<n>``: a batch
replayed after its write committed is skipped, and one replayed after a failed write
rewrites only its own batch folder, so the output is exactly once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import changes as CH
from tessera.operators import weather as W
from tessera.operators.cells import CELL_COLUMNS, COORD, newest, newest_versions, with_keys
from tessera.operators.sizing import broadcast_if_small
from tessera.functions.codecs import decode_long
from tessera.sources.cell_store import KEY_FILTERS
from tessera.sources.ranged_files import Entry, files_with, read_files, read_index, save_index, write_ranged
from tessera.sources.tables import CELLS


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``glob``) as a stream."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a batch folder holds a finished write (its ``_SUCCESS`` marker)."""
    marker = f"{path}/_SUCCESS"
    if "://" not in marker or marker.startswith("file:"):
        return os.path.exists(marker[len("file:"):] if marker.startswith("file:") else marker)
    try:
        return len(spark.read.text(marker).limit(1).collect()) >= 0
    except AnalysisException:
        return False


def _batch_writer(out: str, write: Callable[[DataFrame, str], None]):
    """Write each micro-batch once under ``batch_id=<n>``.

    A batch replayed after its write committed is skipped; one replayed after a failed
    write replaces what that failed attempt of this query left in its own batch folder.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch_id={batch_id}"
        if not _committed(batch.sparkSession, path):
            write(batch, path)
    return run


def _create_output(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty first part of an output table, so that it can be read before any input has come."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ weather

def start_weather_ingest(lines: DataFrame, out: str, checkpoint: str,
                         layout: W.Layout = W.STANDARD) -> StreamingQuery:
    """Readings and rejects of each micro-batch, written once per batch id."""
    outcomes = W.ingest_outcomes(lines, layout)

    def write(batch: DataFrame, path: str) -> None:
        batch.write.mode("overwrite").partitionBy("outcome").parquet(path)

    stored = T.StructType([f for f in outcomes.schema.fields if f.name != "outcome"])
    _create_output(lines.sparkSession, f"{out}/batch_id=-1/outcome=reading", stored)
    return (outcomes.writeStream.foreachBatch(_batch_writer(out, write))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_stream_readings(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).where(F.col("outcome") == "reading")
            .select(*[c for c in W.READING_COLUMNS if c not in ("source_file", "byte_offset")]))


def read_stream_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "reject").select("line_id", "line", "reason")


def start_max_by_year(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running yearly maxima.  No watermark: a late line still updates its year, and the
    state is one value per year.  Each batch upserts the years it changed."""
    maxima = W.max_by_year(W.valid_readings(W.parse_lines(lines)))

    def write(batch: DataFrame, path: str) -> None:
        batch.write.mode("overwrite").parquet(path)

    _create_output(lines.sparkSession, f"{out}/batch_id=-1", maxima.schema)
    return (maxima.writeStream.outputMode("update").foreachBatch(_batch_writer(out, write))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_max_by_year(spark: SparkSession, out: str) -> DataFrame:
    """The current table: the latest value written for each year."""
    t = spark.read.parquet(out)
    return t.groupBy("year").agg(F.max_by("max_temperature", "batch_id").alias("max_temperature"))


# ------------------------------------------------------------------ counters

def start_counter_updates(changes: DataFrame, cells: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Counter totals maintained from a stream of increment records.

    Exact copies are dropped against all records seen so far (streaming de-duplication
    state), the per-counter sums are streaming aggregation state, and each batch upserts
    start + sum for the counters it changed.
    """
    incs = changes.where((F.col("op") == "increment") & F.col("row_key").isNotNull()
                         & F.col("qualifier").isNotNull() & F.col("delta").isNotNull()
                         & F.col("family").isin(*CH.FAMILIES)).dropDuplicates()
    sums = incs.groupBy(*COORD).agg(F.sum("delta").alias("total"))
    start = newest(cells).select(*COORD, F.col("value").alias("_start"))

    def write(batch: DataFrame, path: str) -> None:
        j = batch.join(start, COORD, "left")
        ok = F.col("_start").isNull() | (F.octet_length("_start") == 8)
        (j.where(ok)
         .select(*COORD, (F.coalesce(decode_long("_start"), F.lit(0).cast("bigint")) + F.col("total")).alias("value"))
         .write.mode("overwrite").parquet(path))

    counters = T.StructType([f for f in CELLS.fields if f.name in COORD] + [T.StructField("value", T.LongType())])
    _create_output(changes.sparkSession, f"{out}/batch_id=-1", counters)
    return (sums.writeStream.outputMode("update").foreachBatch(_batch_writer(out, write))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    t = spark.read.parquet(out)
    return t.groupBy(*COORD).agg(F.max_by("value", "batch_id").alias("value"))


# ------------------------------------------------------------------ change log

# The state is a table of all cells (``base``), in files of row-key ranges with an index, and what each later
# batch changed (``delta``).  After so many batches the deltas are merged into the ranges they touch.
MERGE_EVERY = 20

# cells with a mark on those of columns that a change record has named or read
_BASE = T.StructType([*CELLS.fields, T.StructField("touched", T.BooleanType())])
# versions written, or gone, in a batch
_DELTA = T.StructType([*CELLS.fields, T.StructField("gone", T.BooleanType())])


def _deltas(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """What the batches from ``first`` to ``last`` changed."""
    parts = [spark.read.schema(_DELTA).parquet(f"{root}/delta/batch_id={n}").withColumn("batch", F.lit(n)) for n in range(first, last + 1)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _DELTA).withColumn("batch", F.lit(0))


def _changed(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """``base`` with the ``deltas`` applied, the latest batch deciding about each version."""
    version = [*COORD, "ts"]
    latest = CH.stored_once(deltas.groupBy(*version).agg(F.max_by(F.struct("value", "gone"), "batch").alias("now")))
    written = latest.where("NOT now.gone").select(*version, "now.value", F.lit(True).alias("touched"))
    return base.join(broadcast_if_small(latest.select(*version)), version, "left_anti").unionByName(written)


def _ranges_before(spark: SparkSession, root: str, initial: str, batch_id: int) -> list[Entry]:
    """Index of the table's files before batch ``batch_id``, at which a merge is due: made now unless it is there.

    Only files that the deltas since the last merge reach into are written anew.  The first time, the whole
    ``initial`` table is put in order.
    """
    index, out = f"{root}/index/before={batch_id}", f"{root}/base/before={batch_id}"
    if _committed(spark, index):
        return read_index(spark, index)
    if batch_id == 0:
        entries = write_ranged(spark.read.schema(CELLS).parquet(initial).withColumn("touched", F.lit(False)), out)
    else:
        before = read_index(spark, f"{root}/index/before={batch_id - MERGE_EVERY}")
        deltas = _deltas(spark, root, batch_id - MERGE_EVERY, batch_id - 1)
        old = files_with(before, deltas)
        entries = [e for e in before if e not in old] + write_ranged(_changed(read_files(spark, old, _BASE), deltas), out)
    save_index(spark, entries, index)
    return entries


def start_apply_changes(changes: DataFrame, snapshot_root: str, initial: str, checkpoint: str) -> StreamingQuery:
    """Apply each micro-batch of the change log to the state the previous one left.

    Exact copies are dropped against all records seen so far.  The state keeps every version, and marks
    the columns that records have touched: a later delete may bring back an older version, so
    surplus ones go only when the snapshot is read (:func:`read_latest_snapshot`).

    A batch reads only files whose key range holds one of its row keys.  It writes the versions of the columns it
    touched and those it removed, not the whole table; its per-record results go beside them.  A batch whose
    changes committed is skipped on replay; otherwise it recomputes from the same predecessor.
    """
    spark = changes.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        done = f"{snapshot_root}/delta/batch_id={batch_id}"
        if _committed(spark, done):
            return
        merged = batch_id // MERGE_EVERY * MERGE_EVERY
        ranges = _ranges_before(spark, snapshot_root, initial, merged)
        batch = CH.stored_once(batch)
        base = read_files(spark, files_with(ranges, batch), _BASE)
        current = _changed(with_keys(base, batch), with_keys(_deltas(spark, snapshot_root, merged, batch_id - 1), batch))
        cells = current.select(*CELL_COLUMNS)
        results, touched, state, scope = CH.replay_log(cells, batch)
        touched = broadcast_if_small(touched)
        version = [*COORD, "ts"]
        gone = (cells.select(*version).join(touched, COORD, "left_semi").join(state.select(*version), version, "left_anti")
                .unionByName(CH.versions_in_scope(cells.join(touched, COORD, "left_anti"), scope)))
        # results first: the commit marker of the changes is what declares the batch done
        results.write.mode("overwrite").parquet(f"{snapshot_root}/results/batch_id={batch_id}")
        (state.withColumn("gone", F.lit(False))
         .unionByName(gone.withColumn("value", F.lit(None).cast("binary")).withColumn("gone", F.lit(True)))
         .write.options(**KEY_FILTERS).mode("overwrite").parquet(done))

    return (changes.dropDuplicates().writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_latest_snapshot(spark: SparkSession, snapshot_root: str, initial: str, max_versions: int = 3) -> DataFrame:
    """The snapshot after the last micro-batch, or ``initial`` before the first.

    As in the batch job, touched columns keep their newest ``max_versions``.
    """
    try:
        written = spark.read.schema(_DELTA).parquet(f"{snapshot_root}/delta").inputFiles()
    except AnalysisException:
        return spark.read.schema(CELLS).parquet(initial)
    last = max(int(re.search(r"batch_id=(\d+)", name)[1]) for name in written)
    merged = last // MERGE_EVERY * MERGE_EVERY
    whole = read_files(spark, read_index(spark, f"{snapshot_root}/index/before={merged}"), _BASE)
    state = _changed(whole, _deltas(spark, snapshot_root, merged, last))
    touched = newest_versions(state.where("touched").select(*CELL_COLUMNS), max_versions)
    return state.where("NOT touched").select(*CELL_COLUMNS).unionByName(touched)
