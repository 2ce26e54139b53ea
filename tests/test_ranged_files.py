"""Files by row-key range: a reader of a few keys opens few files, and a stream's batch reads and merges only its ranges."""

from __future__ import annotations

import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from tessera.sources import ranged_files as R
from tessera.sources.tables import CELLS, CHANGES
from tessera.streaming import jobs as S


def frame(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "row_key binary")


def test_files_are_found_by_their_ranges(spark):
    rng = random.Random(6)
    key = lambda: bytes(rng.choice(b"abc\xff") for _ in range(rng.randint(0, 3)))
    for _ in range(6):
        entries = [(f"f{i}", *sorted([key(), key()])) for i in range(12)]  # ranges may overlap
        keys = [key() for _ in range(rng.randint(0, 4))]
        found = {e[0] for e in R.files_with(entries, frame(spark, [*keys, None]))}
        assert found >= {e[0] for e in entries if any(e[1] <= k <= e[2] for k in keys)}
    apart = [(f"f{i}", b"%03d" % (10 * i), b"%03d" % (10 * i + 5)) for i in range(20)]
    assert [e[0] for e in R.files_with(apart, frame(spark, [b"033", b"037", b"150", b"999"]))] == ["f3", "f15"]
    assert R.files_with([], frame(spark, [b"a"])) == []


def test_a_batch_reads_and_merges_only_its_ranges(spark, tmp_path, monkeypatch):
    """A table of 4,000 rows and changes of two of them, made up for the test."""
    monkeypatch.setattr(S, "MERGE_EVERY", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so small a table is one file
    initial, landing, root, ckpt = (str(tmp_path / name) for name in ("cells", "landing", "root", "ckpt"))
    spark.range(4000).select(
        F.format_string("r%05d", "id").cast("binary").alias("row_key"), F.lit("info").alias("family"), F.lit(b"a").alias("qualifier"),
        F.lit(1).cast("long").alias("ts"), F.lit(b"old").alias("value")).select(*CELLS.names).write.parquet(initial)
    read = []
    monkeypatch.setattr(S, "read_files", lambda s, entries, schema: read.append(len(entries)) or R.read_files(s, entries, schema))
    for i in range(4):
        put = (i, "put", b"r%05d" % (7 + i % 2), "info", b"a", 10 + i, b"new", None, None, None, None, datetime(2024, 1, 1))
        spark.createDataFrame([put], CHANGES).coalesce(1).write.parquet(f"{landing}/{i}")
        source = spark.readStream.schema(CHANGES).option("recursiveFileLookup", "true").parquet(landing)
        S.run_until_caught_up(S.start_apply_changes(source, root, initial, ckpt))
    assert set(read) == {1}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    first, second = (set(R.read_index(spark, f"{root}/index/before={n}")) for n in (0, 2))
    assert len(first) >= 4 and len(first - second) == 1  # one file was replaced, the others serve on
    assert not os.path.exists(f"{root}/index/before=4")
    snapshot = S.read_latest_snapshot(spark, root, initial)
    assert snapshot.count() == 4004 and snapshot.where("value = X'6E6577'").count() == 4
