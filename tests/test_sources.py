"""Sources and sinks: written data reads back equal."""

from __future__ import annotations

import pytest

from helpers import data_dir
from tessera.sources.files import read_avro, read_tab_text, write_avro, write_tab_text
from tessera.sources.tables import EMPLOYEES, read_table


def test_json_lines_declared_and_inferred(spark, tmp_path):
    emp = read_table(spark, data_dir("sf0.01"), "employees")
    path = str(tmp_path / "employees.json")
    emp.write.json(path)
    declared = spark.read.schema(EMPLOYEES).json(path)
    assert declared.schema == EMPLOYEES
    assert declared.exceptAll(emp).count() == 0 and emp.exceptAll(declared).count() == 0
    inferred = spark.read.json(path)
    assert set(inferred.columns) <= set(EMPLOYEES.fieldNames())


def test_tab_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1950, 31), (1951, -11)], "year INT, t INT")
    path = str(tmp_path / "out")
    write_tab_text(df, path, "year", "t")
    with pytest.raises(Exception):
        write_tab_text(df, path, "year", "t")  # an existing folder is never written over
    back = read_tab_text(spark, path, ["year", "t"], ["int", "int"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_avro_record_name(spark, tmp_path):
    df = spark.createDataFrame([("1950", 31, "1")], "year STRING, temperature INT, stationId STRING")
    path = str(tmp_path / "avro")
    write_avro(df, path, "WeatherRecord")
    assert read_avro(spark, path).collect() == df.collect()
    import glob
    raw = open(glob.glob(f"{path}/*.avro")[0], "rb").read(2000)
    assert b"WeatherRecord" in raw


def test_file_inventory_checksums(spark):
    import hashlib
    import os
    from tessera.plans.files import file_inventory
    base = data_dir("sf0.01")
    rows = {r.path.replace("file:", ""): r for r in file_inventory(spark, base, with_checksum=True).collect()}
    assert file_inventory(spark, base).columns == ["path", "length", "modification_time"]
    names = sorted(f for f in os.listdir(base) if f.endswith(".parquet"))
    assert sorted(os.path.basename(p) for p in rows) == names
    for p, r in rows.items():
        data = open(p, "rb").read()
        assert r.length == len(data) and r.sha256 == hashlib.sha256(data).hexdigest()
