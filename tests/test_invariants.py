"""Queries without an exact answer: checked by laws, bounds, round trips and held-out scores."""

from __future__ import annotations

import math
import time

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tessera.operators import ml as M
from tessera.plans import cells, ml, staff, texts, weather
from tessera.sources.tables import read_table

BASE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return data_dir(BASE)


def test_sample_bounds_and_repeatable(spark, base):
    n = read_table(spark, base, "employees").count()
    a = staff.sample_employees(spark, base)
    k = a.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert a.exceptAll(staff.sample_employees(spark, base)).count() == 0
    assert a.exceptAll(read_table(spark, base, "employees")).count() == 0


def test_split_partitions_rows(spark, base):
    s = staff.split_employees(spark, base)
    n = s.count()
    p0 = s.where("part = 0").count()
    assert abs(p0 - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    assert s.drop("part").exceptAll(read_table(spark, base, "employees")).count() == 0
    assert s.exceptAll(staff.split_employees(spark, base)).count() == 0


def test_row_ids_unique(spark, base):
    ids = staff.assign_row_ids(spark, base)
    assert ids.select("row_id").distinct().count() == ids.count() == read_table(spark, base, "employees").count()


def test_approx_distinct_within_bounds(spark, base):
    r = staff.approx_distinct_salaries(spark, base).first()
    assert abs(r.approx_rsd_10 - r.exact) <= 0.3 * r.exact
    assert abs(r.approx_rsd_05 - r.exact) <= 0.15 * r.exact
    stations = weather.approx_distinct_stations_by_year(spark, base)
    exact = (weather.W.valid_readings(weather.W.parse_lines(read_table(spark, base, "weather_lines")))
             .where(F.col("station").isNotNull()).groupBy("year").agg(F.count_distinct("station").alias("e")))
    for r in stations.join(exact, "year").collect():
        assert r.approx_stations >= 1 and abs(r.approx_stations - r.e) <= 0.15 * r.e


def test_approx_word_counts_cover_exact(spark, base):
    est = texts.approx_word_counts(spark, base)
    exact = texts.word_counts(spark, base).where("n >= 100")
    j = exact.join(est, "word", "left").collect()
    if j:
        covered = sum(1 for r in j if r.low is not None and r.low <= r.n <= r.high)
        assert covered >= 0.95 * len(j)
    assert est.where("low > estimate OR high < estimate").count() == 0


def test_approx_row_count(spark, base):
    r = texts.approx_text_row_count(spark, base).first()
    n = read_table(spark, base, "texts").count()
    assert r.low <= r.estimate <= r.high
    if r.complete:
        assert r.low == r.estimate == r.high == n
    else:
        assert r.low <= n <= r.high


def test_tokens_are_stable(spark, base):
    a = texts.assign_tokens(spark, base)
    b = texts.assign_tokens(spark, base.rstrip("/")).repartition(7)
    assert a.exceptAll(b).count() == 0
    bad = a.where(~F.col("code").rlike("^[ABCDEFGHJKLMNPQRSTUVWXYZ23456789]{8}$") | ~F.col("digits").rlike("^[0-9]{6}$"))
    assert bad.count() == 0
    other = texts.assign_tokens(spark, base, seed=8)
    assert a.join(other, ["text_id", "code"]).count() < a.count()


def test_weather_counter_laws(spark, base):
    c = {r.counter: r.value for r in weather.weather_quality_counters(spark, base).collect()}
    q = sum(v for k, v in c.items() if k.startswith("quality_"))
    assert c["lines"] == c["rejected"] + q
    assert c["valid"] <= c["lines"] - c["rejected"] - c["missing"]


def test_cross_and_semi_anti_laws(spark, base):
    e = read_table(spark, base, "employees").count()
    k = read_table(spark, base, "categories").count()
    assert staff.employees_category_cross(spark, base).count() == e * k
    assert staff.employees_in_known_category(spark, base).count() + \
        staff.employees_without_category(spark, base).count() == e


def test_formula_vector_width(spark, base):
    f = ml.formula_features(spark, base)
    colours = read_table(spark, base, "ml_records").na.drop().select("color").distinct().count()
    assert {r.features.size for r in f.select("features").distinct().collect()} == {3 * colours + 1}


def test_classifier_learns_from_the_formula_features(spark, base):
    records = M.complete_rows(read_table(spark, base, "ml_records"))
    plain = M.formula_stage().fit(records).transform(records).select("color", "value1", "value2", "features")
    fitted = M.fit_features(records)
    assert fitted.transform(records).select("color", "value1", "value2", "features").exceptAll(plain).isEmpty()
    # a colour made up for the test, which no record has
    unseen = records.limit(1).withColumn("color", F.lit("no such colour"))
    row = fitted.transform(unseen).first()
    assert sorted(row.features.toArray()) == sorted([row.value1, row.value2] + [0.0] * (row.features.size - 2))


def test_classifier_scores(spark, base):
    out = ml.train_logistic_formula(spark, base)
    assert out.where("(prediction = 1.0) <> (probability > 0.5)").count() == 0
    auc = ml.evaluate_classifier_auc(spark, base).first()
    assert 0.5 <= auc.auc_raw <= 1 and 0 <= auc.auc_hard <= 1
    scored = out.groupBy().agg(
        F.avg(F.when(F.col("label") == 1, (F.col("prediction") == 1).cast("double"))).alias("tpr"),
        F.avg(F.when(F.col("label") == 0, (F.col("prediction") == 0).cast("double"))).alias("tnr")).first()
    assert abs(auc.auc_hard - (scored.tpr + scored.tnr) / 2) < 1e-9


def test_tuning_and_persistence(spark, base, tmp_path):
    grid = ml.tune_classifier(spark, base).collect()
    assert len(grid) == 12 and sum(r.chosen for r in grid) == 1
    assert all(0 <= r.validation_auc <= 1 for r in grid)
    best = max(r.validation_auc for r in grid)
    assert next(r for r in grid if r.chosen).validation_auc == best
    train, test = M.split(M.complete_rows(read_table(spark, base, "ml_records")))
    model, _ = M.tune(train)
    path = str(tmp_path / "tuned")
    M.save(model, path)
    M.save(model, path)
    back = M.load_pipeline(path)
    a = M.prediction_columns(model.transform(test)).collect()
    b = M.prediction_columns(back.transform(test)).collect()
    assert all(x.prediction == y.prediction and abs(x.probability - y.probability) < 1e-12 for x, y in zip(a, b))


def test_export_round_trip(spark, base):
    exported = {bytes(r.row_key): bytes(r.joined) for r in cells.export_cells_to_text(spark, base).collect()}
    newest = cells.C.newest(read_table(spark, base, "cells")).collect()
    per_row: dict = {}
    for r in sorted(newest, key=lambda r: (bytes(r.row_key), r.family, bytes(r.qualifier))):
        per_row.setdefault(bytes(r.row_key), []).append(bytes(r.value))
    assert exported == {k: b"|".join(v) for k, v in per_row.items()}


def test_typed_rows_cover_every_key(spark, base):
    typed = cells.cells_to_typed_rows(spark, base)
    keys = read_table(spark, base, "cells").select("row_key").distinct()
    assert typed.count() == keys.count()
    hits = typed.where("hits IS NOT NULL").count()
    assert hits > 0


def test_written_outputs_read_back(spark, base):
    folders = {r.year: r.readings for r in weather.readings_by_year_folders(spark, base).collect()}
    valid = weather.W.valid_readings(weather.W.parse_lines(read_table(spark, base, "weather_lines")))
    assert folders == {r.year: r["count"] for r in valid.groupBy("year").count().collect()}
    ingest = weather.ingest_weather_lines(spark, base)
    lines = read_table(spark, base, "weather_lines").count()
    rejects = weather.W.parse_lines(read_table(spark, base, "weather_lines")).where("reason IS NOT NULL").count()
    assert ingest.count() + rejects == lines


def test_count_stops_at_its_budget(spark):
    from tessera.operators.keyed import count_within

    def slowly(batches):
        for batch in batches:
            time.sleep(3 if batch["id"][0].as_py() >= 6000 else 0)
            yield batch

    rows = spark.range(0, 10_000, 1, 20)
    slow = rows.mapInArrow(slowly, "id long")
    count_within(rows, 60_000, 0.95)
    began = time.monotonic()
    estimate, low, high, complete = count_within(slow, 1500, 0.95)
    assert time.monotonic() - began < 3 and not complete
    assert low <= estimate <= high and low <= 10_000 <= high
    assert count_within(rows, 60_000, 0.95) == (10_000, 10_000, 10_000, True)
