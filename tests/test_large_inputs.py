"""Cases that small tables can't show: several chunks with sampled borders, a large lookup side."""

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.windows import global_row_number, running_sum_mean
from tessera.plans import staff


def _rows(spark):
    ids = spark.range(0, 200_000, numPartitions=4)
    return ids.select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"),
                      F.xxhash64("id").alias("k"), (F.col("id") % 11).alias("v"), F.col("id").cast("string").alias("extra"))


def test_running_sums_with_an_extra_column(spark):
    df = _rows(spark)
    plain = F.sum("v").over(Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    want = df.withColumn("want", plain).select("extra", "want")
    got = running_sum_mean(df, ["g"], ["k"], "v", chunks=4)
    assert got.join(want, "extra").where("running_sum <> want").count() == 0
    assert got.count() == 200_000


def test_row_numbers_with_an_extra_column(spark):
    df = _rows(spark)
    got = global_row_number(df, [F.col("k")], "pos", 4).toPandas().sort_values("pos")
    assert got.pos.tolist() == list(range(1, 200_001))
    assert got.k.is_monotonic_increasing


def test_cross_join_with_many_categories(spark, tmp_path):
    pd.DataFrame({"name": [f"n{k}" for k in range(10_001)], "cag": [f"c{k}" for k in range(10_001)]}).to_parquet(tmp_path / "categories.parquet")
    rows = [("a", 1, 2, "c1", None), (None, None, None, None, None), ("a", 1, 2, "c1", None)]
    spark.createDataFrame(rows, "name string, salary long, count long, category string, details string").write.parquet(str(tmp_path / "employees.parquet"))
    assert staff.employees_category_cross(spark, str(tmp_path)).count() == 3 * 10_001
