"""Jobs that read back what they wrote, on tables without a row."""

import pytest

from tessera.plans import staff, weather
from tessera.sources.tables import SCHEMAS
from tests.helpers import data_dir


@pytest.mark.parametrize("job", [weather.ingest_weather_lines, weather.readings_by_year_folders])
def test_no_lines_give_no_rows(spark, tmp_path, job):
    spark.createDataFrame([], SCHEMAS["weather_lines"]).write.parquet(str(tmp_path / "weather_lines.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_partition_spread_is_that_of_a_real_repartition(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/employees.parquet").repartition(8, "category").rdd.glom().map(len).collect()
    got = {r["partition"]: r["rows"] for r in staff.partition_spread(spark, base).collect()}
    assert got == {k: n for k, n in enumerate(rows) if n}
