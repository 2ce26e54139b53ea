"""Plan checks: pushdown, pruning, partial limits and where Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import data_dir
from tessera.plans import cells, staff, texts, weather

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_key_range_reaches_the_scan(spark, base):
    plan = plan_of(cells.range_scan_newest(spark, base))
    assert "GreaterThanOrEqual(row_key" in plan and "LessThanOrEqual(row_key" in plan
    assert "In(family, [info,stats])" in plan


def test_prefix_is_a_pushed_range(spark, base):
    plan = plan_of(cells.prefix_scan(spark, base))
    assert "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan


def test_newest_versions_limit_before_shuffle(spark, base):
    plan = plan_of(cells.newest_versions(spark, base))
    # a partial top-n runs before the exchange and a final one after it
    assert plan.count("WindowGroupLimit") >= 2


def test_column_page_limits_wide_rows_before_shuffle(spark, base):
    assert plan_of(cells.column_page(spark, base)).count("WindowGroupLimit") >= 4


def test_one_column_projection_reads_one_column(spark, base):
    plan = plan_of(weather.W.max_by_year(weather.W.valid_readings(weather.W.parse_lines(
        weather.read_columns(spark, base, "weather_lines", "line")))))
    assert "ReadSchema: struct<line:string>" in plan
    assert "HashAggregate" in plan and "partial_max" in plan


@pytest.mark.parametrize("job", [
    cells.range_scan_newest, cells.filter_single_column_value, cells.skip_rows_failing,
    cells.cells_to_typed_rows, cells.multi_get_requests, staff.salary_cube,
    staff.running_count_by_category, texts.normalize_case, texts.profile_text, texts.word_counts,
    weather.record_highs_by_year, weather.station_year_summary,
])
def test_no_python_in_jvm_jobs(spark, base, job):
    plan = plan_of(job(spark, base))
    assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_request_batch_is_broadcast(spark, base):
    assert "BroadcastHashJoin" in plan_of(cells.multi_get_requests(spark, base))


def test_top_k_is_planned_as_top_k(spark, base):
    assert "TakeOrderedAndProject" in plan_of(staff.top_paid_employees(spark, base))


READ_JOBS = [
    cells.range_scan_newest, cells.time_range_scan, cells.newest_versions, cells.hide_protected_rows,
    cells.filter_row_key_compare, cells.filter_row_regex, cells.filter_family_compare,
    cells.filter_qualifier_compare, cells.filter_value_substring, cells.filter_single_column_value,
    cells.prefix_scan, cells.page_rows, cells.filter_inclusive_stop, cells.filter_timestamps,
    cells.column_page, cells.skip_rows_failing, cells.filter_list_ordered, cells.filter_column_prefix,
    cells.multi_get_requests, cells.cell_exists_requests, cells.masked_gets, cells.row_width_profile,
    cells.cells_to_typed_rows, cells.cell_sum_by_range, cells.sql_over_cells, cells.touched_row_keys,
    staff.employee_summary, staff.salary_stats_by_category, staff.first_last_salary_by_category,
    staff.salary_collect_by_category, staff.salary_rollup, staff.salary_cube, staff.salary_pivot_by_category,
    staff.running_count_by_category, staff.all_remote_by_category, staff.employees_with_category,
    staff.employees_left_category, staff.categories_right_employees, staff.employees_categories_full,
    staff.employees_in_known_category, staff.employees_without_category, staff.top_paid_employees,
    staff.dedupe_employees, staff.employee_category_pairs_by_initial, staff.partition_spread,
    texts.characters_by_initial, texts.names_by_initial, texts.word_length_by_initial, texts.texts_by_length,
    texts.common_prefix_by_source, texts.profile_text, weather.record_highs_by_year,
    weather.station_year_summary, weather.yearly_temperature_moments, weather.dedupe_redelivered_lines,
    weather.weather_quality_counters,
]


@pytest.mark.parametrize("job", READ_JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, base, job):
    """Only the explicit, size-guarded cross join may pair every row with every row."""
    plan = plan_of(job(spark, base))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
