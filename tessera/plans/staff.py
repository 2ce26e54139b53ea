"""Relational queries over staff records and category names.

``employees(name, salary, count, category, details)`` refers to
``categories(name, cag)`` through ``category = cag``, matched exactly (case and blanks
count, null never matches).  Category codes and names as stored are group values; null is
a group of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import initial_key
from tessera.operators.layout import write_laid_out
from tessera.operators.sizing import broadcast_if_small
from tessera.operators.windows import running_sum_mean
from tessera.session import new_output_dir, ship_package
from tessera.sources.tables import read_table

EMP = ["name", "salary", "count", "category", "details"]


def _emp(spark: SparkSession, base: str) -> DataFrame:
    # declared, all-nullable schema: no inference pass over the data
    return read_table(spark, base, "employees")


def _cat(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "categories").select(
        F.col("name").alias("category_name"), "cag")


def employee_summary(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table salary statistics in one row (one aggregation, merged map-side)."""
    e = _emp(spark, base)
    s, c = F.col("salary"), F.col("count")
    both = s.isNotNull() & c.isNotNull()
    s2, c2 = F.when(both, s), F.when(both, c)
    return e.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(s).alias("salaries"),
        F.count_distinct(s).alias("distinct_salaries"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.sum(s).alias("sum_salary"),
        F.sum_distinct(s).alias("sum_distinct_salary"),
        F.avg(s).alias("mean_salary"),
        F.var_samp(s).alias("var_samp"),
        F.var_pop(s).alias("var_pop"),
        F.stddev_samp(s).alias("stddev_samp"),
        F.stddev_pop(s).alias("stddev_pop"),
        F.skewness(s).alias("skewness"),
        F.kurtosis(s).alias("kurtosis"),
        # Pearson correlation that is null, not an error, when a side has no variance
        F.try_divide(F.covar_samp(s, c), F.stddev_samp(s2) * F.stddev_samp(c2)).alias("corr"),
        F.covar_pop(s, c).alias("covar_pop"),
        F.covar_samp(s, c).alias("covar_samp"),
    )


def salary_stats_by_category(spark: SparkSession, base: str) -> DataFrame:
    return (_emp(spark, base).groupBy("category").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("total_salary"),
        F.avg("salary").alias("mean_salary"),
        F.max("count").alias("max_count"),
    ).orderBy("category"))


def approx_distinct_salaries(spark: SparkSession, base: str) -> DataFrame:
    e = _emp(spark, base)
    return e.agg(
        F.approx_count_distinct("salary", 0.1).alias("approx_rsd_10"),
        F.approx_count_distinct("salary", 0.05).alias("approx_rsd_05"),
        F.count_distinct("salary").alias("exact"),
    )


def first_last_salary_by_category(spark: SparkSession, base: str) -> DataFrame:
    """First and last record per category in (name, salary nulls first) order.

    ``min``/``max`` over a (name, salary) struct pick them in one partial aggregation;
    struct comparison orders nulls first, as required.
    """
    e = _emp(spark, base).where(F.col("name").isNotNull())
    key = F.struct("name", "salary")
    return e.groupBy("category").agg(F.min(key).alias("f"), F.max(key).alias("l")).select(
        "category",
        F.col("f.name").alias("first_name"), F.col("f.salary").alias("first_salary"),
        F.col("l.name").alias("last_name"), F.col("l.salary").alias("last_salary"),
    )


def salary_collect_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Sorted lists of all and of distinct salaries per category.

    Equal salaries are counted first, so that a large category gathers one entry per distinct salary.
    """
    counted = _emp(spark, base).groupBy("category", "salary").agg(F.count(F.lit(1)).cast("int").alias("n"))
    entry = F.when(F.col("salary").isNotNull(), F.struct("salary", "n"))
    return counted.groupBy("category").agg(F.array_sort(F.collect_list(entry)).alias("entries")).select(
        "category",
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["salary"], e["n"]))).alias("salary_list"),
        F.col("entries.salary").alias("salary_set"),
    )


def salary_rollup(spark: SparkSession, base: str) -> DataFrame:
    gid = F.grouping_id()
    return _emp(spark, base).rollup("category", "name").agg(
        gid.alias("_gid"), F.sum("salary").alias("total_salary"), F.avg("salary").alias("mean_salary"),
    ).select(
        "category", "name",
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        "total_salary", "mean_salary",
    )


def salary_cube(spark: SparkSession, base: str) -> DataFrame:
    # grouping_id over (name, category): 0 both, 1 per name, 2 per category, 3 total
    return _emp(spark, base).cube("name", "category").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("salary").alias("total_salary"),
    )


def salary_pivot_by_category(spark: SparkSession, base: str) -> DataFrame:
    codes = ["A", "B", "C"]
    e = _emp(spark, base).where(F.col("category").isin(*codes))
    p = e.groupBy("name").pivot("category", codes).agg(
        F.sum("salary").alias("salary"), F.sum("count").alias("count"))
    return p.select("name", *[F.col(f"{c}_{m}").alias(f"{c.lower()}_{m}")
                              for c in codes for m in ("salary", "count")])


def running_count_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative sum and mean of ``count`` per category in (salary, name, count, details)
    order, balanced even when one category, or one repeated record, holds most rows."""
    e = _emp(spark, base)
    order = [F.col(c).asc_nulls_first() for c in ("salary", "name", "count", "details")]
    return running_sum_mean(e, ["category"], order, "count", ties_apart=True)


def remote_flag(details: str = "details"):
    """The JSON boolean at ``remote``; null when absent, not a boolean, or not valid JSON."""
    return F.from_json(F.col(details), "remote BOOLEAN")["remote"]


def all_remote_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Boolean AND per category that ignores nulls and is true for an empty group.

    ``bool_and`` is an algebraic aggregate, so partial results merge in any order and
    the answer does not depend on how rows are split.
    """
    e = _emp(spark, base)
    return e.groupBy("category").agg(
        F.coalesce(F.bool_and(remote_flag()), F.lit(True)).alias("all_remote"))


def _joined(spark: SparkSession, base: str, how: str, cols: list[str]) -> DataFrame:
    e = _emp(spark, base)
    cat = broadcast_if_small(_cat(spark, base)) if how in ("inner", "left") else _cat(spark, base)
    return e.join(cat, e["category"] == cat["cag"], how).select(*cols)


def employees_with_category(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base, "inner", ["name", "salary", "count", "category", "category_name"])


def employees_left_category(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base, "left", ["name", "salary", "count", "category", "category_name"])


def categories_right_employees(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base, "right", ["name", "salary", "count", "category", "category_name", "cag"])


def employees_categories_full(spark: SparkSession, base: str) -> DataFrame:
    return _joined(spark, base, "full_outer", ["name", "salary", "count", "category", "category_name", "cag"])


def employees_in_known_category(spark: SparkSession, base: str) -> DataFrame:
    e = _emp(spark, base)
    cat = broadcast_if_small(_cat(spark, base))
    return e.join(cat, e["category"] == cat["cag"], "left_semi").select(*EMP)


def employees_without_category(spark: SparkSession, base: str) -> DataFrame:
    """Records whose code matches no category; a null code matches none, so it is kept."""
    e = _emp(spark, base)
    cat = broadcast_if_small(_cat(spark, base))
    return e.join(cat, e["category"] == cat["cag"], "left_anti").select(*EMP)


def employees_category_cross(spark: SparkSession, base: str) -> DataFrame:
    """Every (record, category) pair.  A category table of proven small size is broadcast;
    a larger one meets the records partition by partition."""
    e = _emp(spark, base)
    return e.crossJoin(broadcast_if_small(_cat(spark, base))).select(
        "name", "salary", "count", "category", "category_name", "cag")


def top_paid_employees(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` highest salaries (planned as a per-partition top-n, then one merge)."""
    order = [F.col("salary").desc(), F.col("name").asc_nulls_last(),
             F.col("count").desc_nulls_last(), F.col("category").asc_nulls_last()]
    top = _emp(spark, base).where(F.col("salary").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name", "salary", "count", "category")


def dedupe_employees(spark: SparkSession, base: str) -> DataFrame:
    return _emp(spark, base).groupBy(*EMP).agg(F.count(F.lit(1)).alias("copies"))


def sample_employees(spark: SparkSession, base: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return _emp(spark, base).sample(withReplacement=False, fraction=fraction, seed=seed)


def split_employees(spark: SparkSession, base: str, first: float = 0.7, seed: int = 42) -> DataFrame:
    """Tag each record with part 0 (probability ``first``) or 1, in one pass.

    The seeded per-partition generator gives the same split on a rerun of the same input.
    """
    return _emp(spark, base).withColumn(
        "part", F.when(F.rand(seed) < first, 0).otherwise(1).cast("int"))


def assign_row_ids(spark: SparkSession, base: str) -> DataFrame:
    return _emp(spark, base).select(F.monotonically_increasing_id().alias("row_id"), *EMP)


def clean_employee_nulls(spark: SparkSession, base: str) -> DataFrame:
    e = _emp(spark, base).na.drop(how="all", subset=["salary", "count"])
    labelled = e.withColumn("label", F.coalesce(F.col("name"), F.col("salary").cast("string")))
    return labelled.na.fill(0, subset=["salary", "count"]).select(
        "name", "salary", "count", "category", "label")


def employee_scalar_columns(spark: SparkSession, base: str) -> DataFrame:
    e = _emp(spark, base)
    parts = F.split(F.col("name"), " ", -1)
    return e.select(
        "name", "salary", "count", "category",
        F.concat(F.col("name"), F.lit("_emp")).alias("tagged"),
        (F.pow(F.col("count"), 2) + 4).alias("count_sq_plus4"),
        F.round(F.col("salary") / 1000, 0).alias("salary_k"),
        F.bround(F.col("salary") / 1000, 0).alias("salary_k_even"),
        (F.col("salary") > 5000).alias("is_high"),
        parts.alias("name_parts"),
        F.get(parts, 0).alias("first_part"),
        F.get(parts, 1).alias("second_part"),
        F.when(parts.isNotNull(), F.size(parts)).alias("parts"),
        F.coalesce(F.array_contains(parts, "A"), F.lit(False)).alias("has_initial_a"),
        F.col("salary").cast("string").alias("salary_text"),
        F.when(F.col("category").isNotNull(),
               F.create_map(F.col("category"), F.col("salary"))[F.lit("A")]).alias("cat_salary"),
    )


def details_valid() -> F.Column:
    return F.json_object_keys("details").isNotNull()


def employee_details_json(spark: SparkSession, base: str) -> DataFrame:
    e = _emp(spark, base)
    ok = details_valid()

    def path(p: str):
        return F.when(ok, F.get_json_object("details", p))

    floor = path("$.dept.floor")
    return e.select(
        "name",
        floor.alias("floor"),
        path("$.dept.desks[1]").alias("second_desk"),
        path("$.skills").alias("skills"),
        path("$.remote").alias("remote"),
        F.to_json(F.struct(F.col("name"), F.col("salary"), floor.alias("floor"))).alias("summary"),
    )


@F.pandas_udf(T.LongType())
def square_long(s: pd.Series) -> pd.Series:
    """A long to its square; null stays null."""
    v = s.astype("Int64")
    return v * v


def salary_squared_udf(spark: SparkSession, base: str) -> DataFrame:
    """The same vectorized function applied through the DataFrame API and from SQL."""
    ship_package(spark)
    spark.udf.register("power2", square_long)
    view = "staff_salaries"
    _emp(spark, base).select("name", "salary", square_long("salary").alias("salary_sq")) \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT name, salary, salary_sq, power2(salary) AS sql_salary_sq FROM {view}")


def employee_category_pairs_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of a staff name and a category code with the same lower-cased initial.

    An equi-join on the initial: the category side is a small lookup table, so the
    output stays proportional to the staff records.
    """
    e = _emp(spark, base).select("name", initial_key("name").alias("key")).where(F.col("key").isNotNull())
    c = read_table(spark, base, "categories").select("cag", initial_key("cag").alias("key")) \
        .where(F.col("key").isNotNull())
    return e.join(broadcast_if_small(c), "key", "inner").select("key", "name", "cag")


# ------------------------------------------------------------------ expected results in SQL

EMPLOYEE_SUMMARY_SQL = """
SELECT count(*) AS rows, count(salary) AS salaries, count(DISTINCT salary) AS distinct_salaries,
  min(salary) AS min_salary, max(salary) AS max_salary, sum(salary)::BIGINT AS sum_salary,
  sum(DISTINCT salary)::BIGINT AS sum_distinct_salary, avg(salary) AS mean_salary,
  var_samp(salary) AS var_samp, var_pop(salary) AS var_pop,
  stddev_samp(salary) AS stddev_samp, stddev_pop(salary) AS stddev_pop,
  CASE WHEN var_pop(salary) = 0 THEN NULL
       ELSE skewness(salary) * (count(salary) - 2) / sqrt(count(salary) * (count(salary) - 1)) END AS skewness,
  CASE WHEN var_pop(salary) = 0 THEN NULL ELSE kurtosis_pop(salary) END AS kurtosis,
  CASE WHEN var_pop(salary) FILTER (WHERE count IS NOT NULL) = 0
         OR var_pop(count) FILTER (WHERE salary IS NOT NULL) = 0 THEN NULL ELSE corr(salary, count) END AS corr,
  covar_pop(salary, count) AS covar_pop, covar_samp(salary, count) AS covar_samp
FROM employees"""

SALARY_STATS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS employees, sum(salary)::BIGINT AS total_salary,
  avg(salary) AS mean_salary, max(count) AS max_count
FROM employees GROUP BY category"""

FIRST_LAST_SALARY_BY_CATEGORY_SQL = """
SELECT category,
  arg_min_null(name, (name, coalesce(salary, -9223372036854775808))) AS first_name,
  arg_min_null(salary, (name, coalesce(salary, -9223372036854775808))) AS first_salary,
  arg_max_null(name, (name, coalesce(salary, -9223372036854775808))) AS last_name,
  arg_max_null(salary, (name, coalesce(salary, -9223372036854775808))) AS last_salary
FROM employees WHERE name IS NOT NULL GROUP BY category"""

SALARY_COLLECT_BY_CATEGORY_SQL = """
SELECT category,
  list_sort(coalesce(list(salary) FILTER (WHERE salary IS NOT NULL), [])) AS salary_list,
  list_sort(coalesce(list(DISTINCT salary) FILTER (WHERE salary IS NOT NULL), [])) AS salary_set
FROM employees GROUP BY category"""

SALARY_ROLLUP_SQL = """
SELECT category, name,
  CASE grouping(category, name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
  sum(salary)::BIGINT AS total_salary, avg(salary) AS mean_salary
FROM employees GROUP BY ROLLUP (category, name)"""

SALARY_CUBE_SQL = """
SELECT name, category, grouping(name, category)::INTEGER AS level, count(*) AS rows,
  sum(salary)::BIGINT AS total_salary
FROM employees GROUP BY CUBE (name, category)"""

SALARY_PIVOT_BY_CATEGORY_SQL = """
SELECT name,
  sum(salary) FILTER (WHERE category = 'A')::BIGINT AS a_salary, sum(count) FILTER (WHERE category = 'A')::BIGINT AS a_count,
  sum(salary) FILTER (WHERE category = 'B')::BIGINT AS b_salary, sum(count) FILTER (WHERE category = 'B')::BIGINT AS b_count,
  sum(salary) FILTER (WHERE category = 'C')::BIGINT AS c_salary, sum(count) FILTER (WHERE category = 'C')::BIGINT AS c_count
FROM employees WHERE category IN ('A', 'B', 'C') GROUP BY name"""

RUNNING_COUNT_BY_CATEGORY_SQL = """
SELECT name, salary, count, category, details,
  sum(count) OVER w::BIGINT AS running_sum, avg(count) OVER w AS running_avg
FROM employees
WINDOW w AS (PARTITION BY category ORDER BY salary ASC NULLS FIRST, name ASC NULLS FIRST,
             count ASC NULLS FIRST, details ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ALL_REMOTE_BY_CATEGORY_SQL = """
SELECT category, coalesce(bool_and(r), true) AS all_remote FROM (
  SELECT category,
    CASE WHEN json_valid(details) AND json_type(details, '$.remote') = 'BOOLEAN'
         THEN json_extract(details, '$.remote')::BOOLEAN END AS r
  FROM employees) GROUP BY category"""

EMPLOYEES_WITH_CATEGORY_SQL = """
SELECT e.name, e.salary, e.count, e.category, c.name AS category_name
FROM employees e JOIN categories c ON e.category = c.cag"""

EMPLOYEES_LEFT_CATEGORY_SQL = """
SELECT e.name, e.salary, e.count, e.category, c.name AS category_name
FROM employees e LEFT JOIN categories c ON e.category = c.cag"""

CATEGORIES_RIGHT_EMPLOYEES_SQL = """
SELECT e.name, e.salary, e.count, e.category, c.name AS category_name, c.cag
FROM employees e RIGHT JOIN categories c ON e.category = c.cag"""

EMPLOYEES_CATEGORIES_FULL_SQL = """
SELECT e.name, e.salary, e.count, e.category, c.name AS category_name, c.cag
FROM employees e FULL JOIN categories c ON e.category = c.cag"""

EMPLOYEES_IN_KNOWN_CATEGORY_SQL = """
SELECT * FROM employees e WHERE EXISTS (SELECT 1 FROM categories c WHERE c.cag = e.category)"""

EMPLOYEES_WITHOUT_CATEGORY_SQL = """
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.cag = e.category)"""

EMPLOYEES_CATEGORY_CROSS_SQL = """
SELECT e.name, e.salary, e.count, e.category, c.name AS category_name, c.cag
FROM employees e CROSS JOIN categories c"""

TOP_PAID_EMPLOYEES_SQL = """
SELECT row_number() OVER (ORDER BY salary DESC, name ASC NULLS LAST, count DESC NULLS LAST,
                          category ASC NULLS LAST)::INTEGER AS rank, name, salary, count, category
FROM employees WHERE salary IS NOT NULL
ORDER BY salary DESC, name ASC NULLS LAST, count DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"""

DEDUPE_EMPLOYEES_SQL = """
SELECT name, salary, count, category, details, count(*) AS copies
FROM employees GROUP BY ALL"""

CLEAN_EMPLOYEE_NULLS_SQL = """
SELECT name, coalesce(salary, 0) AS salary, coalesce(count, 0) AS count, category,
  coalesce(name, CAST(salary AS VARCHAR)) AS label
FROM employees WHERE salary IS NOT NULL OR count IS NOT NULL"""

EMPLOYEE_SCALAR_COLUMNS_SQL = """
SELECT name, salary, count, category, name || '_emp' AS tagged,
  pow(count, 2) + 4 AS count_sq_plus4,
  round(salary / 1000, 0) AS salary_k,
  round_even(salary / 1000, 0) AS salary_k_even,
  salary > 5000 AS is_high,
  string_split(name, ' ') AS name_parts,
  string_split(name, ' ')[1] AS first_part,
  string_split(name, ' ')[2] AS second_part,
  len(string_split(name, ' '))::INTEGER AS parts,
  coalesce(list_contains(string_split(name, ' '), 'A'), false) AS has_initial_a,
  CAST(salary AS VARCHAR) AS salary_text,
  CASE WHEN category = 'A' THEN salary END AS cat_salary
FROM employees"""

SALARY_SQUARED_UDF_SQL = """
SELECT name, salary, salary * salary AS salary_sq, salary * salary AS sql_salary_sq FROM employees"""

EMPLOYEE_CATEGORY_PAIRS_BY_INITIAL_SQL = """
WITH e AS (SELECT name, lower(substring(name, 1, 1)) AS key FROM employees WHERE length(name) > 0),
     c AS (SELECT cag, lower(substring(cag, 1, 1)) AS key FROM categories WHERE length(cag) > 0)
SELECT e.key, e.name, c.cag FROM e JOIN c ON e.key = c.key"""

EMPLOYEE_DETAILS_JSON_SQL = """
WITH d AS (SELECT name, salary,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.dept.floor') END AS floor,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.dept.desks[1]') END AS second_desk,
  CASE WHEN json_valid(details) THEN json_extract(details, '$.skills')::VARCHAR END AS skills,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.remote') END AS remote
  FROM employees)
SELECT name, floor, second_desk, skills, remote,
  '{' || concat_ws(',',
    CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
    CASE WHEN salary IS NOT NULL THEN '"salary":' || salary END,
    CASE WHEN floor IS NOT NULL THEN '"floor":' || to_json(floor) END) || '}' AS summary
FROM d"""


def lay_out_employees(spark: SparkSession, base: str, files: int = 5) -> DataFrame:
    """Staff records written to ``files`` files of similar size, all records of a name in one unless they are too many."""
    out = new_output_dir(spark, "lay_out_employees")
    records = _emp(spark, base)
    write_laid_out(records, out, "name", files)
    return spark.read.schema(T.StructType(records.schema.fields + [T.StructField("file", T.IntegerType())])).parquet(out)


def partition_spread(spark: SparkSession, base: str, partitions: int = 8, key: str = "category") -> DataFrame:
    """How hash partitioning on ``key`` spreads the staff records: per partition, its rows,
    distinct keys and share of all rows.  A partition far above ``1 / partitions`` shows a
    hot key that a join or aggregation on that key will put on one task.

    Records are counted per key and the partition follows from the key's hash, so no record
    is moved there.
    """
    per_key = _emp(spark, base).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    spread = (per_key.groupBy(F.pmod(F.hash(key), F.lit(partitions)).cast("int").alias("partition"))
              .agg(F.sum("n").alias("rows"), F.count(key).alias("keys")))
    # the spread table has one row per partition, so a whole-table window over it is tiny
    total = F.sum("rows").over(Window.partitionBy())
    return spread.select("partition", "rows", "keys", (F.col("rows") / total).alias("share"))
