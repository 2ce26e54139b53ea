"""Fixed-width weather readings: parse, validate and aggregate.

A reading line carries a year, a signed temperature in tenths of a degree and a two-digit
quality code at fixed character positions, optionally followed by a six-digit station id.
Parsing is a projection of ``substring`` and anchored regular expressions, so it runs
inside whole-stage code generation and never fails a job: a line that cannot be parsed
gets a ``reason`` instead of values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import Aggregate, aggregate_by

# temperature that marks a missing reading
MISSING_TEMPERATURE = 9999
# quality codes accepted as valid readings
VALID_QUALITY = (0, 1, 4, 5, 9)
# readings above this (tenths of a degree, i.e. 100 degrees) are suspect but kept
SUSPECT_ABOVE = 1000

# reject reasons, in the order they are tested
REASON_SHORT = "short"
REASON_YEAR = "bad_year"
REASON_TEMPERATURE = "bad_temperature"
REASON_QUALITY = "bad_quality"


@dataclass(frozen=True)
class Layout:
    """Character ranges ``[start, end)`` of the fields of one fixed-width layout."""

    name: str = "standard"
    year: tuple[int, int] = (0, 4)
    temperature: tuple[int, int] = (4, 8)
    quality: tuple[int, int] = (8, 10)
    station: tuple[int, int] | None = (10, 16)

    @property
    def min_length(self) -> int:
        return max(self.year[1], self.temperature[1], self.quality[1])


STANDARD = Layout()
# the second network writes the station first
STATION_FIRST = Layout(name="station_first", station=(0, 6), year=(6, 10), temperature=(10, 14), quality=(14, 16))


def _field(line: Column, span: tuple[int, int]) -> Column:
    start, end = span
    return F.substring(line, start + 1, end - start)


def _digits(width: int) -> str:
    # \z anchors at the very end, so a trailing line ending never passes as a digit run
    return f"^[0-9]{{{width}}}\\z"


def _signed(width: int) -> str:
    return f"^([+-][0-9]{{{width - 1}}}|[0-9]{{{width}}})\\z"


def parse_lines(df: DataFrame, layout: Layout = STANDARD, line_col: str = "line") -> DataFrame:
    """Add ``year, temperature, quality, quality_code, station, missing, reason``.

    Positions count characters as stored; nothing is trimmed.  ``reason`` is null for a
    parsed line, else the first failing check: short, bad_year, bad_temperature,
    bad_quality.  Field columns are null on rejected lines.
    """
    line = F.col(line_col)
    y_s = _field(line, layout.year)
    t_s = _field(line, layout.temperature)
    q_s = _field(line, layout.quality)
    y_w = layout.year[1] - layout.year[0]
    t_w = layout.temperature[1] - layout.temperature[0]
    q_w = layout.quality[1] - layout.quality[0]
    reason = (
        F.when(F.char_length(line) < layout.min_length, F.lit(REASON_SHORT))
        .when(~y_s.rlike(_digits(y_w)), F.lit(REASON_YEAR))
        .when(~t_s.rlike(_signed(t_w)), F.lit(REASON_TEMPERATURE))
        .when(~q_s.rlike(_digits(q_w)), F.lit(REASON_QUALITY))
    )
    ok = reason.isNull()
    if layout.station is not None:
        st_s = _field(line, layout.station)
        w = layout.station[1] - layout.station[0]
        station = F.when(ok & st_s.rlike(_digits(w)), st_s)
    else:
        station = F.lit(None).cast("string")
    temperature = F.when(ok, t_s.cast("int"))
    return df.select(
        "*",
        F.when(ok, y_s.cast("int")).alias("year"),
        temperature.alias("temperature"),
        F.when(ok, q_s.cast("int")).alias("quality"),
        F.when(ok, q_s).alias("quality_code"),
        station.alias("station"),
        F.when(ok, temperature == MISSING_TEMPERATURE).alias("missing"),
        reason.alias("reason"),
    )


def is_valid() -> Column:
    """Parsed, not missing, and an accepted quality code."""
    return (
        F.col("reason").isNull()
        & (F.col("temperature") != MISSING_TEMPERATURE)
        & F.col("quality").isin(*VALID_QUALITY)
    )


def is_suspect() -> Column:
    return (F.col("temperature") > SUSPECT_ABOVE) & (F.col("temperature") != MISSING_TEMPERATURE)


def valid_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_valid())


def max_by_year(valid: DataFrame) -> DataFrame:
    """Highest valid temperature per year; partial maxima merge before the shuffle."""
    return valid.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def hottest_by_year(valid: DataFrame, default_station: str = "1") -> DataFrame:
    """The whole hottest reading per year: ties to earliest ``ingested_at``, then ``line_id``.

    ``min`` over a struct led by the negated temperature picks the record in one
    aggregation, merged map-side like any other aggregate.
    """
    best = F.min(F.struct(
        (-F.col("temperature")).alias("neg_t"), "ingested_at", "line_id", "station"))
    return (
        valid.groupBy("year").agg(best.alias("b"))
        .select(
            F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
            (-F.col("b.neg_t")).alias("temperature"),
            F.coalesce(F.col("b.station"), F.lit(default_station)).alias("stationId"),
        )
    )


def record_highs(valid: DataFrame) -> DataFrame:
    """Readings that beat every earlier valid reading of their year, in ingestion order.

    Only the earliest reading of each (year, temperature) can be a new high; it is one
    exactly when every hotter temperature of the year first occurs later.  So the rows
    are first reduced to one per (year, temperature) -- a partial aggregation whose
    output is bounded by the temperature domain -- and the prefix test runs as a window
    over that small table, never over one year's raw readings.
    """
    first = (
        valid.groupBy("year", "temperature")
        .agg(F.min(F.struct("ingested_at", "line_id")).alias("first"))
    )
    hotter = Window.partitionBy("year").orderBy(F.desc("temperature")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        first.withColumn("hotter_first", F.min("first").over(hotter))
        .where(F.col("hotter_first").isNull() | (F.col("first") < F.col("hotter_first")))
        .select(
            "year",
            F.col("first.line_id").alias("line_id"),
            "temperature",
            F.col("first.ingested_at").alias("ingested_at"),
        )
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (source_file, byte_offset, line): the earliest delivery, with ``copies``."""
    first = F.min(F.struct("ingested_at", "line_id"))
    return (
        lines.groupBy("source_file", "byte_offset", "line")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("first.line_id").alias("line_id"),
            "source_file", "byte_offset", "line",
            F.col("first.ingested_at").alias("ingested_at"),
            "copies",
        )
    )


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Rows equal in source_file, byte_offset and line count once."""
    return df.dropDuplicates(["source_file", "byte_offset", "line"])


def station_year_summary(parsed: DataFrame) -> DataFrame:
    valid = is_valid()
    t = F.col("temperature")
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("station", "year")
        .agg(
            F.count_if(valid).alias("valid"),
            F.count_if(t == MISSING_TEMPERATURE).alias("missing"),
            F.count_if(valid & (t > SUSPECT_ABOVE)).alias("suspect"),
            F.min(F.when(valid, t)).alias("min_temperature"),
            F.max(F.when(valid, t)).alias("max_temperature"),
            F.avg(F.when(valid, t)).alias("mean_temperature"),
        )
    )


def yearly_moments(valid: DataFrame) -> DataFrame:
    t = F.col("temperature")
    return valid.groupBy("year").agg(
        F.count(t).alias("n"),
        F.avg(t).alias("mean"),
        F.var_samp(t).alias("var_samp"),
        F.var_pop(t).alias("var_pop"),
        F.stddev_samp(t).alias("stddev_samp"),
        F.stddev_pop(t).alias("stddev_pop"),
        F.skewness(t).alias("skewness"),
        F.kurtosis(t).alias("kurtosis"),
    )


def quality_counters(parsed: DataFrame) -> DataFrame:
    """Ingest counters as (counter, value) rows, from one grouped pass over the lines.

    The lines are reduced to one row per quality code (plus one for rejects) with
    partial aggregation; both the totals and the per-code counters come from that small
    result, whose shuffle Spark reuses.
    """
    rejected = F.col("reason").isNotNull()
    by_code = parsed.groupBy(rejected.alias("rejected"), "quality_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("missing")).alias("missing"),
        F.count_if(~rejected & is_suspect()).alias("suspect"),
        F.count_if(is_valid()).alias("valid"),
    )
    z = F.lit(0).cast("bigint")
    totals = by_code.agg(
        F.coalesce(F.sum("n"), z).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("rejected"), F.col("n"))), z).alias("rejected"),
        F.coalesce(F.sum("missing"), z).alias("missing"),
        F.coalesce(F.sum("suspect"), z).alias("suspect"),
        F.coalesce(F.sum("valid"), z).alias("valid"),
    ).select(F.expr(
        "stack(5, 'lines', lines, 'rejected', rejected, 'missing', missing, "
        "'suspect', suspect, 'valid', valid) as (counter, value)"))
    per_code = by_code.where(~F.col("rejected")).select(
        F.concat(F.lit("quality_"), F.col("quality_code")).alias("counter"),
        F.col("n").alias("value"),
    )
    return totals.unionByName(per_code)


READING_COLUMNS = ["line_id", "source_file", "byte_offset", "year", "temperature",
                   "quality", "station", "ingested_at", "missing"]


def ingest_outcomes(lines: DataFrame, layout: Layout = STANDARD) -> DataFrame:
    """Every line once, as a reading or as a reject, tagged by ``outcome``.

    Writing this one frame partitioned by ``outcome`` produces the readings table and the
    rejects table from a single scan of the input.
    """
    parsed = parse_lines(lines, layout)
    return parsed.select(
        *READING_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("reject"))
        .alias("outcome"),
    )


def ingest_layouts(sources: list[tuple[DataFrame, Layout]]) -> DataFrame:
    """Inputs of different fixed-width layouts feeding one readings job.

    Each source is parsed by its own projection and tagged with its layout name; the
    projections are concatenated (no shuffle) into one readings table.
    """
    parts = []
    for df, layout in sources:
        parsed = parse_lines(df, layout)
        parts.append(valid_or_missing(parsed).select(
            *READING_COLUMNS, F.lit(layout.name).alias("layout")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_or_missing(parsed: DataFrame) -> DataFrame:
    """Every parsed line (rejects left out)."""
    return parsed.where(F.col("reason").isNull())


def network_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per station, how far its yearly mean temperatures in ``second`` lie from those in ``first``, over the years of both."""
    yearly = [r.groupBy("station", "year").agg(F.avg("temperature").alias(name)) for r, name in ((first, "a"), (second, "b"))]
    apart = F.col("b") - F.col("a")
    return yearly[0].join(yearly[1], ["station", "year"]).groupBy("station").agg(
        F.count(F.lit(1)).alias("shared_years"), F.avg(apart).alias("mean_difference"), F.max(F.abs(apart)).alias("largest_difference"))


def _longest_run(years: int) -> dict[str, int]:
    """The longest run of set bits, the first of equally long ones."""
    best = start = series = 0
    first, year = None, 0
    while years >> year:
        if years >> year & 1:
            if not year or not years >> (year - 1) & 1:
                start, series = year, series + 1
            if year - start + 1 > best:
                first, best = start, year - start + 1
        year += 1
    return {"first_year": first, "last_year": None if first is None else first + best - 1, "years": best, "series": series}


#: Longest series of consecutive years.  The state is a whole number with a bit for each year; null years don't count.
LONGEST_SERIES = Aggregate(
    start=int, update=lambda years, year: years if year is None else years | 1 << year, merge=int.__or__, finish=_longest_run,
    returns="first_year int, last_year int, years int, series int")


def longest_series(readings: DataFrame) -> DataFrame:
    """Each station's longest series of years with a reading, and how many series it has."""
    found = aggregate_by(readings.select("station", "year").distinct(), ["station"], "year", LONGEST_SERIES, "longest")
    return found.select("station", "longest.*")


def station_trend(readings: DataFrame) -> DataFrame:
    """Per station, the mean of its yearly mean temperatures and their trend: the slope of the
    least-squares line through them, null for a single year."""
    yearly = readings.groupBy("station", "year").agg(F.avg("temperature").alias("mean"), F.count(F.lit(1)).alias("n"))
    return yearly.groupBy("station").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("mean").alias("mean_temperature"), F.regr_slope("mean", "year").alias("trend"))
