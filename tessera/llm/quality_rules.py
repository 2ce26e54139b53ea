"""Quality rules whose cut-offs come from the corpus itself.

Each document gets a few measurements (symbols per word, repeated lines and phrases, word
length).  Mergeable quantile sketches of them are kept per language and source; the
sketches of small groups are merged into their language's and then the whole corpus's.
A document goes when a measurement lies far outside its group's usual spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read, stored
from tessera.llm.textbytes import owners, shingles, slices, struct_array, totals
from tessera.operators.sizing import broadcast_if_small
from tessera.session import ship_package

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Measurement: how far apart its quartiles count as at least, so that a group whose
#: documents all agree doesn't reject the first one that differs a little.
LEAST_SPREAD = {"symbol_share": 0.02, "dup_line_share": 0.02, "repeat_share": 0.05, "word_length": 0.5}


def measurements(texts: pa.Array) -> pa.Array:
    """Counts for each text: words, their code points, symbols, repeated lines and phrases."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    parts: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
    for part in slices(texts):
        words, bounds = part.words()
        lines = part.line_starts()
        of_line = np.searchsorted(part.starts(), np.append(lines, len(part.data)))
        full = np.diff(of_line) > 0
        owner = np.searchsorted(part.bounds, lines[full], "right") - 1
        pair = np.unique(np.stack([owner.astype(np.uint64), part.line_hashes(lines)[full]]), axis=1)
        values = (
            np.diff(bounds), part.characters(), part.sums(_SYMBOL),
            np.bincount(owner, minlength=part.n) - np.bincount(pair[0].astype(np.int64), minlength=part.n),
            _repeated(words, bounds),
        )
        for column, value in zip(parts, values, strict=True):
            column.append(value.astype(np.int64))
    return struct_array({k: np.concatenate(v) for k, v in zip(names, parts, strict=True)})


def _repeated(words: np.ndarray, bounds: np.ndarray, n: int = 3) -> np.ndarray:
    """Words in runs of ``n`` that a document has twice or more, by document."""
    runs, own = shingles(words, bounds, n)
    runs = runs ^ (owners(own).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    covered = np.zeros(len(words), bool)
    if len(twice):
        at = np.searchsorted(twice, runs)
        hit = np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == runs)
        first = hit + (bounds[:-1] - own[:-1])[owners(own)[hit]]
        for k in range(n):
            covered[first + k] = True
    return totals(covered, bounds)


def measure(docs: DataFrame, text: str = "text", name: str = "measured") -> DataFrame:
    """``docs`` with a struct column ``name`` of counts and shares for each text (null: empty)."""
    ship_package(docs.sparkSession)
    count = F.arrow_udf(measurements, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    return docs.withColumn(name, count(docs[text]))


def _shares(m: str) -> dict[str, Column]:
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col(f"{m}.n_symbols") / words,
        "dup_line_share": F.col(f"{m}.n_dup_lines") / words,
        "repeat_share": F.col(f"{m}.n_repeat_words") / words,
        "word_length": F.col(f"{m}.word_chars") / words,
    }


def base_failed(m: str) -> Column:
    """Too short, or mostly the same phrases over again."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def merged(groups: DataFrame, *by: str) -> DataFrame:
    """Sketches of several groups in one; no row where there is nothing to merge."""
    return groups.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in LEAST_SPREAD]).where("n > 0")


def _quartiles(sketches: DataFrame, to: str) -> DataFrame:
    ends = [F.struct(*[F.kll_sketch_get_quantile_double(k, F.lit(q)).alias(f"q{int(100 * q)}") for q in (0.25, 0.75)]).alias(k)
            for k in LEAST_SPREAD]
    return sketches.select(*[c for c in ("lang", "source") if c in sketches.columns], F.struct("n", *ends).alias(to))


def thresholds(measured: DataFrame, m: str = "measured", lang: str = "lang", source: str = "source",
               reach: float = 4.0, least_docs: int = 200) -> DataFrame:
    """Lowest and highest usual value of each measurement, by language and source.

    The bounds lie ``reach`` times the distance of the quartiles beyond them.  Groups of fewer than
    ``least_docs`` documents use their language's merged sketches, and languages of fewer than
    that the whole corpus's.  Documents that fail the base rules don't count.
    """
    shares = _shares(m)
    groups = (
        measured.where(~base_failed(m)).groupBy(measured[lang].alias("lang"), measured[source].alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(v, 400).alias(k) for k, v in shares.items()])
    )
    groups = stored(groups, "quality-sketches")
    g, b = _quartiles(groups, "own"), _quartiles(merged(groups, "lang"), "of_lang")
    both = (
        g.join(b, g["lang"].eqNullSafe(b["lang"])).select(g["lang"], g["source"], "own", "of_lang")
        .crossJoin(F.broadcast(_quartiles(merged(groups), "of_all")))  # one row at most
    )
    used = F.when(F.col("own.n") >= least_docs, F.col("own")).when(F.col("of_lang.n") >= least_docs, F.col("of_lang")).otherwise(F.col("of_all"))
    both = both.withColumn("used", used)
    limits = []
    for k in shares:
        low, high = F.col(f"used.{k}.q25"), F.col(f"used.{k}.q75")
        spread = reach * F.greatest(high - low, F.lit(LEAST_SPREAD[k]))
        limits.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(k))
    return both.select("lang", "source", F.struct(*limits).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, m: str = "measured", lang: str = "lang",
          source: str = "source", name: str = "kept") -> DataFrame:
    """``measured`` with a boolean column ``name``: passes the base rules and lies within the limits.

    Every row stays.  A group without limits has only rows that fail the base rules.
    """
    own = free_name(measured, "of_group")
    lo = limits.select(F.struct("lang", "source", "limits").alias(own))
    of = F.col(own)
    joined = measured.join(broadcast_if_small(lo), measured[lang].eqNullSafe(of["lang"]) & measured[source].eqNullSafe(of["source"]), "left")
    inside = ~base_failed(m)
    for k, v in _shares(m).items():
        inside &= v.between(of["limits"][k]["low"], of["limits"][k]["high"])
    return joined.withColumn(name, F.coalesce(inside, F.lit(False))).drop(own)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with text, lang and source) that the rules keep, unchanged.

    Texts are measured twice, for the limits and for the verdict, which costs less than
    storing them again.
    """
    columns = docs.columns
    m, kept = free_name(docs, "measured"), free_name(docs, "kept")
    measured = measure(docs, name=m)
    limits = stored(thresholds(measured, m), "quality-limits")
    return judge(measured, limits, m, name=kept).where(F.col(kept)).select(*[f"`{c}`" for c in columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    docs = read(spark, folder, "documents")
    measured = stored(measure(docs).select("doc_id", "lang", "source", "measured"), "quality-measured")
    out = judge(measured, thresholds(measured))
    return out.select("doc_id", "measured.*", base_failed("measured").alias("base_failed"), "kept")
