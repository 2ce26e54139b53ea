"""Text preparation and keyed-collection jobs over ``texts(text_id, source, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import chars, is_blank, lower_simple, upper_simple, words
from tessera.operators import keyed as K
from tessera.operators import textprep as TP
from tessera.operators.windows import gathered, global_row_number
from tessera.session import new_output_dir
from tessera.sources.tables import read_table, table_path


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "texts")


def _names(spark: SparkSession, base: str) -> DataFrame:
    return _texts(spark, base).where(F.col("source") == "crm_name")


# ------------------------------------------------------------------ keyed collections

def characters_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Per initial, every character of its words in (text_id, word, character) order."""
    w = K.word_rows(_names(spark, base), "text_id", "value")
    return gathered(w, "key", ["text_id", "word_pos"], chars("word"), F.flatten).withColumnRenamed("joined", "chars")


def name_characters(spark: SparkSession, base: str) -> DataFrame:
    w = K.word_rows(_names(spark, base), "text_id", "value")
    return K.char_rows(w, "text_id").select(
        "text_id", F.col("word_pos").cast("int"), F.col("char_pos").cast("int"), "ch")


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    w = _texts(spark, base).select(F.explode(words("value")).alias("word"))
    return K.count_by(w, "word")


def approx_word_counts(spark: SparkSession, base: str, fraction: float = 0.1,
                       confidence: float = 0.95, seed: int = 42) -> DataFrame:
    w = _texts(spark, base).select(F.explode(words("value")).alias("word"))
    return K.sampled_counts(w, "word", fraction, confidence, seed)


def approx_text_row_count(spark: SparkSession, base: str, timeout_ms: int = 400,
                          confidence: float = 0.95) -> DataFrame:
    """Row count of the text table within a time budget, with bounds that allow for files of uneven size."""
    est, low, high, complete = K.count_files_within(spark, table_path(base, "texts"), timeout_ms, confidence)
    return spark.createDataFrame([(est, low, high, complete)],
                                 "estimate DOUBLE, low DOUBLE, high DOUBLE, complete BOOLEAN")


def total_text_length(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).agg(
        F.coalesce(F.sum(F.char_length(v)), F.lit(0)).cast("bigint").alias("total_length"),
        F.count(v).alias("values"))


def text_job_counters(spark: SparkSession, base: str) -> DataFrame:
    """Named counters from one aggregation; retried tasks cannot double count."""
    v = F.col("value")
    totals = _texts(spark, base).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v.isNotNull() & is_blank(v)).alias("blank_values"),
        F.coalesce(F.sum(F.char_length(v)), F.lit(0)).cast("bigint").alias("characters"),
        F.count_if(F.char_length(v) > 1000).alias("long_values"),
    )
    return totals.select(F.expr(
        "stack(5, 'rows', rows, 'null_values', null_values, 'blank_values', blank_values, "
        "'characters', characters, 'long_values', long_values) AS (counter, value)"))


def texts_by_length(spark: SparkSession, base: str) -> DataFrame:
    """Rows numbered 1..n in (null first, length descending, text_id) order, without a
    single-partition window: see :func:`global_row_number`."""
    t = _texts(spark, base).select("text_id", F.char_length("value").alias("length"))
    order = [F.col("length").isNull().desc(), F.col("length").desc(), F.col("text_id").asc()]
    return global_row_number(t, order, "pos").select("pos", "text_id", F.col("length").cast("int"))


def lookup_words_by_key(spark: SparkSession, base: str, key: str = "s") -> DataFrame:
    w = K.word_rows(_names(spark, base), "text_id", "value").where(F.col("key") == key)
    return w.select("text_id", F.col("word_pos").cast("int"), "word", upper_simple("word").alias("upper"))


def names_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Per initial, its words run together in (text_id, word) order, with their number and length."""
    w = K.word_rows(_names(spark, base), "text_id", "value")
    sums = {"n": F.lit(1).cast("bigint"), "chars": F.char_length("word").cast("bigint")}
    g = gathered(w, "key", ["text_id", "word_pos"], F.col("word"), lambda words: F.array_join(words, ""), sums)
    return g.select("key", F.col("joined").alias("words"), "n", "chars")


def word_length_by_initial(spark: SparkSession, base: str) -> DataFrame:
    w = K.word_rows(_texts(spark, base), "text_id", "value")
    return w.groupBy("key").agg(
        F.count(F.lit(1)).alias("words"),
        F.sum(F.char_length("word")).cast("bigint").alias("total_length"))


# ------------------------------------------------------------------ text preparation

def clean_whitespace(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        TP.chomp(v).alias("chomped"),
        TP.delete_whitespace(v).alias("no_space"),
        TP.strip(v).alias("stripped"),
        TP.strip_to_null(v).alias("strip_to_null"),
        TP.strip_to_empty(v).alias("strip_to_empty"),
    )


def normalize_case(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        TP.capitalize(v).alias("capitalized"),
        TP.uncapitalize(v).alias("uncapitalized"),
        upper_simple(v).alias("upper"),
        lower_simple(v).alias("lower"),
        TP.swap_case(v).alias("swapped"),
    )


def rewrite_text(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        F.replace(v, F.lit("-"), F.lit("/")).alias("replaced"),
        TP.overlay(v, "**", 2, 4).alias("overlaid"),
        TP.replace_each(v, [("AB", "W"), ("X1", "Y2")]).alias("replaced_each"),
        F.replace(v, F.lit("-"), F.lit("")).alias("removed"),
        F.reverse(v).alias("reversed"),
    )


def format_fields(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        TP.abbreviate(v, 10).alias("abbreviated"),
        TP.append_if_missing(v, ".txt").alias("with_suffix"),
        TP.append_if_missing(v, ".txt", ignore_case=True).alias("with_suffix_ci"),
        TP.center(v, 20, "*").alias("centered"),
        F.repeat(v, 2).alias("repeated"),
    )


def match_text(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    nn = TP.never_null
    return _texts(spark, base).select(
        "text_id",
        nn(F.contains(v, F.lit("Road"))).alias("has_road"),
        nn(TP.contains_ci(v, "Road")).alias("has_road_ci"),
        nn(F.startswith(v, F.lit("AB"))).alias("starts_ab"),
        nn(TP.starts_ci(v, "AB")).alias("starts_ab_ci"),
        nn(F.startswith(v, F.lit("AB")) | F.startswith(v, F.lit("ZX"))).alias("starts_any"),
        nn(F.endswith(v, F.lit("RED"))).alias("ends_red"),
        nn(TP.ends_ci(v, "RED")).alias("ends_red_ci"),
        nn(F.endswith(v, F.lit("RED")) | F.endswith(v, F.lit("X1"))).alias("ends_any"),
        nn(v == "+7").alias("is_plus7"),
        nn(lower_simple(v) == "nan").alias("is_nan_ci"),
    )


def locate_terms(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        TP.count_matches(v, "a").alias("count_a"),
        TP.index_of(v, "er").alias("first_er"),
        TP.ordinal_index_of(v, "e", 3).alias("third_e"),
        TP.last_ordinal_index_of(v, "er", 1).alias("last_er"),
        TP.last_ordinal_index_of(v, "er", 2).alias("second_last_er"),
    )


def tokenize_fields(spark: SparkSession, base: str) -> DataFrame:
    t = _texts(spark, base).where((F.col("source") == "tag_list") & F.col("value").isNotNull())
    v = F.col("value")
    merged = F.filter(F.split(v, ",", -1), lambda x: x != "")
    every = F.when(v == "", F.array().cast("array<string>")).otherwise(F.split(v, ",", -1))
    both = t.select("text_id", F.array(
        F.struct(F.lit("merged").alias("mode"), merged.alias("tokens")),
        F.struct(F.lit("all").alias("mode"), every.alias("tokens"))).alias("m"))
    per_mode = both.select("text_id", F.inline("m"))
    return per_mode.select("text_id", "mode", F.posexplode("tokens").alias("pos", "token")) \
        .select("text_id", "mode", F.col("pos").cast("int"), "token")


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    return _texts(spark, base).select(
        "text_id",
        F.left(v, F.lit(3)).alias("left3"),
        F.right(v, F.lit(3)).alias("right3"),
        TP.mid(v, 2, 4).alias("mid"),
        TP.substring_before(v, " ").alias("before_space"),
        TP.substring_before_last(v, " ").alias("before_last_space"),
        TP.substring_after(v, ",").alias("after_comma"),
        TP.substring_after_last(v, " ").alias("after_last_space"),
        TP.substring_between(v, " ", ",").alias("between"),
    )


def profile_text(spark: SparkSession, base: str) -> DataFrame:
    return TP.profile(_texts(spark, base), "source", "value")


def common_prefix_by_source(spark: SparkSession, base: str) -> DataFrame:
    return TP.common_prefix(_texts(spark, base), "source", "value")


def validate_numbers(spark: SparkSession, base: str) -> DataFrame:
    v = F.col("value")
    t = _texts(spark, base).where(F.col("source") == "amount")
    return t.select(
        "text_id",
        TP.is_digits(v).alias("is_digits"),
        TP.is_number(v).alias("is_number"),
        F.when(TP.is_number(v), v.try_cast("double")).alias("number"),
    )


def curate_texts(spark: SparkSession, base: str) -> DataFrame:
    """The clean text table: white space tidied, amounts as numbers, tag lists as lists.

    Blank values and amounts that are no number are written whole, with the reason, to ``quarantine`` beside it.
    """
    out = new_output_dir(spark, "curate_texts")
    t = _texts(spark, base).withColumn("text", TP.tidy("value"))
    bad = F.when(F.coalesce(F.col("text"), F.lit("")) == "", "blank").when((F.col("source") == "amount") & ~TP.is_number("text"), "bad_amount")
    checked = t.withColumn("reason", bad)
    tags = F.filter(F.transform(F.split("text", ",", -1), TP.tidy), lambda tag: tag != "")
    clean = checked.where("reason IS NULL").select(
        "text_id", "source", "text", F.when(F.col("source") == "amount", F.col("text").try_cast("double")).alias("number"),
        F.when(F.col("source") == "tag_list", tags).alias("tags"))
    clean.write.parquet(f"{out}/clean")
    checked.where("reason IS NOT NULL").drop("text").write.parquet(f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


# code alphabet of the synthetic tokens: capitals and digits without look-alikes
TOKEN_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"


def assign_tokens(spark: SparkSession, base: str, seed: int = 7, length: int = 8,
                  alphabet: str = TOKEN_ALPHABET) -> DataFrame:
    key = F.col("text_id")
    return _texts(spark, base).select(
        "text_id",
        TP.random_code(key, seed, length, alphabet, "code").alias("code"),
        TP.random_code(key, seed, 6, "0123456789", "digits").alias("digits"),
    )


# ------------------------------------------------------------------ expected results in SQL

# white space for DuckDB (RE2): controls, then the space separators other than no-break ones
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]"
_WORDS = f"list_filter(regexp_split_to_array(value, '{_WS}+'), lambda x: length(x) > 0)"

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM texts) GROUP BY word"""

TOTAL_TEXT_LENGTH_SQL = """
SELECT coalesce(sum(length(value)), 0)::BIGINT AS total_length, count(value) AS values FROM texts"""

TEXT_JOB_COUNTERS_SQL = f"""
SELECT 'rows' AS counter, count(*) AS value FROM texts
UNION ALL SELECT 'null_values', count(*) FILTER (WHERE value IS NULL) FROM texts
UNION ALL SELECT 'blank_values', count(*) FILTER (WHERE regexp_full_match(value, '{_WS}*')) FROM texts
UNION ALL SELECT 'characters', coalesce(sum(length(value)), 0)::BIGINT FROM texts
UNION ALL SELECT 'long_values', count(*) FILTER (WHERE length(value) > 1000) FROM texts"""

TEXTS_BY_LENGTH_SQL = """
SELECT row_number() OVER (ORDER BY value IS NULL DESC, length(value) DESC, text_id) AS pos,
  text_id, length(value)::INTEGER AS length FROM texts"""

NAME_CHARACTERS_SQL = f"""
WITH w AS (SELECT text_id, unnest({_WORDS}) AS word, generate_subscripts({_WORDS}, 1) - 1 AS word_pos
           FROM texts WHERE source = 'crm_name')
SELECT text_id, word_pos::INTEGER AS word_pos, (generate_subscripts(string_split(word, ''), 1) - 1)::INTEGER AS char_pos,
  unnest(string_split(word, '')) AS ch FROM w"""

CLEAN_WHITESPACE_SQL = f"""
SELECT text_id,
  regexp_replace(value, '(\\r\\n|\\n|\\r)$', '') AS chomped,
  regexp_replace(value, '{_WS}', '', 'g') AS no_space,
  regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS stripped,
  nullif(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '') AS strip_to_null,
  coalesce(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '') AS strip_to_empty
FROM texts"""

FORMAT_FIELDS_SQL = """
SELECT text_id,
  CASE WHEN length(value) <= 10 THEN value ELSE left(value, 7) || '...' END AS abbreviated,
  CASE WHEN ends_with(value, '.txt') THEN value ELSE value || '.txt' END AS with_suffix,
  CASE WHEN lower(right(value, 4)) = '.txt' THEN value ELSE value || '.txt' END AS with_suffix_ci,
  CASE WHEN length(value) >= 20 THEN value
       ELSE repeat('*', (20 - length(value)) // 2) || value
            || repeat('*', 20 - length(value) - (20 - length(value)) // 2) END AS centered,
  repeat(value, 2) AS repeated
FROM texts"""

TOKENIZE_FIELDS_SQL = """
WITH t AS (SELECT text_id, value FROM texts WHERE source = 'tag_list' AND value IS NOT NULL),
m AS (SELECT text_id, 'merged' AS mode, list_filter(string_split(value, ','), lambda x: x <> '') AS tokens FROM t
      UNION ALL
      SELECT text_id, 'all', CASE WHEN value = '' THEN [] ELSE string_split(value, ',') END FROM t)
SELECT text_id, mode, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM m"""

VALIDATE_NUMBERS_SQL = """
SELECT text_id,
  coalesce(regexp_full_match(value, '\\p{Nd}+'), false) AS is_digits,
  coalesce(regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS is_number,
  CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(value AS DOUBLE) END AS number
FROM texts WHERE source = 'amount'"""

LOCATE_TERMS_SQL = """
SELECT text_id,
  coalesce(length(value) - length(replace(value, 'a', '')), 0)::INTEGER AS count_a,
  coalesce(instr(value, 'er') - 1, -1)::INTEGER AS first_er,
  coalesce(CASE WHEN len(string_split(value, 'e')) > 3
    THEN length(array_to_string(string_split(value, 'e')[1:3], 'e')) END, -1)::INTEGER AS third_e,
  coalesce(CASE WHEN len(string_split(value, 'er')) > 1
    THEN length(array_to_string(string_split(value, 'er')[1:len(string_split(value, 'er')) - 1], 'er')) END, -1)::INTEGER AS last_er,
  coalesce(CASE WHEN len(string_split(value, 'er')) > 2
    THEN length(array_to_string(string_split(value, 'er')[1:len(string_split(value, 'er')) - 2], 'er')) END, -1)::INTEGER AS second_last_er
FROM texts"""

EXTRACT_FIELDS_SQL = """
SELECT text_id,
  left(value, 3) AS left3, right(value, 3) AS right3, substring(value, 3, 4) AS mid,
  CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substring(value, 1, strpos(value, ' ') - 1) END AS before_space,
  CASE WHEN strpos(value, ' ') = 0 THEN value
       ELSE substring(value, 1, length(value) - strpos(reverse(value), ' ')) END AS before_last_space,
  CASE WHEN strpos(value, ',') = 0 THEN '' ELSE substring(value, strpos(value, ',') + 1) END AS after_comma,
  CASE WHEN strpos(value, ' ') = 0 THEN '' ELSE right(value, strpos(reverse(value), ' ') - 1) END AS after_last_space,
  CASE WHEN strpos(value, ' ') > 0 AND strpos(substring(value, strpos(value, ' ') + 1), ',') > 0
       THEN substring(substring(value, strpos(value, ' ') + 1), 1,
                      strpos(substring(value, strpos(value, ' ') + 1), ',') - 1) END AS between
FROM texts"""

REWRITE_TEXT_SQL = """
SELECT text_id, replace(value, '-', '/') AS replaced,
  substring(value, 1, 2) || '**' || substring(value, 5) AS overlaid,
  replace(replace(value, 'AB', 'W'), 'X1', 'Y2') AS replaced_each,
  replace(value, '-', '') AS removed, reverse(value) AS reversed
FROM texts"""

_NAME_WORDS = f"""w AS (SELECT text_id, unnest({_WORDS}) AS word, generate_subscripts({_WORDS}, 1) AS pos
                 FROM texts WHERE source = 'crm_name'),
k AS (SELECT *, lower(substring(word, 1, 1)) AS key FROM w)"""

NAMES_BY_INITIAL_SQL = f"""WITH {_NAME_WORDS}
SELECT key, string_agg(word, '' ORDER BY text_id, pos) AS words, count(*) AS n, sum(length(word))::BIGINT AS chars
FROM k GROUP BY key"""

WORD_LENGTH_BY_INITIAL_SQL = f"""
WITH w AS (SELECT unnest({_WORDS}) AS word FROM texts)
SELECT lower(substring(word, 1, 1)) AS key, count(*) AS words, sum(length(word))::BIGINT AS total_length
FROM w GROUP BY 1"""

CHARACTERS_BY_INITIAL_SQL = f"""WITH {_NAME_WORDS}
SELECT key, flatten(list(string_split(word, '') ORDER BY text_id, pos)) AS chars FROM k GROUP BY key"""

LOOKUP_WORDS_BY_KEY_SQL = f"""WITH {_NAME_WORDS}
SELECT text_id, (pos - 1)::INTEGER AS word_pos, word, upper(word) AS upper FROM k WHERE key = 's'"""

MATCH_TEXT_SQL = """
SELECT text_id,
  coalesce(contains(value, 'Road'), false) AS has_road,
  coalesce(contains(lower(value), 'road'), false) AS has_road_ci,
  coalesce(starts_with(value, 'AB'), false) AS starts_ab,
  coalesce(starts_with(lower(value), 'ab'), false) AS starts_ab_ci,
  coalesce(starts_with(value, 'AB') OR starts_with(value, 'ZX'), false) AS starts_any,
  coalesce(ends_with(value, 'RED'), false) AS ends_red,
  coalesce(ends_with(lower(value), 'red'), false) AS ends_red_ci,
  coalesce(ends_with(value, 'RED') OR ends_with(value, 'X1'), false) AS ends_any,
  coalesce(value = '+7', false) AS is_plus7,
  coalesce(lower(value) = 'nan', false) AS is_nan_ci
FROM texts"""

PROFILE_TEXT_SQL = f"""
SELECT source, count(*) AS rows,
  count(*) FILTER (WHERE regexp_full_match(value, '\\p{{Lu}}+')) AS all_upper,
  count(*) FILTER (WHERE regexp_full_match(value, '\\p{{Ll}}+')) AS all_lower,
  count(*) FILTER (WHERE value IS NULL OR regexp_full_match(value, '{_WS}*')) AS blank,
  count(*) - count(*) FILTER (WHERE value IS NULL OR regexp_full_match(value, '{_WS}*')) AS not_blank,
  count(*) FILTER (WHERE value IS NULL OR value = '') AS empty,
  count(*) - count(*) FILTER (WHERE value IS NULL OR value = '') AS not_empty,
  count(*) FILTER (WHERE regexp_full_match(value, '\\p{{Nd}}+')) AS numeric,
  count(*) FILTER (WHERE regexp_full_match(value, '[\\p{{Nd}} ]*')) AS numeric_space
FROM texts GROUP BY source"""

COMMON_PREFIX_BY_SOURCE_SQL = """
WITH m AS (SELECT source, min(value) AS lo, max(value) AS hi FROM texts WHERE value IS NOT NULL GROUP BY source)
SELECT source, substring(lo, 1, coalesce(
  (SELECT min(i) FROM range(1, least(length(lo), length(hi)) + 1) t(i)
   WHERE substring(lo, i::BIGINT, 1) <> substring(hi, i::BIGINT, 1)) - 1,
  least(length(lo), length(hi)))) AS prefix
FROM m"""

NORMALIZE_CASE_SQL = """
SELECT text_id,
  upper(substring(value, 1, 1)) || substring(value, 2) AS capitalized,
  lower(substring(value, 1, 1)) || substring(value, 2) AS uncapitalized,
  upper(value) AS upper, lower(value) AS lower,
  CASE WHEN value IS NOT NULL THEN array_to_string(list_transform(string_split(value, ''), lambda c:
    CASE WHEN c = upper(c) AND c <> lower(c) THEN lower(c)
         WHEN c = lower(c) AND c <> upper(c) THEN upper(c) ELSE c END), '') END AS swapped
FROM texts"""

CURATE_TEXTS_SQL = f"""
WITH t AS (SELECT text_id, source, trim(regexp_replace(value, '{_WS}+', ' ', 'g'), ' ') AS text FROM texts)
SELECT text_id, source, text, CASE WHEN source = 'amount' THEN text::DOUBLE END AS number,
  CASE WHEN source = 'tag_list' THEN list_filter(list_transform(string_split(text, ','), lambda x: trim(x, ' ')), lambda x: x <> '') END AS tags
FROM t WHERE text <> '' AND (source <> 'amount' OR regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))"""
