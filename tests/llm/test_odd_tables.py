"""Rare tables: nothing usable, very long blanks, repeated ids, and columns named like the operators' own."""

import collections
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import compression_language, packing, quality_rules, sharding, shingle_join
from tests.helpers import data_dir

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_sketches_of_nothing_have_no_quartiles(spark):
    docs = spark.createDataFrame([(1, "too short", "xx", "s")], "doc_id long, text string, lang string, source string")
    measured = quality_rules.measure(docs)
    shares = quality_rules._shares("measured")
    groups = measured.where("doc_id > 1").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(v, 400).alias(k) for k, v in shares.items()])
    assert quality_rules._quartiles(quality_rules.merged(groups), "of_all").collect() == []


def test_columns_may_have_any_name(spark):
    text = " ".join(f"word{k}" for k in range(99))
    names = ["_l", "_s", "_limits", "of_group", "gone", "again", "gone_id", "again_set", "own_set", "measured", "kept", "set", "group"]
    docs = spark.createDataFrame([(k, text, "xx", "s", *names) for k in (1, 2, 2)], ["doc_id", "text", "lang", "source", *names])
    assert quality_rules.keep_good(docs).count() == 3
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_blanks_have_the_librarys_tokens(blank):
    with open(BPE, encoding="utf-8") as f:
        tokens = packing.Tokens(f.read())
    text = "a" + blank * 2_000_000 + "b"
    assert np.array_equal(tokens.ids(text), Tokenizer.from_file(BPE).encode(text, add_special_tokens=False).ids)


def test_language_samples_take_each_id_once_and_whole_texts(spark):
    # made-up texts: all begin with the same header, and a third of the rows share an id
    header = "standard licence text that every file begins with " * 20
    body = {"xx": "lorem ipsum dolor sit amet ", "yy": "kavu zemi ruto pel nuri "}
    rows = [(k, header + body[lang] * 60, lang) for k in range(100) for lang in body]
    rows += [(7, header + body["xx"] * 60, "xx")] * 50 + [(None, header + body["yy"] * 60, "yy")] * 50
    found = compression_language.samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert all(len(text) <= compression_language.DICTIONARY_BYTES + 20 for text in found.values())
    known = compression_language.Languages(found)
    assert [r["lang_pred"] for r in known.predict(pa.array([header[:300] + body["yy"], body["xx"]])).to_pylist()] == ["yy", "xx"]
    assert compression_language.level([1, 2, 100, 100], 103) == 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_texts_share_a_shard(spark, scale):
    got = sharding.document_shards(spark, data_dir(scale)).collect()
    size = collections.Counter()
    groups = collections.defaultdict(set)
    whole = collections.Counter()
    for r in got:
        size[r.shard] += r["size"]
        groups[r.text_crc32, r["size"]].add(r.shard)
        whole[r.text_crc32, r["size"]] += r["size"]
    even = sum(size.values()) / 24
    assert [g for g, own in groups.items() if len(own) > 1 and whole[g] <= even] == []
    assert max(size.values()) <= 1.15 * even and min(size.values()) >= 0.85 * even


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_packs_what_it_keeps(spark):
    base = data_dir("sf0.01")
    pieces = corpus_pipeline.run(spark, base).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    library = Tokenizer.from_file(BPE)
    assert {p.doc_id for p in pieces} <= set(texts)
    some = sorted({p.doc_id for p in pieces})[:40]
    tokens = {d: len(library.encode(texts[d], add_special_tokens=False).ids) + 1 for d in some}
    assert all(p.doc_tokens == tokens[p.doc_id] for p in pieces if p.doc_id in tokens)
    taken = collections.Counter()
    for p in pieces:
        taken[p.doc_id] += p.length
    assert all(taken[d] % tokens[d] == 0 for d in some)  # whole documents, as often as the mix takes them
    room = collections.Counter()
    for p in pieces:
        room[p.sequence_id] += p.length
    assert max(room.values()) <= 2048
