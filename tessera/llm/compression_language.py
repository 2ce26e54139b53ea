"""Language identification by compression.

For each language a zstandard dictionary of raw sample text is kept.  A text is compressed with
every dictionary; the language whose dictionary makes it smallest wins.  A win by a narrow margin
is marked as not sure.

Case is ignored: texts and samples are put in lower case.  A long text is compressed in blocks, since a compressor that has seen enough of the text itself needs no
dictionary any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.common import fold_of, read, stored
from tessera.session import ship_package

#: Documents and bytes that a language's dictionary is made of at most.
SAMPLE_DOCS, DICTIONARY_BYTES = 200, 1 << 16
BLOCK_BYTES = 4096
#: A win counts as sure when the runner-up's size is larger by at least this share.
LEAST_MARGIN = 0.02


def pieces(text: bytes, room: int, size: int = 256) -> bytes:
    """``room`` bytes of ``text`` in pieces of ``size``, taken at even distances from its beginning to its end."""
    if len(text) <= room:
        return text
    starts = np.linspace(0, len(text) - size, max(1, room // size)).astype(int)
    return b"".join(text[k : k + size] for k in starts)


def level(sizes: list[int], room: int) -> int:
    """How much each text may give so that all together fill ``room``: what short texts leave goes to longer ones."""
    for k, size in enumerate(sorted(sizes)):
        share = room // (len(sizes) - k)
        if size > share:
            return share
        room -= size
    return max(sizes)


def samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """Sample text of each language, from documents with the smallest id hashes.

    ``docs`` has doc_id, text and lang; rows without a language or text don't count.  Of documents that share an id one
    counts; those without an id count as one.  The texts are cut where they are read, so the driver gets no more
    than the dictionaries hold.
    """
    ship_package(docs.sparkSession)
    order, part = [F.xxhash64("doc_id"), F.col("doc_id")], F.pmod(F.xxhash64("doc_id"), F.lit(16))
    chosen = (
        docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "doc_id").distinct()
        # first in 16 parts of each language, so that a frequent one isn't sorted by one task
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= sample_docs)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= sample_docs)
        .select(F.col("lang").alias("of"), F.col("doc_id").alias("id"))
    )
    rows = (
        docs.join(F.broadcast(chosen), docs["lang"].eqNullSafe(chosen["of"]) & docs["doc_id"].eqNullSafe(chosen["id"]))
        .where(F.length("text") > 0).groupBy("lang", "doc_id").agg(F.encode(F.lower(F.min("text")), "UTF-8").alias("text"))
    )
    rows = stored(rows, "language-samples")
    sizes: dict[str, list[int]] = {}
    for r in rows.select("lang", F.length("text").alias("size")).collect():
        sizes.setdefault(r["lang"], []).append(r["size"])
    levels = {lang: level(own, DICTIONARY_BYTES) for lang, own in sizes.items()}

    def cut(langs: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([pieces(t, levels[n]) for n, t in zip(langs.to_pylist(), texts.to_pylist(), strict=True)], pa.binary())

    parts = rows.select("lang", F.arrow_udf(cut, "binary")("lang", "text").alias("part")).toArrow()
    found: dict[str, list[bytes]] = {}
    for lang, part in sorted(zip(parts["lang"].to_pylist(), parts["part"].to_pylist(), strict=True)):
        found.setdefault(lang, []).append(part)
    return {lang: b"\n".join(own) for lang, own in found.items()}


class Languages:
    """The dictionaries; compressors are made where they are first used."""

    def __init__(self, found: dict[str, bytes], level: int = 6):
        self.found, self.level, self.made = dict(sorted(found.items())), level, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"made": None}

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        if self.made is None:
            self.made = []
            for text in self.found.values():
                known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=self.level)
                self.made.append(zstandard.ZstdCompressor(level=self.level, dict_data=known, write_content_size=False, write_dict_id=False))
        return self.made

    def predict(self, texts: pa.Array) -> pa.Array:
        """For each text the language, a score from 0 to 1 and whether the margin is wide enough."""
        names, made = list(self.found), self.compressors()
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        out = []
        for text, has_letter in zip(pc.utf8_lower(texts).cast(pa.binary()).to_pylist(), letters, strict=True):
            if not has_letter or not names:
                out.append(("und", 0.0, False))
                continue
            blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
            sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in made])
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            margin = 1 - sizes[best] / others.min() if len(others) else 1.0
            out.append((names[best], float(min(1.0, 0.5 + 2 * margin)), bool(margin >= LEAST_MARGIN)))
        lang, score, sure = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())], names=["lang_pred", "score", "sure"])


def identify(text: Column, languages: Languages) -> Column:
    """Struct column of lang_pred, score and sure; ``und`` for a null text or one without a letter."""
    return F.arrow_udf(languages.predict, "lang_pred string, score double, sure boolean")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    languages = Languages(samples(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(docs["text"], languages).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
