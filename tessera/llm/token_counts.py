"""Token counts of a byte-level BPE vocabulary, merging as little as possible.

Before the job, every string of the vocabulary is encoded alone; those that come out as one token
are known to count one wherever the text is split into exactly that string.  The job splits texts
as the vocabulary asks for, looks the pieces up, and leaves only unknown pieces to the library.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import read
from tessera.session import ship_package

#: The split of byte-level BPE: contractions, then letters, digits or other signs with at most one
#: space in front, then white space.
PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that ``PIECES`` and the library put in the same class; a text with any other one
#: (rare number signs, separators, later additions to Unicode) is left to the library as a whole.
OTHER_CHARACTERS = re.compile(
    r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0557\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u2190-\u23ff"
    r"\u2500-\u26ff\u3001-\u3006\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
#: Pieces that a task remembers beside those of the vocabulary, before it starts anew.
REMEMBERED = 400_000


class TokenCounter:
    """Counts tokens as the library does; made from a tokenizer's JSON."""

    def __init__(self, definition: str):
        self.definition = definition
        tokenizer = Tokenizer.from_str(definition)
        self.special = sorted(t.content for t in tokenizer.get_added_tokens_decoder().values())
        strings = [s for s in tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
                   if s and s not in self.special and PIECES.fullmatch(s) and not OTHER_CHARACTERS.search(s)]
        self.whole = {s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False), strict=True)
                      if len(e.ids) == 1 and PIECES.findall(s) == [s]}
        self.tokenizer = self.known = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "known": None}

    def count(self, texts: pa.Array) -> pa.Array:
        """Number of tokens of each text; a null text has none."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
            self.tokenizer, self.known = Tokenizer.from_str(self.definition), dict.fromkeys(self.whole, 1)
        found = np.zeros(len(texts), np.int64)
        group, size = [], 0
        for k, text in enumerate(texts):
            text = text.as_py() or ""
            group.append((k, text))
            size += len(text)
            if size >= 1 << 20 or k == len(texts) - 1:
                self._count(group, found)
                group, size = [], 0
        return pa.array(found)

    def _count(self, group: list[tuple[int, str]], found: np.ndarray) -> None:
        left, pieces = [], []
        for k, text in group:
            if OTHER_CHARACTERS.search(text) or any(s in text for s in self.special):
                left.append((k, text))
            else:
                pieces.append((k, PIECES.findall(text)))
        if len(self.known) > len(self.whole) + REMEMBERED:
            self.known = dict.fromkeys(self.whole, 1)
        new = list(set().union(*[p for _, p in pieces]).difference(self.known))
        self.known.update(zip(new, self._merged(new), strict=True))
        for k, own in pieces:
            found[k] = sum(map(self.known.__getitem__, own))
        for (k, _), n in zip(left, self._merged([t for _, t in left]), strict=True):
            found[k] = n

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of ``text`` (null: 0) under the byte-level BPE in ``tokenizer_file``."""
    spark = SparkSession.getActiveSession()
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    sent = spark.sparkContext.broadcast(counter)  # the vocabulary, a few megabytes
    return F.arrow_udf(lambda texts: sent.value.count(texts), "long")(text)


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read(spark, folder, "documents")
    tokens = count_tokens(docs["text"], os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
