"""Packing documents into training sequences, neighbours in content side by side.

Each document's words are hashed to a vector of a few dimensions.  A Hilbert curve through that space
gives every document a place on a line where near places mean like words.  The curve is cut into stretches
with about the same bytes of text.  One task sorts the documents of a stretch and fills sequence after sequence with
their tokens, cutting documents where a sequence is full.  Only the last sequence of a stretch can have room left.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import read, stored
from tessera.llm.textbytes import slices, totals
from tessera.operators.windows import running_sum_mean
from tessera.session import ship_package

DIMENSIONS, BITS = 4, 12
#: The id that ends each document.
END = 1

#: There are as many stretches as the session has shuffle partitions, but fewer or more to stay within these bytes of text.
LEAST_BYTES, MOST_BYTES = 1 << 20, 256 << 20
#: Copies share a place: the hash of the text and the id spread a large group of them over stretches.
ORDER = ["place", "spread", "doc_id"]

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            # in the upper half of this axis the curve runs mirrored, in the lower half with two axes exchanged
            upper = (x[d] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            place = place << 1 | (x[d] >> level & 1)
    return place


def curve_places(texts: pa.Array) -> pa.Array:
    """Place of each text on the curve.  Texts with the same words in any order share one."""
    out = [np.empty(0, np.int64)]
    for part in slices(texts):
        words, bounds = part.words(lower=True)
        n = np.sqrt(np.maximum(np.diff(bounds), 1))
        axes = [(2 * totals((words >> np.uint64(63 - d)) & np.uint64(1), bounds) - np.diff(bounds)) / n for d in range(DIMENSIONS)]
        points = (np.tanh(np.stack(axes, axis=1) / 4) + 1) / 2 * (1 << BITS)
        out.append(hilbert(np.clip(points.astype(np.int64), 0, (1 << BITS) - 1)))
    return pa.array(np.concatenate(out))


class Tokens:
    """Ids of a byte-level BPE, from the JSON that the tokenizers library reads.

    tiktoken gives the same ids in a third of the time.  It merges in the order of ids, so the
    file's merges must be in that order.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, definition: str):
        self.definition, model = definition, json.loads(definition)
        # the file writes each byte as a character: printable ones as themselves, the others from 256 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        vocabulary = model["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["model"]["merges"]]
        if merged != sorted(merged) or model["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE with ids in the order of its merges is needed")
        self.ranks = {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items() if word not in self.special}
        self.encoding: tiktoken.Encoding | None = None
        self.library: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoding": None, "library": None}

    def ids(self, text: str) -> np.ndarray:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("file", pat_str=self.PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        try:
            return np.asarray(self.encoding.encode_to_numpy(text, allowed_special="all"), dtype="<u4")
        except ValueError:  # its pattern can't get through a million blanks in a row
            self.library = self.library or Tokenizer.from_str(self.definition)
            return np.asarray(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")


def fill(documents: Iterator[tuple[int | None, np.ndarray]], room: int) -> Iterator[tuple]:
    """Cut documents, given as id and token ids, into pieces that fill sequences of ``room`` one by one.

    Yields doc_id, start, length, CRC-32 of the ids, the document's length, sequence, offset.
    """
    sequence = used = 0
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            if used == room:
                sequence, used = sequence + 1, 0
            piece = ids[start : start + room - used]
            yield doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), sequence, used
            start, used = start + len(piece), used + len(piece)


def stretches(placed: DataFrame) -> list[tuple[int, int, int | None]]:
    """Where on the curve each stretch but the first begins, as values of ``ORDER``.

    ``placed`` has these columns and the size in bytes of every document.
    """
    total = placed.agg(F.sum("size")).first()[0] or 0
    wanted = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, min(wanted, total // LEAST_BYTES), -(-total // MOST_BYTES))
    if count == 1:
        return []
    share = -(-total // count)
    ends = running_sum_mean(placed, [], ORDER, "size", "end", "mean")
    starts = ends.groupBy(F.floor((F.col("end") - 1) / share).alias("stretch")).agg(F.min(F.struct(*ORDER)).alias("first"))
    return [tuple(r["first"]) for r in starts.orderBy("stretch").collect()][1:]  # three numbers for each task


def _comparable(place: int, spread: int, doc_id: int | None) -> tuple:
    return place, spread, doc_id is not None, doc_id


def pack(doc_id: Column, text: Column, docs: DataFrame, tokenizer_file: str, room: int = 2048) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``room`` tokens.

    A null text counts as empty and has only the end token.  Sequence ids are unique, not gapless.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokens = docs.sparkSession.sparkContext.broadcast(Tokens(f.read()))  # the vocabulary, a few megabytes

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        last, ids = None, None
        for batch in batches:
            for i, t in zip(batch["doc_id"], batch["text"], strict=True):
                t = t.as_py() or ""
                if t != last:  # copies lie next to each other
                    last, ids = t, np.append(tokens.value.ids(t), np.uint32(END)).astype("<u4")
                yield i.as_py(), ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        names = [c.split()[0] for c in PIECES.split(", ")]
        rows: list[tuple] = []
        for row in fill(documents(batches), room):
            rows.append((*row[:5], first + row[5], row[6]))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    placed = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"), F.arrow_udf(curve_places, "long")(text).alias("place"),
                         F.xxhash64(text).alias("spread"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    starts = stretches(stored(placed.select(*ORDER, size.alias("size")), "curve-places"))
    borders = docs.sparkSession.sparkContext.broadcast([_comparable(*s) for s in starts])

    def stretch(*keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(borders.value, _comparable(*k)) for k in zip(*(c.to_pylist() for c in keys))], pa.int32())

    dealt = placed.withColumn("stretch", F.arrow_udf(lambda place, spread, doc_id: stretch(place, spread, doc_id), "int")(*ORDER))
    return dealt.repartitionById(len(starts) + 1, "stretch").sortWithinPartitions(*ORDER).select("doc_id", "text").mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2,048 tokens."""
    docs = read(spark, folder, "documents")
    return pack(docs["doc_id"], docs["text"], docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
