"""Vectorised views of Arrow text columns: words, lines and their hashes with numpy.

All functions work on the UTF-8 bytes of many documents at once.  Words are runs of
bytes other than ASCII white space (0x20 and 0x09 to 0x0D) and never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are worked on in slices of about this many bytes; a longer one is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that begin a code point of a word.
_CHARACTER = ~_BLANK & ((np.arange(256) & 0xC0) != 0x80)

_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = np.where(_BLANK, np.uint64(0), _VALUES)
_LINE = _VALUES.copy()
_LINE[0x0A] = 0
_LOWER_WORD = _WORD.copy()
_LOWER_WORD[0x41:0x5B] = _WORD[0x61:0x7B]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Texts:
    """Some documents' bytes one after the other, with the place where each begins."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds, self.n = first, data, bounds, len(bounds) - 1

    def starts(self) -> np.ndarray:
        """Where each word begins."""
        inside = ~_BLANK[self.data]
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        at = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        new[at] = inside[at]
        return np.flatnonzero(new)

    def lengths(self, starts: np.ndarray) -> np.ndarray:
        """Bytes of each word."""
        inside = ~_BLANK[self.data]
        blanks = np.zeros(len(inside) + 1, np.int64)
        np.cumsum(~inside, out=blanks[1:])
        upto = np.append(starts[1:], len(inside))
        return upto - starts - (blanks[upto] - blanks[starts])

    def parts(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
        """The same documents in slices of about ``size`` bytes, each with the place where it begins."""
        first = 0
        while first < self.n:
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + size, "right")) - 1)
            at = int(self.bounds[first])
            yield at, Texts(self.first + first, self.data[at : self.bounds[last]], self.bounds[first : last + 1] - at)
            first = last

    def line_starts(self) -> np.ndarray:
        """Where each line begins; a document begins a line."""
        after = np.flatnonzero(self.data == 0x0A) + 1
        return np.unique(np.concatenate([after[after < len(self.data)], self.bounds[:-1][self.bounds[:-1] < len(self.data)]]))

    def hashes(self, starts: np.ndarray, values: np.ndarray = _WORD) -> np.ndarray:
        """A 64-bit hash of what lies between each start and the next one."""
        if not len(starts):
            return np.empty(0, np.uint64)
        size = max(SLICE_BYTES, 1 << (len(self.data) - 1).bit_length())
        power, inverse = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * power[: len(self.data)], out=sums[1:])
        sums = sums[np.append(starts, len(self.data))]
        return mix((sums[1:] - sums[:-1]) * inverse[starts])

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each word's hash, and for each document the number of its first word."""
        starts = self.starts()
        return self.hashes(starts, _LOWER_WORD if lower else _WORD), np.searchsorted(starts, self.bounds)

    def line_hashes(self, starts: np.ndarray) -> np.ndarray:
        return self.hashes(starts, _LINE)

    def sums(self, of_byte: np.ndarray) -> np.ndarray:
        """For each document the sum of what ``of_byte`` gives for its bytes."""
        return totals(of_byte[self.data], self.bounds)

    def characters(self) -> np.ndarray:
        """Code points in words, by document."""
        return self.sums(_CHARACTER)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each bound and the next."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=sums[1:], dtype=kind)
    return np.diff(sums[bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item between the bounds, the number of its document."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The documents of a text column, null as empty, in slices of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, bounds, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    for _, part in Texts(0, data[bounds[0] : bounds[-1]], bounds - bounds[0]).parts(size):
        yield part


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a document, and where each document's begin."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    own = np.concatenate([[0], np.cumsum(counts)])
    if not own[-1]:
        return np.empty(0, np.uint64), own
    h = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        h = h * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    at = np.arange(own[-1]) + np.repeat(bounds[:-1] - own[:-1], counts)
    return mix(h[at]), own


def struct_array(columns: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))
