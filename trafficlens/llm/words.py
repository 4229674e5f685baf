"""Words of whole text columns as numpy arrays, read straight from their UTF-8 bytes.

A word is a run of bytes other than space and the controls tab to carriage
return. Words are identified by 64-bit hashes, so no Python string is made for
any of them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a pattern for Spark's own functions.
WORD_PATTERN = r"[^ \t-\r]+"
GAP_PATTERN = r"[ \t-\r]+"

_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    h = h ^ (h >> _HALF)
    h *= _ODD2
    h ^= h >> _HALF
    h *= _ODD2
    h ^= h >> _HALF
    return h


@dataclass
class Words:
    """The words of some documents; document d has those from first[d] to first[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words inside one document, and first[] over them."""
        runs = combine(self.hashes, n)
        per_doc = np.maximum(self.counts - (n - 1), 0)
        first = np.concatenate([[0], np.cumsum(per_doc)])
        at = np.repeat(self.first[:-1] - first[:-1], per_doc) + np.arange(first[-1])
        return runs[at], first


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n successive values; the order of the values counts."""
    if n == 1:
        return hashes
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    left, right = combine(hashes, n // 2), combine(hashes, n - n // 2)
    size = len(hashes) - n + 1
    return mix(left[:size] * _ODD + right[n // 2:n // 2 + size])


def look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in a sorted table, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash all words; null texts have none. lower: A-Z count as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    solid = np.zeros(size + 1, bool)
    solid[:size] = _SOLID[data[:size]]
    before = np.concatenate([[False], solid[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.concatenate([solid[1:], [False]])
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; `data` ends with eight bytes of padding."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    at, left = starts, ends - starts
    out = left.astype(np.uint64) * _ODD
    todo = None
    while len(at):
        part = eight[at] & _KEEP_BYTES[np.minimum(left, 8)]
        if todo is None:
            out = mix(out ^ part)
            todo = np.flatnonzero(left > 8)
            at, left = at[todo] + 8, left[todo] - 8
        else:
            out[todo] = mix(out[todo] * _ODD ^ part)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def release_memory() -> None:
    """Give back what earlier tasks of this process have freed; Python workers live on from stage to stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
              limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part has about `limit` bytes of text, to bound memory."""
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    # the process may now wait for long, beside others that need the memory
    release_memory()
