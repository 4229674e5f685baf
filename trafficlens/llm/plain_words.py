"""Texts reduced to plain words: small letters, digits and characters outside ASCII, with one space after each word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

#: What each byte of a text becomes: A-Z small, everything between words a space.
_PLAIN = np.full(256, SPACE, np.uint8)
_PLAIN[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_PLAIN[ord("a"):ord("z") + 1] = _PLAIN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_PLAIN[0x80:] = np.arange(0x80, 0x100)


@dataclass
class PlainTexts:
    """Document d has the words from first[d] to first[d + 1]; word w is data[starts[w]:ends[w]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def plain_texts(texts: pa.Array) -> PlainTexts:
    """Reduce all texts to plain words; null texts have none."""
    # the added space keeps the last word of a text apart from the first of the next
    kind = pa.large_string()
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar(" ", kind))
    if not len(texts):
        none = np.zeros(0, np.int64)
        return PlainTexts(none.astype(np.uint8), none, none, np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _PLAIN[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    solid = data != SPACE
    after_word = np.zeros(len(data), bool)
    after_word[1:] = solid[:-1] & ~solid[1:]
    words = np.add.reduceat(after_word, offsets[:-1] - offsets[0], dtype=np.int64)
    data = data[solid | after_word]
    ends = np.flatnonzero(data == SPACE)
    return PlainTexts(data, np.concatenate([[0], ends[:-1] + 1])[:len(ends)], ends,
                      np.concatenate([[0], np.cumsum(words)]))
