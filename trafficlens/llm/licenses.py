"""License scan: find license names and short notices in texts, misspelt or altered ones included."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.plain_words import PlainTexts, plain_texts
from trafficlens.llm.words import in_slices

#: Phrases that name a license wherever they stand.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Notices to find also with a few edits, as plain words.
NOTICES = (
    *PHRASES,
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("epl", "eclipse public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "mozilla public license"),
    ("unlicense", "free and unencumbered software released into the public domain"),
)
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10
#: Words up to this length have to stand unchanged: one edit makes "mit" or "gnu" another word.
SHORT_WORD = 3

RESULT = ("n_words long, n_base long, first_word long, last_word long, base array<string>, "
          "spans array<struct<label: string, first_word: long, last_word: long, edits: int>>, score double")


def seeds(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """Cut a notice into one piece more than it may have edits: at least one piece stays whole."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=None)
def notice_pattern(notice: str, edits: int) -> regex.Pattern:
    """The notice between two spaces or ends, with up to so many characters added, lost or changed."""
    return regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(notice.encode(), literal_spaces=True),
                                                                   edits))


def places(data: bytes, piece: bytes) -> np.ndarray:
    """All places where a piece stands, overlapping ones included."""
    found, at = [], data.find(piece)
    while at >= 0:
        found.append(at)
        at = data.find(piece, at + 1)
    return np.array(found, np.int64)


def phrase_places(texts: PlainTexts, data: bytes, phrase: str) -> np.ndarray:
    """Index of the first word of each place where a phrase's words follow each other in one text."""
    at = places(data, phrase.encode() + b" ")
    first = np.searchsorted(texts.ends, at)
    whole = texts.starts[first] == at
    last = first + phrase.count(" ")
    same = np.searchsorted(texts.first, first, "right") == np.searchsorted(texts.first, last, "right")
    return first[whole & same]


def notice_spans(texts: PlainTexts, data: bytes, notice: str, edits: int) -> Iterator[tuple[int, int, int]]:
    """First word, last word and edits of each place where a notice stands, altered or not.

    Only the surroundings of exact pieces are searched. Overlapping surroundings
    are searched as one, so a text full of pieces is still read once.
    """
    starts = np.unique(np.concatenate([places(data, piece) - offset for offset, piece in seeds(notice, edits)]))
    if not len(starts):
        return
    text_from = np.concatenate([[0], texts.ends + 1])[texts.first]
    # up to the end of the word there, so that no word looks shorter than it is
    low, high = starts - edits, starts + len(notice) + 2 * edits
    high = texts.ends[np.minimum(np.searchsorted(texts.ends, high), len(texts.ends) - 1)]
    owner = np.searchsorted(text_from, np.clip(starts + len(notice) // 2, 0, len(data) - 1), "right") - 1
    breaks = np.flatnonzero((low[1:] > high[:-1]) | (owner[1:] != owner[:-1])) + 1
    short = {w for w in notice.encode().split() if len(w) <= SHORT_WORD}
    for a, b in zip([0, *breaks], [*breaks, len(starts)]):
        start = max(low[a], text_from[owner[a]], 0)
        for match in notice_pattern(notice, edits).finditer(data, start, min(high[b - 1], text_from[owner[a] + 1])):
            if short <= set(match.group().split()):
                first, last = np.searchsorted(texts.ends, [match.start() + 1, match.end() - 1])
                yield int(first), int(last), sum(match.fuzzy_counts)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = plain_texts(batch.column("text"))
        data = texts.data.tobytes()
        size = len(batch)
        base = [(first, label) for label, phrase in PHRASES for first in phrase_places(texts, data, phrase).tolist()]
        at = np.array([first for first, _ in base], np.int64)
        owner = np.searchsorted(texts.first, at, "right") - 1
        at -= texts.first[owner]
        first, last = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
        np.minimum.at(first, owner, at)
        np.maximum.at(last, owner, at)
        labels: list[list[str]] = [[] for _ in range(size)]
        for doc, (_, label) in zip(owner.tolist(), base):
            labels[doc].append(label)
        spans: list[list[tuple]] = [[] for _ in range(size)]
        score = (last >= 0).astype(float)
        for label, notice in NOTICES:
            for a, b, edits in notice_spans(texts, data, notice, len(notice) // CHARACTERS_PER_EDIT):
                doc = int(np.searchsorted(texts.first, a, "right")) - 1
                spans[doc].append((label, a - int(texts.first[doc]), b - int(texts.first[doc]), edits))
                score[doc] = max(score[doc], 1 - edits / len(notice))
        none = last < 0
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                   ("edits", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts.counts), pa.array(np.bincount(owner, minlength=size)),
             pa.array(first, mask=none), pa.array(last, mask=none), pa.array(labels, pa.list_(pa.string())),
             pa.array([[dict(zip(("label", "first_word", "last_word", "edits"), x)) for x in s] for s in spans], kind),
             pa.array(score)],
            ["id", "n_words", "n_base", "first_word", "last_word", "base", "spans", "score"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases, and notices with up to one edit for ten characters, in each whole text.

    A notice is cut into more pieces than it may have edits, so one of them must
    stand unchanged; the bounded-error match runs around such pieces only. Edits
    are counted in bytes: a character outside ASCII takes two or more.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_base`` (places of
    exact phrases) with the smallest and largest ``first_word``/``last_word`` where
    one starts, ``base`` (their labels), ``spans`` (label, first and last word and
    edits of each notice) and ``score``: 1 for an exact phrase, less by the share of
    edited characters, 0 without any find. Null texts count as empty and have
    none. Repeated rows give repeated rows; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_scan, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of each document, with the places of exact phrases and of all notices."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    every = F.concat("base", F.col("spans.label"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"), "score", "spans")
