"""Passages that repeat across documents, found with suffix automata of their first holders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trafficlens.llm.words import Words, combine, in_slices, look_up, words_of
from trafficlens.session import materialize

#: Rows are told apart by their id and a hash of their text, as two texts may have one id.
KEY = ["id", "version"]


class SuffixAutomaton:
    """All runs of a sequence, as states reached from the empty run."""

    def __init__(self, sequence: Iterable[int]) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        last = 0
        for item in sequence:
            state, new = last, len(self.after)
            self.after.append({})
            self.length.append(self.length[last] + 1)
            self.shorter.append(0)
            while state >= 0 and item not in self.after[state]:
                self.after[state][item] = new
                state = self.shorter[state]
            if state >= 0:
                found = self.after[state][item]
                if self.length[found] != self.length[state] + 1:
                    copy = len(self.after)
                    self.after.append(dict(self.after[found]))
                    self.length.append(self.length[state] + 1)
                    self.shorter.append(self.shorter[found])
                    self.shorter[found] = copy
                    while state >= 0 and self.after[state].get(item) == found:
                        self.after[state][item] = copy
                        state = self.shorter[state]
                    found = copy
                self.shorter[new] = found
            last = new

    def matches(self, sequence: Iterable[int]) -> Iterator[int]:
        """For each place of another sequence, how long the longest run is that ends there and occurs here."""
        state = size = 0
        for item in sequence:
            while state and item not in self.after[state]:
                state = self.shorter[state]
                size = self.length[state]
            if item in self.after[state]:
                state = self.after[state][item]
                size += 1
            yield size


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of words, and where each document's windows begin.

    An anchor is the least hash of the shorter runs of words in the window, so
    equal windows have equal anchors and neighbouring windows mostly share one.
    """
    run = max(1, 2 * window // 5)
    hashes, first = words.ngrams(run)
    reach, least, done = window - run + 1, hashes, 1
    while done < reach:
        step = min(done, reach - done)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        done += step
    counts = np.maximum(np.diff(first) - (reach - 1), 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    return least[np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])], begin


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found, begin = anchors(words_of(batch.column("text")), window)
        text_of = np.repeat(np.arange(len(batch)), np.diff(begin))
        order = np.lexsort((found, text_of))
        found, text_of = found[order], text_of[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
        text_of = pa.array(text_of[new])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[new].view(np.int64)), *[batch.column(c).take(text_of) for c in KEY]], ["anchor", *KEY])


def stretches_of(owner: np.ndarray, window: int) -> dict[int, list[tuple[int, int]]]:
    """Word spans that hold the windows of each owner; -1 owns none. Spans that touch are one."""
    cuts = np.flatnonzero(np.diff(owner)) + 1
    spans: dict[int, list[tuple[int, int]]] = {}
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(owner)]):
        if end > start and owner[start] >= 0:
            own = spans.setdefault(int(owner[start]), [])
            if own and start <= own[-1][1]:
                start = own.pop()[0]
            own.append((start, end + window - 1))
    return spans


def _stretches(batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The parts of each document that may occur in a reference, one row for each of its references."""
    for batch in in_slices(batches):
        words = words_of(batch.column("text"))
        found, begin = anchors(words, window)
        out = []
        for d, shared in enumerate(batch.column("shared")):
            shared = sorted((s["anchor"] % (1 << 64), s["first"], s["first_version"]) for s in shared.as_py())
            references = list(dict.fromkeys(s[1:] for s in shared))
            number = {reference: i for i, reference in enumerate(references)}
            at = look_up(np.array([s[0] for s in shared], np.uint64), found[begin[d]:begin[d + 1]])
            owner = np.array([*[number[s[1:]] for s in shared], -1])[at]
            starts, ends = words.starts[words.first[d]:], words.ends[words.first[d]:]
            for i, spans in stretches_of(owner, window).items():
                text = b"\n".join(words.data[starts[a]:ends[b - 1]].tobytes() for a, b in spans)
                out.append((*[batch.column(c)[d].as_py() for c in KEY], *references[i], text.decode(),
                            [a for a, _ in spans], [b - a for a, b in spans]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def apart(hashes: np.ndarray, sizes: list[int], mark: int) -> list[int]:
    """Word hashes of successive stretches with a mark behind each, so that no run reaches across."""
    return np.insert(hashes.astype(object), np.cumsum(sizes), mark).tolist()


@lru_cache(maxsize=4)
def _reference(text: str, sizes: tuple[int, ...]) -> SuffixAutomaton:
    return SuffixAutomaton(apart(words_of(pa.array([text], pa.string())).hashes, sizes, -1))


def _compare(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of a document whose windows its reference holds (no hash), and its other windows (with their hash)."""
    for batch in in_slices(batches):
        words = words_of(batch.column("text"))
        whole = combine(words.hashes, window)
        starts, hashes, held, text_of = [], [], [], []
        columns = [batch.column(c).to_pylist() for c in ("starts", "sizes", "reference", "reference_sizes")]
        for d, (places, sizes, reference, reference_sizes) in enumerate(zip(*columns)):
            at = int(words.first[d])
            own = apart(words.hashes[at:words.first[d + 1]], sizes, -2)
            inside = np.fromiter(_reference(reference, tuple(reference_sizes)).matches(own), np.int64, len(own)) >= window
            behind = 0
            for place, size in zip(places, sizes):
                windows = size - window + 1
                starts.append(place + np.arange(windows))
                held.append(inside[behind + window - 1:behind + size])
                hashes.append(whole[at:at + windows])
                text_of.append(np.full(windows, d))
                at, behind = at + size, behind + size + 1
        starts, held, hashes, text_of = map(np.concatenate, (starts, held, hashes, text_of))
        # neighbouring windows that the reference holds make up one span
        again = np.zeros(len(starts), bool)
        again[1:] = held[1:] & held[:-1] & (starts[1:] == starts[:-1] + 1) & (text_of[1:] == text_of[:-1])
        lead = np.flatnonzero(~again)
        sizes = np.diff(np.append(lead, len(starts)))
        rows = pa.array(text_of[lead])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c).take(rows) for c in (*KEY, "first")], pa.array(starts[lead].astype(np.int32)),
             pa.array((starts[lead] + sizes - 1 + window).astype(np.int32)),
             pa.array(hashes[lead].view(np.int64), mask=held[lead])], [*KEY, "first", "start", "end", "hash"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            total.append(len(words))
            keep, at = [], 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                keep += words[at:span[0]]
                at = max(at, span[1])
            keep = keep + words[at:] if at else words
            removed.append(len(words) - len(keep))
            kept.append(b" ".join(keep).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word spans ``id, version, start, end`` of windows that a document with a smaller id holds.

    The anchors of all windows lead each document ``id, version, text`` to the first
    document with the same anchor, its reference. Only the stretches of both around
    shared anchors are sent to each other. The suffix automaton of the reference's
    gives matching statistics for the document's words, and so the longest spans
    that both have. Windows that share the anchor but differ from the reference are
    few; their hashes are compared among all documents. Together they cover every
    window.
    """
    kind = docs.schema["id"].dataType.simpleString()
    docs = docs.filter("id is not null and text is not null")
    found = materialize(docs.mapInArrow(partial(_anchors, window=window), f"anchor long, id {kind}, version int"),
                        "anchors")
    first = (found.groupBy("anchor").agg(F.min(F.struct(*KEY)).alias("least"), F.max("id").alias("last"))
             .filter("least.id < last").select("anchor", "least"))
    shared = (found.join(first, "anchor").groupBy(*KEY).agg(F.collect_list(F.struct(
        "anchor", F.col("least.id").alias("first"), F.col("least.version").alias("first_version"))).alias("shared")))
    columns = (f"id {kind}, version int, first {kind}, first_version int, text string, starts array<int>, "
               "sizes array<int>")
    schema = to_arrow_schema(StructType.fromDDL(columns))
    stretches = materialize(docs.join(shared, KEY).dropDuplicates(KEY)
                            .mapInArrow(partial(_stretches, window=window, schema=schema), columns), "stretches")
    is_reference = (F.col("id") == F.col("first")) & (F.col("version") == F.col("first_version"))
    references = stretches.filter(is_reference).select("first", "first_version", F.col("text").alias("reference"),
                                                       F.col("sizes").alias("reference_sizes"))
    compared = materialize(
        stretches.filter(~is_reference).join(references, ["first", "first_version"])
        .mapInArrow(partial(_compare, window=window),
                    f"id {kind}, version int, first {kind}, start int, end int, hash long"), "spans")
    others = compared.filter("hash is not null").drop("first")
    least = others.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    late = others.join(least.select("hash", "first"), "hash")
    return (compared.filter("hash is null").unionByName(late.select(compared.columns)).filter("id > first")
            .select(*KEY, "start", "end"))


def remove_repeated(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every passage of ``window`` words or more that a document with a smaller id has too.

    Words are runs of characters other than space and the controls tab to
    carriage return; they are compared as they stand. Passages are judged on the
    input, not on what is left of it.

    Returns ``id_col, n_words, n_removed, kept_text``, one row per input row; kept
    words are joined by one space. Null texts count as empty. Rows without an id
    stay whole. Rows that share an id take nothing from each other, whether their
    texts are equal or not. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = repeated_spans(rows, window).distinct().groupBy(*KEY).agg(F.collect_list(F.struct("start", "end"))
                                                                      .alias("spans"))
    return (rows.join(spans, KEY, "left")
            .mapInArrow(_cut, f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many lie in repeated passages, and a digest of the others."""
    kept = remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
