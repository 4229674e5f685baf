"""A class-based bigram model of words, trained and applied on the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.language import is_held_out
from trafficlens.llm.words import in_slices, look_up, words_of
from trafficlens.session import materialize

#: Stands for the end of a text, which counts as a token.
END = np.uint64(1)
SLICE = 4 << 20
#: Tokens of the texts that are scored together with one table of their words.
GROUP_TOKENS = 4_000_000


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text in lower case (A-Z) and its end, and where each text begins."""
    words = words_of(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(texts)), words.counts)] = words.hashes
    return tokens, first


def before(values: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The value before each token; `start` before the first of a text."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[first[:-1]] = start
    return out


def _log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign words to classes by moving one word at a time to where the likelihood gains most.

    pairs[a, b] counts how often word b follows word a. Stops when no word moves.
    """
    size = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    label = np.empty(size, np.int64)
    label[order] = np.arange(size) % classes
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    each = np.arange(classes)
    for _ in range(sweeps):
        moves = 0
        for word in order:
            own, old = pairs[word, word], label[word]
            after, ahead = np.bincount(label, pairs[word], classes), np.bincount(label, pairs[:, word], classes)
            after[old] -= own
            ahead[old] -= own
            table[old] -= after
            table[:, old] -= ahead
            table[old, old] -= own
            rows, cols = table + after, table + ahead[:, None]
            gain = (_log(rows) - _log(table)).sum(1) + (_log(cols) - _log(table)).sum(0)
            corner = table[each, each]
            gain += (_log(corner + after + ahead + own) + _log(corner) - _log(corner + after) - _log(corner + ahead))
            right, left = table.sum(1), table.sum(0)
            gain -= _log(right + after.sum() + own) - _log(right) + _log(left + ahead.sum() + own) - _log(left)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += ahead
            table[new, new] += own
            label[word] = new
            moves += new != old
        if not moves:
            break
    return label


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, limit=SLICE):
        words, counts = np.unique(tokens_of(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def _pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, limit=SLICE):
        tokens, first = tokens_of(batch.column("text"))
        at = look_up(frequent, tokens)
        previous = before(at, first, int(look_up(frequent, np.array([END]))[0]))
        both = (at >= 0) & (previous >= 0)
        pairs, counts = np.unique(previous[both] * len(frequent) + at[both], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])


def _neighbours(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, label: np.ndarray,
                classes: int) -> Iterator[pa.RecordBatch]:
    """How often each other word stands after and before each class; the classes after it count on from `classes`."""
    known = np.append(label, -1)
    for batch in in_slices(batches, limit=SLICE):
        tokens, first = tokens_of(batch.column("text"))
        at = known[look_up(frequent, tokens)]
        rest = np.flatnonzero(at < 0)
        left, right = before(at, first, int(known[look_up(frequent, np.array([END]))[0]]))[rest], at[rest + 1]
        words, number = np.unique(tokens[rest], return_inverse=True)
        number = number * 2 * classes
        found, counts = np.unique(np.concatenate([(number + left)[left >= 0], (number + classes + right)[right >= 0]]),
                                  return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[found // (2 * classes)].view(np.int64)), pa.array((found % (2 * classes)).astype(np.int32)),
             pa.array(counts)], ["word", "neighbour", "count"])


def _choose(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class that all neighbours of a word fit best; the rows of a word follow each other.

    gains[neighbour, k] is a whole number, so the sums are the same in any order.
    """
    def best(words: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        some = sums.max(1) > sums.min(1)
        return pa.RecordBatch.from_arrays([pa.array(words[some]), pa.array(sums[some].argmax(1).astype(np.int32))],
                                          ["word", "class"])

    words, sums = np.zeros(0, np.int64), np.zeros((0, gains.shape[1]), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        words = np.concatenate([words, batch.column("word").to_numpy()])
        sums = np.concatenate([sums, gains[batch.column("neighbour").to_numpy()]
                               * batch.column("count").to_numpy()[:, None]])
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        words, sums = words[starts], np.add.reduceat(sums, starts)
        # the last word may go on in the next batch
        yield best(words[:-1], sums[:-1])
        words, sums = words[-1:], sums[-1:]
    yield best(words, sums)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, limit=SLICE):
        groups = batch.column("group").to_numpy()
        for group in np.unique(groups):
            part = batch.filter(pa.array(groups == group))
            words = np.unique(tokens_of(part.column("text"))[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), group)), pa.array(words.view(np.int64))],
                                             ["group", "word"])


def _classify(texts: pa.Table, lexicon: pa.Table, totals: np.ndarray, kinds: np.ndarray) -> pa.Table:
    """Class of every token, and the sums that need the count of each word."""
    words = lexicon.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words = words[order]
    count = np.append(lexicon.column("count").to_numpy()[order], 0)
    label = np.append(lexicon.column("class").to_numpy()[order], len(totals) - 1)
    all_tokens, all_kinds = totals.sum(), kinds.sum()
    base = np.log10((count + 1) / (all_tokens + all_kinds + 1))
    # words never seen belong to the last class, as one more kind of word
    within = np.log10((count + 1) / (totals + kinds + (np.arange(len(totals)) == len(totals) - 1))[label])
    parts = []
    for batch in in_slices(texts.to_batches(), limit=SLICE):
        tokens, first = tokens_of(batch.column("text"))
        at = look_up(words, tokens)
        text_of = np.repeat(np.arange(len(batch)), np.diff(first))
        raw = pa.Array.from_buffers(pa.large_binary(), len(batch), [
            None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(label[at].astype(np.uint8))])
        parts.append(pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("learn"), pa.array(np.diff(first)),
             pa.array(np.bincount(text_of, at >= 0, len(batch)).astype(np.int64)),
             pa.array(np.bincount(text_of, base[at], len(batch))),
             pa.array(np.bincount(text_of, within[at], len(batch))), raw.cast(pa.binary())],
            ["id", "learn", "n_tokens", "n_known", "base_score", "emission", "classes"]))
    return pa.Table.from_batches(parts) if parts else None


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    first = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[first[0]:first[-1]].astype(np.int64), first - first[0]


def _changes(batches: Iterator[pa.RecordBatch], classes: int, end: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(classes * classes, np.int64)
    for batch in batches:
        if len(batch):
            label, first = _sequence(batch.column("classes"))
            total += np.bincount(before(label, first, end) * classes + label, minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "count"])


def _score(batches: Iterator[pa.RecordBatch], follow: np.ndarray, end: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        label, first = _sequence(batch.column("classes"))
        steps = follow[before(label, first, end), label]
        text_of = np.repeat(np.arange(len(batch)), np.diff(first))
        score = np.bincount(text_of, steps, len(batch)) + batch.column("emission").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("id", "learn", "n_tokens", "n_known", "base_score")] + [pa.array(score)],
            ["id", "learn", "n_tokens", "n_known", "base_score", "score"])


def class_model_scores(docs: DataFrame, learn: Column | None = None, classes: int = 32, frequent: int = 1000,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a bigram model of word classes learned from the rows where ``learn`` holds.

    The probability of a word is that of its class after the class before it, times
    that of the word within its class. Exchange clustering places the ``frequent``
    most frequent words, whose pair counts fit one machine whatever the corpus.
    Every other word then joins the class that its neighbours in the whole corpus
    speak for. Words without such neighbours and words never seen share a class of
    their own. Counts are smoothed by adding one to words and a share of the
    classes' own frequencies to changes of class.

    Texts are dealt out in groups of about four million tokens; a group meets the
    counts and classes of its own distinct words only, so the vocabulary may grow
    without bound.

    Returns ``id_col, learn, n_tokens, n_known, train_tokens, base_score, score,
    perplexity``, one row per input row: n_known counts tokens seen in training,
    base_score is the log10 probability under single-word counts. Null texts are
    empty and consist of their end. With nothing to learn from, all words are unseen.
    """
    learn = F.lit(True) if learn is None else learn
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    training = rows.filter("learn").select("text")
    vocabulary = materialize(training.mapInArrow(_count, "word long, count long").groupBy("word")
                             .agg(F.sum("count").alias("count")), "vocabulary")
    end = int(END)
    top = vocabulary.orderBy((F.col("word") == end).desc(), F.desc("count"), "word").limit(frequent).collect()
    common = np.sort(np.array([r["word"] for r in top] or [end], np.int64).view(np.uint64))
    pairs = np.zeros(len(common) ** 2)
    for r in (training.mapInArrow(partial(_pairs, frequent=common), "pair long, count long").groupBy("pair")
              .agg(F.sum("count").alias("count")).toLocalIterator()):
        pairs[r["pair"]] = r["count"]
    pairs = pairs.reshape(len(common), -1)
    label = exchange_classes(pairs, classes)
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member + 0.5
    follow = np.log(table * table.sum() / table.sum(0) / table.sum(1, keepdims=True))

    placed = docs.sparkSession.createDataFrame(
        list(zip(common.view(np.int64).tolist(), label.tolist())), "word long, class int")
    neighbours = (training.mapInArrow(partial(_neighbours, frequent=common, label=label, classes=classes),
                                      "word long, neighbour int, count long")
                  .groupBy("word", "neighbour").agg(F.sum("count").alias("count")))
    gains = np.rint(np.vstack([follow, follow.T]) * 1_000_000).astype(np.int64)
    joined = (neighbours.repartition("word").sortWithinPartitions("word")
              .mapInArrow(partial(_choose, gains=gains), "word long, class int"))
    lexicon = materialize(vocabulary.join(placed.unionByName(joined), "word", "left")
                          .withColumn("class", F.coalesce("class", F.lit(classes))), "lexicon")
    totals, kinds = np.zeros(classes + 1), np.zeros(classes + 1)
    for r in lexicon.groupBy("class").agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds")).collect():
        totals[r["class"]], kinds[r["class"]] = r["tokens"], r["kinds"]

    groups = 1 + int(totals.sum()) // GROUP_TOKENS
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).repartition(groups, "group")
    # all columns of the dealt texts, so that both uses read one shuffle
    wanted = dealt.mapInArrow(_distinct, "group long, word long").distinct()
    known = wanted.join(lexicon, "word")
    coded = materialize(
        dealt.groupBy("group").cogroup(known.groupBy("group"))
        .applyInArrow(partial(_classify, totals=totals, kinds=kinds),
                      f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, emission double, "
                      "classes binary"), "coded")
    end_class = int(label[look_up(common, np.array([END]))[0]])
    changes = np.zeros((classes + 1) ** 2)
    for r in (coded.filter("learn").select("classes")
              .mapInArrow(partial(_changes, classes=classes + 1, end=end_class), "pair long, count long")
              .groupBy("pair").agg(F.sum("count").alias("count")).collect()):
        changes[r["pair"]] = r["count"]
    changes = changes.reshape(classes + 1, -1)
    usual = (totals + 1) / (totals + 1).sum()
    steps = np.log10((changes + usual) / (changes.sum(1, keepdims=True) + 1))
    scored = coded.mapInArrow(partial(_score, follow=steps, end=end_class),
                              f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "learn", "n_tokens", "n_known",
                         F.lit(int(totals.sum())).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def class_model_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a class bigram model of six sevenths of them."""
    held_out = is_held_out("doc_id", 7)
    scores = class_model_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), learn=~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")
