"""Importance resampling: draw the documents whose word runs are typical of a target collection.

A text's features are its runs of one to three words, hashed to buckets by their
CRC-32. No run is ever put together: one pass over a text keeps the CRC up to
each word, and the CRC of a run follows from those at its two ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.plain_words import SPACE, PlainTexts, plain_texts
from trafficlens.llm.words import in_slices
from trafficlens.session import materialize

#: Longest run of words that is a feature.
LONGEST_RUN = 3
#: The CRC-32 polynomial of zlib, lowest power first.
POLYNOMIAL = 0xEDB88320
#: Runs of up to this many bytes are shifted in one step.
SHORT = 64


def _one_byte() -> np.ndarray:
    """What the low byte of a CRC turns into when the CRC moves on by one byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


ONE_BYTE = _one_byte()


def next_byte(crc: np.ndarray) -> np.ndarray:
    """Multiply CRCs by x^8 over GF(2): the effect of a zero byte behind the text."""
    return ONE_BYTE[crc & 255] ^ crc >> 8


def _short_shifts() -> np.ndarray:
    """Tables [bytes, place, value] of what a byte at a place of a CRC adds to the shifted CRC."""
    tables = [np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]]
    while len(tables) <= SHORT:
        tables.append(next_byte(tables[-1]))
    return np.array(tables)


SHIFTS = _short_shifts()


def shift(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Move each CRC on by its own number of bytes, as if so many zero bytes followed."""
    def move(tables: np.ndarray, crc: np.ndarray, *at: np.ndarray) -> np.ndarray:
        parts = [tables[(*at, place, crc >> 8 * place & 255)] for place in range(4)]
        return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]

    crc = move(SHIFTS, crc, size % SHORT)
    left, tables = size // SHORT, SHIFTS[SHORT]
    while left.any():
        odd = np.flatnonzero(left & 1)
        crc[odd] = move(tables, crc[odd])
        left, tables = left >> 1, move(tables, tables)
    return crc


def run_crcs(texts: PlainTexts, longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the CRC-32 of all runs of words inside one text, and the text of each."""
    # one scan: the CRC of everything up to the end of each word
    view, cuts = memoryview(texts.data), [0, *texts.ends.tolist()]
    to_end = np.fromiter(accumulate((view[a:b] for a, b in pairwise(cuts)), lambda crc, part: crc32(part, crc),
                                    initial=0), np.uint32, len(cuts))
    # and up to the start of each, one space later; zlib keeps its register inverted
    register = ~to_end[:-1]
    to_start = ~(next_byte(register) ^ ONE_BYTE[SPACE])
    to_start[:1] = 0
    to_end = to_end[1:]
    owner = np.repeat(np.arange(len(texts.counts)), texts.counts)
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(owner))
        last = last[owner[last] == owner[last - (n - 1)]]
        start = last - (n - 1)
        yield to_end[last] ^ shift(to_start[start], texts.ends[last] - texts.starts[start]), owner[last]


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """How many features of the task's texts fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    for batch in in_slices(batches):
        for crc, _ in run_crcs(plain_texts(batch.column("text"))):
            counts += np.bincount(crc % np.uint32(buckets), minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's number of words and features, and the sum of its features' gains."""
    for batch in in_slices(batches):
        texts = plain_texts(batch.column("text"))
        features = np.zeros(len(batch), np.int64)
        weight = np.zeros(len(batch), np.int64)
        for crc, owner in run_crcs(texts):
            features += np.bincount(owner, minlength=len(batch))
            # sums of whole numbers below 2^53 are exact in doubles
            weight += np.bincount(owner, gains[crc % np.uint32(len(gains))], len(batch)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (texts.counts, features, weight))],
                                         ["id", "n_words", "n_features", "weight"])


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket over a whole column ``text``; one row a bucket reaches the driver."""
    found = (texts.mapInArrow(partial(_count, buckets=buckets), "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    return np.bincount(found["bucket"].astype(int), found["n"], buckets).astype(np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log of how much more frequent each bucket is in the target, smoothed by one."""
    rows, others = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * rows / ((s + 1) * others)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def draw_noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, settled by seed and id: the highest sums are a weighted draw."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def with_draw_rank(rows: DataFrame, percent: int) -> DataFrame:
    """Number the highest scores of the rows that are ``eligible`` from 1, as far as the percentage goes.

    Rows are dealt to tasks by ranges of the score. The sizes of the ranges before
    it give each range its first rank, and only ranges with drawn rows are sorted.
    """
    ranges = materialize(rows.repartitionByRange(F.desc("eligible"), F.desc("score"), F.asc("id"))
                         .withColumn("part", F.spark_partition_id()), "score_ranges")
    sizes = ranges.groupBy("part").agg(F.count_if("eligible").alias("n")).orderBy("part").collect()
    drawn = percent * sum(r.n for r in sizes) // 100
    before = list(accumulate((r.n for r in sizes), initial=0))
    # one pair for each range that holds drawn rows
    first = {r.part: n for r, n in zip(sizes, before) if n < drawn and r.n}
    if not first:
        return ranges.withColumn("rank", F.lit(None).cast("long"))
    offsets = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    numbered = F.sum(F.lit(1).cast("long")).over(
        Window.partitionBy("part").orderBy(F.desc("eligible"), F.desc("score"), F.asc("id"))
        .rowsBetween(Window.unboundedPreceding, 0)) + offsets[F.col("part")]
    inside = F.col("part").isin(*first)
    return (ranges.filter(inside).withColumn("rank", numbered)
            .withColumn("rank", F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank")))
            .unionByName(ranges.filter(~inside).withColumn("rank", F.lit(None).cast("long"))))


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                    buckets: int = 10_000, seed: int = 42, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Draw documents without replacement, the likelier the more their features resemble the target's texts.

    A document's weight is the sum over its features of how much more frequent the
    feature's bucket is in the target than in all documents. With noise added, the
    highest scores are drawn: ``percent`` of the documents that have ``min_words``
    words. A draw depends on seed, ids and texts only.

    Returns one row per input row: ``id_col, n_features, weight, score, rank``;
    ``rank`` is null if the document was not drawn. Null texts have no features and
    weight 0. Of equal scores the smaller id comes first; a null id draws its noise
    as an empty one. Repeated rows have the same score and successive ranks. Other
    columns are ignored. An empty table gives no rows, an empty target evens out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(feature_counts(rows.select("text"), buckets),
                         feature_counts(target.select(F.col(text_col).cast("string").alias("text")), buckets))
    kind = docs.schema[id_col].dataType.simpleString()
    weighed = rows.mapInArrow(partial(_weigh, gains=gains),
                              f"id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.select(
        "id", "n_features", "weight", (F.col("weight") + draw_noise(F.col("id"), seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible")), "importance")
    return with_draw_rank(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, preferring those that read like the benchmark's texts."""
    return importance_draw(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
