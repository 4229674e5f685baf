"""Mixing sources to target weights with whole documents and budgets met to the word."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.numbering import with_position
from trafficlens.llm.words import WORD_PATTERN
from trafficlens.session import materialize

ROWS_PER_BLOCK = 100_000


def share_budget(sizes: np.ndarray, weights: np.ndarray, max_repeats: int) -> np.ndarray:
    """Split sum(sizes) by weight; no share exceeds max_repeats times its size."""
    targets, open_, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    limits = sizes * float(max_repeats)
    while open_.any():
        shares = left * weights / weights[open_].sum()
        full = open_ & (shares >= limits)
        if not full.any():
            targets[open_] = shares[open_]
            break
        targets[full] = limits[full]
        left -= limits[full].sum()
        open_ &= ~full
    return targets


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to the budget.

    Every size first gives the same share of its documents, so the mix keeps the
    lengths of the source. What is then left of the budget is filled from the
    longest documents down to about two of them, and the rest by bounded-knapsack
    dynamic programming over the documents not yet taken. If no choice fits
    exactly, the closest sum is taken.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = max(0, budget - int((sizes * taken).sum()))
    order = np.argsort(-sizes)
    longest = int(sizes.max())
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - longest) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    # bit b of `sums` says that b can be reached; each step adds a batch of equal documents
    sums, steps = 1, []
    for i in order[::-1]:
        free, batch = int(counts[i] - taken[i]), 1
        while free > 0 and not sums >> left & 1:
            batch = min(batch, free)
            steps.append((i, batch, sums))
            sums |= sums << batch * int(sizes[i]) & (1 << left + longest + 1) - 1
            free -= batch
            batch *= 2
    below = (sums & (1 << left + 1) - 1).bit_length() - 1
    above = sums >> left
    at = left + (above & -above).bit_length() - 1 if above else below
    at = below if left - below <= at - left else at
    for i, batch, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += batch
            at -= batch * int(sizes[i])
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    whole, budget = int(rows["repeats"].iloc[0]), int(rows["budget"].iloc[0])
    taken = fit_counts(rows["size"].to_numpy(), rows["docs"].to_numpy(), budget)
    return rows[["source_key", "size", "docs"]].assign(repeats=whole, extra=taken)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix of as many words as the input.

    Sources in code-point order, null last, take the weights in turn. A source
    is passed over whole as often as its target allows; the documents of the
    last, partial pass are found by their length counts and drawn by a seeded
    hash of the id. Reruns agree.

    Returns ``id_col, size, source_size, target, repeats``, one row per input
    row. Empty and null texts have size 0 and no repeats. Rows that repeat an id
    count as documents of their own. An empty table gives no rows. Only one row
    per source reaches the driver, and one row per source and length a task.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    # a null source and an empty one are two sources
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("z"))
    rows = materialize(docs.select(F.col(id_col).alias("id"), key.alias("source_key"), size.alias("size")),
                       "document_sizes")
    counts = rows.groupBy("source_key", "size").agg(F.count("*").alias("docs"))
    sources = (counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
               .toPandas().sort_values("source_key", ignore_index=True))
    total = sources["source_size"].to_numpy(np.int64)
    target = share_budget(total, np.resize(np.array(weights, float), len(total)), max_repeats)
    passes = np.minimum(np.floor(target / np.maximum(total, 1)), max_repeats).astype(np.int64)
    sources = sources.assign(target=target, repeats=passes,
                             budget=np.rint(target).astype(np.int64) - passes * total)
    schema = "source_key string, source_size long, target double, repeats long, budget long"
    sources = docs.sparkSession.createDataFrame(sources[[c.split()[0] for c in schema.split(", ")]]
                                                .to_dict("records"), schema)
    plan = (counts.filter("size > 0").join(sources, "source_key").groupBy("source_key")
            .applyInPandas(_plan_source, "source_key string, size long, docs long, repeats long, extra long"))
    drawn = with_position(
        rows.join(plan, ["source_key", "size"]).withColumn("draw", F.xxhash64(F.lit(seed), "id")),
        ["source_key", "size"], F.ceil(F.col("docs") / ROWS_PER_BLOCK), "draw", "id")
    taken = drawn.select("id", "source_key", "size",
                         (F.col("repeats") + (F.col("position") < F.col("extra")).cast("long")).alias("repeats"))
    empty = rows.filter("size = 0").select("id", "source_key", "size", F.lit(0).cast("long").alias("repeats"))
    return (taken.unionByName(empty).join(sources.drop("repeats", "budget"), "source_key")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "repeats"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
