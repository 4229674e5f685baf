"""Event-time window aggregations and window joins with Spark's own watermark.

These are the native Structured Streaming forms of the window jobs. Spark
advances the watermark between micro-batches (from the largest event time of
the previous batch), so a row is dropped only when its window closed before
the batch it arrived in; the batch jobs in ``plans`` apply the per-row rule
instead. On input without disorder beyond the delay both agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.plans.orders import decode_changes


def with_event_time(events: DataFrame, ms_col: str = "event_ms",
                    out: str = "event_time") -> DataFrame:
    """Add a timestamp column from epoch milliseconds (rows without one are dropped)."""
    return events.where(F.col(ms_col).isNotNull()).withColumn(out, F.timestamp_millis(ms_col))


def _delay(ms: int) -> str:
    return f"{ms} milliseconds"


def windowed_aggregate_stream(events: DataFrame, keys: Sequence[str], aggs: Sequence[Column], *,
                              size_ms: int, slide_ms: int | None = None, delay_ms: int = 0,
                              time_col: str = "event_time") -> DataFrame:
    """Per (keys, window) aggregate, emitted once when the watermark passes the
    window end (append mode)."""
    w = F.window(time_col, _delay(size_ms), _delay(slide_ms or size_ms))
    out = (events.withWatermark(time_col, _delay(delay_ms))
                 .groupBy(w.alias("window"), *keys).agg(*aggs))
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "window")])


def distinct_visitors_stream(events: DataFrame, size_ms: int = 60_000, user: str = "user_id",
                             time_col: str = "event_time") -> DataFrame:
    """Exact distinct known visitors per tumbling window: de-duplicate
    (window, visitor) in state, then count per window."""
    visits = (events.where(F.col(user).isNotNull() & (F.col(user) != "0"))
                    .withWatermark(time_col, "0 seconds")
                    .select(F.window(time_col, _delay(size_ms)).alias("window"), user)
                    .dropDuplicates(["window", user]))
    return (visits.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
                  .select(F.col("window.start").alias("window_start"), "uv"))


def running_totals_stream(events: DataFrame, keys: Sequence[str], value: str,
                          out: str = "value") -> DataFrame:
    """Unbounded running sum per key; run in ``update`` mode so every batch
    emits the keys it changed (each a hash write)."""
    return events.groupBy(*keys).agg(F.sum(value).alias(out))


def window_join_stream(orders: DataFrame, categories: DataFrame, *, key_left: str,
                       key_right: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                       how: str = "inner", time_col: str = "event_time") -> DataFrame:
    """Orders joined with category rows of the same key in the same tumbling
    window; with ``how='left'`` an unmatched order is emitted once with NULLs
    when the window closes. Each input carries its own watermark."""
    w = _delay(size_ms)
    left = (orders.withWatermark(time_col, _delay(delay_ms))
                  .withColumn("__w", F.window(time_col, w)))
    right = (categories.withWatermark(time_col, _delay(delay_ms))
                       .withColumn("__wr", F.window(time_col, w))
                       .withColumnRenamed(time_col, "__right_time"))
    cond = (left[key_left] == right[key_right]) & (left["__w"] == right["__wr"])
    return left.join(right, cond, how).drop("__wr", "__right_time")


def order_category_stream(records: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Orders of a change topic named by the category rows of their window, as a running join.

    An order without a category row in its window comes out once, unnamed, when both
    inputs' watermarks have passed the window.
    """
    changes = with_event_time(decode_changes(records))
    orders = changes.where("is_order").select("order_id", "catagory", "money", "order_time", "event_time")
    categories = changes.where("not is_order").select("catagory_id", "catagory_name", "event_time")
    return window_join_stream(orders, categories, key_left="catagory", key_right="catagory_id", size_ms=size_ms,
                              delay_ms=delay_ms, how="left").select(
        "order_id", "catagory", "money", "order_time", "catagory_name")
