"""Epoch-aligned event-time windows with watermark-based late-row handling.

A streaming engine with a bounded-disorder watermark assigns each arriving
row to its windows and ignores the row for every window that the watermark
has already closed. These operators reproduce that rule on a bounded table:

* the watermark seen by a row is the largest event time among rows that
  arrived before it, minus the allowed disorder (``prior_max`` in arrival
  order, computed as a distributed scan);
* a window ``[start, end)`` is closed for the row when ``end - 1 ms`` is at
  or below that watermark.

Most rows need no exact watermark for that. The largest event times before and
within a slice of a second bound what its rows can have seen; if no window ends
between the two, all of them decide alike (``with_deciding_watermark``). Only the
other slices are sorted.

Windows are half-open, aligned to the Unix epoch, and in milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.ordering import ARRIVAL_ORDER, prior_max, running_aggregate
from trafficlens.session import materialize

WATERMARK = "watermark_before"
# A watermark scan sees every row, so a burst of arrivals lands in one slice;
# slices above this many rows are split by millisecond.
HOT_SLICE_ROWS = 5_000_000
# Slices of a second whose summary is sent to every task: three weeks, about 50 MB.
MAX_SLICES = 2_000_000


def floor_to(ms: Column, step_ms: int) -> Column:
    """Start of the epoch-aligned ``step_ms`` interval holding ``ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


def ts_floor(ts: Column, step_seconds: int) -> Column:
    """Start of the epoch-aligned interval of a timestamp, as a timestamp."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_seconds * 1_000_000)))


def window_starts(ms: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the starts of every window holding ``ms`` (one when tumbling)."""
    slide = slide_ms or size_ms
    if size_ms % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = floor_to(ms, slide)
    if slide == size_ms:
        return F.array(last)
    first = last - F.lit(size_ms - slide)
    return F.sequence(first, last, F.lit(slide).cast("long"))


def with_watermark_before(df: DataFrame, event_col: str = "event_ms", *,
                          out: str = WATERMARK, **order_kwargs) -> DataFrame:
    """Largest event time of strictly earlier arrivals (NULL for the first)."""
    order_kwargs.setdefault("hot_slice_rows", HOT_SLICE_ROWS)
    return prior_max(df, F.col(event_col), out, **order_kwargs)


def arrival_slices(df: DataFrame, event_col: str, step_ms: int, delay_ms: int, slice_ms: int) -> DataFrame:
    """What the rows of each slice of arrivals can have seen when they arrived.

    ``before`` is the largest event time of all earlier slices, NULL if none.
    ``undecided`` tells that a window may have closed between rows of the slice: it
    has several, and a multiple of ``step_ms`` lies between the watermarks before and after it.
    """
    tops = df.groupBy(F.expr(f"unix_millis(kafka_ts) div {slice_ms}").alias("slice")).agg(
        F.max(event_col).alias("top"), F.count(F.lit(1)).alias("rows"))
    tops = running_aggregate(tops, {"before": ("max", F.col("top"))}, inclusive=False, order_cols=["slice"],
                             bucket=F.expr("slice div 3600"))

    def closed(latest: Column) -> Column:
        return F.floor((latest - delay_ms + 1) / F.lit(step_ms))

    same = closed(F.greatest("before", "top")) == closed(F.col("before"))
    undecided = (F.col("rows") > 1) & ~F.coalesce(same, F.lit(False))
    return tops.select("slice", "before", "rows", undecided.alias("undecided"))


def with_deciding_watermark(df: DataFrame, event_col: str = "event_ms", *, step_ms: int, delay_ms: int = 0,
                            slice_ms: int = 1_000, max_slices: int = MAX_SLICES) -> DataFrame:
    """Add WATERMARK, a largest earlier event time that closes the same windows as the exact one.

    Window ends must be multiples of ``step_ms``. Rows of slices in which no window
    can close take what came before the slice and stay where they are. Only rows of
    the others are shuffled and sorted by arrival. An input that spans more than
    ``max_slices`` slices gets the exact scan of all rows. Event times must not be NULL.
    """
    slices = materialize(arrival_slices(df, event_col, step_ms, delay_ms, slice_ms), "arrival_slices")
    count, burst = slices.agg(F.count(F.lit(1)), F.max(F.when(F.col("undecided"), F.col("rows")))).first()
    if count > max_slices:
        return with_watermark_before(df, event_col)
    rows = df.withColumn("slice", F.expr(f"unix_millis(kafka_ts) div {slice_ms}")).join(
        F.broadcast(slices.drop("rows")), "slice")
    settled = rows.where(~F.col("undecided")).select(*df.columns, F.col("before").alias(WATERMARK))
    if burst is None:
        return settled
    seen = "__seen"
    if burst > HOT_SLICE_ROWS:
        # too many rows for one task: sort them by millisecond
        rest = prior_max(rows.where("undecided"), event_col, seen, keys=["slice"], bucket=F.unix_millis("kafka_ts"))
    else:
        earlier = Window.partitionBy("slice").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        rest = rows.where("undecided").withColumn(seen, F.max(event_col).over(earlier))
    return settled.unionByName(rest.select(*df.columns, F.greatest("before", seen).alias(WATERMARK)))


def on_time_windows(df: DataFrame, *, event_col: str = "event_ms", size_ms: int,
                    slide_ms: int | None = None, delay_ms: int = 0,
                    watermark_col: str | None = None) -> DataFrame:
    """One row per (input row, window it is counted in).

    Adds ``window_start_ms`` and ``window_end_ms``. A row is left out of a
    window whose ``end - 1`` is at or below the watermark when it arrives.
    Rows with a NULL event time are dropped. When ``watermark_col`` is given
    it already holds the prior maximum event time for each row.
    """
    rows = df.where(F.col(event_col).isNotNull())
    if watermark_col is None:
        rows = with_deciding_watermark(rows, event_col, step_ms=slide_ms or size_ms, delay_ms=delay_ms)
        watermark_col = WATERMARK
    rows = rows.withColumn("window_start_ms",
                           F.explode(window_starts(F.col(event_col), size_ms, slide_ms)))
    rows = rows.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    wm = F.col(watermark_col) - F.lit(delay_ms)
    return rows.where(F.col(watermark_col).isNull() | (F.col("window_end_ms") - 1 > wm))


def late_rows(df: DataFrame, *, event_col: str = "event_ms", size_ms: int,
              delay_ms: int = 0) -> DataFrame:
    """Rows with their tumbling window and ``is_late``: it was already closed when they arrived."""
    rows = with_deciding_watermark(df.where(F.col(event_col).isNotNull()), event_col, step_ms=size_ms,
                                   delay_ms=delay_ms)
    start = floor_to(F.col(event_col), size_ms)
    closed = (start + F.lit(size_ms) - 1) <= (F.col(WATERMARK) - F.lit(delay_ms))
    return rows.withColumn("window_start_ms", start).withColumn("is_late", F.coalesce(closed, F.lit(False)))


def event_time_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], *,
                         size_ms: int, slide_ms: int | None = None, delay_ms: int = 0,
                         event_col: str = "event_ms") -> DataFrame:
    """Aggregate on-time rows per (keys, window); adds window start/end timestamps."""
    rows = on_time_windows(df, event_col=event_col, size_ms=size_ms, slide_ms=slide_ms,
                           delay_ms=delay_ms)
    out = rows.groupBy(*keys, "window_start_ms").agg(*aggs)
    return (out.withColumn("window_start", F.timestamp_millis("window_start_ms"))
               .withColumn("window_end", F.timestamp_millis(F.col("window_start_ms") + size_ms))
               .drop("window_start_ms"))
