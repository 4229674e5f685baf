"""Watermarks of two interleaved inputs, window firing times and as-of lookups.

These operators describe when a streaming window join would act, using only
the arrival order of a bounded table:

* ``two_input_watermarks``: after each arrival, each input's watermark (its
  largest event time so far minus a delay, 0 before any row) and the join
  watermark, the smaller of the two;
* ``first_arrival_reaching``: for each threshold, the first arrival at which
  the join watermark reaches it (when a window ending there fires);
* ``latest_before``: for each lookup point, the latest row of the same key
  that arrived at or before it (a dimension table as it stood then).

All three are distributed scans (``running_aggregate``); an arrival is the
struct ``(kafka_ts, kafka_partition, kafka_offset)``, which orders rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.ordering import ARRIVAL_ORDER, running_aggregate
from trafficlens.operators.windows import HOT_SLICE_ROWS


def arrival_struct() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def two_input_watermarks(rows: DataFrame, is_left: Column, event_col: str, delay_ms: int,
                         prefix: str = "wm", before: tuple[int | None, int | None] = (None, None)
                         ) -> DataFrame:
    """Add ``{prefix}_left``, ``{prefix}_right`` and ``{prefix}_join`` after each arrival.

    Rows of the left input are those where ``is_left``; others are the right
    input. Rows without an event time do not move a watermark. ``before`` has the
    largest event times of each input among rows that arrived earlier.
    """
    ev = F.col(event_col)
    out = running_aggregate(rows, {
        "__max_left": ("max", F.when(is_left, ev)),
        "__max_right": ("max", F.when(~is_left, ev)),
    }, hot_slice_rows=HOT_SLICE_ROWS)
    left, right = (F.coalesce(F.greatest(F.col(c), F.lit(earlier).cast("long")) - F.lit(delay_ms),
                              F.lit(0).cast("long"))
                   for c, earlier in zip(("__max_left", "__max_right"), before))
    return (out.withColumn(f"{prefix}_left", left).withColumn(f"{prefix}_right", right)
               .withColumn(f"{prefix}_join", F.least(left, right))
               .drop("__max_left", "__max_right"))


def first_arrival_reaching(thresholds: DataFrame, threshold_col: str, levels: DataFrame,
                           level_col: str, out: str, grain_ms: int = 1000) -> DataFrame:
    """For each threshold, the first arrival whose level is at or above it.

    ``levels`` has one row per arrival (``kafka_ts, kafka_partition,
    kafka_offset`` and a level that never decreases along arrival order), so
    the first arrival reaching ``t`` is the smallest arrival among levels
    ``>= t``. Thresholds and levels are scanned together in descending level
    order (levels before thresholds on ties) keeping a running minimum of the
    arrival. ``out`` is NULL when no arrival reaches the threshold.
    """
    lv = levels.select(F.col(level_col).alias("__v"), F.lit(0).alias("__kind"),
                       arrival_struct().alias("__arr"),
                       F.lit(None).cast(thresholds.schema[threshold_col].dataType).alias("__t"))
    th = thresholds.select(threshold_col).distinct().select(
        F.col(threshold_col).alias("__v"), F.lit(1).alias("__kind"),
        F.lit(None).cast(lv.schema["__arr"].dataType).alias("__arr"),
        F.col(threshold_col).alias("__t"))
    both = lv.unionByName(th)
    scanned = running_aggregate(
        both, {"__first": ("min", F.col("__arr"))},
        order_cols=[F.col("__v").desc(), F.col("__kind").asc()],
        bucket=-F.floor(F.col("__v") / F.lit(grain_ms)).cast("long"))
    res = scanned.where(F.col("__kind") == 1).select(F.col("__t").alias(threshold_col),
                                                     F.col("__first").alias(out))
    return thresholds.join(res, on=threshold_col, how="left")


def latest_before(points: DataFrame, point_arrival: str, rows: DataFrame, key: str,
                  value: str, out: str) -> DataFrame:
    """For each point, ``value`` of the latest ``rows`` row of the same key that
    arrived at or before the point's arrival (NULL if none).

    ``points`` holds ``key`` and an arrival struct ``point_arrival``; ``rows``
    holds ``key``, ``value`` and the arrival columns. NULL keys match nothing.
    """
    arr_type = rows.select(arrival_struct().alias("a")).schema["a"].dataType
    r = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), arrival_struct().alias("__arr"), F.lit(0).alias("__kind"),
        F.struct(arrival_struct().alias("a"), F.col(value).alias("v")).alias("__val"),
        F.lit(None).cast(arr_type).alias("__pt"))
    val_type = r.schema["__val"].dataType
    p = points.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(point_arrival).alias("__arr"), F.lit(1).alias("__kind"),
        F.lit(None).cast(val_type).alias("__val"), F.col(point_arrival).alias("__pt")).distinct()
    both = r.unionByName(p).withColumns({c: F.col("__arr")[c] for c in ARRIVAL_ORDER})
    scanned = running_aggregate(both, {"__last": ("max", F.col("__val"))}, keys=["__key"],
                                order_cols=[*ARRIVAL_ORDER, "__kind"])
    found = scanned.where(F.col("__kind") == 1).select(
        F.col("__key").alias(key), F.col("__pt").alias(point_arrival),
        F.col("__last")["v"].alias(out))
    return points.join(found, on=[key, point_arrival], how="left")
