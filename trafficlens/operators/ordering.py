"""Running aggregates in arrival order, computed without a global sort.

Stream semantics such as watermarks, running sums and row numbers depend on
the order in which rows arrived. A DataFrame has no order, so these operators
take the arrival order explicitly (by default ``kafka_ts, kafka_partition,
kafka_offset``) and evaluate the running aggregate as a distributed prefix
scan:

1. every row falls into an arrival bucket (``kafka_ts`` cut into
   ``grain_seconds`` slices, ten seconds by default: at high rates a bucket
   stays a modest sort, at low rates there are few tiny groups);
2. inside a (key, bucket) group the running value comes from a window
   function ordered by arrival;
3. each (key, bucket) group is reduced to one total, and the totals of all
   earlier buckets of the key are combined by a second, much smaller scan
   (one row per slice of the key; split by hour when there is no key, so the
   buckets of a long span never share one task);
4. the two parts are joined back on (key, bucket).

No step sorts the whole input in one task: the largest group a task sees is
one key's rows within one bucket, or one key's bucket totals (bounded by the
time span, not by the data). A hot key therefore spreads over as many tasks
as it has buckets. Keys that last no longer than a slice themselves need none of
this: with ``whole_keys`` one window per key is enough. Where most keys have few
rows, ``running_count`` can cut only the busy ones (``busy_apart``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import materialize

ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")
SLICE_SECONDS = 10

_BUCKET = "__arrival_bucket"
_KEY = "__scan_key"
_HOUR = "__arrival_hour"
_SLICE, _HOT = "__arrival_slice", "__hot_slice"


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    # sum: NULL only when both parts are NULL, as SQL's running SUM
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def running_aggregate(
    df: DataFrame,
    measures: Mapping[str, tuple[str, Column]],
    *,
    keys: Sequence[str] = (),
    inclusive: bool = True,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    time_col: str = "kafka_ts",
    grain_seconds: int = SLICE_SECONDS,
    buckets_per_group: int = 360,
    bucket: Column | None = None,
    hot_slice_rows: int | None = None,
    whole_keys: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows in arrival order.

    ``measures`` maps an output column to ``(kind, expression)`` where kind is
    ``sum``, ``max`` or ``min``. With ``inclusive`` the row itself counts,
    otherwise only strictly earlier rows do (NULL when there are none).
    ``time_col`` must be a timestamp that never decreases along
    ``order_cols``; it only routes rows to buckets. A different integer
    ``bucket`` expression may be given instead, as long as it never decreases
    along ``order_cols`` within a key. NULL keys form a group.

    With ``hot_slice_rows``, a (key, slice) holding more rows than that (a
    burst) is split further by millisecond of ``time_col``: the hot slices
    are found with one counting pass and joined to the rows, which get
    sub-buckets that still follow arrival order.

    With ``whole_keys``, all rows of a key go through one window. This shuffles
    the rows once, by the keys, and later groupings by the keys need no further
    shuffle. It is meant for keys whose rows lie close together in time, such as
    a domain within a window of a few seconds.
    """
    keys = list(keys)
    frame_end = Window.currentRow if inclusive else -1
    if whole_keys:
        w_key = (Window.partitionBy(*keys).orderBy(*order_cols)
                 .rowsBetween(Window.unboundedPreceding, frame_end))
        return df.withColumns({n: _agg(k, e).over(w_key) for n, (k, e) in measures.items()})
    grain_us = int(grain_seconds * 1_000_000)
    source, sub = df, 1
    if bucket is None:
        bucket = F.expr(f"unix_micros(`{time_col}`) div {grain_us}")
        if hot_slice_rows is not None:
            source, bucket, sub = _split_hot_slices(df, keys, bucket, time_col, grain_us,
                                                    hot_slice_rows)
    buckets_per_group *= sub
    # One struct key: NULL key values compare equal inside a struct, so grouping,
    # windows and joins all hash the same column and the joins reuse the
    # partitioning of the windows instead of re-shuffling the rows.
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    rows = source.withColumns({_KEY: key, _BUCKET: bucket})
    part = [_KEY, _BUCKET]

    # (2) running value within the (key, bucket) group
    w_in = (Window.partitionBy(*part).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    w_all = Window.partitionBy(*part)
    inner = {name: f"__in_{name}" for name in measures}
    total = {name: f"__tot_{name}" for name in measures}
    rows = rows.withColumns({inner[n]: _agg(k, e).over(w_in) for n, (k, e) in measures.items()})
    rows = rows.withColumns({total[n]: _agg(k, e).over(w_all) for n, (k, e) in measures.items()})

    # (3) bucket totals, read off the same windowed rows so the input is
    # shuffled (and computed) once; then exclusive prefixes over buckets
    tot = rows.groupBy(*part).agg(*[F.first(total[n]).alias(total[n]) for n in measures])
    prior = {name: f"__pri_{name}" for name in measures}
    if keys:
        # one key's bucket totals are bounded by the time span (one row per
        # slice), so a single window per key gives the earlier-bucket prefix
        w_key = (Window.partitionBy(_KEY).orderBy(_BUCKET)
                 .rowsBetween(Window.unboundedPreceding, -1))
        tot = tot.select(*part, *[_agg(k, F.col(total[n])).over(w_key).alias(prior[n])
                                  for n, (k, _) in measures.items()])
    else:
        # without keys every bucket shares one group: split it by hour so no
        # task holds all buckets of a long span
        tot = tot.withColumn(_HOUR, F.expr(f"`{_BUCKET}` div {buckets_per_group}"))
        w_bucket = (Window.partitionBy(_KEY, _HOUR).orderBy(_BUCKET)
                    .rowsBetween(Window.unboundedPreceding, -1))
        tot = tot.withColumns({prior[n]: _agg(k, F.col(total[n])).over(w_bucket)
                               for n, (k, _) in measures.items()})
        hours = tot.groupBy(_KEY, _HOUR).agg(
            *[_agg(k, F.col(total[n])).alias(total[n]) for n, (k, _) in measures.items()])
        w_hour = (Window.partitionBy(_KEY).orderBy(_HOUR)
                  .rowsBetween(Window.unboundedPreceding, -1))
        hour_prior = {name: f"__hpri_{name}" for name in measures}
        hours = hours.select(_KEY, _HOUR, *[_agg(k, F.col(total[n])).over(w_hour)
                                            .alias(hour_prior[n])
                                            for n, (k, _) in measures.items()])
        tot = tot.join(hours, on=[_KEY, _HOUR], how="left").select(
            *part, *[_combine(k, F.col(prior[n]), F.col(hour_prior[n])).alias(prior[n])
                     for n, (k, _) in measures.items()])

    # (4) join earlier buckets' totals back to the rows
    out = rows.join(tot, on=part, how="left")
    out = out.withColumns({n: _combine(k, F.col(inner[n]), F.col(prior[n]))
                           for n, (k, _) in measures.items()})
    return out.select(*df.columns, *measures.keys())


def _split_hot_slices(df: DataFrame, keys: list[str], slice_col: Column, time_col: str,
                      grain_us: int, max_rows: int) -> tuple[DataFrame, Column, int]:
    """The rows and a bucket expression that splits (key, slice) groups above ``max_rows``
    rows by millisecond; buckets are ``slice * per_slice + sub``, so their order is kept.

    The hot slices are written first: Spark then knows their size and joins them
    without a shuffle of the rows unless there are very many.
    """
    per_slice = max(grain_us // 1000, 1)
    tag = F.struct(*[F.col(k) for k in keys], slice_col.alias(_BUCKET))
    hot = materialize(df.groupBy(tag.alias(_SLICE)).agg(F.count(F.lit(1)).alias("__n"))
                      .where(F.col("__n") > max_rows).select(_SLICE, F.lit(True).alias(_HOT)), "hot_slices")
    if hot.isEmpty():
        return df, slice_col * per_slice, per_slice
    rows = df.withColumn(_SLICE, tag).join(hot, _SLICE, "left")
    ms = F.expr(f"(unix_micros(`{time_col}`) div 1000) % {per_slice}")
    return rows, slice_col * per_slice + F.when(F.col(_HOT), ms).otherwise(0), per_slice


def _busy(df: DataFrame, keys: Sequence[str]) -> Column:
    """Whether a row's key may hold over half of a shuffle partition's even share of the rows.

    Keys are counted by their hash, in 16 groups per partition, so there are few
    counts however many keys there are. All keys of a busy group count as busy.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(*keys), F.lit(16 * partitions))
    counts = df.groupBy(group.alias("group")).count().collect()
    share = sum(r["count"] for r in counts) / partitions
    return group.isin([r["group"] for r in counts if r["count"] > share / 2])


def running_count(df: DataFrame, out: str, *, keys: Sequence[str] = (),
                  inclusive: bool = True, busy_apart: bool = False, **kwargs) -> DataFrame:
    """Number of rows of the same key up to this row (1-based when inclusive).

    With ``busy_apart``, only keys with very many rows are cut into buckets; the
    rows of any other key go through one window, which saves the bucket totals
    and the join. Finding the busy keys takes a counting pass over ``df`` at once.
    """
    if busy_apart:
        busy = _busy(df, keys)
        others = running_count(df.where(~busy), out, keys=keys, inclusive=inclusive, whole_keys=True)
        return others.unionByName(running_count(df.where(busy), out, keys=keys, inclusive=inclusive, **kwargs))
    res = running_aggregate(df, {out: ("sum", F.lit(1).cast("long"))}, keys=keys,
                            inclusive=inclusive, **kwargs)
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long")))


def prior_max(df: DataFrame, value: Column | str, out: str, *, keys: Sequence[str] = (),
              **kwargs) -> DataFrame:
    """Largest ``value`` among strictly earlier rows (NULL if none)."""
    value = F.col(value) if isinstance(value, str) else value
    return running_aggregate(df, {out: ("max", value)}, keys=keys, inclusive=False, **kwargs)
