"""Point-in-range lookup as an equi-join on a prefix bucket.

A plain ``value BETWEEN start AND end`` join has no equality key, so Spark
would evaluate it as a nested loop. Instead each range is exploded into the
fixed-width buckets (``value >> shift``) it overlaps, the point is given its
own bucket, and the join is an equi-join on the bucket followed by the range
check. Ranges must not overlap, so a point matches at most one range and the
join never multiplies rows. With ``shift = 16`` (/16 prefixes for IPv4) all
ranges together explode to at most 65,536 + (number of ranges) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.broadcast import broadcast_if_small


def lookup_ranges(points: DataFrame, value_col: str, ranges: DataFrame, payload: Sequence[str],
                  *, start_col: str = "range_start", end_col: str = "range_end",
                  shift: int = 16, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left-join each point to the range holding ``value_col`` (NULL payload if none)."""
    exploded = ranges.select(
        F.explode(F.sequence(F.shiftright(F.col(start_col), shift),
                             F.shiftright(F.col(end_col), shift))).alias("__bucket"),
        F.col(start_col).alias("__start"), F.col(end_col).alias("__end"),
        *[F.col(c).alias(f"__p_{c}") for c in payload])
    side, _ = broadcast_if_small(exploded, max_broadcast_rows)
    pts = points.withColumn("__pbucket", F.shiftright(F.col(value_col), shift))
    cond = ((pts["__pbucket"] == side["__bucket"])
            & (F.col(value_col) >= side["__start"]) & (F.col(value_col) <= side["__end"]))
    joined = pts.join(side, on=cond, how="left")
    return joined.select(*points.columns, *[F.col(f"__p_{c}").alias(c) for c in payload])
