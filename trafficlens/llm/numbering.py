"""Numbering the rows of groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, keys: list[str], blocks: Column, order: str,
                  tie: str, name: str = "position") -> DataFrame:
    """Add a gapless number from 0 to the rows of each group, in a fixed random order.

    ``order`` holds an evenly spread 64-bit hash, ``tie`` settles equal hashes.
    A group is cut into ``blocks`` ranges of the hash, which are sorted apart;
    the sizes of the blocks before it give each block its first number.
    Keys must not be null. Clashing names: ``_block`` and ``_before`` are reserved.
    """
    # the upper 31 bits place a row in a range; they are spread as evenly as the hash itself
    place = F.shiftrightunsigned(F.col(order), 33)
    rows = rows.withColumn("_block", F.floor(place * blocks / F.lit(float(1 << 31))).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(*keys, "_block").agg(F.count("*").alias("_rows"))
             .select(*keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_block").orderBy(order, tie)
    return (rows.join(sizes, [*keys, "_block"])
            .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_block", "_before"))
