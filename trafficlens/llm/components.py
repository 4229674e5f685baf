"""Connected components of links that may number more than one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Find the smallest id reachable from each id of the links ``a, b``.

    Each step ties every node's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them, until nothing changes: then all
    links lead straight to the smallest id. The steps are a few joins of links
    with one row per node, so a node with many links is no burden, and each step
    is written out, so lost executors cost no more than the current step.

    Returns ``id, component``; ids without a link to another id are left out.
    """
    links = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    # number and combined hash of the links, to see without a join whether a step changed any
    state = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    before = links.agg(*state).first()
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a").filter("b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("m").alias("b")).distinct())
        links = materialize(small, "links")
        after = links.agg(*state).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
