"""Each domain's traffic changelog, five-event sums and pair averages from one restartable stream.

A batch numbers its rows per domain with a distributed scan, so a domain with most of
the traffic is no burden. Between batches a domain keeps four numbers: how many events
it had, their sum, and the sums of the groups of five and of two that are not full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.ordering import running_aggregate
from trafficlens.operators.windows import HOT_SLICE_ROWS
from trafficlens.session import materialize
from trafficlens.streaming.store import BatchStore

RESULTS = "kafka_partition int, kafka_offset long, output string, domain string, value long"
#: Names of the results of full groups, with the group's size.
GROUPS = {"five": 5, "pair": 2}
STATE = "domain string, n long, total long, " + ", ".join(f"{name} long" for name in GROUPS)


def traffic_store(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, folder, RESULTS)


def traffic_step(events: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results of the events that arrived since the last step, and each domain's numbers after them.

    * ``add``: the domain's traffic up to the event; ``retract``: the figure that it
      replaces, from the second event on;
    * ``five``: the traffic of each five successive events; ``pair``: half of that of
      each two, truncated toward zero. Both stand at the group's last event.

    NULL traffic counts 0, NULL domains form one group.
    """
    domain = F.struct("domain").alias("key")
    rows = running_aggregate(
        events.select("kafka_partition", "kafka_offset", "kafka_ts", "domain",
                      F.coalesce("traffic", F.lit(0)).cast("long").alias("traffic")),
        {"nth": ("sum", F.lit(1).cast("long")), "sum_here": ("sum", F.col("traffic"))},
        keys=["domain"], hot_slice_rows=HOT_SLICE_ROWS)
    old = before.select(domain, F.struct(*[c for c in before.columns if c != "domain"]).alias("old"))
    rows = rows.select("*", domain).join(old, "key", "left")

    def earlier(name: str) -> Column:
        return F.coalesce(F.col(f"old.{name}"), F.lit(0).cast("long"))

    rows = materialize(rows.select(
        "key", "kafka_partition", "kafka_offset", "domain", "traffic", "old",
        (F.col("nth") + earlier("n")).alias("n"),
        (F.col("sum_here") + earlier("total")).alias("total")), "traffic_rows")

    place = ["kafka_partition", "kafka_offset"]
    results = rows.select(*place, "domain", F.explode(F.array(
        F.struct(F.lit("add").alias("output"), F.col("total").alias("value")),
        F.struct(F.lit("retract").alias("output"),
                 F.when(F.col("n") > 1, F.col("total") - F.col("traffic")).alias("value")))).alias("r")) \
        .select(*place, "r.output", "domain", "r.value").where("value is not null")

    after = rows.groupBy("key").agg(F.max("n").alias("n"), F.max_by("total", "n").alias("total"))
    for name, size in GROUPS.items():
        number = F.expr(f"(n - 1) div {size}")
        # the part of a group that came with earlier batches is in the state
        opened = F.max(F.when(F.expr(f"coalesce(old.n, 0) % {size} > 0") & (number == F.expr(f"old.n div {size}")),
                              F.col(f"old.{name}")))
        groups = rows.groupBy("key", number.alias("number")).agg(
            F.max("n").alias("last"), F.max_by(F.struct(*place), "n").alias("at"),
            (F.sum("traffic") + F.coalesce(opened, F.lit(0))).alias("value"))
        full = F.col("last") % size == 0
        value = F.col("value") if name == "five" else F.expr("value div 2")
        results = results.unionByName(groups.where(full).select(
            "at.*", F.lit(name).alias("output"), "key.domain", value.alias("value")))
        after = after.join(groups.where(~full).select("key", F.col("value").alias(name)), "key", "left")
    after = after.select("key.domain", "n", "total", *[F.coalesce(name, F.lit(0)).alias(name) for name in GROUPS])
    quiet = old.join(after.select(domain), "key", "left_anti").select("key.domain", "old.*")
    return results, after.unionByName(quiet)


def traffic_state_job(store: BatchStore) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function over access events; batches have to follow each other in arrival order."""
    def run(batch: DataFrame, batch_id: int) -> None:
        last, attempt, _ = store.last()
        if batch_id <= last or batch.isEmpty():
            return
        before = store.state(attempt, "domains") if attempt else batch.sparkSession.createDataFrame([], STATE)
        results, domains = traffic_step(batch, before)
        store.finish(batch_id, results, {"domains": domains})

    return run
