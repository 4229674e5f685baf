"""The order enrichment as a stream that can be stopped at any record and started again.

Windows and watermarks span all categories, so what is waiting is kept in tables
rather than per key: each micro-batch continues from the tables that the one before
it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.order_enrichment import Rules, Waiting, enrich_step, still_needed
from trafficlens.plans.orders import decode_changes
from trafficlens.session import materialize
from trafficlens.streaming.store import BatchStore

NAMED_ORDERS = ("order_id string, id int, catagory int, money decimal(18,2), order_time long, catagory_name string, "
                "route string, attempt int")


def order_store(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, folder, NAMED_ORDERS)


def order_enrichment_job(store: BatchStore, rules: Rules = Rules()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that names the orders of a change topic.

    Batches have to follow each other in arrival order; where one ends makes no
    difference to the rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        last, attempt, times = store.last()
        if batch_id <= last or batch.isEmpty():
            return
        before = attempt and Waiting(store.state(attempt, "orders"), store.state(attempt, "categories"), **times)
        # several passes follow, so the texts are decoded once and not in each
        changes = materialize(decode_changes(batch), "changes")
        event = F.col("event_ms")
        latest = changes.agg(F.max(F.when(F.col("is_order"), event)).alias("order_ms"),
                             F.max(F.when(~F.col("is_order"), event)).alias("category_ms")).first().asDict()
        times = {name: max((ms for ms in (latest[name], times.get(name)) if ms is not None), default=None)
                 for name in latest}
        watermark = min(0 if ms is None else ms - rules.delay_ms for ms in times.values())

        rows, orders, categories = enrich_step(changes, before, rules)
        store.finish(batch_id, rows, {"orders": orders,
                                      "categories": still_needed(categories, watermark, rules.size_ms)}, times)

    return run
