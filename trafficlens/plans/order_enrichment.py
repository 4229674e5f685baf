"""Naming orders by their category, step by step through a change stream.

A step takes the changes that arrived since the last one, with what was left
waiting then: orders whose window or next retry is still to come, and category
rows. One step over a whole table and many steps over its parts give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.lateness import (arrival_struct, first_arrival_reaching, latest_before,
                                            two_input_watermarks)
from trafficlens.operators.ordering import ARRIVAL_ORDER
from trafficlens.operators.windows import floor_to
from trafficlens.session import materialize

ORDER_COLUMNS = ["order_id", "id", "catagory", "money", "order_time"]
ENRICHED_COLUMNS = [*ORDER_COLUMNS, "catagory_name", "route", "attempt"]


@dataclass
class Rules:
    """Window size, allowed disorder, and how often and when an unmatched order is looked up again."""

    size_ms: int = 10_000
    delay_ms: int = 2_000
    retries: int = 4
    retry_every_ms: int = 10_000


@dataclass
class Waiting:
    """What a step leaves for the next one.

    ``orders`` has a row for each order whose window hasn't fired (attempt 0) and for
    each retry to come, with ``due_ms``, the watermark that it waits for. ``categories``
    has category rows with window and arrival. The two times are the largest of each
    input so far, None before any row.
    """

    orders: DataFrame
    categories: DataFrame
    order_ms: int | None = None
    category_ms: int | None = None


def enrich_step(changes: DataFrame, before: Waiting | None = None, rules: Rules = Rules()
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows that fall due while ``changes`` arrive, the orders that go on waiting, and all category rows.

    * ``window``: when an order's window fires (the join watermark first
      reaches its last millisecond), one row per category row of the same id
      in that window that arrived before; with none, one unnamed row.
    * ``late``: an order arriving after the order watermark passed its
      window is named from the category table as it stands on arrival.
    * ``retry``: an unmatched order is looked up again, due when windows ending
      ``retry_every_ms`` apart would fire (``attempt`` 1, 2...), each time named
      from the table as it stands then.
    """
    rows = two_input_watermarks(changes, F.col("is_order"), "event_ms", rules.delay_ms,
                                before=(before.order_ms, before.category_ms) if before else (None, None))
    start = floor_to(F.col("event_ms"), rules.size_ms)
    rows = materialize(rows.withColumns({"window_start_ms": start, "due_ms": start + rules.size_ms - 1,
                                         "arrival": arrival_struct()}), "order_changes")
    # the join watermark never decreases, so only the first arrival at each of
    # its values can be the first to reach a threshold
    levels = rows.groupBy("wm_join").agg(F.min("arrival").alias("first")).select("wm_join", "first.*")

    orders = rows.where("is_order")
    is_late = F.col("wm_left") >= F.col("due_ms")
    waiting = orders.where(~is_late).select(*ORDER_COLUMNS, "arrival", F.lit(0).alias("attempt"), "due_ms")
    categories = rows.where("not is_order").select(
        F.col("catagory_id").alias("catagory"), "catagory_name", "window_start_ms", "arrival")
    tries = None
    if before:
        waiting = waiting.unionByName(before.orders.where("attempt = 0"))
        tries = before.orders.where("attempt > 0")
        categories = categories.unionByName(before.categories)

    def later(attempt: F.Column) -> F.Column:
        return F.greatest(attempt - 1, F.lit(0)) * F.lit(rules.retry_every_ms)

    # first arrival of this step that each awaited watermark is reached at
    awaited = waiting.select(F.explode(F.sequence(F.lit(1), F.lit(max(rules.retries, 1)))).alias("attempt"), "due_ms") \
        .select((F.col("due_ms") + later(F.col("attempt"))).alias("due_ms"))
    if tries is not None:
        awaited = awaited.unionByName(tries.select("due_ms"))
    fired = first_arrival_reaching(awaited.distinct(), "due_ms", levels, "wm_join", "fired_at")
    fired = materialize(fired.where(F.col("fired_at").isNotNull()), "fired_windows")

    closed = waiting.join(fired, "due_ms").withColumn("window_start_ms", F.col("due_ms") + 1 - rules.size_ms)
    pairs = closed.alias("o").join(categories.alias("c"), on=[
        F.col("o.catagory") == F.col("c.catagory"), F.col("o.window_start_ms") == F.col("c.window_start_ms"),
        F.col("c.arrival") < F.col("o.fired_at")])
    matched = pairs.select(*[F.col(f"o.{c}") for c in ORDER_COLUMNS], "c.catagory_name",
                           F.lit("window").alias("route"), F.lit(0).alias("attempt"))
    unmatched = closed.join(pairs.select("o.arrival"), "arrival", "left_anti")
    unnamed = unmatched.select(*ORDER_COLUMNS, F.lit(None).cast("string").alias("catagory_name"),
                               F.lit("window").alias("route"), F.lit(0).alias("attempt"))

    retried = unmatched.select(*ORDER_COLUMNS, "arrival", "due_ms", F.explode(
        F.sequence(F.lit(1), F.lit(rules.retries))).alias("attempt"))
    retried = retried.withColumn("due_ms", F.col("due_ms") + later(F.col("attempt")))
    tries = retried if tries is None else retried.unionByName(tries)
    due = tries.join(fired.withColumnRenamed("fired_at", "at"), "due_ms")
    late = orders.where(is_late).select(*ORDER_COLUMNS, F.col("arrival").alias("at"))

    # one as-of lookup serves both paths: the category table as it stood when
    # each retry fired or each late order arrived
    lookups = due.select("catagory", "at").unionByName(late.select("catagory", "at")).distinct()
    known = categories.select("catagory", "catagory_name", *[F.col(f"arrival.{c}") for c in ARRIVAL_ORDER])
    names = latest_before(lookups, "at", known, "catagory", "catagory_name", "catagory_name")
    names = materialize(names.where(F.col("catagory_name").isNotNull()), "order_names")
    named = [found.join(names, ["catagory", "at"], "left").select(*ORDER_COLUMNS, "catagory_name", route, attempt)
             for found, route, attempt in (
                 (due, F.lit("retry").alias("route"), F.col("attempt")),
                 (late, F.lit("late").alias("route"), F.lit(0).alias("attempt")))]

    out = matched.unionByName(unnamed).unionByName(named[0]).unionByName(named[1]).select(*ENRICHED_COLUMNS)
    still = waiting.unionByName(tries).join(fired, "due_ms", "left_anti")
    return out, still, categories


def still_needed(categories: DataFrame, watermark_ms: int, size_ms: int) -> DataFrame:
    """Category rows that later steps can ask for: those of open windows, and each category's latest."""
    latest = categories.groupBy("catagory").agg(F.max("arrival").alias("latest"))
    is_open = F.coalesce(F.col("window_start_ms") + size_ms - 1 > watermark_ms, F.lit(False))
    return (categories.join(latest, "catagory").where(is_open | (F.col("arrival") == F.col("latest")))
            .drop("latest"))
