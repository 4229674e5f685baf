"""The order enrichment as a stream, stopped at chosen places, against the batch job."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trafficlens.plans.orders import decode_changes, enrich_orders
from trafficlens.streaming.order_enrichment import order_enrichment_job, order_store

RECORDS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Made-up changes: about a second apart, some late, with names that come after their orders,
    repeated orders, several names in one window and values that are no changes."""
    rng, rows = random.Random(7), []
    for i in range(80):
        ms = max(0, i * 1_200 + rng.choice([0, 0, 500, -1_500, -6_000, -30_000]))
        if i % 7 in (2, 3):
            change = {"table": "catagory", "data": {"catagory_id": rng.randint(1, 3 if i < 50 else 6),
                                                    "catagory_name": f"name {i}", "catagory_time": ms}}
        else:
            change = {"table": "order_info", "data": {"id": i, "order_id": f"o{i // 2}", "money": i / 4,
                                                      "catagory": rng.randint(1, 6), "order_time": ms}}
        value = None if i == 40 else "{" if i == 41 else json.dumps(change)
        rows.append((i % 3, i, datetime(2026, 3, 2) + timedelta(milliseconds=400 * i), value))
    return rows


@pytest.fixture(scope="module")
def expected(spark, records) -> Counter:
    found = Counter(map(tuple, enrich_orders(decode_changes(spark.createDataFrame(records, RECORDS))).collect()))
    assert {r[6] for r in found} == {"window", "late", "retry"}
    return found


@pytest.mark.parametrize("stops", [[0, 1, 37, 80], [0, 20, 20, 42, 80]])
def test_stops_do_not_change_the_rows(spark, scratch_dir, records, expected, stops):
    order_store(spark, scratch_dir).create()
    for batch_id, (a, b) in enumerate(zip(stops, stops[1:])):
        order_enrichment_job(order_store(spark, scratch_dir))(spark.createDataFrame(records[a:b], RECORDS), batch_id)
    assert Counter(map(tuple, order_store(spark, scratch_dir).rows().collect())) == expected


def test_a_batch_that_failed_or_comes_again_counts_once(spark, scratch_dir, records, expected):
    store = order_store(spark, scratch_dir).create()
    job = order_enrichment_job(store)
    parts = [spark.createDataFrame(records[a:b], RECORDS) for a, b in ((0, 30), (30, 55), (55, 80))]
    job(parts[0], 0)
    # a run that wrote its rows but was stopped before it was done
    spark.read.parquet(f"{scratch_dir}/rows").withColumns({"written_by": F.lit("stopped")}) \
        .write.mode("append").parquet(f"{scratch_dir}/rows")
    job(parts[1], 1)
    job(parts[1], 1)
    job(parts[2], 2)
    assert Counter(map(tuple, order_store(spark, scratch_dir).rows().collect())) == expected
    last, attempt, _ = store.last()
    assert last == 2 and store.done().count() == 3
    # closed windows leave each category's latest row and no more
    assert store.state(attempt, "categories").count() < 15
    assert store.state(attempt, "orders").where("attempt = 0").count() < 20
