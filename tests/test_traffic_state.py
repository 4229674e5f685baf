"""Traffic changelog, five-event sums and pair averages over batches cut at odd places."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from trafficlens.streaming.traffic_state import traffic_state_job, traffic_store

EVENTS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, domain string, traffic long"


def test_batches_give_the_results_of_one_pass(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i % 2, i, datetime(2026, 3, 2) + timedelta(seconds=i // 3), rng.choice(["a", "a", "b", None, "A"]),
             rng.choice([None, 7, -3, 1_000])) for i in range(150)]
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    seen, expected = defaultdict(list), set()
    for p, o, _, domain, traffic in rows:
        past = seen[domain]
        past.append(traffic or 0)
        expected.add((p, o, "add", domain, sum(past)))
        if len(past) > 1:
            expected.add((p, o, "retract", domain, sum(past[:-1])))
        if len(past) % 5 == 0:
            expected.add((p, o, "five", domain, sum(past[-5:])))
        if len(past) % 2 == 0:
            expected.add((p, o, "pair", domain, int(sum(past[-2:]) / 2)))

    traffic_store(spark, scratch_dir).create()
    stops = [0, 1, 2, 60, 61, 150]
    for batch_id, (a, b) in enumerate(zip(stops, stops[1:])):
        traffic_state_job(traffic_store(spark, scratch_dir))(spark.createDataFrame(rows[a:b], EVENTS), batch_id)
    found = [tuple(r) for r in traffic_store(spark, scratch_dir).rows().collect()]
    assert len(found) == len(expected) and set(found) == expected
