"""Event-time windows with late-row handling, against brute force."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trafficlens.operators import windows
from trafficlens.operators.windows import event_time_aggregate, late_rows

SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, event_ms long, k string, v long"


def _rows(n=300, seed=1):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 2)
    t0 = 1_772_409_600_000
    rows = []
    for i in range(n):
        arrival = base + timedelta(milliseconds=i * 700)
        lag = rnd.choice([0, 0, 100, 900, 4_000, 12_000, 60_000])
        ev = t0 + i * 700 - lag if rnd.random() > 0.05 else None
        rows.append((rnd.randint(0, 2), i, arrival, ev, rnd.choice(["a", "b", None]),
                     rnd.choice([1, 2, None])))
    return rows


def _brute(rows, size, slide, delay):
    out = Counter()
    seen = []
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if r[3] is None:
            continue
        wm = max(seen) if seen else None
        seen.append(r[3])
        last = r[3] - r[3] % slide
        for start in range(last - size + slide, last + 1, slide):
            if wm is None or start + size - 1 > wm - delay:
                out[(r[4], start)] += r[5] or 0
    return out


def test_sliding_sum_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for size, slide, delay in [(5000, 5000, 0), (5000, 5000, 5000), (6000, 2000, 0),
                               (60000, 10000, 0)]:
        res = event_time_aggregate(df, ["k"], [F.sum(F.coalesce("v", F.lit(0))).alias("s")],
                                   size_ms=size, slide_ms=slide, delay_ms=delay)
        got = Counter({(r.k, int(r.window_start.timestamp() * 1000)): r.s
                       for r in res.collect()})
        exp = _brute(rows, size, slide, delay)
        assert got == +exp or got == exp, (size, slide, delay)


def test_deciding_watermark_closes_the_same_windows(spark, monkeypatch):
    # whole bursts arrive in one millisecond, and the first event time lies ahead of most others
    rnd, base, t0 = random.Random(3), datetime(2026, 3, 2), 1_772_409_600_000
    rows = [(rnd.randint(0, 2), i, base + timedelta(milliseconds=i // 9 * 400),
             t0 + i // 9 * 400 + (7_000 if i == 0 else -rnd.choice([0, 30, 900, 5_000, 70_000])), "a", 1)
            for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r.kafka_offset: r[windows.WATERMARK] for r in windows.with_watermark_before(df).collect()}
    for hot, most in ((10**6, 10**6), (3, 10**6), (10**6, 5)):
        monkeypatch.setattr(windows, "HOT_SLICE_ROWS", hot)
        for step, delay in ((5_000, 0), (2_000, 5_000), (60_000, 100)):
            found = windows.with_deciding_watermark(df, step_ms=step, delay_ms=delay, max_slices=most).collect()
            assert len(found) == len(rows)
            for r in found:
                seen, true = r[windows.WATERMARK], exact[r.kafka_offset]
                ends = range(r.event_ms // step * step + step, r.event_ms + 70_000 + step, step)
                assert [seen is None or e - 1 > seen - delay for e in ends] == [
                    true is None or e - 1 > true - delay for e in ends]


def test_only_slices_with_a_closing_window_are_sorted(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.01/access_events.parquet").where("event_ms is not null")
    found = windows.arrival_slices(events, "event_ms", 60_000, 0, 1_000)
    total, undecided = found.agg(F.sum("rows"), F.sum(F.when(F.col("undecided"), F.col("rows")))).first()
    plan = windows.with_deciding_watermark(events, step_ms=60_000)._jdf.queryExecution().optimizedPlan().toString()
    assert total == events.count() and 0 < undecided < total / 10
    # the branch of settled rows has neither window nor shuffle
    assert plan.startswith("Union") and plan.count("Window [") == 1


def test_late_and_on_time_partition_the_rows(spark):
    rows = _rows(200, seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = late_rows(df, size_ms=5000).collect()
    assert len(flagged) == sum(1 for r in rows if r[3] is not None)
    late = {r.kafka_offset for r in flagged if r.is_late}
    seen, exp = [], set()
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if r[3] is None:
            continue
        if seen and r[3] - r[3] % 5000 + 4999 <= max(seen):
            exp.add(r[1])
        seen.append(r[3])
    assert late == exp and late
