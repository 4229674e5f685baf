"""Arrival-order scans against brute-force evaluation on built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trafficlens.operators.lateness import first_arrival_reaching, latest_before
from trafficlens.operators.ordering import prior_max, running_aggregate, running_count

SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, k string, v long"


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        # arrivals spread over several hours so the scan crosses bucket and hour groups;
        # many ties in kafka_ts exercise the partition/offset tie-break
        ts = base + timedelta(milliseconds=rnd.choice([0, 400, 999, 1000, 3_600_000,
                                                       7_300_500]) + (i // 7) * 250)
        key = rnd.choice(["a", "b", None, "a ", "A"])
        val = rnd.choice([None, -3, 0, 5, 17, 10**12])
        rows.append((rnd.randint(0, 3), i, ts, key, val))
    return rows


def _arrival(r):
    return (r[2], r[0], r[1])


def test_running_sum_and_count_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_aggregate(df, {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, keys=["k"])
    out = running_count(out, "n", keys=["k"], inclusive=False)
    got = {r.kafka_offset: (r.s, r.m, r.n) for r in out.collect()}
    for r in rows:
        earlier = [x for x in rows if x[3] == r[3] and _arrival(x) <= _arrival(r)]
        vals = [x[4] for x in earlier if x[4] is not None]
        exp = (sum(vals) if vals else None, max(vals) if vals else None, len(earlier) - 1)
        assert got[r[1]] == exp, r


def test_prior_max_global(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.kafka_offset: r.pm for r in prior_max(df, "v", "pm").collect()}
    for r in rows:
        vals = [x[4] for x in rows if _arrival(x) < _arrival(r) and x[4] is not None]
        assert got[r[1]] == (max(vals) if vals else None)


def test_partition_count_does_not_change_results(spark):
    rows = _rows(200, seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    a = {r.kafka_offset: r.s for r in
         running_aggregate(df.repartition(1), {"s": ("sum", F.col("v"))}, keys=["k"]).collect()}
    b = {r.kafka_offset: r.s for r in
         running_aggregate(df.repartition(13), {"s": ("sum", F.col("v"))}, keys=["k"]).collect()}
    assert a == b


def test_first_arrival_reaching(spark):
    rows = _rows(150, seed=5)
    # a level that never decreases along arrival order
    ordered = sorted(rows, key=_arrival)
    level, levels = 0, []
    for i, r in enumerate(ordered):
        level += (i % 3 == 0)
        levels.append((r[0], r[1], r[2], level))
    lv = spark.createDataFrame(levels, "kafka_partition int, kafka_offset long, "
                                       "kafka_ts timestamp, lvl long")
    th = spark.createDataFrame([(t,) for t in (-1, 0, 1, 5, 25, 50, 51, 10**6)], "t long")
    got = {r.t: r.first for r in first_arrival_reaching(th, "t", lv, "lvl", "first").collect()}
    for t in (-1, 0, 1, 5, 25, 50, 51, 10**6):
        hit = [x for x in levels if x[3] >= t]
        exp = min(((x[2], x[0], x[1]) for x in hit), default=None)
        got_t = got[t]
        assert (None if got_t is None else (got_t.kafka_ts, got_t.kafka_partition,
                                            got_t.kafka_offset)) == exp


def test_latest_before(spark):
    base = datetime(2026, 3, 2)
    dim = spark.createDataFrame(
        [(0, 1, base, 7, "x1"), (0, 2, base + timedelta(seconds=5), 7, "x2"),
         (1, 1, base + timedelta(seconds=5), 8, "y1"), (0, 3, base, None, "nokey")],
        "kafka_partition int, kafka_offset long, kafka_ts timestamp, id int, name string")
    pts = spark.createDataFrame(
        [(7, (base, 0, 1)), (7, (base + timedelta(seconds=5), 0, 2)),
         (7, (base + timedelta(seconds=4), 9, 9)), (8, (base, 0, 0)), (None, (base, 0, 9))],
        "id int, at struct<kafka_ts:timestamp, kafka_partition:int, kafka_offset:long>")
    got = sorted((r.id, r.at.kafka_offset, r.name)
                 for r in latest_before(pts, "at", dim, "id", "name", "name").collect()
                 if r.id is not None)
    assert got == [(7, 1, "x1"), (7, 2, "x2"), (7, 9, "x1"), (8, 0, None)]


def test_hot_slices_split_keep_results(spark):
    rows = _rows(300, seed=13)
    df = spark.createDataFrame(rows, SCHEMA)
    plain = {r.kafka_offset: (r.s, r.n) for r in running_count(
        running_aggregate(df, {"s": ("sum", F.col("v"))}, keys=["k"]), "n", keys=["k"]).collect()}
    split = {r.kafka_offset: (r.s, r.n) for r in running_count(
        running_aggregate(df, {"s": ("sum", F.col("v"))}, keys=["k"], hot_slice_rows=3),
        "n", keys=["k"], hot_slice_rows=3).collect()}
    assert split == plain
    g_plain = {r.kafka_offset: r.pm for r in prior_max(df, "v", "pm").collect()}
    g_split = {r.kafka_offset: r.pm for r in prior_max(df, "v", "pm", hot_slice_rows=2).collect()}
    assert g_split == g_plain
