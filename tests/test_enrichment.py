"""Domain owners, geocoder answers and the IP range join on built rows."""

from __future__ import annotations

import json
import time
from datetime import datetime

from pyspark.sql import functions as F

from trafficlens.functions.ip import ipv4_to_long
from trafficlens.operators.async_lookup import resolve_keys
from trafficlens.operators.range_join import lookup_ranges
from trafficlens.plans.enrichment import (current_owners, geocode_answers, owner_versions,
                                          with_geocode, with_owner, with_owner_as_of)

OWNERS = "domain string, user_id int, updated_at timestamp"
D = datetime(2026, 3, 1)


def test_current_owner_latest_then_largest(spark):
    owners = spark.createDataFrame([
        ("a.test", 5, D), ("a.test", 9, D), ("a.test", 7, datetime(2025, 1, 1)),
        ("A.test", 3, D), ("b.test ", 4, D)], OWNERS)
    events = spark.createDataFrame([("a.test",), ("A.test",), ("b.test",), (None,), ("c",)],
                                   "domain string")
    got = sorted((r.domain or "-", r.owner_id) for r in
                 with_owner(events, current_owners(owners)).collect())
    assert got == [("-", 0), ("A.test", 3), ("a.test", 9), ("b.test", 0), ("c", 0)]


def test_owner_as_of_arrival(spark):
    owners = spark.createDataFrame([
        ("a.test", 1, datetime(2026, 3, 2, 0, 0)), ("a.test", 2, datetime(2026, 3, 2, 12, 0)),
        ("a.test", 3, datetime(2026, 3, 2, 12, 0))], OWNERS)
    events = spark.createDataFrame([
        (1, "a.test", datetime(2026, 3, 1, 23, 0)), (2, "a.test", datetime(2026, 3, 2, 0, 0)),
        (3, "a.test", datetime(2026, 3, 2, 11, 59)), (4, "a.test", datetime(2026, 3, 2, 12, 0)),
        (5, None, datetime(2026, 3, 3))], "n int, domain string, kafka_ts timestamp")
    got = {r.n: r.owner_id for r in with_owner_as_of(events, owner_versions(owners)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 3, 5: 0}


def test_geocode_answers_checked(spark):
    ok = {"status": "1", "regeocode": {"addressComponent": {"province": "P", "city": [],
                                                            "district": "D"}}}
    # made-up geocoder answers: a failure status, a truncated body, two answers for one point
    responses = spark.createDataFrame([
        ("1.0", "2.0", json.dumps(ok)),
        ("1.0", "3.0", '{"status": "0", "info": "INVALID"}'),
        ("1.0", "4.0", '{"status": "1", "regeocode": {"addr'),
        ("5.0", "6.0", json.dumps({"status": "1", "regeocode": {"addressComponent":
                                                                 {"province": "Z"}}})),
        ("5.0", "6.0", json.dumps({"status": "1", "regeocode": {"addressComponent":
                                                                 {"province": "Y"}}})),
        ("", "", json.dumps(ok))], "longitude string, latitude string, response string")
    events = spark.createDataFrame(
        [(1, "1.0", "2.0"), (2, "1.0", "3.0"), (3, "1.0", "4.0"), (4, "5.0", "6.0"),
         (5, "", ""), (6, None, "2.0"), (7, "9.9", "9.9")],
        "n int, longitude string, latitude string")
    got = {r.n: (r.geo_province, r.geo_city, r.geo_district) for r in
           with_geocode(events, geocode_answers(responses)).collect()}
    # the answer with the smaller text wins ('...Y...' < '...Z...')
    assert got == {1: ("P", "", "D"), 2: ("", "", ""), 3: ("", "", ""), 4: ("Y", "", ""),
                   5: ("", "", ""), 6: ("", "", ""), 7: ("", "", "")}


def test_range_join_matches_brute_force(spark):
    ranges = [(0, 65535, "r0"), (65536, 65536 * 3 + 10, "wide"), (16909056, 16909311, "1.2.3.x"),
              (4294967040, 4294967295, "top")]
    rdf = spark.createDataFrame(ranges, "range_start long, range_end long, region string")
    ips = ["0.0.0.1", "0.1.0.0", "0.3.0.10", "0.3.0.11", "1.2.3.4", "1.2.4.0",
           "255.255.255.255", "bad", None]
    pts = spark.createDataFrame([(ip,) for ip in ips], "ip string").withColumn(
        "n", ipv4_to_long(F.col("ip")))
    got = {r.ip: r.region for r in lookup_ranges(pts, "n", rdf, ["region"]).collect()}
    for ip in ips:
        n = None if ip in ("bad", None) else sum(int(p) << (8 * (3 - i))
                                                 for i, p in enumerate(ip.split(".")))
        exp = next((g for s, e, g in ranges if n is not None and s <= n <= e), None)
        assert got[ip] == exp, ip
    plan = lookup_ranges(pts, "n", rdf, ["region"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_hanging_calls_do_not_hold_up_others(spark):
    def service():
        def answer(key):
            if key.startswith("slow"):
                time.sleep(4)
            return key.upper()
        return answer

    keys = [f"slow{i}" for i in range(10)] + [f"key{i}" for i in range(30)]
    found = resolve_keys(spark.createDataFrame([(k,) for k in keys], "k string").coalesce(1), ["k"], service,
                         timeout_s=0.5).collect()
    assert {r.k: r.response for r in found} == {k: None if k.startswith("slow") else k.upper() for k in keys}


def test_all_tasks_share_one_budget_of_calls(spark):
    def service():
        def answer(key):
            begin = time.time()
            time.sleep(0.05)
            return f"{begin} {time.time()}"
        return answer

    keys = spark.range(60).selectExpr("cast(id as string) k").repartition(20)
    for budget in (3, 10):
        spans = [tuple(map(float, r.response.split())) for r in resolve_keys(
            keys, ["k"], service, max_in_flight=budget).collect()]
        assert len(spans) == 60
        assert max(sum(a <= begin < b for a, b in spans) for begin, _ in spans) <= budget
