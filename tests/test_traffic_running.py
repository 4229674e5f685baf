"""Keyed running jobs over web access events: results on built rows, and how often rows are shuffled."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from trafficlens.plans import traffic_running

SCHEMA = ("kafka_partition int, kafka_offset long, kafka_ts timestamp, domain string, "
          "client_ip string, traffic long")


def _events(n=600, seed=5):
    """Events of a few domains over some minutes, with NULLs, equal arrival times and repeated rows."""
    rnd = random.Random(seed)
    base = datetime(2026, 3, 2)
    rows = [(rnd.randint(0, 2), i, base + timedelta(milliseconds=500 * (i // 3) + rnd.choice([0, 0, 70_000])),
             rnd.choice(["a", "a", "a", "A", "a ", "", None]), rnd.choice(["10.0.0.1", "10.0.0.2", None]),
             rnd.choice([None, 0, -3, 8, 10**12])) for i in range(n)]
    return rows + rows[::50]


def _arrival(row):
    return row[2], row[0], row[1]


@pytest.fixture()
def store(spark, scratch_dir):
    def stored(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/access_events.parquet")
        return scratch_dir

    return stored


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.mark.parametrize(("window_seconds", "every"), [(5, 3), (5, 1), (60, 3)])
def test_trigger_sums_match_brute_force(spark, store, window_seconds, every):
    rows = _events()
    groups = defaultdict(list)
    for r in sorted(rows, key=_arrival):
        second = int((r[2] - datetime(2026, 3, 2)).total_seconds())
        groups[r[3], datetime(2026, 3, 2) + timedelta(seconds=second - second % window_seconds)].append(r[5])
    expected = {(*key, i // every + 1, len(v[i:i + every]), _total(v[i:i + every]))
                for key, v in groups.items() for i in range(0, len(v), every)}
    found = traffic_running.count_or_time_trigger_sum(spark, store(rows), every, window_seconds).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_trigger_sums_shuffle_the_rows_once_and_keep_no_table_of_firings(spark, store):
    found = traffic_running.count_or_time_trigger_sum(spark, store([]))
    assert _shuffles(found) == 1
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 0


def _row_numbers(rows, key):
    seen = defaultdict(int)
    for r in sorted(rows, key=_arrival):
        seen[key(r)] += 1
        yield (*r[:2], *key(r), seen[key(r)])


def test_row_numbers_match_brute_force_with_and_without_busy_pairs(spark, store):
    few, many = _events(400), _events(400, seed=6)
    quiet = [(*r[:3], f"{r[3]}{i % 97}" if r[3] else None, f"10.0.1.{i}", r[5]) for i, r in enumerate(many)]
    # the pairs of the first half hold dozens of rows, those of the second half one each
    rows = few + [(r[0], r[1] + 10_000, *r[2:]) for r in quiet]
    found = traffic_running.domain_ip_row_number(spark, store(rows))
    assert "Union" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _row_numbers(rows, lambda r: r[3:5])))


@pytest.mark.parametrize("pairs", [0, 3000])
def test_row_numbers_of_quiet_pairs_shuffle_the_rows_once(spark, store, pairs):
    base = datetime(2026, 3, 2)
    rows = [(0, i, base + timedelta(seconds=i), f"d{i % 7}", f"ip{i % 1500}", 1) for i in range(pairs)]
    found = traffic_running.domain_ip_row_number(spark, store(rows))
    assert _shuffles(found) <= 1
    assert sorted(map(tuple, found.collect())) == sorted(_row_numbers(rows, lambda r: r[3:5]))


def _pair_averages(rows):
    values = defaultdict(list)
    for r in sorted(rows, key=_arrival):
        values[r[3]].append(r[5])
    for domain, v in values.items():
        for i in range(0, len(v) - 1, 2):
            known = None not in v[i:i + 2]
            yield domain, i // 2 + 1, int((v[i] + v[i + 1]) / 2) if known else None


def test_pair_averages_match_brute_force_with_and_without_busy_domains(spark, store):
    few = _events(500)
    rows = few + [(r[0], r[1] + 10_000, r[2], f"quiet{i % 90}", *r[4:]) for i, r in enumerate(_events(300, seed=8))]
    found = traffic_running.pair_average_state(spark, store(rows))
    assert "Union" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _pair_averages(rows)))


@pytest.mark.parametrize("events", [0, 3000])
def test_pair_averages_of_quiet_domains_shuffle_the_rows_once(spark, store, events):
    base = datetime(2026, 3, 2)
    rows = [(0, i, base + timedelta(seconds=i), f"d{i % 1000}", None, i % 11 - 5) for i in range(events)]
    found = traffic_running.pair_average_state(spark, store(rows))
    assert _shuffles(found) <= 1
    assert sorted(map(tuple, found.collect())) == sorted(_pair_averages(rows))
