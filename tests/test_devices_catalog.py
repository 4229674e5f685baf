"""Device documents, approximate visitors and the data dictionary."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import duckdb

from trafficlens.plans.devices import device_wide_column_roundtrip
from trafficlens.plans.catalog import data_dictionary, register_tables
from trafficlens.plans.devices import latest_views, load_documents, patch_documents
from trafficlens.plans.traffic_reports import unique_visitors_approx

HISTORY = "device_id string, new_cid string, first_visit_dt string"
VIEWS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def test_load_and_patch_documents(spark):
    history = spark.createDataFrame(
        [("d1", "c1", "2025-01-01"), ("d1", "c0", "2025-01-02"), ("d2", None, ""),
         ("d3", " c3", "null")], HISTORY)
    t = datetime(2026, 3, 2)
    # made-up view events: out-of-order times, a missing create_time, truncated JSON
    views = spark.createDataFrame([
        (0, 5, t + timedelta(seconds=5), '{"device_id": "d1", "create_time": "2026-03-02 08:00:05"}'),
        (1, 2, t + timedelta(seconds=9), '{"device_id": "d1", "create_time": "2026-03-02 07:00:00"}'),
        (0, 6, t + timedelta(seconds=9), '{"device_id": "d2"}'),
        (0, 7, t + timedelta(seconds=9), '{"device_id": "d9", "create_time": "2026-03-02"}'),
        (0, 8, t + timedelta(seconds=9), '{"device_id": null, "create_time": "x"}'),
        (0, 9, t + timedelta(seconds=9), '{"device_id": "d3", "create_ti'),
    ], VIEWS)
    docs = load_documents(history)
    loaded = {r.id: tuple(r) for r in docs.collect()}
    assert loaded["d1"] == ("d1", "d1", "c0", "2025-01-02", "2")
    assert loaded["d3"] == ("d3", "d3", " c3", "null", "2")
    assert sorted(tuple(r) for r in docs.collect()) == sorted(
        tuple(r) for r in load_documents(history).collect())
    patched = {r.id: tuple(r) for r in patch_documents(docs, latest_views(views)).collect()}
    assert patched == {
        "d1": ("d1", "d1", "c0", "2025-01-02", "2026-03-02 07:00:00"),
        "d2": ("d2", "d2", None, "", None),
        "d3": ("d3", "d3", " c3", "null", "2"),
        "d9": ("d9", "d9", None, None, "2026-03-02"),
    }


def test_unique_visitors_estimate_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.day, r.domain): r.uv_estimate
           for r in unique_visitors_approx(spark, folder).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, domain,
               count(DISTINCT CASE WHEN user_id <> '0' THEN user_id END) AS n
        FROM '{folder}/access_events.parquet' WHERE event_ms IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for day, domain, n in exact:
        est = got[(day, domain)]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_data_dictionary_lists_every_column(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    register_tables(spark, folder, "dictionary_test", ["ip_ranges", "alert_words"])
    rows = data_dictionary(spark, "dictionary_test").collect()
    got = sorted((r.table, r.column, r.type, r.location) for r in rows)
    assert got == [("alert_words", "added_at", "timestamp", ""),
                   ("alert_words", "word", "string", ""),
                   ("alert_words", "word_id", "bigint", ""),
                   ("ip_ranges", "range_end", "bigint", ""),
                   ("ip_ranges", "range_start", "bigint", ""),
                   ("ip_ranges", "region", "string", "")]
    assert {r.db for r in rows} == {"dictionary_test"}


def test_roundtrip_rows_exist_in_the_history(spark, scratch_dir):
    rows = [("d1", "a", "2026-01-02"), ("d1", "b", "2026-01-01"), ("d2", None, "2026-01-01"), ("d2", "c", None)]
    history = spark.createDataFrame(rows, "device_id string, new_cid string, first_visit_dt string")
    history.write.parquet(f"{scratch_dir}/device_history.parquet")
    found = {tuple(r) for r in device_wide_column_roundtrip(spark, scratch_dir).collect()}
    assert len(found) == 2 and found <= set(rows)


def test_repointed_table_shows_its_new_columns(spark, scratch_dir):
    for folder, column in (("a", "old"), ("b", "new")):
        spark.range(1).withColumnRenamed("id", column).write.parquet(f"{scratch_dir}/{folder}/t.parquet")
        register_tables(spark, f"{scratch_dir}/{folder}", "repointed", ["t"])
    assert [r.column for r in data_dictionary(spark, "repointed").collect()] == ["new"]
