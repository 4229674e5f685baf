"""Physical plans: parsing stays in the JVM, scans read only needed columns."""

from __future__ import annotations

import os

from trafficlens.plans import cdn, service_logs, traffic_running, traffic_windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cdn_parsing_has_no_python(spark, data_root):
    plan = _plan(cdn.cdn_access_etl(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "NestedLoop" not in plan


def test_keyword_alerts_single_scan_no_python(spark, data_root):
    plan = _plan(service_logs.keyword_alert_metrics(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_window_scan_reads_needed_columns_only(spark, data_root):
    plan = _plan(traffic_windows.tumbling_window_sum(spark, os.path.join(data_root, "sf0.001")))
    for unused in ("client_ip", "tags", "longitude", "user_id"):
        assert unused not in plan
    assert "IsNotNull(event_ms)" in plan


def test_running_sum_shuffles_rows_once(spark, data_root):
    df = traffic_running.running_keyed_sum(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EvalPython" not in plan
    # the join back to the bucket totals is on the same (key, arrival slice)
    # columns the window is partitioned by; NULL keys need no rewritten join keys
    assert "Join [__scan_key" in plan
    assert "isnull(domain" not in plan
