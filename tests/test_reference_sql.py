"""Each job against its reference SQL, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from trafficlens.plans import (cdn, devices, enrichment, order_reports, orders, service_logs,
                               service_quality, task_metrics, traffic_reports, traffic_running,
                               traffic_windows, visits)

TABLES = ["access_events", "cdn_lines", "log_records", "cdc_records", "order_records",
          "device_history", "device_views", "event_log_lines", "ip_ranges", "alert_words",
          "user_domains", "geo_responses"]

CASES = {
    "log_level_metrics": (service_logs.log_level_metrics, service_logs.LOG_LEVEL_METRICS_SQL),
    "keyword_alert_metrics": (service_logs.keyword_alert_metrics,
                              service_logs.KEYWORD_ALERT_METRICS_SQL),
    "exception_side_output": (service_logs.exception_side_output,
                              service_logs.EXCEPTION_SIDE_OUTPUT_SQL),
    "daily_risk_word_count": (service_logs.daily_risk_word_count,
                              service_logs.DAILY_RISK_WORD_COUNT_SQL),
    "risk_word_stream_split": (service_logs.risk_word_stream_split,
                               service_logs.RISK_WORD_STREAM_SPLIT_SQL),
    "service_log_archive": (service_logs.service_log_archive, service_logs.SERVICE_LOG_ARCHIVE_SQL),
    "cdn_access_etl": (cdn.cdn_access_etl, cdn.CDN_ACCESS_ETL_SQL),
    "cdn_access_etl_by_day": (cdn.cdn_access_etl_by_day, cdn.CDN_ACCESS_ETL_BY_DAY_SQL),
    "cdn_daily_traffic_by_province": (cdn.cdn_daily_traffic_by_province,
                                      cdn.CDN_DAILY_TRAFFIC_BY_PROVINCE_SQL),
    "cdc_order_enrichment": (orders.cdc_order_enrichment, orders.CDC_ORDER_ENRICHMENT_SQL),
    "order_category_window_join": (orders.order_category_window_join,
                                   orders.ORDER_CATEGORY_WINDOW_JOIN_SQL),
    "order_category_sharding": (orders.order_category_sharding,
                                orders.ORDER_CATEGORY_SHARDING_SQL),
    "resumable_word_count": (orders.resumable_word_count, orders.RESUMABLE_WORD_COUNT_SQL),
    "device_index_count": (devices.device_index_count, devices.DEVICE_INDEX_COUNT_SQL),
    "task_metrics_export": (task_metrics.task_metrics_export,
                            task_metrics.TASK_METRICS_EXPORT_SQL),
    "domain_user_enrichment": (enrichment.domain_user_enrichment,
                               enrichment.DOMAIN_USER_ENRICHMENT_SQL),
    "domain_user_live_lookup": (enrichment.domain_user_live_lookup,
                                enrichment.DOMAIN_USER_LIVE_LOOKUP_SQL),
    "reverse_geocode_enrichment": (enrichment.reverse_geocode_enrichment,
                                   enrichment.REVERSE_GEOCODE_ENRICHMENT_SQL),
    "ip_location_function": (enrichment.ip_location_function, enrichment.IP_LOCATION_FUNCTION_SQL),
    "tag_pairs_inner": (enrichment.tag_pairs_inner, enrichment.TAG_PAIRS_INNER_SQL),
    "tag_pairs_outer": (enrichment.tag_pairs_outer, enrichment.TAG_PAIRS_OUTER_SQL),
}
for _mod in (traffic_windows, traffic_running, traffic_reports, visits, order_reports, service_quality):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and _name != "DOMAIN_TRAFFIC_TUMBLE_SPARK_SQL" \
                and not _name.startswith("_"):
            _fn = getattr(_mod, _name[:-4].lower(), None)
            if _fn is not None:
                CASES[_name[:-4].lower()] = (_fn, getattr(_mod, _name))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return f"{float(v):.6f}" if abs(float(v)) < 2**53 else str(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = os.path.join(data_root, "sf0.001")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con, folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    fn, sql = CASES[name]
    got = Counter(tuple(_norm(x) for x in r) for r in fn(spark, folder).collect())
    exp = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == exp
