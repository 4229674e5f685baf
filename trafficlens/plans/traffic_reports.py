"""Processing-time windows, daily traffic hashes, approximate visitors, the SQL
view projection and custom partition routing over web access events.

Processing time is ``kafka_ts``, the moment an event became available, so
these results do not depend on disorder: nothing is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.windows import ts_floor
from trafficlens.sinks.keyvalue import write_hash_fields
from trafficlens.sinks.relational import upsert_rows
from trafficlens.sources.tables import read_table

WINDOW_SECONDS = 5
# Prefix of the hash names holding daily traffic totals.
HASH_PREFIX = "flink_traffic_"
# Domains routed to partitions 0 and 1 by default.
DEFAULT_ROUTED_DOMAINS = ("img.hotmart-cdn.example", "www.belbel.example")


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")


def _proc_window(df: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return df.withColumn("window_start", ts_floor(F.col("kafka_ts"), seconds))


def proctime_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per domain per 5 s processing-time window."""
    rows = _proc_window(access_events(spark, data_dir))
    return rows.groupBy("domain", "window_start").agg(F.sum("traffic").alias("traffic_sum"))


def run_proctime_window_sum(spark: SparkSession, data_dir: str, connect, hash_client_factory,
                            table: str = "domain_traffic", hash_key: str = "domain_traffic"
                            ) -> DataFrame:
    """Write each domain's window sums: upserted into a relational table keyed by
    domain and set as fields of one named hash; in both the latest window wins."""
    sums = proctime_window_sum(spark, data_dir)
    latest = sums.groupBy("domain").agg(
        F.max_by("traffic_sum", "window_start").alias("traffic_sum"))
    upsert_rows(latest.where(F.col("domain").isNotNull()), connect, table, ["domain"])
    write_hash_fields(latest.where(F.col("domain").isNotNull()).select(
        F.lit(hash_key).alias("hash_key"), F.col("domain").alias("field"),
        F.col("traffic_sum").alias("value")), hash_client_factory)
    return sums


def global_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One traffic total across all keys per 5 s processing-time window."""
    rows = _proc_window(access_events(spark, data_dir))
    return rows.groupBy("window_start").agg(F.sum("traffic").alias("traffic_sum"))


def window_average_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traffic per domain and 5 s window from a running (sum, count),
    truncated toward zero and given as a double."""
    rows = _proc_window(access_events(spark, data_dir))
    agg = rows.groupBy("domain", "window_start").agg(
        F.sum("traffic").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    return agg.select("domain", "window_start",
                      F.expr("__sum div __n").cast("double").alias("avg_traffic"))


def window_process_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and full 5 s window: its bounds, traffic total and row count.

    A per-window function over all of a window's rows is evaluated here as
    mergeable aggregates, so a hot domain's window is summed in parallel
    partial aggregates rather than handed whole to one function call.
    """
    rows = _proc_window(access_events(spark, data_dir))
    agg = rows.groupBy("domain", "window_start").agg(
        F.sum("traffic").alias("traffic_sum"), F.count(F.lit(1)).alias("rows"))
    return agg.select("domain", "window_start",
                      (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
                      .alias("window_end"), "traffic_sum", "rows")


def _utc_day(ms_col: str = "event_ms"):
    """UTC calendar date of an epoch-millisecond column (independent of session zone)."""
    return F.date_from_unix_date(F.floor(F.col(ms_col) / F.lit(86_400_000)).cast("int"))


def daily_province_traffic_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of the per-day hashes: total traffic per province."""
    rows = access_events(spark, data_dir).where(
        F.col("event_ms").isNotNull() & F.col("province").isNotNull())
    day = F.date_format(_utc_day(), "yyyyMMdd")
    rows = rows.withColumn("hash_key", F.concat(F.lit(HASH_PREFIX), day))
    return rows.groupBy("hash_key", F.col("province").alias("field")).agg(
        F.sum("traffic").alias("value"))


def daily_domain_province_traffic_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of the per-day-and-domain hashes: total traffic per province."""
    rows = access_events(spark, data_dir).where(
        F.col("event_ms").isNotNull() & F.col("province").isNotNull()
        & F.col("domain").isNotNull())
    day = F.date_format(_utc_day(), "yyyyMMdd")
    rows = rows.withColumn("hash_key", F.concat(F.lit(HASH_PREFIX), day, F.lit("_"), F.col("domain")))
    return rows.groupBy("hash_key", F.col("province").alias("field")).agg(
        F.sum("traffic").alias("value"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct known visitors per UTC day and domain (HLL sketches).

    Each group keeps a mergeable HyperLogLog sketch of at most ``2**lg_k``
    registers (64 KiB at the default), whose relative standard error is about
    0.4 %, so the 5 % bound is over ten standard errors; small groups stay in
    the sketch's exact list mode, and a group without known visitors gives 0.
    The sketches are aggregated map-side, so a hot domain never ships its
    visitor ids to one task.
    """
    rows = access_events(spark, data_dir).where(F.col("event_ms").isNotNull())
    visitor = F.when(F.col("user_id").isNotNull() & (F.col("user_id") != "0"), F.col("user_id"))
    out = rows.groupBy(_utc_day().alias("day"), "domain").agg(
        F.hll_sketch_agg(visitor, lg_k).alias("__sketch"))
    return out.select("day", "domain",
                      F.hll_sketch_estimate("__sketch").cast("double").alias("uv_estimate"))


def stream_sql_view_projection(spark: SparkSession, data_dir: str,
                               view: str = "access_event_stream") -> DataFrame:
    """Register the events as a named view and project them with SQL."""
    access_events(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT kafka_partition, kafka_offset, domain, event_ms, traffic FROM {view}")


def route_target(d0: str, d1: str):
    """Partition number of an event: 0 for domain ``d0``, 1 for ``d1``, else 2."""
    dom = F.col("domain")
    return (F.when(dom.eqNullSafe(F.lit(d0)), 0).when(dom.eqNullSafe(F.lit(d1)), 1)
             .otherwise(2).cast("int"))


def domain_partition_routing(spark: SparkSession, data_dir: str,
                             d0: str = DEFAULT_ROUTED_DOMAINS[0],
                             d1: str = DEFAULT_ROUTED_DOMAINS[1]) -> DataFrame:
    """Route events to three output partitions by domain; partition i holds target i."""
    if d0 == d1:
        raise ValueError("the two routed domains must differ")
    rows = access_events(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "domain", route_target(d0, d1).alias("target"))
    return rows.repartitionById(3, F.col("target"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_W = "make_timestamp((epoch_us(kafka_ts) // 5000000) * 5000000)"

PROCTIME_WINDOW_SUM_SQL = f"""
SELECT domain, {_W} AS window_start, sum(traffic) AS traffic_sum
FROM access_events GROUP BY ALL
"""

GLOBAL_WINDOW_SUM_SQL = f"""
SELECT {_W} AS window_start, sum(traffic) AS traffic_sum FROM access_events GROUP BY ALL
"""

WINDOW_AVERAGE_AGGREGATE_SQL = f"""
SELECT domain, {_W} AS window_start, CAST(trunc(sum(traffic) / count(*)) AS DOUBLE) AS avg_traffic
FROM access_events GROUP BY ALL
"""

WINDOW_PROCESS_SUM_SQL = f"""
SELECT domain, {_W} AS window_start, {_W} + INTERVAL 5 SECOND AS window_end,
       sum(traffic) AS traffic_sum, count(*) AS "rows"
FROM access_events GROUP BY ALL
"""

DAILY_PROVINCE_TRAFFIC_HASH_SQL = """
SELECT 'flink_traffic_' || strftime(make_timestamp(event_ms * 1000), '%Y%m%d') AS hash_key,
       province AS field, sum(traffic) AS value
FROM access_events WHERE event_ms IS NOT NULL AND province IS NOT NULL GROUP BY ALL
"""

DAILY_DOMAIN_PROVINCE_TRAFFIC_HASH_SQL = """
SELECT 'flink_traffic_' || strftime(make_timestamp(event_ms * 1000), '%Y%m%d') || '_' || domain
         AS hash_key, province AS field, sum(traffic) AS value
FROM access_events WHERE event_ms IS NOT NULL AND province IS NOT NULL AND domain IS NOT NULL
GROUP BY ALL
"""

STREAM_SQL_VIEW_PROJECTION_SQL = """
SELECT kafka_partition, kafka_offset, domain, event_ms, traffic FROM access_events
"""

DOMAIN_PARTITION_ROUTING_SQL = """
SELECT kafka_partition, kafka_offset, domain,
       CASE WHEN domain = 'img.hotmart-cdn.example' THEN 0
            WHEN domain = 'www.belbel.example' THEN 1 ELSE 2 END AS target
FROM access_events
"""

# Exact distinct counts; the approximate job must stay within 5 % of these.
UNIQUE_VISITORS_EXACT_SQL = """
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, domain,
       CAST(count(DISTINCT CASE WHEN user_id <> '0' THEN user_id END) AS DOUBLE) AS uv_estimate
FROM access_events WHERE event_ms IS NOT NULL GROUP BY ALL
"""
