"""Per-key running results over web access events, one output per event.

These jobs reproduce keyed stream state (running sums, counters, count
windows, changelogs) on a bounded table. Arrival order is
``kafka_ts, kafka_partition, kafka_offset``; NULL keys form one group and
keys compare as exact text. All of them rest on ``running_aggregate``, a
distributed prefix scan that splits each key's rows by ten-second arrival slices, so a
hot domain never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.ordering import ARRIVAL_ORDER, SLICE_SECONDS, running_aggregate, running_count
from trafficlens.operators.windows import ts_floor
from trafficlens.sources.tables import read_table


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")


def running_keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running traffic total of each domain after every event."""
    out = running_aggregate(access_events(spark, data_dir),
                            {"running_traffic": ("sum", F.col("traffic"))}, keys=["domain"])
    return out.select("kafka_partition", "kafka_offset", "domain", "running_traffic")


def behavior_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per (user, behaviour); the first event of a pair counts 1."""
    rows = access_events(spark, data_dir).where(F.col("user_id").isNotNull())
    out = running_count(rows, "running_count", keys=["user_id", "action"])
    return out.select("kafka_partition", "kafka_offset", "user_id", "action", "running_count")


def domain_ip_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-order row number of each event within its (domain, client IP) pair."""
    out = running_count(access_events(spark, data_dir), "row_num", keys=["domain", "client_ip"],
                        busy_apart=True)
    return out.select("kafka_partition", "kafka_offset", "domain", "client_ip", "row_num")


def purchase_counter_by_shard(spark: SparkSession, data_dir: str, action: str = "buy",
                              offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Running count of purchase events per shard (topic partition), by offset.

    The order is the offset within the partition, so the scan buckets rows by
    offset range instead of arrival time.
    """
    rows = access_events(spark, data_dir).where(F.col("action") == action)
    out = running_count(rows, "buy_count", keys=["kafka_partition"],
                        order_cols=["kafka_offset"],
                        bucket=F.expr(f"kafka_offset div {offsets_per_bucket}"))
    return out.select("kafka_partition", "kafka_offset", "user_id", "buy_count")


def traffic_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running traffic per domain as a changelog: retract the old sum, add the new.

    The first event of a domain only adds. Folding the changelog gives each
    domain's total.
    """
    rows = running_aggregate(access_events(spark, data_dir), {
        "__before": ("sum", F.col("traffic")),
        "__earlier": ("sum", F.lit(1).cast("long")),
    }, keys=["domain"], inclusive=False)
    now = F.when(F.col("__before").isNull() & F.col("traffic").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("traffic"), F.lit(0)))
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("__before").alias("traffic_sum"),
                 (F.coalesce(F.col("__earlier"), F.lit(0)) > 0).alias("__keep")),
        F.struct(F.lit(True).alias("is_add"), now.alias("traffic_sum"), F.lit(True).alias("__keep")))
    out = rows.select("kafka_partition", "kafka_offset", "domain", F.inline(changes))
    return out.where("__keep").select("kafka_partition", "kafka_offset", "is_add", "domain",
                                      "traffic_sum")


def _numbered_groups(rows: DataFrame, keys: list[str], size: int, out: str, **kwargs) -> DataFrame:
    """Number each key's rows in arrival order and cut them into groups of ``size``."""
    numbered = running_count(rows, "__n", keys=keys, **kwargs)
    return numbered.withColumn(out, F.expr(f"(__n - 1) div {size} + 1"))


def count_window_sum(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Traffic of each complete group of five consecutive events per domain."""
    groups = _numbered_groups(access_events(spark, data_dir), ["domain"], size, "group_no")
    out = groups.groupBy("domain", "group_no").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("traffic").alias("traffic_sum"))
    return out.where(F.col("__rows") == size).select("domain", "group_no", "traffic_sum")


def pair_average_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean (truncated toward zero) of each two successive values per domain."""
    groups = _numbered_groups(access_events(spark, data_dir), ["domain"], 2, "pair_no",
                              busy_apart=True)
    out = groups.groupBy("domain", "pair_no").agg(
        F.count(F.lit(1)).alias("__rows"), F.count("traffic").alias("__vals"),
        F.sum("traffic").alias("__sum"))
    avg = F.when(F.col("__vals") == 2, F.expr("__sum div 2"))
    return out.where(F.col("__rows") == 2).select("domain", "pair_no", avg.alias("avg_traffic"))


def count_or_time_trigger_sum(spark: SparkSession, data_dir: str, every: int = 3,
                              window_seconds: int = 5) -> DataFrame:
    """Per domain and 5 s processing-time window: a firing after every three
    events, and one for the remainder when the window ends."""
    rows = access_events(spark, data_dir).withColumn(
        "window_start", ts_floor(F.col("kafka_ts"), window_seconds))
    keys, short = ["domain", "window_start"], window_seconds <= SLICE_SECONDS
    groups = _numbered_groups(rows, keys, every, "firing_no", whole_keys=short)
    count, total = F.count(F.lit(1)), F.sum("traffic")
    if not short:
        return groups.groupBy(*keys, "firing_no").agg(count.alias("rows"), total.alias("traffic_sum"))
    # the events of a short window are sorted in one task anyway: the first event of each
    # firing looks ahead to the others, which needs no table of all firings in memory
    ahead = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER).rowsBetween(Window.currentRow, every - 1)
    firings = groups.withColumns({"rows": count.over(ahead), "traffic_sum": total.over(ahead)})
    return firings.where((F.col("__n") - 1) % every == 0).select(*keys, "firing_no", "rows", "traffic_sum")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_ARRIVAL = "ORDER BY kafka_ts, kafka_partition, kafka_offset"

RUNNING_KEYED_SUM_SQL = f"""
SELECT kafka_partition, kafka_offset, domain,
       sum(traffic) OVER (PARTITION BY domain {_ARRIVAL}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_traffic
FROM access_events
"""

BEHAVIOR_RUNNING_COUNT_SQL = f"""
SELECT kafka_partition, kafka_offset, user_id, action,
       row_number() OVER (PARTITION BY user_id, action {_ARRIVAL}) AS running_count
FROM access_events WHERE user_id IS NOT NULL
"""

DOMAIN_IP_ROW_NUMBER_SQL = f"""
SELECT kafka_partition, kafka_offset, domain, client_ip,
       row_number() OVER (PARTITION BY domain, client_ip {_ARRIVAL}) AS row_num
FROM access_events
"""

PURCHASE_COUNTER_BY_SHARD_SQL = """
SELECT kafka_partition, kafka_offset, user_id,
       row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS buy_count
FROM access_events WHERE action = 'buy'
"""

TRAFFIC_RETRACT_CHANGELOG_SQL = f"""
WITH r AS (
  SELECT kafka_partition, kafka_offset, domain,
         sum(traffic) OVER (PARTITION BY domain {_ARRIVAL}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         sum(traffic) OVER (PARTITION BY domain {_ARRIVAL}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now,
         row_number() OVER (PARTITION BY domain {_ARRIVAL}) AS rn
  FROM access_events)
SELECT kafka_partition, kafka_offset, false AS is_add, domain, before AS traffic_sum
FROM r WHERE rn > 1
UNION ALL
SELECT kafka_partition, kafka_offset, true, domain, now FROM r
"""

COUNT_WINDOW_SUM_SQL = f"""
SELECT domain, (rn - 1) // 5 + 1 AS group_no, sum(traffic) AS traffic_sum
FROM (SELECT *, row_number() OVER (PARTITION BY domain {_ARRIVAL}) AS rn FROM access_events)
GROUP BY domain, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

PAIR_AVERAGE_STATE_SQL = f"""
SELECT domain, (rn - 1) // 2 + 1 AS pair_no,
       CASE WHEN count(traffic) = 2 THEN trunc(sum(traffic) / 2)::BIGINT END AS avg_traffic
FROM (SELECT *, row_number() OVER (PARTITION BY domain {_ARRIVAL}) AS rn FROM access_events)
GROUP BY domain, (rn - 1) // 2 + 1 HAVING count(*) = 2
"""

COUNT_OR_TIME_TRIGGER_SUM_SQL = f"""
SELECT domain, make_timestamp(w) AS window_start, (rn - 1) // 3 + 1 AS firing_no,
       count(*) AS "rows", sum(traffic) AS traffic_sum
FROM (SELECT *, row_number() OVER (PARTITION BY domain, w {_ARRIVAL}) AS rn
      FROM (SELECT *, (epoch_us(kafka_ts) // 5000000) * 5000000 AS w FROM access_events))
GROUP BY domain, w, (rn - 1) // 3 + 1
"""
