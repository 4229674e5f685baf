"""How well services run: CDN quality per hour, kinds of log messages, slow tasks of engine stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.cdn import url_parts
from trafficlens.functions.json import parse_object
from trafficlens.operators.windows import ts_floor
from trafficlens.plans.cdn import PARSED_LINES_SQL, parse_lines
from trafficlens.plans.service_logs import decode_logs
from trafficlens.sources.tables import read_table

EVENT_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("Stage ID", T.IntegerType()),
    T.StructField("Stage Attempt ID", T.IntegerType()),
    T.StructField("Task Info", T.StructType([
        T.StructField("Task ID", T.LongType()),
        T.StructField("Launch Time", T.LongType()),
        T.StructField("Finish Time", T.LongType()),
        T.StructField("Failed", T.BooleanType())])),
])


def hourly_quality(parsed: DataFrame) -> DataFrame:
    """Requests, cache hits, server errors and slow responses per hour and domain."""
    return (parsed.groupBy(ts_floor(F.col("__ts"), 3600).alias("hour_start"), url_parts(F.col("url"))[1].alias("domain"))
            .agg(F.count("*").alias("requests"),
                 (F.count_if(F.col("hit_cache") == "HIT") / F.count("*")).alias("hit_share"),
                 (F.count_if(F.col("http_code").startswith("5")) / F.count("*")).alias("error_share"),
                 F.percentile_approx("response_time", 0.95, 10_000).cast("double").alias("p95_ms")))


def cdn_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly service quality of each CDN domain."""
    return hourly_quality(parse_lines(read_table(spark, data_dir, "cdn_lines")))


def message_kinds(logs: DataFrame) -> DataFrame:
    """Group messages whose first lines differ only in numbers, with first and last sighting."""
    kind = F.regexp_replace(F.substring_index("loginfo", "\n", 1), "[0-9]+", "#")
    return (logs.where("loginfo is not null").groupBy(kind.alias("kind"))
            .agg(F.count("*").alias("records"), F.count_if(F.col("logtype") != "INFO").alias("problems"),
                 F.count_distinct("hostname").alias("hosts"), F.min("kafka_ts").alias("first_seen"),
                 F.max("kafka_ts").alias("last_seen")))


def log_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of service log messages, so that new kinds of trouble stand out."""
    return message_kinds(decode_logs(read_table(spark, data_dir, "log_records")))


def stragglers(lines: DataFrame) -> DataFrame:
    """For each stage, how far its slowest task lags behind the median one.

    Lines that a log holds twice count once.
    """
    events = (lines.select("source_file", F.sha2("line", 256).alias("digest"),
                           parse_object(F.col("line"), EVENT_SCHEMA).alias("e"))
              .where(F.col("e").isNotNull()))
    apps = (events.where(F.col("e.Event") == "SparkListenerApplicationStart").groupBy("source_file")
            .agg(F.min("e.`App Name`").alias("app_name")))
    tasks = (events.where(F.col("e.Event") == "SparkListenerTaskEnd")
             .select("source_file", "digest", F.col("e.`Stage ID`").alias("stage_id"),
                     F.col("e.`Stage Attempt ID`").alias("stage_attempt"), "e.`Task Info`.*")
             .withColumn("ms", F.col("Finish Time") - F.col("Launch Time")).where("ms is not null").distinct())
    stages = (tasks.groupBy("source_file", "stage_id", "stage_attempt")
              .agg(F.count("*").alias("tasks"), F.count_if("Failed").alias("failed_tasks"),
                   F.expr("percentile_disc(0.5) within group (order by ms)").cast("long").alias("median_ms"),
                   F.max(F.struct("ms", (-F.col("Task ID")).alias("id"))).alias("slowest")))
    return stages.join(apps, "source_file", "left").select(
        "source_file", "stage_id", "stage_attempt", "app_name", "tasks", "failed_tasks", "median_ms",
        F.col("slowest.ms").alias("max_ms"), (-F.col("slowest.id")).alias("slowest_task_id"),
        F.try_divide(F.col("slowest.ms"), F.col("median_ms")).alias("skew"))


def stage_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow tasks of every stage in the engine event logs."""
    return stragglers(read_table(spark, data_dir, "event_log_lines"))


CDN_QUALITY_HOURLY_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start,
       CASE WHEN position('://' IN url) > 0
            THEN regexp_extract(substr(url, position('://' IN url) + 3), '^([^/?]*)', 1) ELSE '' END AS domain,
       count(*) AS requests, avg(CASE WHEN hit_cache = 'HIT' THEN 1.0 ELSE 0 END) AS hit_share,
       avg(CASE WHEN starts_with(http_code, '5') THEN 1.0 ELSE 0 END) AS error_share,
       CAST(quantile_disc(response_time, 0.95) AS DOUBLE) AS p95_ms
FROM ({PARSED_LINES_SQL}) GROUP BY 1, 2
"""

LOG_MESSAGE_KINDS_SQL = """
WITH r AS (SELECT kafka_ts, j->>'$.loginfo' AS loginfo, j->>'$.logtype' AS logtype, j->>'$.hostname' AS hostname
           FROM (SELECT kafka_ts, TRY_CAST(value AS JSON) AS j FROM log_records) WHERE json_type(j) = 'OBJECT')
SELECT regexp_replace(split_part(loginfo, chr(10), 1), '[0-9]+', '#', 'g') AS kind, count(*) AS records,
       count(*) FILTER (logtype <> 'INFO') AS problems, count(DISTINCT hostname) AS hosts,
       min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM r WHERE loginfo IS NOT NULL GROUP BY 1
"""

STAGE_STRAGGLERS_SQL = """
WITH e AS (SELECT source_file, j FROM (SELECT DISTINCT source_file, line, TRY_CAST(line AS JSON) AS j
                                       FROM event_log_lines) WHERE json_type(j) = 'OBJECT'),
a AS (SELECT source_file, min(j->>'$."App Name"') AS app_name FROM e
      WHERE j->>'$.Event' = 'SparkListenerApplicationStart' GROUP BY source_file),
t AS (SELECT source_file, CAST(j->>'$."Stage ID"' AS INTEGER) AS stage_id,
             CAST(j->>'$."Stage Attempt ID"' AS INTEGER) AS stage_attempt,
             CAST(j->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
             CAST(j->>'$."Task Info".Failed' AS BOOLEAN) AS failed,
             CAST(j->>'$."Task Info"."Finish Time"' AS BIGINT)
               - CAST(j->>'$."Task Info"."Launch Time"' AS BIGINT) AS ms
      FROM e WHERE j->>'$.Event' = 'SparkListenerTaskEnd'),
s AS (SELECT source_file, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
             quantile_disc(ms, 0.5) AS median_ms, max(ms) AS max_ms, max({'ms': ms, 'id': -task_id}) AS slowest
      FROM t WHERE ms IS NOT NULL GROUP BY ALL)
SELECT source_file, stage_id, stage_attempt, app_name, tasks, failed_tasks, median_ms, max_ms,
       -slowest.id AS slowest_task_id, max_ms / nullif(median_ms, 0) AS skew
FROM s LEFT JOIN a USING (source_file)
"""
