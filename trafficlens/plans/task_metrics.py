"""Task metrics from engine event logs (one JSON event per line).

Each finished task that reports metrics becomes eight rows
``(log_type, log_value)``; the application id and name come from the
application-start event of the same log file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.json import parse_object
from trafficlens.sinks.relational import append_rows
from trafficlens.sources.tables import read_table

MIB = 1048576

EVENT_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("App ID", T.StringType()),
    T.StructField("Stage ID", T.IntegerType()),
    T.StructField("Task Type", T.StringType()),
    T.StructField("Task Info", T.StructType([
        T.StructField("Task ID", T.LongType()),
        T.StructField("Failed", T.BooleanType())])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Executor CPU Time", T.LongType()),
        T.StructField("Result Size", T.LongType()),
        T.StructField("Input Metrics", T.StructType([
            T.StructField("Bytes Read", T.LongType()),
            T.StructField("Records Read", T.LongType())])),
        T.StructField("Output Metrics", T.StructType([
            T.StructField("Bytes Written", T.LongType()),
            T.StructField("Records Written", T.LongType())])),
        T.StructField("Shuffle Read Metrics", T.StructType([
            T.StructField("Total Records Read", T.LongType())])),
        T.StructField("Shuffle Write Metrics", T.StructType([
            T.StructField("Shuffle Records Written", T.LongType())])),
    ])),
])


def _m(path: str):
    return F.coalesce(F.col(f"e.`Task Metrics`.{path}"), F.lit(0).cast("long"))


def task_metric_rows(lines: DataFrame) -> DataFrame:
    """Eight metric rows per task-end event with metrics."""
    events = lines.select("source_file", parse_object(F.col("line"), EVENT_SCHEMA).alias("e")) \
                  .where(F.col("e").isNotNull())
    apps = (events.where(F.col("e.Event") == "SparkListenerApplicationStart")
                  .groupBy("source_file")
                  .agg(F.min(F.struct(F.col("e.`App ID`").alias("app_id"),
                                      F.col("e.`App Name`").alias("app_name"))).alias("app"))
                  .select("source_file", "app.app_id", "app.app_name"))
    ends = events.where((F.col("e.Event") == "SparkListenerTaskEnd")
                        & F.col("e.`Task Metrics`").isNotNull())
    def metric(name, value):
        return F.struct(F.lit(name).alias("log_type"), value.cast("double").alias("log_value"))

    metrics = F.array(
        metric("executorCpuTime", _m("`Executor CPU Time`") / 1e9 / 60),
        metric("resultSize", _m("`Result Size`")),
        metric("inputBytesRead", F.expr(
            f"coalesce(e.`Task Metrics`.`Input Metrics`.`Bytes Read`, 0) div {MIB}")),
        metric("inputRecordsRead", _m("`Input Metrics`.`Records Read`")),
        metric("outputBytesWritten", F.expr(
            f"coalesce(e.`Task Metrics`.`Output Metrics`.`Bytes Written`, 0) div {MIB}")),
        metric("outputRecordsWritten", _m("`Output Metrics`.`Records Written`")),
        metric("shuffleRecordsRead", _m("`Shuffle Read Metrics`.`Total Records Read`")),
        metric("shuffleRecordsWritten", _m("`Shuffle Write Metrics`.`Shuffle Records Written`")),
    )
    rows = ends.select(
        "source_file", F.col("e.`Stage ID`").alias("stage_id"),
        F.col("e.`Task Info`.`Task ID`").alias("task_id"),
        F.col("e.`Task Type`").alias("task_type"),
        F.when(F.coalesce(F.col("e.`Task Info`.Failed"), F.lit(False)), "FAILED")
         .otherwise("SUCCESS").alias("status"),
        F.inline(metrics))
    out = rows.join(apps, on="source_file", how="left")
    return out.select("app_id", "app_name", "stage_id", "task_id", "task_type", "status",
                      "log_type", "log_value")


def task_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows of every finished task in the event logs."""
    return task_metric_rows(read_table(spark, data_dir, "event_log_lines"))


def export_task_metrics(rows: DataFrame, connect, table: str = "task_log") -> None:
    """Append every metric row to a relational log table.

    Logs without an application start have no id to tell their tasks apart, so
    no key is assumed. Each partition is one transaction; running the export
    again appends the rows again.
    """
    append_rows(rows, connect, table)


TASK_METRICS_EXPORT_SQL = """
WITH ev AS (SELECT source_file, CAST(line AS JSON) AS j FROM event_log_lines
            WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'),
apps AS (SELECT source_file, min((j->>'$."App ID"', j->>'$."App Name"')) AS a FROM ev
         WHERE j->>'$.Event' = 'SparkListenerApplicationStart' GROUP BY source_file),
ends AS (SELECT * FROM ev WHERE j->>'$.Event' = 'SparkListenerTaskEnd'
         AND json_extract(j, '$."Task Metrics"') IS NOT NULL
         AND json_type(json_extract(j, '$."Task Metrics"')) <> 'NULL'),
m AS (SELECT source_file, CAST(j->>'$."Stage ID"' AS INTEGER) AS stage_id,
             CAST(j->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
             j->>'$."Task Type"' AS task_type,
             CASE WHEN coalesce(CAST(j->>'$."Task Info".Failed' AS BOOLEAN), false)
                  THEN 'FAILED' ELSE 'SUCCESS' END AS status,
             coalesce(CAST(j->>'$."Task Metrics"."Executor CPU Time"' AS BIGINT), 0) AS cpu,
             coalesce(CAST(j->>'$."Task Metrics"."Result Size"' AS BIGINT), 0) AS rs,
             coalesce(CAST(j->>'$."Task Metrics"."Input Metrics"."Bytes Read"' AS BIGINT), 0) AS ib,
             coalesce(CAST(j->>'$."Task Metrics"."Input Metrics"."Records Read"' AS BIGINT), 0) AS ir,
             coalesce(CAST(j->>'$."Task Metrics"."Output Metrics"."Bytes Written"' AS BIGINT), 0) AS ob,
             coalesce(CAST(j->>'$."Task Metrics"."Output Metrics"."Records Written"' AS BIGINT), 0)
               AS orr,
             coalesce(CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Total Records Read"'
                           AS BIGINT), 0) AS sr,
             coalesce(CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Records Written"'
                           AS BIGINT), 0) AS sw
      FROM ends)
SELECT apps.a[1] AS app_id, apps.a[2] AS app_name, stage_id, task_id, task_type, status,
       t.log_type, t.log_value
FROM m LEFT JOIN apps USING (source_file),
LATERAL (VALUES ('executorCpuTime', cpu / 1e9 / 60), ('resultSize', CAST(rs AS DOUBLE)),
                ('inputBytesRead', CAST(ib // 1048576 AS DOUBLE)), ('inputRecordsRead', ir),
                ('outputBytesWritten', CAST(ob // 1048576 AS DOUBLE)),
                ('outputRecordsWritten', orr), ('shuffleRecordsRead', sr),
                ('shuffleRecordsWritten', sw)) t(log_type, log_value)
"""
