"""Visits of web users, and traffic billed to the owners of domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.windows import floor_to
from trafficlens.session import run_folder
from trafficlens.sources.files import snapshot_stream
from trafficlens.sources.tables import read_table

DAY_MS = 86_400_000


def utc_day(ms: Column) -> Column:
    """UTC date of a time in epoch milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date((floor_to(ms, DAY_MS) / DAY_MS).cast("int"))


def visits(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Group each user's events into visits separated by ``gap_ms`` without activity.

    Events of one user in the same slot of ``gap_ms`` always belong to one visit.
    They are summed up per slot and domain first, so that the ordered step sees
    a few rows per user and hour, however busy the user is.
    """
    cells = (events.where(F.col("event_ms").isNotNull() & (F.col("user_id") != "0"))
             .groupBy("user_id", floor_to(F.col("event_ms"), gap_ms).alias("slot"), "domain")
             .agg(F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count("*").alias("events"),
                  F.sum(F.coalesce("traffic", F.lit(0))).alias("traffic"),
                  F.count_if(F.col("action") == "buy").alias("purchases")))
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    earlier = by_slot.rangeBetween(Window.unboundedPreceding, -1)
    so_far = by_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (cells.withColumn("slot_first", F.min("first").over(Window.partitionBy("user_id", "slot")))
              .withColumn("before", F.max("last").over(earlier)))
    starts = F.when(F.col("before").isNull() | (F.col("slot_first") - F.col("before") >= gap_ms), F.col("slot_first"))
    return (marked.withColumn("start", F.max(starts).over(so_far)).groupBy("user_id", "start")
            .agg(F.max("last").alias("end"), F.sum("events").alias("events"),
                 F.count_distinct("domain").alias("domains"), F.sum("traffic").alias("traffic_sum"),
                 F.sum("purchases").alias("purchases"))
            .select("user_id", F.timestamp_millis("start").alias("visit_start"),
                    F.timestamp_millis("end").alias("visit_end"), "events", "domains", "traffic_sum", "purchases"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, traffic and purchases of each visit of each known user."""
    return visits(read_table(spark, data_dir, "access_events"))


def replay_once(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Take in a table as a finite stream that ends after its last row."""
    stream = snapshot_stream(spark, table, run_folder(spark, f"{name}_snapshot"))
    path = run_folder(spark, name)
    (stream.writeStream.format("parquet").option("path", path)
     .option("checkpointLocation", run_folder(spark, f"{name}_progress"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(table.schema).parquet(path)


def ownership(domains: DataFrame) -> DataFrame:
    """Who owned each domain from ``since`` until just before ``until`` (NULL: still does)."""
    changes = (domains.where("domain is not null and updated_at is not null")
               .groupBy("domain", F.col("updated_at").alias("since")).agg(F.max("user_id").alias("owner_id")))
    return changes.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))


def owner_traffic(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Events and traffic per day and owner at the time of the event; 0 stands for no owner."""
    at = F.timestamp_millis("event_ms")
    owned = ((events["domain"] == owners["domain"]) & (at >= F.col("since"))
             & (F.col("until").isNull() | (at < F.col("until"))))
    return (events.where("event_ms is not null").join(owners, owned, "left")
            .groupBy(utc_day(F.col("event_ms")).alias("day"),
                     F.coalesce("owner_id", F.lit(0)).cast("int").alias("owner_id"))
            .agg(F.count_distinct(events["domain"]).alias("domains"), F.count("*").alias("events"),
                 F.sum(F.coalesce("traffic", F.lit(0))).alias("traffic_sum")))


def owner_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic to bill to each domain owner."""
    domains = replay_once(spark, read_table(spark, data_dir, "user_domains"), "user_domains")
    return owner_traffic(read_table(spark, data_dir, "access_events"), ownership(domains))


VISITOR_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS before
           FROM access_events WHERE event_ms IS NOT NULL AND user_id <> '0'),
v AS (SELECT *, sum(CASE WHEN event_ms - before < 1800000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY event_ms) AS visit FROM e)
SELECT user_id, epoch_ms(min(event_ms)) AS visit_start, epoch_ms(max(event_ms)) AS visit_end,
       count(*) AS events, count(DISTINCT domain) AS domains,
       sum(coalesce(traffic, 0)) AS traffic_sum, count(*) FILTER (action = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""

OWNER_TRAFFIC_DAILY_SQL = """
WITH e AS (SELECT domain, traffic, CAST(epoch_ms(event_ms) AS DATE) AS day,
                  coalesce((SELECT arg_max(user_id, (CAST(updated_at AS TIMESTAMP), user_id)) FROM user_domains u
                            WHERE u.domain = a.domain
                              AND CAST(updated_at AS TIMESTAMP) <= epoch_ms(a.event_ms)), 0) AS owner_id
           FROM access_events a WHERE event_ms IS NOT NULL)
SELECT day, owner_id, count(DISTINCT domain) AS domains, count(*) AS events,
       sum(coalesce(traffic, 0)) AS traffic_sum
FROM e GROUP BY day, owner_id
"""
