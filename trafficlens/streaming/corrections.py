"""Hourly traffic published when an hour closes and corrected as late events arrive.

The job keeps one small table: per micro-batch, domain and hour, the traffic that came
in time and the traffic that came late. Everything it publishes follows from that table
and the current batch, so a restarted job continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.windows import WATERMARK, floor_to, with_watermark_before

HOUR_MS = 3_600_000
SUMS = ["on_time", "on_time_rows", "late", "late_rows"]
SUMS_SCHEMA = "batch long, domain string, hour_ms long, seen long, " + ", ".join(f"{name} long" for name in SUMS)


def stored_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of all batches; a batch that was delivered again has equal rows, which count once."""
    return spark.read.schema(SUMS_SCHEMA).parquet(folder).distinct()


def batch_sums(events: DataFrame, batch_id: int, seen: int | None, delay_ms: int) -> DataFrame:
    """Traffic per domain and hour of one batch, by whether the hour was still open when a row arrived.

    ``seen`` is the largest event time of all batches before.
    """
    rows = with_watermark_before(events.where(F.col("event_ms").isNotNull()))
    hour = floor_to(F.col("event_ms"), HOUR_MS)
    largest = F.greatest(F.col(WATERMARK), F.lit(seen).cast("long"))
    late = F.coalesce(hour + HOUR_MS - 1 <= largest - delay_ms, F.lit(False))
    traffic = F.coalesce(F.col("traffic"), F.lit(0))
    return (rows.withColumns({"hour_ms": hour, "is_late": late, "traffic": traffic}).groupBy("domain", "hour_ms")
            .agg(F.max("event_ms").alias("seen"),
                 F.sum(F.when(~F.col("is_late"), F.col("traffic")).otherwise(0)).alias("on_time"),
                 F.count_if(~F.col("is_late")).alias("on_time_rows"),
                 F.sum(F.when(F.col("is_late"), F.col("traffic")).otherwise(0)).alias("late"),
                 F.count_if("is_late").alias("late_rows"))
            .select(F.lit(batch_id).cast("long").alias("batch"), "domain", "hour_ms", "seen", *SUMS))


def changes(sums: DataFrame, batch_id: int, closes: Column) -> DataFrame:
    """What a batch publishes: ``domain, hour_start, change, figure, late_rows``.

    An hour that ``closes`` is published with its on-time traffic. Late rows retract the
    figure that stood before them and add the new one. late_rows counts those so far.
    """
    now = F.col("batch") == batch_id
    total = sums.groupBy("domain", "hour_ms").agg(
        *[F.sum(name).alias(name) for name in SUMS],
        *[F.sum(F.when(now, F.col(name)).otherwise(0)).alias(f"new_{name}") for name in ("late", "late_rows")])
    figure = F.col("on_time") + F.col("late")
    before = F.col("late_rows") - F.col("new_late_rows")
    corrected = F.col("new_late_rows") > 0

    def change(when: Column, name: str, value: Column, late_rows: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("change"), value.alias("figure"), late_rows.alias("late_rows")))

    found = F.array_compact(F.array(
        change(closes & (F.col("on_time_rows") > 0), "publish", F.col("on_time"), F.lit(0).cast("long")),
        change(corrected & (F.col("on_time_rows") + before > 0), "retract", figure - F.col("new_late"), before),
        change(corrected, "add", figure, F.col("late_rows"))))
    return total.select("domain", F.timestamp_millis("hour_ms").alias("hour_start"), F.inline(found))


def hourly_corrections_job(folder: str, write_changes: Callable[[DataFrame, int], None],
                           delay_ms: int = 5_000) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function over access events in arrival order.

    ``folder`` holds the job's sums and must exist (``create_sums``). A batch that is
    delivered again after a failure writes the same changes under the same batch id.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = stored_sums(spark, folder).where(F.col("batch") < batch_id)
        seen = earlier.agg(F.max("seen")).first()[0]
        batch = batch.persist()
        try:
            batch_sums(batch, batch_id, seen, delay_ms).write.mode("append").parquet(folder)
        finally:
            batch.unpersist()
        sums = stored_sums(spark, folder).where(F.col("batch") <= batch_id)
        newest = sums.agg(F.max("seen")).first()[0]
        if newest is None:
            return
        last_ms = F.col("hour_ms") + HOUR_MS - 1
        open_before = F.lit(True) if seen is None else last_ms > seen - delay_ms
        # closed hours matter only where this batch brought late rows
        touched = sums.where((F.col("batch") == batch_id) & (F.col("late_rows") > 0)).select(
            F.struct("domain", "hour_ms").alias("key"))
        closed = sums.where(~open_before).withColumn("key", F.struct("domain", "hour_ms")).join(
            touched, "key", "left_semi").drop("key")
        write_changes(changes(sums.where(open_before).unionByName(closed), batch_id,
                              open_before & (last_ms <= newest - delay_ms)), batch_id)
    return run


def create_sums(spark: SparkSession, folder: str) -> None:
    """The empty table of sums of a new job."""
    spark.createDataFrame([], SUMS_SCHEMA).write.parquet(folder)


def publish_open_hours(spark: SparkSession, folder: str, delay_ms: int = 5_000) -> DataFrame:
    """Changes that publish the hours still open when the stream has ended."""
    sums = stored_sums(spark, folder)
    newest = sums.agg(F.max("seen")).first()[0] or 0
    return changes(sums.where(F.col("hour_ms") + HOUR_MS - 1 > newest - delay_ms), -1, F.lit(True))


def corrected_hours(published: DataFrame) -> DataFrame:
    """First and current figure of each domain and hour, from all changes."""
    figure, change = F.col("figure"), F.col("change")
    return published.groupBy("domain", "hour_start").agg(
        F.max(F.when(change == "publish", figure)).alias("published_sum"), F.max("late_rows").alias("late_rows"),
        F.sum(F.when(change == "retract", -figure).otherwise(figure)).alias("corrected_sum"))
