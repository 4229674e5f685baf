"""Micro-batch streaming jobs built on ``foreachBatch``.

Every job follows the same order inside a batch: skip an empty batch, compute
the batch's result with the same function as the batch job, write it to its
sinks, and only then store the offsets. The per-batch functions are the
batch jobs' building blocks, so the stream and the batch job agree.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.orders import batch_token_counts, parse_order_lines, sharded_order_state
from trafficlens.plans.service_logs import (alert_feed, decode_logs, level_and_alert_counts, level_counts,
                                            with_alert_flag, with_batch, with_point_line)
from trafficlens.sources.topics import next_offsets

BatchSink = Callable[[DataFrame, int], None]


class RefreshingTable:
    """A small table re-read when the cached copy is older than ``max_age_s``,
    by default in every micro-batch of a few seconds.

    Loaded on the driver between batches; the rows are then joined (and
    broadcast when small) inside the batch's plan.
    """

    def __init__(self, load: Callable[[], DataFrame], max_age_s: float = 1.0):
        self._load, self._max_age, self._df, self._at = load, max_age_s, None, 0.0

    def get(self) -> DataFrame:
        now = time.monotonic()
        if self._df is None or now - self._at > self._max_age:
            if self._df is not None:
                self._df.unpersist()
            self._df = self._load().cache()
            self._at = now
        return self._df


def _is_empty(batch: DataFrame) -> bool:
    return batch.isEmpty()


def keyword_alert_batch(batch: DataFrame, words: DataFrame) -> DataFrame:
    """Level counts plus keyword-hit counts of one micro-batch, as points."""
    logs = with_alert_flag(with_batch(decode_logs(batch)), words)
    return with_point_line(level_and_alert_counts(logs))


def level_metrics_batch(batch: DataFrame) -> DataFrame:
    """Level counts of one micro-batch, as points."""
    return with_point_line(level_counts(with_batch(decode_logs(batch))))


def keyword_alert_job(rules: RefreshingTable, write_points: BatchSink, save_offsets: BatchSink,
                      topic_group: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: alerts → points → offsets; empty batches skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        batch = batch.persist()
        try:
            write_points(keyword_alert_batch(batch, rules.get()), batch_id)
            save_offsets(next_offsets(batch, topic_group), batch_id)
        finally:
            batch.unpersist()
    return run


def alert_feed_job(rules: RefreshingTable, write_rows: BatchSink, save_offsets: BatchSink,
                   topic_group: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: logs with alert words → rows → offsets.

    A stop between the two writes makes the next start deliver the batch again, so
    ``write_rows`` should replace rows by their partition and offset.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        batch = batch.persist()
        try:
            write_rows(alert_feed(decode_logs(batch), rules.get()), batch_id)
            save_offsets(next_offsets(batch, topic_group), batch_id)
        finally:
            batch.unpersist()
    return run


def level_metrics_job(write_points: BatchSink) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's level counts as points."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if not _is_empty(batch):
            write_points(level_metrics_batch(batch), batch_id)
    return run


def word_count_job(write_counts: BatchSink, save_offsets: BatchSink,
                   topic_group: str) -> Callable[[DataFrame, int], None]:
    """Per-batch token counts, overwriting stored counts, then offsets."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        batch = batch.persist()
        try:
            write_counts(batch_token_counts(batch), batch_id)
            save_offsets(next_offsets(batch, topic_group), batch_id)
        finally:
            batch.unpersist()
    return run


def order_sharding_job(write_shards: BatchSink, save_offsets: BatchSink,
                       topic_group: str) -> Callable[[DataFrame, int], None]:
    """Parse order lines, upsert them into their category tables, then offsets."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        batch = batch.persist()
        try:
            write_shards(sharded_order_state(parse_order_lines(batch)), batch_id)
            save_offsets(next_offsets(batch, topic_group), batch_id)
        finally:
            batch.unpersist()
    return run


def start_job(stream: DataFrame, job: Callable[[DataFrame, int], None], checkpoint_dir: str,
              every: str | None = "5 seconds", available_now: bool = False, name: str | None = None):
    """Start ``job`` over ``stream`` with a processing-time trigger (or once over
    everything available) and a checkpoint that records committed batches."""
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=every)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def file_topic_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1
                      ) -> DataFrame:
    """Topic-shaped Parquet files as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def to_console(stream: DataFrame, label: str | None = None, mode: str = "append",
               checkpoint_dir: str | None = None):
    """Print each micro-batch, optionally tagged with a branch ``label`` column."""
    if label is not None:
        stream = stream.withColumn("branch", F.lit(label))
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()


def hash_totals_job(write_hash: BatchSink) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for an ``update``-mode running total stream: each
    batch carries the totals it changed, written as hash fields (last write wins)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if not _is_empty(batch):
            write_hash(batch, batch_id)
    return run


def owner_lookup_job(load_owners: Callable[[], DataFrame], write: BatchSink,
                     default: int = 0) -> Callable[[DataFrame, int], None]:
    """Per batch, read the live domain-owner table and name each event's owner as
    the table stood when the event arrived (newest row wins, ``default`` if none)."""
    from trafficlens.plans.enrichment import owner_versions, with_owner_as_of

    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        write(with_owner_as_of(batch, owner_versions(load_owners()), default=default), batch_id)
    return run


def device_patch_job(write_patches: BatchSink) -> Callable[[DataFrame, int], None]:
    """Per batch of view events, the last view of each device as a partial
    document update (``last_visit_dt``), applied in arrival order."""
    from trafficlens.plans.devices import latest_views

    def run(batch: DataFrame, batch_id: int) -> None:
        if _is_empty(batch):
            return
        patches = latest_views(batch).select(
            "device_id", F.col("device_id").alias("id"), "last_visit_dt")
        write_patches(patches, batch_id)
    return run
