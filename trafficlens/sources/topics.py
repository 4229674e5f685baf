"""Topic sources and the offset ledger that lets a job resume where it stopped.

A topic record carries ``kafka_partition, kafka_offset, kafka_ts, value``.
The ledger stores, per ``(topic_group, partition)``, the next offset to read;
a job saves it only after its output is written, so a restart neither loses
nor repeats records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.broadcast import is_within

LEDGER_COLUMNS = ["topic_group", "partition", "next_offset"]


def read_topic_stream(spark: SparkSession, servers: str, topics: list[str],
                      starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of ``kafka_partition, kafka_offset, kafka_ts, value``.

    Needs the Kafka connector on the classpath. Offsets are tracked by the
    query's checkpoint; ``starting_offsets`` applies to the first start only.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
           .option("enable.auto.commit", "false").load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("value").cast("string").alias("value"))


def ledger_key(topic: str, group: str) -> str:
    return f"{topic}_{group}"


def next_offsets(batch: DataFrame, topic_group: str) -> DataFrame:
    """Ledger rows after a batch: each partition's largest offset plus one."""
    return batch.groupBy(F.col("kafka_partition").alias("partition")).agg(
        (F.max("kafka_offset") + 1).alias("next_offset")).select(
        F.lit(topic_group).alias("topic_group"), "partition", "next_offset")


def unread(records: DataFrame, ledger: DataFrame, topic_group: str, max_partitions: int = 1_000) -> DataFrame:
    """Records at or after each partition's stored next offset (all when none stored).

    ``records`` may be a stream: a job that lost its checkpoint starts from the
    ledger this way. The ledger may keep every offset ever stored; the largest
    of each partition counts. The offsets become part of the scan's filter, so
    stored files skip what was read before; only a topic of more than
    ``max_partitions`` partitions is joined with its ledger instead.
    """
    stored = (ledger.where(F.col("topic_group") == topic_group).groupBy(F.col("partition").alias("kafka_partition"))
              .agg(F.max("next_offset").alias("next_offset")))
    if not is_within(stored, max_partitions):
        return (records.join(stored, on="kafka_partition", how="left")
                .where(F.col("kafka_offset") >= F.coalesce(F.col("next_offset"), F.lit(0))).drop("next_offset"))
    partition, starts = F.col("kafka_partition"), stored.collect()
    wanted = ~partition.isin([r.kafka_partition for r in starts])
    for r in starts:
        wanted |= (partition == r.kafka_partition) & (F.col("kafka_offset") >= r.next_offset)
    return records.where(wanted) if starts else records


def starting_offsets_json(ledger_rows: list, topic: str) -> str:
    """``startingOffsets`` text for a first start from stored ledger rows."""
    return json.dumps({topic: {str(r["partition"]): int(r["next_offset"]) for r in ledger_rows}})
