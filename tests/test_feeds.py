"""Alert feed and hourly corrections on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from trafficlens.plans.service_logs import alert_feed, decode_logs
from trafficlens.sinks.relational import append_rows, upsert_rows
from trafficlens.sources.topics import unread
from trafficlens.streaming.corrections import (HOUR_MS, corrected_hours, create_sums, hourly_corrections_job,
                                               publish_open_hours)
from trafficlens.streaming.microbatch import RefreshingTable, alert_feed_job, start_job

RECORDS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
NOON = dt.datetime(2026, 3, 2, 12)


def record(partition: int, offset: int, info: str | None) -> tuple:
    return partition, offset, NOON, json.dumps({"hostname": "h", "loginfo": info})


@pytest.fixture()
def words(spark):
    late = NOON + dt.timedelta(seconds=1)
    return spark.createDataFrame(
        [("50%", NOON), ("disk", NOON), ("disk", late), ("a", NOON), ("é", NOON), ("Z", NOON), ("full", late),
         ("", NOON), (None, NOON)], "word string, added_at timestamp")


@pytest.mark.parametrize("max_inline", [0, 1000])
def test_alert_feed_lists_words_once_in_order(spark, words, max_inline):
    logs = decode_logs(spark.createDataFrame(
        [record(0, 0, "disk full é Z disk"), record(0, 1, "50 % Disk"), record(0, 2, None),
         record(0, 3, "50% "), (0, 4, NOON, "not json")], RECORDS))
    found = alert_feed(logs, words, max_inline).collect()
    assert {r.kafka_offset: r.words for r in found} == {0: ["Z", "disk", "é"], 3: ["50%"]}


def test_alert_feed_starts_from_stored_offsets(spark, words, scratch_dir):
    db = os.path.join(scratch_dir, "store.db")

    def connect():
        return sqlite3.connect(db, timeout=60)

    store = connect()
    store.execute("CREATE TABLE feed (kafka_partition INTEGER, kafka_offset INTEGER, words TEXT)")
    store.execute("CREATE TABLE offsets (topic_group TEXT, partition INTEGER, next_offset INTEGER, "
                  "PRIMARY KEY (topic_group, partition))")
    store.commit()
    job = alert_feed_job(
        RefreshingTable(lambda: words),
        lambda df, _: append_rows(df.select("kafka_partition", "kafka_offset", F.to_json("words").alias("words")),
                                  connect, "feed"),
        lambda df, _: upsert_rows(df, connect, "offsets", ["topic_group", "partition"]), "logs")
    topic = os.path.join(scratch_dir, "topic")
    parts = [[record(0, 0, "disk"), record(1, 7, "quiet"), record(1, 8, "Z")],
             [record(0, 1, "disk"), record(1, 9, "50%"), record(2, 0, "Z")]]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, RECORDS).write.mode("append").parquet(topic)
        ledger = spark.createDataFrame(store.execute("SELECT * FROM offsets").fetchall(),
                                       "topic_group string, partition int, next_offset long")
        stream = unread(spark.readStream.schema(RECORDS).parquet(topic), ledger, "logs")
        start_job(stream, job, os.path.join(scratch_dir, f"checkpoint-{number}"), available_now=True).awaitTermination()
    assert sorted(store.execute("SELECT * FROM feed")) == [
        (0, 0, '["disk"]'), (0, 1, '["disk"]'), (1, 8, '["Z"]'), (1, 9, '["50%"]'), (2, 0, '["Z"]')]


def test_hours_are_corrected_by_late_events(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "sums")
    create_sums(spark, folder)
    written = {}
    job = hourly_corrections_job(folder, lambda df, batch: written.__setitem__(batch, df.collect()))
    hour = HOUR_MS
    batches = [
        [("a", 10, 5), ("a", hour - 1, None), (None, 20, 3), ("a", hour + 4_998, 1), ("a", 30, 2)],
        [("a", hour + 5_000, 4), ("a", 40, 7), ("b", 50, 6), ("a", None, 100)],
        [("a", 60, 8), ("a", 3 * hour, 9)],
    ]
    offset = 0
    for number, events in enumerate(batches):
        rows = []
        for event in events:
            rows.append((0, offset, NOON + dt.timedelta(seconds=offset), *event))
            offset += 1
        batch = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                            "domain string, event_ms long, traffic long")
        job(batch, number)
        if number == 1:  # delivered again after a failure
            first = sorted(written[1], key=str)
            job(batch, number)
            assert sorted(written[1], key=str) == first
    assert written[0] == []
    steps = [(r.change, r.figure, r.late_rows) for r in written[1] if r.domain == "a"]
    assert steps == [("publish", 7, 0), ("retract", 7, 0), ("add", 14, 1)]
    schema = "domain string, hour_start timestamp, change string, figure long, late_rows long"
    published = spark.createDataFrame([r for rows in written.values() for r in rows], schema)
    result = corrected_hours(published.unionByName(publish_open_hours(spark, folder)))
    found = {(r.domain, r.ms // hour): (r.published_sum, r.late_rows, r.corrected_sum)
             for r in result.withColumn("ms", F.unix_millis("hour_start")).collect()}
    assert found == {("a", 0): (7, 2, 22), (None, 0): (3, 0, 3), ("b", 0): (None, 1, 6),
                     ("a", 1): (5, 0, 5), ("a", 3): (9, 0, 9)}
