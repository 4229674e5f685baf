"""Native streaming window aggregations agree with the batch jobs on ordered input."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trafficlens.operators.windows import event_time_aggregate
from trafficlens.streaming.windows import (distinct_visitors_stream, order_category_stream,
                                           windowed_aggregate_stream, with_event_time)

SCHEMA = ("kafka_partition int, kafka_offset long, kafka_ts timestamp, event_ms long, "
          "domain string, user_id string, traffic long")


def _rows():
    base = datetime(2026, 3, 2)
    t0 = 1_772_409_600_000
    rows = []
    for i in range(120):
        rows.append((0, i, base + timedelta(milliseconds=i * 450), t0 + i * 450 - (i % 3) * 100,
                     ["a", "b", None][i % 3], [None, "0", "u1", "u2", "u3"][i % 5], i % 7))
    return rows


def _stream_files(spark, rows, folder, pieces=3):
    df = spark.createDataFrame(rows, SCHEMA)
    size = len(rows) // pieces + 1
    for i in range(pieces):
        part = df.where((F.col("kafka_offset") >= i * size) & (F.col("kafka_offset") < (i + 1) * size))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return df.schema


def _run(spark, stream_df, name, ck, mode="append"):
    q = (stream_df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(name)


def test_tumbling_sum_stream_equals_batch(spark, scratch_dir):
    rows = _rows()
    # a far-future row closes every real window; it is filtered from the result
    sentinel = (0, 120, datetime(2026, 3, 3), 1_772_509_600_000, "zz", "u9", 0)
    schema = _stream_files(spark, rows + [sentinel], os.path.join(scratch_dir, "src"), pieces=1)
    stream = spark.readStream.schema(schema).parquet(os.path.join(scratch_dir, "src", "*"))
    agg = windowed_aggregate_stream(with_event_time(stream), ["domain"],
                                    [F.sum("traffic").alias("traffic_sum")], size_ms=5000)
    got = Counter(tuple(r) for r in _run(spark, agg, "tumble_stream", os.path.join(scratch_dir, "ck"))
                  .where(F.col("domain").isNull() | (F.col("domain") != "zz"))
                  .select("domain", "window_start", "traffic_sum").collect())
    batch = event_time_aggregate(spark.createDataFrame(rows, SCHEMA), ["domain"],
                                 [F.sum("traffic").alias("traffic_sum")], size_ms=5000)
    exp = Counter(tuple(r) for r in batch.select("domain", "window_start", "traffic_sum").collect())
    assert got == exp


def test_distinct_visitors_stream(spark, scratch_dir):
    rows = _rows()
    sentinel = (0, 120, datetime(2026, 3, 3), 1_772_509_600_000, "zz", "u9", 0)
    schema = _stream_files(spark, rows + [sentinel], os.path.join(scratch_dir, "src"), pieces=1)
    stream = spark.readStream.schema(schema).parquet(os.path.join(scratch_dir, "src", "*"))
    got = {r.window_start: r.uv for r in _run(
        spark, distinct_visitors_stream(with_event_time(stream)), "uv_stream",
        os.path.join(scratch_dir, "ck")).collect()}
    got.pop(datetime(2026, 3, 3, 3, 46), None)
    users = {}
    for r in rows:
        start = r[3] - r[3] % 60000
        if r[5] not in (None, "0"):
            users.setdefault(start, set()).add(r[5])
    exp = {datetime(1970, 1, 1) + timedelta(milliseconds=k): len(v) for k, v in users.items()}
    assert {k: v for k, v in got.items() if k in exp} == exp


def test_count_or_time_trigger_stream_equals_batch(spark, scratch_dir):
    from trafficlens.plans.traffic_running import _numbered_groups
    from trafficlens.operators.windows import ts_floor
    from trafficlens.streaming.stateful import count_or_time_trigger_stream
    rows = _rows()
    sentinel = (0, 120, datetime(2026, 3, 3), 1_772_509_600_000, "zz", "u9", 0)
    schema = _stream_files(spark, rows + [sentinel], os.path.join(scratch_dir, "src"), pieces=3)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(scratch_dir, "src", "*")))
    got = Counter(tuple(r) for r in _run(
        spark, count_or_time_trigger_stream(stream), "trigger_stream",
        os.path.join(scratch_dir, "ck")).where("domain IS NULL OR domain <> 'zz'").collect())
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "window_start", ts_floor(F.col("kafka_ts"), 5))
    groups = _numbered_groups(df, ["domain", "window_start"], 3, "firing_no")
    exp = Counter(tuple(r) for r in groups.groupBy("domain", "window_start", "firing_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("traffic").alias("traffic_sum")).collect())
    assert got == exp


def test_unmatched_orders_leave_the_running_join_once(spark, scratch_dir):
    # made-up changes: windows of ten seconds from zero on, the last rows move both watermarks on
    order = '{"table": "order1", "data": {"order_id": "%s", "catagory": %d, "money": 1, "order_time": %d}}'
    name = '{"table": "catagory", "data": {"catagory_id": %d, "catagory_name": "%s", "catagory_time": %d}}'
    batches = [[order % ("a", 1, 1_000), order % ("b", 2, 2_000), name % (3, "early", 3_000)],
               [name % (1, "one", 9_000), name % (2, "next window", 11_000), order % ("c", 3, 12_000)],
               [order % ("end", 9, 90_000), name % (9, "end", 90_000)], [order % ("end", 9, 90_500)]]
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    source, found = os.path.join(scratch_dir, "topic"), []
    for i, values in enumerate(batches):
        spark.createDataFrame([(0, 10 * i + j, datetime(2026, 3, 2), v) for j, v in enumerate(values)], schema) \
            .write.mode("append").parquet(source)
        stream = order_category_stream(spark.readStream.schema(schema).parquet(source))
        query = (stream.writeStream.foreachBatch(lambda df, _: found.extend(df.collect()))
                 .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert sorted((r.order_id, r.catagory_name) for r in found if r.order_id != "end") == [
        ("a", "one"), ("b", None), ("c", None)]
