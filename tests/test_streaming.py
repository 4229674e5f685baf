"""Streaming forms agree with the batch jobs, also across a restart."""

from __future__ import annotations

import os
import sqlite3
from collections import Counter

from pyspark.sql import functions as F

from trafficlens.plans.orders import resumable_word_count
from trafficlens.plans.service_logs import keyword_alert_metrics
from trafficlens.sinks.relational import upsert_rows
from trafficlens.sources.tables import read_table
from trafficlens.streaming.microbatch import (RefreshingTable, file_topic_stream,
                                              keyword_alert_job, start_job, word_count_job)

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def _stage(spark, records, folder, pieces=3):
    """Topic records as Parquet files in arrival order, cut at 5-second boundaries."""
    us = F.unix_micros("kafka_ts")
    bounds = records.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    step = ((bounds.hi - bounds.lo) // pieces) // 5_000_000 * 5_000_000 or 5_000_000
    cuts = [bounds.lo - bounds.lo % 5_000_000 + i * step for i in range(pieces)] + [bounds.hi + 1]
    names = []
    for i in range(pieces):
        part = records.where((us >= cuts[i]) & (us < cuts[i + 1]))
        path = os.path.join(folder, f"chunk-{i}")
        part.coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _publish(chunk, source):
    os.makedirs(source, exist_ok=True)
    for name in sorted(os.listdir(chunk)):
        if name.endswith(".parquet"):
            os.link(os.path.join(chunk, name), os.path.join(source, f"{os.path.basename(chunk)}-{name}"))


def _ledger(db):
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE IF NOT EXISTS offsets (topic_group TEXT, partition INTEGER, "
                "next_offset INTEGER, PRIMARY KEY (topic_group, partition))")
    con.commit()
    return con


def test_keyword_alert_stream_equals_batch(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    records = read_table(spark, data, "log_records").select(*RECORD_COLUMNS)
    chunks = _stage(spark, records, os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "source")
    for c in chunks:
        _publish(c, source)
    out = os.path.join(scratch_dir, "points")
    db = os.path.join(scratch_dir, "ledger.db")
    con = _ledger(db)
    rules = RefreshingTable(lambda: read_table(spark, data, "alert_words"))
    job = keyword_alert_job(
        rules,
        write_points=lambda df, batch_id: df.write.mode("append").parquet(out),
        save_offsets=lambda df, batch_id: upsert_rows(
            df, lambda: sqlite3.connect(db, timeout=30), "offsets", ["topic_group", "partition"]),
        topic_group="logs_alerts")
    stream = file_topic_stream(spark, source, records.schema)
    query = start_job(stream, job, os.path.join(scratch_dir, "ck"), available_now=True)
    query.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r) for r in keyword_alert_metrics(spark, data).collect())
    assert got == exp
    stored = dict(con.execute("SELECT partition, next_offset FROM offsets").fetchall())
    top = {r.kafka_partition: r.m + 1 for r in
           records.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("m")).collect()}
    assert stored == top


def test_word_count_survives_restart(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    records = read_table(spark, data, "order_records").select(*RECORD_COLUMNS)
    chunks = _stage(spark, records, os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "source")
    db = os.path.join(scratch_dir, "counts.db")
    con = _ledger(db)
    con.execute("CREATE TABLE word_count (word TEXT PRIMARY KEY, count_num INTEGER, "
                "batch_start TEXT)")
    con.commit()

    def write_counts(df, batch_id):
        upsert_rows(df.select("word", "count_num", "batch_start"),
                    lambda: sqlite3.connect(db, timeout=30), "word_count", ["word"],
                    order=F.col("batch_start"))

    def save(df, batch_id):
        upsert_rows(df, lambda: sqlite3.connect(db, timeout=30), "offsets",
                    ["topic_group", "partition"])

    ck = os.path.join(scratch_dir, "ck")
    for chunk in chunks:  # one run per published chunk: stop and restart in between
        _publish(chunk, source)
        stream = file_topic_stream(spark, source, records.schema)
        start_job(stream, word_count_job(write_counts, save, "orders_words"), ck,
                  available_now=True).awaitTermination()
    got = {w: n for w, n, _ in con.execute("SELECT word, count_num, batch_start FROM word_count")}
    exp = {r.word: r.count_num for r in resumable_word_count(spark, data).collect()}
    assert got == exp


def test_daily_hash_and_device_patch_streams(spark, data_root, scratch_dir):
    from trafficlens.plans.devices import latest_views
    from trafficlens.plans.traffic_reports import daily_province_traffic_hash
    from trafficlens.sinks.keyvalue import hash_state
    from trafficlens.streaming.microbatch import device_patch_job, hash_totals_job
    from trafficlens.streaming.windows import running_totals_stream
    data = os.path.join(data_root, "sf0.001")
    events = read_table(spark, data, "access_events")
    chunks = _stage(spark, events, os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "source")
    for c in chunks:
        _publish(c, source)
    stream = file_topic_stream(spark, source, events.schema)
    day = F.date_format(F.date_from_unix_date(F.floor(F.col("event_ms") / 86_400_000)
                                              .cast("int")), "yyyyMMdd")
    keyed = (stream.where(F.col("event_ms").isNotNull() & F.col("province").isNotNull())
                   .withColumn("hash_key", F.concat(F.lit("flink_traffic_"), day))
                   .withColumnRenamed("province", "field"))
    totals = running_totals_stream(keyed, ["hash_key", "field"], "traffic")
    writes = os.path.join(scratch_dir, "hash_writes")

    def write_hash(df, batch_id):
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(writes)

    q = (totals.writeStream.outputMode("update").foreachBatch(hash_totals_job(write_hash))
         .option("checkpointLocation", os.path.join(scratch_dir, "ck1"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    final = hash_state(spark.read.parquet(writes), order=F.col("batch_id"))
    assert Counter(tuple(r) for r in final.collect()) == Counter(
        tuple(r) for r in daily_province_traffic_hash(spark, data).collect())

    views = read_table(spark, data, "device_views").select(*RECORD_COLUMNS)
    vsrc = os.path.join(scratch_dir, "vsource")
    for c in _stage(spark, views, os.path.join(scratch_dir, "vstaged")):
        _publish(c, vsrc)
    patches = os.path.join(scratch_dir, "patches")

    def write_patches(df, batch_id):
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(patches)

    start_job(file_topic_stream(spark, vsrc, views.schema), device_patch_job(write_patches),
              os.path.join(scratch_dir, "ck2"), available_now=True).awaitTermination()
    applied = {r.id: r.last_visit_dt for r in
               hash_state(spark.read.parquet(patches).select(
                   F.lit("docs").alias("hash_key"), F.col("id").alias("field"),
                   F.col("last_visit_dt").alias("value"), "batch_id"),
                   order=F.col("batch_id")).select(F.col("field").alias("id"), F.col("value").alias("last_visit_dt")).collect()}
    assert applied == {r.device_id: r.last_visit_dt for r in latest_views(views).collect()}


def test_owner_lookup_stream_equals_batch(spark, data_root, scratch_dir):
    from trafficlens.plans.enrichment import domain_user_live_lookup
    from trafficlens.streaming.microbatch import owner_lookup_job
    data = os.path.join(data_root, "sf0.001")
    events = read_table(spark, data, "access_events").select(
        "kafka_partition", "kafka_offset", "event_ms", "domain", "traffic", "kafka_ts")
    source = os.path.join(scratch_dir, "source")
    for c in _stage(spark, events, os.path.join(scratch_dir, "staged")):
        _publish(c, source)
    out = os.path.join(scratch_dir, "owned")
    loads = []

    def load_owners():
        loads.append(1)
        return read_table(spark, data, "user_domains")

    job = owner_lookup_job(load_owners, lambda df, batch_id: df.drop("kafka_ts").write.mode(
        "append").parquet(out))
    start_job(file_topic_stream(spark, source, events.schema), job,
              os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    exp = Counter(tuple(r) for r in domain_user_live_lookup(spark, data).collect())
    assert got == exp and len(loads) >= 1


def test_running_counts_of_many_keys_in_one_group_survive_a_restart(spark, scratch_dir):
    from trafficlens.streaming.stateful import run_to_parquet, running_count_stream

    schema, seen, expected = "k string, n long", {}, []
    for part in ([("a", 1), (None, 2), ("a", 3), ("b", 4)], [("a", 5), (None, 6), ("c", 7), ("b", 8), ("b", 9)]):
        for k, n in part:
            seen[k] = seen.get(k, 0) + 1
            expected.append((k, n, seen[k]))
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch_dir}/topic")
        events = spark.readStream.schema(schema).parquet(f"{scratch_dir}/topic")
        run_to_parquet(running_count_stream(events, ["k"], ["k", "n"], order_cols=["n"], groups=2),
                       f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint")
    found = spark.read.parquet(f"{scratch_dir}/counts").select("k", "n", "running_count").orderBy("n").collect()
    assert [tuple(r) for r in found] == expected
