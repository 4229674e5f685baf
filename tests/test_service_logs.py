"""Service-log counting, keyword alerts and risk words on built records."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trafficlens.operators.text_match import keep_rows_containing_any
from trafficlens.plans.service_logs import (ARCHIVE_COLUMNS, daily_risk_word_count, service_log_archive,
                                            alert_counts, daily_risk_words, decode_logs, keyword_alert_metrics,
                                            level_counts, split_side_output, with_batch)

RECORDS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
WORDS = "word_id long, word string, added_at timestamp"
T0 = datetime(2026, 3, 2, 0, 0, 0)


def _log(host, svc, level, info, time="2026-03-02 08:00:00,000"):
    return json.dumps({"hostname": host, "servicename": svc, "time": time, "logtype": level,
                       "loginfo": info})


def _records(spark, values):
    return spark.createDataFrame(
        [(0, i, T0 + timedelta(milliseconds=i), v) for i, v in enumerate(values)], RECORDS)


def test_keywords_match_literally(spark):
    # made-up log lines and keywords for the test
    values = [_log("h", "s", "ERROR", "abc"), _log("h", "s", "ERROR", "a_c here"),
              _log("h", "s", "WARN", "50% done"), _log("h", "s", "INFO", "it's odd"),
              _log("h", "s", "INFO", "plain"), _log("h", "s", "INFO", None)]
    words = spark.createDataFrame(
        [(1, "a_c", T0), (2, "%", T0), (3, "'", T0), (4, "a_c", T0), (5, "", T0),
         (6, None, T0), (7, "plain", T0 + timedelta(days=1))], WORDS)
    logs = with_batch(decode_logs(_records(spark, values)))
    got = {r.kafka_offset for r in keep_rows_containing_any(
        logs.where(F.col("loginfo").isNotNull()), "loginfo",
        words.where(F.col("word").isNotNull() & (F.col("word") != ""))
             .select(F.col("word").alias("w"), F.col("added_at").alias("a")),
        "w", row_key=["kafka_partition", "kafka_offset"],
        extra=lambda: F.col("a") <= F.col("batch_start")).collect()}
    assert got == {1, 2, 3}
    counts = alert_counts(logs, words).collect()
    assert [(r.logtype, r["count"]) for r in counts] == [("alter", 3)]


def test_large_keyword_tables_match_alike(spark):
    values = [_log("h", "s", "ERROR", "disk failure on node-7"), _log("h", "s", "INFO", "ok"),
              _log("h", "s", "INFO", "xy"), _log("h", "s", "INFO", "node-8 up")]
    logs = decode_logs(_records(spark, values))
    words = spark.createDataFrame([("failure",), ("xy",), ("node-8",), ("zzz",)], "w string")
    small = {r.kafka_offset for r in keep_rows_containing_any(
        logs, "loginfo", words, "w", row_key=["kafka_partition", "kafka_offset"]).collect()}
    listed, pieces = ({r.kafka_offset for r in keep_rows_containing_any(
        logs, "loginfo", words, "w", row_key=["kafka_partition", "kafka_offset"],
        max_broadcast_rows=1, max_listed=most).collect()} for most in (10, 1))
    assert small == listed == pieces == {0, 2, 3}


def test_a_hundred_thousand_keywords(spark):
    from trafficlens.operators.text_match import match_pairs
    logs = spark.range(3_000).select("id", F.concat(F.lit("see é"), F.col("id") * 41, F.lit("x and %x")).alias("t"))
    words = spark.range(100_000).select(F.concat("id", F.lit("x")).alias("w"))
    found = match_pairs(logs, "t", words, "w")
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    expected = set()
    for i in range(3_000):
        digits = str(i * 41)
        expected |= {(i, f"{digits[a:]}x") for a in range(len(digits)) if digits[a] != "0" or a == len(digits) - 1}
    expected = {(i, w) for i, w in expected if len(w) <= 6}
    assert {(r.id, r.w) for r in found.collect()} == expected


def test_records_of_the_alert_level_share_its_row(spark, scratch_dir):
    # made-up records for the test: two alerts, one of them with the level that marks alerts
    values = [_log("h", "s", "alter", "no word"), _log("h", "s", "alter", "bad disk"), _log("h", "s", "INFO", "bad")]
    _records(spark, values).write.parquet(f"{scratch_dir}/log_records.parquet")
    spark.createDataFrame([(1, "bad", T0)], WORDS).write.parquet(f"{scratch_dir}/alert_words.parquet")
    found = keyword_alert_metrics(spark, scratch_dir).collect()
    assert sorted((r.logtype, r["count"]) for r in found) == [("INFO", 1), ("alter", 4)]


def test_level_counts_group_nulls_and_case(spark):
    values = [_log("h", "s", "ERROR", "x"), _log("h", "s", "error", "x"), _log("h", None, "ERROR", "x"),
              '{"hostname": "h"}', "not json", _log("h", "s", "ERROR", "y")]
    counts = sorted((r.servicename or "-", r.logtype or "-", r["count"])
                    for r in level_counts(with_batch(decode_logs(_records(spark, values)))).collect())
    assert counts == [("-", "-", 1), ("-", "ERROR", 1), ("s", "ERROR", 2), ("s", "error", 1)]


def test_side_output_split(spark):
    values = [_log("h", "s", "ERROR", "java.lang.IllegalStateException: x"),
              _log("h", "s", "INFO", "fine"), _log("h", "s", "INFO", None),
              _log("g", "s", "INFO", "exception lower case")]
    side, main = split_side_output(decode_logs(_records(spark, values)),
                                   F.coalesce(F.col("loginfo").contains("Exception"), F.lit(False)))
    assert [r.kafka_offset for r in side.collect()] == [0]
    assert sorted((r.hostname, r.num) for r in main.collect()) == [("g", 1), ("h", 2)]


def test_risk_words_split_on_single_space(spark):
    values = [_log("h", "s", "WARN", " a  b\tc "), _log("h", "s", "INFO", "skip me"),
              _log("h", "s", "info", "a"), _log("h", "s", None, "null level"),
              _log("h", "s", "ERROR", "a", time="2026-03-03 00:00:00,000")]
    got = {r.word: r.count_num for r in
           daily_risk_words(decode_logs(_records(spark, values)), "2026-03-02").collect()}
    assert got == {"": 3, "a": 2, "b\tc": 1}


def test_day_partitioned_archive_reads_one_day(spark, scratch_dir):
    import os

    from trafficlens.plans.service_logs import archive_logs_by_day, risk_words_for_day
    values = [_log("h", "s", "WARN", "a b", time="2026-03-02 10:00:00,000"),
              _log("h", "s", "WARN", "c", time="2026-03-03 10:00:00,000")]
    out = os.path.join(scratch_dir, "archive")
    archive_logs_by_day(decode_logs(_records(spark, values)), out)
    words = risk_words_for_day(spark, out, "2026-03-03")
    assert {r.word: r.count_num for r in words.collect()} == {"c": 1}
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-03" in plan


def test_keyword_pairs_same_in_all_ways(spark):
    from trafficlens.operators.text_match import match_pairs
    values = [_log("h", "s", "ERROR", "disk failure failure on node-7"),
              _log("h", "s", "INFO", "xy"), _log("h", "s", "INFO", None)]
    logs = decode_logs(_records(spark, values)).where(F.col("loginfo").isNotNull())
    words = spark.createDataFrame([("failure",), ("xy",), ("node",), ("failure",), ("q",)],
                                  "w string")
    small = sorted((r.kafka_offset, r.w) for r in match_pairs(logs, "loginfo", words, "w").collect())
    listed, pieces = (sorted((r.kafka_offset, r.w) for r in match_pairs(
        logs, "loginfo", words, "w", max_broadcast_rows=1, max_listed=most).collect()) for most in (10, 1))
    assert small == listed == pieces == [(0, "failure"), (0, "node"), (1, "xy")]


def test_unread_records_after_ledger(spark):
    from trafficlens.sources.topics import next_offsets, unread
    recs = spark.createDataFrame([(0, i, T0, "v") for i in range(5)] + [(1, 0, T0, "w")],
                                 RECORDS)
    ledger = next_offsets(recs.where("kafka_offset < 3 AND kafka_partition = 0"), "t_g")
    left = sorted((r.kafka_partition, r.kafka_offset) for r in unread(recs, ledger, "t_g").collect())
    assert left == [(0, 3), (0, 4), (1, 0)]
    assert left == sorted((r.kafka_partition, r.kafka_offset) for r in unread(recs, ledger, "t_g", 0).collect())
    assert unread(recs, ledger, "other").count() == 6


def test_stored_files_skip_read_records(spark, scratch_dir):
    from trafficlens.sources.topics import next_offsets, unread
    recs = spark.createDataFrame([(0, i, T0, "v") for i in range(5)], RECORDS)
    recs.write.parquet(f"{scratch_dir}/topic")
    ledger = next_offsets(recs.where("kafka_offset < 3"), "g")
    plan = unread(spark.read.parquet(f"{scratch_dir}/topic"), ledger, "g")
    pushed = plan._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(kafka_off" in pushed


def test_alert_flag_same_inline_and_joined(spark):
    from trafficlens.plans.service_logs import with_alert_flag
    values = [_log("h", "s", "ERROR", "abc a_c"), _log("h", "s", "INFO", "50%"),
              _log("h", "s", "INFO", None), _log("h", "s", "INFO", "plain")]
    logs = with_batch(decode_logs(_records(spark, values)))
    words = spark.createDataFrame([(1, "a_c", T0), (2, "%", T0),
                                   (3, "plain", T0 + timedelta(days=1)), (4, None, T0)], WORDS)
    inline = {r.kafka_offset: r.is_alert for r in with_alert_flag(logs, words).collect()}
    joined = {r.kafka_offset: r.is_alert for r in
              with_alert_flag(logs, words, max_inline=0).collect()}
    assert inline == joined == {0: True, 1: True, 2: False, 3: False}


def test_archive_keeps_line_breaks_and_declared_types(spark, scratch_dir):
    """Made-up messages: one over two lines, one with a numeric host, none with a thread."""
    values = ['{"hostname": "h1",\n "loginfo": "x"}', '{"hostname": 17, "extra": {"pid": 4}}']
    _records(spark, values).write.parquet(f"{scratch_dir}/log_records.parquet")
    found = service_log_archive(spark, scratch_dir)
    assert found.schema.simpleString() == ARCHIVE_COLUMNS.simpleString()
    assert {(r.hostname, r.extra and tuple(r.extra)) for r in found.collect()} == {("h1", None), ("17", (4, None))}


def test_daily_words_count_escaped_dates(spark, scratch_dir):
    value = '{"time": "2026\\u002d03-02 01:00:00,000", "logtype": "WARN", "loginfo": "a b"}'
    _records(spark, [value]).write.parquet(f"{scratch_dir}/log_records.parquet")
    assert daily_risk_word_count(spark, scratch_dir, "2026-03-02").count() == 2
