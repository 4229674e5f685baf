"""Service-log jobs: level metrics, keyword alerts, exception side output,
daily risk words, the rule/word stream merge and the ORC archive.

Service logs arrive on a topic as JSON text with ``hostname``,
``servicename``, ``time`` (local ``yyyy-MM-dd HH:mm:ss,SSS``), ``logtype``
and ``loginfo``. Values that are not JSON objects are dropped everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.json import decode_objects, parse_object
from trafficlens.functions.line_protocol import point_line
from trafficlens.operators.broadcast import is_within
from trafficlens.operators.text_match import keep_rows_containing_any, match_pairs
from trafficlens.operators.windows import ts_floor
from trafficlens.session import run_folder
from trafficlens.sinks.relational import upsert_rows
from trafficlens.sources.files import read_day
from trafficlens.sources.tables import read_table

LOG_SCHEMA = T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("servicename", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("logtype", T.StringType()),
    T.StructField("loginfo", T.StringType()),
])

KAFKA_COLS = ["kafka_partition", "kafka_offset", "kafka_ts"]

# Measurement, tag key and field of the level-count points.
POINT_MEASUREMENT = "prewarning"
POINT_TAG = "host_service_logType"
POINT_FIELD = "count"
# Level label under which keyword hits are counted a second time.
ALERT_LEVEL = "alter"


def decode_logs(records: DataFrame) -> DataFrame:
    """Topic records → decoded log rows (kafka columns kept)."""
    return decode_objects(records, "value", LOG_SCHEMA, keep=KAFKA_COLS)


def with_batch(df: DataFrame, seconds: int = 5) -> DataFrame:
    """Micro-batch of a record: the epoch-aligned interval holding its arrival."""
    return df.withColumn("batch_start", ts_floor(F.col("kafka_ts"), seconds))


def level_counts(logs: DataFrame) -> DataFrame:
    """Records per (batch_start, hostname, servicename, logtype); NULLs group."""
    return logs.groupBy("batch_start", "hostname", "servicename", "logtype").agg(
        F.count(F.lit(1)).alias("count"))


def with_point_line(counts: DataFrame) -> DataFrame:
    """Add the line-protocol text of each count row."""
    return counts.withColumn("line", point_line(
        POINT_MEASUREMENT, POINT_TAG,
        [F.col("hostname"), F.col("servicename"), F.col("logtype")],
        POINT_FIELD, F.col("count")))


def active_alert_words(words: DataFrame) -> DataFrame:
    """Usable keywords with the time they became active."""
    return (words.where(F.col("word").isNotNull() & (F.col("word") != ""))
                 .select(F.col("word").alias("alert_word"), F.col("added_at").alias("alert_added_at")))


def inline_rules(active: DataFrame, max_rows: int) -> Column | None:
    """Keywords and their times as one array literal ``w, at``; None if there are more than ``max_rows``."""
    if not is_within(active, max_rows):
        return None
    rules = [F.struct(F.lit(r.alert_word).alias("w"), F.lit(r.alert_added_at).alias("at")) for r in active.collect()]
    return F.array(*rules).cast("array<struct<w:string,at:timestamp>>")


def with_alert_flag(logs: DataFrame, words: DataFrame, max_inline: int = 1_000) -> DataFrame:
    """Add ``is_alert``: loginfo holds a keyword that was active at the record's batch.

    A keyword table proven to have at most ``max_inline`` rows is inlined into
    the expression (one pass over the logs, evaluated in generated code);
    a larger one is matched with ``keep_rows_containing_any`` and joined back.
    """
    active = active_alert_words(words)
    rules = inline_rules(active, max_inline)
    if rules is not None:
        hit = F.exists(rules, lambda k: (k["at"] <= F.col("batch_start")) & F.col("loginfo").contains(k["w"]))
        return logs.withColumn("is_alert", F.coalesce(hit, F.lit(False)))
    key = ["kafka_partition", "kafka_offset"]
    hits = keep_rows_containing_any(
        logs.where(F.col("loginfo").isNotNull()), "loginfo", active, "alert_word", row_key=key,
        extra=lambda: F.col("alert_added_at") <= F.col("batch_start"))
    flagged = hits.select(*key, F.lit(True).alias("is_alert"))
    return logs.join(flagged, on=key, how="left").withColumn(
        "is_alert", F.coalesce(F.col("is_alert"), F.lit(False)))


def alert_feed(logs: DataFrame, words: DataFrame, max_inline: int = 1_000) -> DataFrame:
    """Logs whose loginfo holds a keyword that was active when they arrived, with those keywords.

    ``words`` lists each keyword's text once, ascending by code point. As in
    ``with_alert_flag``, a short keyword table becomes part of the expression
    and a longer one is matched by its words' first characters.
    """
    columns = [*KAFKA_COLS, "hostname", "servicename", "logtype", "loginfo"]
    logs = logs.select(*columns).where(F.col("loginfo").isNotNull())
    active = active_alert_words(words).groupBy("alert_word").agg(F.min("alert_added_at").alias("alert_added_at"))
    rules = inline_rules(active, max_inline)
    if rules is not None:
        hits = F.filter(rules, lambda k: (k["at"] <= F.col("kafka_ts")) & F.col("loginfo").contains(k["w"]))
        return logs.withColumn("words", F.array_sort(F.transform(hits, lambda k: k["w"]))).where(F.size("words") > 0)
    pairs = match_pairs(logs, "loginfo", active, "alert_word", max_broadcast_rows=max_inline)
    return (pairs.join(active, "alert_word").where(F.col("alert_added_at") <= F.col("kafka_ts"))
            .groupBy(*columns).agg(F.array_sort(F.collect_set("alert_word")).alias("words")))


def level_and_alert_counts(logs: DataFrame, level: str = ALERT_LEVEL) -> DataFrame:
    """Level counts plus one ``level`` row per (batch, host, service) with keyword hits.

    One aggregation over grouping sets computes both: the full key counts
    records, the key without the level counts flagged records. The input is
    therefore decoded and shuffled once. Records whose own level is ``level``
    share its row.
    """
    keys = ["batch_start", "hostname", "servicename", "logtype"]
    agg = logs.groupingSets([keys, keys[:3]], *keys).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if("is_alert").alias("__alerts"),
        F.grouping_id().alias("__set"))
    detail = F.col("__set") == 0
    out = agg.where(detail | (F.col("__alerts") > 0))
    return out.select(
        *keys[:3], F.when(detail, F.col("logtype")).otherwise(F.lit(level)).alias("logtype"),
        F.when(detail, F.col("__rows")).otherwise(F.col("__alerts")).alias("count")
    ).groupBy(*keys).agg(F.sum("count").alias("count"))


def alert_counts(logs: DataFrame, words: DataFrame, level: str = ALERT_LEVEL) -> DataFrame:
    """Per (batch, host, service): records whose loginfo holds an active keyword."""
    flagged = with_alert_flag(logs, words).where("is_alert")
    return flagged.groupBy("batch_start", "hostname", "servicename").agg(
        F.lit(level).alias("logtype"), F.count(F.lit(1)).alias("count"))


def log_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service logs per 5 s arrival batch, host, service and level as points."""
    logs = with_batch(decode_logs(read_table(spark, data_dir, "log_records")))
    return with_point_line(level_counts(logs))


def keyword_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts plus an extra ``alter`` count of keyword hits per batch."""
    logs = with_batch(decode_logs(read_table(spark, data_dir, "log_records")))
    words = read_table(spark, data_dir, "alert_words")
    return with_point_line(level_and_alert_counts(with_alert_flag(logs, words)))


def exception_side_output(spark: SparkSession, data_dir: str,
                          marker: str = "Exception") -> DataFrame:
    """Records mentioning ``marker`` go out unaggregated on a side branch; the
    rest are counted per host in 5 s processing-time windows on the main one."""
    logs = decode_logs(read_table(spark, data_dir, "log_records"))
    is_side = F.coalesce(F.col("loginfo").contains(marker), F.lit(False))
    side, main = split_side_output(logs, is_side)
    return side.unionByName(main)


def run_exception_side_output(spark: SparkSession, data_dir: str, write_side, write_main,
                              marker: str = "Exception") -> None:
    """Deliver the side branch (raw exception records) and the main branch
    (per-host counts) to their own sinks, each a function of a DataFrame."""
    logs = decode_logs(read_table(spark, data_dir, "log_records"))
    side, main = split_side_output(
        logs, F.coalesce(F.col("loginfo").contains(marker), F.lit(False)))
    write_side(side)
    write_main(main)


def split_side_output(logs: DataFrame, is_side) -> tuple[DataFrame, DataFrame]:
    """The two branches as separate DataFrames with one shared schema."""
    side = logs.where(is_side).select(
        F.lit("side").alias("branch"), "hostname",
        F.lit(None).cast("timestamp").alias("window_start"),
        "kafka_partition", "kafka_offset", F.lit(None).cast("long").alias("num"))
    main = (logs.where(~is_side)
            .groupBy("hostname", ts_floor(F.col("kafka_ts"), 5).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("num"))
            .select(F.lit("main").alias("branch"), "hostname", "window_start",
                    F.lit(None).cast("int").alias("kafka_partition"),
                    F.lit(None).cast("long").alias("kafka_offset"), "num"))
    return side, main


def daily_risk_words(logs: DataFrame, dt: str) -> DataFrame:
    """Word counts of one day's non-INFO messages: (dt, word, count_num).

    Words are pieces of ``loginfo`` split on a single space; empty pieces
    count. The day filter is on the message's own time text.
    """
    day = logs.where(F.col("time").startswith(dt)
                     & F.col("logtype").isNotNull() & (F.col("logtype") != "INFO")
                     & F.col("loginfo").isNotNull())
    words = day.select(F.explode(F.split(F.col("loginfo"), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count_num")).select(
        F.to_date(F.lit(dt)).alias("dt"), "word", "count_num")


def daily_risk_word_count(spark: SparkSession, data_dir: str, dt: str = "2026-03-02") -> DataFrame:
    """Word counts of the non-INFO service logs of day ``dt``.

    The day is tested on the decoded time, since JSON may write a date with
    escapes. A day-partitioned archive is read with ``risk_words_for_day``,
    which scans only that day's folder.
    """
    return daily_risk_words(decode_logs(read_table(spark, data_dir, "log_records")), dt)


def run_daily_risk_word_count(spark: SparkSession, data_dir: str, dt: str, connect,
                              table: str = "risk_word") -> None:
    """Upsert one day's word counts into a relational table keyed by (dt, word);
    running it again for the same day leaves the same rows."""
    upsert_rows(daily_risk_word_count(spark, data_dir, dt), connect, table, ["dt", "word"])


def label_words(words: DataFrame, marker: str = "Exception") -> DataFrame:
    """Each keyword row as (word, NULL count, 'error' | 'info')."""
    return words.where(F.col("word").isNotNull()).select(
        "word", F.lit(None).cast("long").alias("count"),
        F.when(F.col("word").contains(marker), "error").otherwise("info").alias("label"))


def keyword_hit_counts(logs: DataFrame, words: DataFrame) -> DataFrame:
    """For each distinct keyword: log records whose loginfo contains it."""
    kw = words.where(F.col("word").isNotNull() & (F.col("word") != "")).select("word").distinct()
    pairs = match_pairs(logs.where(F.col("loginfo").isNotNull()).select("loginfo"), "loginfo",
                        kw, "word")
    hits = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return (kw.join(hits, "word", "left")
              .select("word", F.coalesce("count", F.lit(0)).alias("count"),
                      F.lit("hits").alias("label")))


def risk_word_stream_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled keyword rows merged with per-keyword hit counts as (word, count, label)."""
    words = read_table(spark, data_dir, "alert_words")
    logs = decode_logs(read_table(spark, data_dir, "log_records"))
    return label_words(words).unionByName(keyword_hit_counts(logs, words))


# Columns of the archive as the messages define them.
ARCHIVE_COLUMNS = T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("servicename", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("logtype", T.StringType()),
    T.StructField("loginfo", T.StringType()),
    T.StructField("extra", T.StructType([T.StructField("pid", T.LongType()),
                                         T.StructField("thread", T.StringType())])),
])


def archive_logs(spark: SparkSession, records: DataFrame, out_dir: str, stage_dir: str,
                 mode: str = "errorifexists") -> None:
    """Write every JSON-object value of ``records`` to ``out_dir`` as ORC.

    The schema is inferred from the messages (a distributed pass over the
    JSON lines staged in ``stage_dir``, which must not exist yet). With
    ``mode="overwrite"`` the target directory is replaced, so re-running gives
    the same contents; by default an existing target is an error and nothing
    is removed.
    """
    # a line break can only stand between the parts of an object, where a space means the same
    objects = (records.where(parse_object(F.col("value"), LOG_SCHEMA).isNotNull())
               .select(F.regexp_replace("value", r"[\r\n]", " ").alias("value")))
    objects.write.text(stage_dir)
    inferred = spark.read.option("mode", "DROPMALFORMED").json(stage_dir)
    inferred.write.mode(mode).orc(out_dir)


def archive_logs_by_day(logs: DataFrame, out_dir: str, replace_days: bool = False) -> None:
    """Write decoded logs as ORC partitioned by ``dt`` (the date of the message's
    own time text). Rows are appended; with ``replace_days`` only the days
    present in ``logs`` are replaced (dynamic partition overwrite)."""
    writer = logs.withColumn("dt", F.substring("time", 1, 10)).write.partitionBy("dt")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.orc(out_dir)


def risk_words_for_day(spark: SparkSession, archive_dir: str, dt: str) -> DataFrame:
    """Daily risk words read from a day-partitioned archive: only ``dt`` is scanned."""
    return daily_risk_words(read_day(spark, archive_dir, dt), dt)


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive read back with the declared columns and types; absent ones are NULL."""
    df = spark.read.orc(out_dir)

    def declared(have: T.StructType, want: T.StructField, at: Column) -> Column:
        if want.name not in have.names:
            return F.lit(None).cast(want.dataType).alias(want.name)
        kind = have[want.name].dataType
        if isinstance(want.dataType, T.StructType) and isinstance(kind, T.StructType):
            parts = F.struct(*[declared(kind, f, at[f.name]) for f in want.dataType.fields])
            return F.when(at.isNotNull(), parts).alias(want.name)
        return at.cast(want.dataType).alias(want.name)

    return df.select(*[declared(df.schema, f, F.col(f"`{f.name}`")) for f in ARCHIVE_COLUMNS.fields])


def service_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log topic as ORC with an inferred schema and return the archive."""
    run = run_folder(spark, "service_log_archive")
    out_dir = f"{run}/orc"
    archive_logs(spark, read_table(spark, data_dir, "log_records"), out_dir, f"{run}/stage",
                 mode="overwrite")
    return read_archive(spark, out_dir)


# Reference SQL (DuckDB dialect) stating what the batch jobs above return,
# over the input tables registered as views under their own names.
_DECODED_LOGS_SQL = """
  SELECT kafka_partition, kafka_offset, kafka_ts,
         make_timestamp((epoch_us(kafka_ts) // 5000000) * 5000000) AS batch_start,
         (epoch_us(kafka_ts) // 5000000) * 5000000 AS batch_us,
         j->>'$.hostname' AS hostname, j->>'$.servicename' AS servicename,
         j->>'$.time' AS time, j->>'$.logtype' AS logtype, j->>'$.loginfo' AS loginfo
  FROM (SELECT *, CAST(value AS JSON) AS j FROM log_records
        WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
"""

_POINT_LINE_SQL = """'prewarning,host_service_logType='
    || regexp_replace(coalesce(hostname, '') || '_' || coalesce(servicename, '') || '_'
                      || coalesce(logtype, ''), '([, =])', '\\\\\\1', 'g')
    || ' count=' || CAST("count" AS VARCHAR)"""

LOG_LEVEL_METRICS_SQL = f"""
WITH logs AS ({_DECODED_LOGS_SQL}),
counts AS (SELECT batch_start, hostname, servicename, logtype, count(*) AS "count"
           FROM logs GROUP BY ALL)
SELECT *, {_POINT_LINE_SQL} AS line FROM counts
"""

KEYWORD_ALERT_METRICS_SQL = f"""
WITH logs AS ({_DECODED_LOGS_SQL}),
words AS (SELECT word, epoch_us(added_at) AS added_us FROM alert_words
          WHERE word IS NOT NULL AND word <> ''),
counts AS (
  SELECT batch_start, hostname, servicename, logtype, count(*) AS "count" FROM logs GROUP BY ALL
  UNION ALL
  SELECT batch_start, hostname, servicename, 'alter' AS logtype, count(*) AS "count"
  FROM logs l
  WHERE EXISTS (SELECT 1 FROM words w WHERE w.added_us <= l.batch_us
                AND contains(l.loginfo, w.word))
  GROUP BY ALL)
SELECT *, {_POINT_LINE_SQL} AS line
FROM (SELECT batch_start, hostname, servicename, logtype, CAST(sum("count") AS BIGINT) AS "count"
      FROM counts GROUP BY ALL)
"""

EXCEPTION_SIDE_OUTPUT_SQL = f"""
WITH logs AS ({_DECODED_LOGS_SQL})
SELECT 'side' AS branch, hostname, CAST(NULL AS TIMESTAMP) AS window_start,
       kafka_partition, kafka_offset, CAST(NULL AS BIGINT) AS num
FROM logs WHERE coalesce(contains(loginfo, 'Exception'), false)
UNION ALL
SELECT 'main', hostname, batch_start, NULL, NULL, count(*)
FROM logs WHERE NOT coalesce(contains(loginfo, 'Exception'), false)
GROUP BY hostname, batch_start
"""

DAILY_RISK_WORD_COUNT_SQL = f"""
WITH logs AS ({_DECODED_LOGS_SQL})
SELECT DATE '2026-03-02' AS dt, word, count(*) AS count_num
FROM (SELECT unnest(string_split(loginfo, ' ')) AS word FROM logs
      WHERE starts_with(time, '2026-03-02') AND logtype IS NOT NULL AND logtype <> 'INFO'
        AND loginfo IS NOT NULL)
GROUP BY word
"""

RISK_WORD_STREAM_SPLIT_SQL = f"""
WITH logs AS ({_DECODED_LOGS_SQL}),
kw AS (SELECT DISTINCT word FROM alert_words WHERE word IS NOT NULL AND word <> '')
SELECT word, CAST(NULL AS BIGINT) AS "count",
       CASE WHEN contains(word, 'Exception') THEN 'error' ELSE 'info' END AS label
FROM alert_words WHERE word IS NOT NULL
UNION ALL
SELECT kw.word, (SELECT count(*) FROM logs WHERE contains(logs.loginfo, kw.word)), 'hits'
FROM kw
"""

SERVICE_LOG_ARCHIVE_SQL = """
SELECT j->>'$.hostname' AS hostname, j->>'$.servicename' AS servicename,
       j->>'$.time' AS time, j->>'$.logtype' AS logtype, j->>'$.loginfo' AS loginfo,
       CASE WHEN json_extract(j, '$.extra') IS NULL
                 OR json_type(json_extract(j, '$.extra')) = 'NULL' THEN NULL
            ELSE {'pid': CAST(j->>'$.extra.pid' AS BIGINT), 'thread': j->>'$.extra.thread'} END AS extra
FROM (SELECT CAST(value AS JSON) AS j FROM log_records
      WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
"""
