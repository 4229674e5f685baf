"""Event-time window jobs over web access events.

Every job here follows one rule for disorder: rows are taken in arrival
order (``kafka_ts, kafka_partition, kafka_offset``); the watermark a row sees
is the largest ``event_ms`` among rows that arrived before it, minus the job's
allowed disorder; and the row is left out of every window whose last
millisecond is at or below that watermark. All windows still open at the end
of the input are emitted. Windows are epoch-aligned, in UTC milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.ordering import running_aggregate
from trafficlens.operators.windows import (WATERMARK, event_time_aggregate,
                                           late_rows, on_time_windows, with_watermark_before)
from trafficlens.session import materialize
from trafficlens.sinks.keyvalue import write_hash_fields
from trafficlens.sources.tables import read_table

SECOND = 1000
MINUTE = 60 * SECOND


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")


def is_visitor(user: str = "user_id"):
    """A known visitor: ``user_id`` present and not the unknown marker ``"0"``."""
    return F.col(user).isNotNull() & (F.col(user) != "0")


def tumbling_window_sum(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND,
                        delay_ms: int = 5 * SECOND) -> DataFrame:
    """Traffic per domain and 5 s window, tolerating 5 s of disorder."""
    out = event_time_aggregate(access_events(spark, data_dir), ["domain"],
                               [F.sum("traffic").alias("traffic_sum")],
                               size_ms=size_ms, delay_ms=delay_ms)
    return out.select("domain", "window_start", "traffic_sum")


def sliding_window_reduce(spark: SparkSession, data_dir: str, size_ms: int = 6 * SECOND,
                          slide_ms: int = 2 * SECOND) -> DataFrame:
    """Traffic per domain in 6 s windows sliding every 2 s, with start and end."""
    out = event_time_aggregate(access_events(spark, data_dir), ["domain"],
                               [F.sum("traffic").alias("traffic_sum")],
                               size_ms=size_ms, slide_ms=slide_ms)
    return out.select("domain", "window_start", "window_end", "traffic_sum")


def domain_traffic_slide(spark: SparkSession, data_dir: str, size_ms: int = 4 * SECOND,
                         slide_ms: int = 2 * SECOND) -> DataFrame:
    """Traffic per domain in 4 s windows sliding every 2 s."""
    out = event_time_aggregate(access_events(spark, data_dir), ["domain"],
                               [F.sum("traffic").alias("traffic_sum")],
                               size_ms=size_ms, slide_ms=slide_ms)
    return out.select("domain", "window_end", "window_start", "traffic_sum")


def city_view_sliding_counts(spark: SparkSession, data_dir: str, size_ms: int = MINUTE,
                             slide_ms: int = 10 * SECOND) -> DataFrame:
    """Access events per city in one-minute windows sliding every ten seconds."""
    rows = on_time_windows(access_events(spark, data_dir), size_ms=size_ms, slide_ms=slide_ms)
    out = (rows.where(F.col("city").isNotNull())
               .groupBy("city", "window_end_ms").agg(F.count(F.lit(1)).alias("num")))
    return out.select("city", F.timestamp_millis("window_end_ms").alias("window_end"), "num")


def page_views_sliding(spark: SparkSession, data_dir: str, size_ms: int = MINUTE,
                       slide_ms: int = 10 * SECOND) -> DataFrame:
    """All page views per one-minute window sliding every ten seconds, labelled pv."""
    rows = on_time_windows(access_events(spark, data_dir), size_ms=size_ms, slide_ms=slide_ms)
    out = rows.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("num"))
    return out.select(F.timestamp_millis("window_end_ms").alias("window_end"), "num",
                      F.lit("pv").alias("kind"))


def page_views_per_minute(spark: SparkSession, data_dir: str, size_ms: int = MINUTE,
                          salts: int = 16) -> DataFrame:
    """Page views per one-minute tumbling window, pre-aggregated over salt buckets.

    Rows are first counted per (window, salt) and the partial counts then
    summed per window, so no single task receives one window's rows even
    when one domain dominates the traffic. The salt is a hash of the row's
    topic position, so reruns assign the same salts.
    """
    rows = on_time_windows(access_events(spark, data_dir), size_ms=size_ms)
    salt = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salts))
    partial = rows.groupBy("window_start_ms", salt.alias("salt")).agg(F.count(F.lit(1)).alias("n"))
    out = partial.groupBy("window_start_ms").agg(F.sum("n").alias("num"))
    return out.select(F.timestamp_millis("window_start_ms").alias("window_start"), "num")


def unique_visitors_per_minute(spark: SparkSession, data_dir: str,
                               size_ms: int = MINUTE) -> DataFrame:
    """Exact distinct known visitors per one-minute tumbling window.

    Two aggregations: (window, visitor) pairs are de-duplicated first, then
    counted per window, so neither a hot window nor a hot visitor lands in
    one task.
    """
    rows = on_time_windows(access_events(spark, data_dir), size_ms=size_ms)
    visitor = F.when(is_visitor(), F.col("user_id"))
    pairs = rows.select("window_start_ms", visitor.alias("visitor")).distinct()
    out = pairs.groupBy("window_start_ms").agg(F.count("visitor").alias("uv"))
    return out.select(F.timestamp_millis("window_start_ms").alias("window_start"), "uv")


def unique_visitors_incremental(spark: SparkSession, data_dir: str,
                                size_ms: int = MINUTE) -> DataFrame:
    """Distinct visitors of each one-minute window so far, after every counted row.

    A row adds a visitor when it is that visitor's first counted arrival in
    the window (an aggregate of the minimum arrival per (window, visitor),
    joined back); the answer is the running count of such rows per window.
    The counted rows come out of the watermark scan and feed two branches,
    so they are written once to the checkpoint folder and read back.
    """
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "user_id", "event_ms"]
    rows = on_time_windows(access_events(spark, data_dir).select(*cols), size_ms=size_ms)
    visitor = F.when(is_visitor(), F.col("user_id"))
    rows = materialize(rows.select("kafka_partition", "kafka_offset", "kafka_ts",
                                   "window_start_ms", visitor.alias("__visitor")))
    arrival = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    firsts = (rows.where(F.col("__visitor").isNotNull())
                  .groupBy("window_start_ms", "__visitor")
                  .agg(F.min(arrival).alias("__first_at")))
    flagged = rows.join(firsts, on=["window_start_ms", "__visitor"], how="left").withColumn(
        "__first", F.coalesce((F.col("__first_at") == arrival).cast("long"), F.lit(0).cast("long")))
    out = running_aggregate(flagged, {"uv_so_far": ("sum", F.col("__first"))},
                            keys=["window_start_ms"])
    return out.select("kafka_partition", "kafka_offset",
                      F.timestamp_millis("window_start_ms").alias("window_start"), "uv_so_far")


def late_rows_side_output(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND
                          ) -> DataFrame:
    """Rows that arrived after their 5 s window closed (the side output)."""
    return late_and_on_time(spark, data_dir, size_ms)[0]


def on_time_window_sums(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND
                        ) -> DataFrame:
    """Traffic per domain and 5 s window over on-time rows (the main output
    next to ``late_rows_side_output``)."""
    return late_and_on_time(spark, data_dir, size_ms)[1]


def late_and_on_time(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND
                     ) -> tuple[DataFrame, DataFrame]:
    """(late rows, traffic per domain and window over on-time rows)."""
    flagged = late_rows(access_events(spark, data_dir), size_ms=size_ms)
    late = flagged.where("is_late").select(
        "kafka_partition", "kafka_offset", "domain", "event_ms",
        F.timestamp_millis("window_start_ms").alias("window_start"))
    main = (flagged.where(~F.col("is_late"))
                   .groupBy("domain", "window_start_ms").agg(F.sum("traffic").alias("traffic_sum"))
                   .select("domain", F.timestamp_millis("window_start_ms").alias("window_start"),
                           "traffic_sum"))
    return late, main


def watermark_per_row(spark: SparkSession, data_dir: str, delay_ms: int = 5 * SECOND
                      ) -> DataFrame:
    """The watermark after each event (5 s disorder bound) and whether it was late."""
    rows = access_events(spark, data_dir).where(F.col("event_ms").isNotNull())
    rows = with_watermark_before(rows)
    wm_after = F.greatest(F.col(WATERMARK), F.col("event_ms")) - F.lit(delay_ms)
    late = F.coalesce(F.col("event_ms") <= F.col(WATERMARK) - F.lit(delay_ms), F.lit(False))
    return rows.select("kafka_partition", "kafka_offset", "event_ms",
                       wm_after.alias("watermark"), late.alias("is_late"))


def windowed_sum_to_hash(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND
                         ) -> DataFrame:
    """Per-user traffic in 5 s windows; the hash keeps each user's latest window sum.

    Only valid rows (known user, positive traffic) are kept, and the watermark
    comes from kept rows only. NULL event times count as 0.
    """
    kept = (access_events(spark, data_dir)
            .where(is_visitor() & (F.col("traffic") > 0))
            .withColumn("event_ms", F.coalesce(F.col("event_ms"), F.lit(0).cast("long"))))
    sums = event_time_aggregate(kept, ["user_id"], [F.sum("traffic").alias("value")],
                                size_ms=size_ms)
    return latest_window_per_key(sums, "user_id").select(
        F.col("user_id").alias("field"), "value", "window_start")


def run_windowed_sum_to_hash(spark: SparkSession, data_dir: str, hash_client_factory,
                             hash_key: str = "user_traffic") -> None:
    """Write each user's latest window sum as a field of one named hash."""
    latest = windowed_sum_to_hash(spark, data_dir)
    write_hash_fields(latest.select(F.lit(hash_key).alias("hash_key"), "field", "value"),
                      hash_client_factory)


def latest_window_per_key(sums: DataFrame, key: str) -> DataFrame:
    """Keep each key's latest-ending window: the value a last-write-wins hash holds."""
    latest = sums.groupBy(key).agg(F.max_by(F.struct("window_start", "value"), "window_start")
                                   .alias("__w"))
    return latest.select(key, "__w.window_start", "__w.value")


def domain_traffic_tumble_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per domain per 5 s tumbling window, written in SQL over a view."""
    rows = on_time_windows(access_events(spark, data_dir), size_ms=5 * SECOND)
    rows.createOrReplaceTempView("access_events_on_time")
    return spark.sql(DOMAIN_TRAFFIC_TUMBLE_SPARK_SQL)


# Spark SQL of the tumbling-window query; the view holds each on-time row with
# its window bounds in epoch milliseconds.
DOMAIN_TRAFFIC_TUMBLE_SPARK_SQL = """
SELECT domain,
       timestamp_millis(window_start_ms) AS window_start,
       timestamp_millis(window_end_ms) AS window_end,
       timestamp_millis(window_end_ms - 1) AS rowtime,
       sum(traffic) AS traffic_sum
FROM access_events_on_time
GROUP BY domain, window_start_ms, window_end_ms
"""


# Reference SQL (DuckDB dialect) stating what the jobs above return.
def _on_time_sql(size_ms: int, slide_ms: int | None = None, delay_ms: int = 0,
                 source: str = "access_events", extra_where: str = "TRUE") -> str:
    slide = slide_ms or size_ms
    n = size_ms // slide
    return f"""
  SELECT * FROM (
    SELECT r.*, s.window_start_ms, s.window_start_ms + {size_ms} AS window_end_ms
    FROM (SELECT *, max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
          FROM {source} WHERE event_ms IS NOT NULL AND {extra_where}) r,
    LATERAL (SELECT (r.event_ms - ((r.event_ms % {slide}) + {slide}) % {slide}) - k * {slide}
                    AS window_start_ms FROM range({n}) t(k)) s)
  WHERE wm IS NULL OR window_end_ms - 1 > wm - {delay_ms}
"""


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


TUMBLING_WINDOW_SUM_SQL = f"""
SELECT domain, {_ts('window_start_ms')} AS window_start, sum(traffic) AS traffic_sum
FROM ({_on_time_sql(5000, delay_ms=5000)}) GROUP BY domain, window_start_ms
"""

SLIDING_WINDOW_REDUCE_SQL = f"""
SELECT domain, {_ts('window_start_ms')} AS window_start, {_ts('window_end_ms')} AS window_end,
       sum(traffic) AS traffic_sum
FROM ({_on_time_sql(6000, 2000)}) GROUP BY domain, window_start_ms, window_end_ms
"""

DOMAIN_TRAFFIC_SLIDE_SQL = f"""
SELECT domain, {_ts('window_end_ms')} AS window_end, {_ts('window_start_ms')} AS window_start,
       sum(traffic) AS traffic_sum
FROM ({_on_time_sql(4000, 2000)}) GROUP BY domain, window_start_ms, window_end_ms
"""

DOMAIN_TRAFFIC_TUMBLE_SQL = f"""
SELECT domain, {_ts('window_start_ms')} AS window_start, {_ts('window_end_ms')} AS window_end,
       {_ts('window_end_ms - 1')} AS rowtime, sum(traffic) AS traffic_sum
FROM ({_on_time_sql(5000)}) GROUP BY domain, window_start_ms, window_end_ms
"""

CITY_VIEW_SLIDING_COUNTS_SQL = f"""
SELECT city, {_ts('window_end_ms')} AS window_end, count(*) AS num
FROM ({_on_time_sql(60000, 10000)}) WHERE city IS NOT NULL GROUP BY city, window_end_ms
"""

PAGE_VIEWS_SLIDING_SQL = f"""
SELECT {_ts('window_end_ms')} AS window_end, count(*) AS num, 'pv' AS kind
FROM ({_on_time_sql(60000, 10000)}) GROUP BY window_end_ms
"""

PAGE_VIEWS_PER_MINUTE_SQL = f"""
SELECT {_ts('window_start_ms')} AS window_start, count(*) AS num
FROM ({_on_time_sql(60000)}) GROUP BY window_start_ms
"""

UNIQUE_VISITORS_PER_MINUTE_SQL = f"""
SELECT {_ts('window_start_ms')} AS window_start,
       count(DISTINCT CASE WHEN user_id <> '0' THEN user_id END) AS uv
FROM ({_on_time_sql(60000)}) GROUP BY window_start_ms
"""

UNIQUE_VISITORS_INCREMENTAL_SQL = f"""
SELECT kafka_partition, kafka_offset, {_ts('window_start_ms')} AS window_start,
       sum(CASE WHEN v IS NOT NULL AND rn = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY window_start_ms ORDER BY kafka_ts, kafka_partition, kafka_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_so_far
FROM (SELECT *, row_number() OVER (PARTITION BY window_start_ms, v
                                   ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
      FROM (SELECT *, CASE WHEN user_id <> '0' THEN user_id END AS v
            FROM ({_on_time_sql(60000)})))
"""

LATE_ROWS_SIDE_OUTPUT_SQL = """
SELECT kafka_partition, kafka_offset, domain, event_ms,
       make_timestamp((event_ms - ((event_ms % 5000) + 5000) % 5000) * 1000) AS window_start
FROM (SELECT *, max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM access_events WHERE event_ms IS NOT NULL)
WHERE (event_ms - ((event_ms % 5000) + 5000) % 5000) + 5000 - 1 <= wm
"""

ON_TIME_WINDOW_SUMS_SQL = """
SELECT domain, make_timestamp((event_ms - ((event_ms % 5000) + 5000) % 5000) * 1000) AS window_start,
       sum(traffic) AS traffic_sum
FROM (SELECT *, max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM access_events WHERE event_ms IS NOT NULL)
WHERE wm IS NULL OR (event_ms - ((event_ms % 5000) + 5000) % 5000) + 5000 - 1 > wm
GROUP BY ALL
"""

WATERMARK_PER_ROW_SQL = """
SELECT kafka_partition, kafka_offset, event_ms,
       greatest(coalesce(wm, event_ms), event_ms) - 5000 AS watermark,
       coalesce(event_ms <= wm - 5000, false) AS is_late
FROM (SELECT *, max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM access_events WHERE event_ms IS NOT NULL)
"""

WINDOWED_SUM_TO_HASH_SQL = f"""
WITH kept AS (SELECT * REPLACE (coalesce(event_ms, 0) AS event_ms) FROM access_events
              WHERE user_id IS NOT NULL AND user_id <> '0' AND traffic > 0),
sums AS (SELECT user_id, window_start_ms, sum(traffic) AS value
         FROM ({_on_time_sql(5000, source='kept')}) GROUP BY user_id, window_start_ms)
SELECT user_id AS field, arg_max(value, window_start_ms) AS value,
       {_ts('max(window_start_ms)')} AS window_start
FROM sums GROUP BY user_id
"""
