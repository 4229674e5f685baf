"""Order jobs: change-data-capture window joins with late recovery, sharded
order upserts and per-batch token counts from the order topic.

Change events are envelopes ``{database, table, type, ts, xid, commit, data,
old}``. Rows of tables whose name starts with ``order`` and that carry an
``order_time`` are orders; rows of table ``catagory`` are category changes.
The change ``type`` is ignored: every event is an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.json import decode_objects
from trafficlens.operators.lateness import arrival_struct, two_input_watermarks
from trafficlens.operators.windows import floor_to, ts_floor
from trafficlens.plans.order_enrichment import Rules, enrich_step
from trafficlens.sinks.relational import upsert_routed
from trafficlens.sources.topics import next_offsets
from trafficlens.sources.tables import read_table

KAFKA_COLS = ["kafka_partition", "kafka_offset", "kafka_ts"]
# Name of the category table in change events (spelling as on the wire).
CATEGORY_TABLE = "catagory"
ORDER_TABLE_PREFIX = "order"

DATA_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("money", T.DecimalType(18, 2)),
    T.StructField("catagory", T.IntegerType()),
    T.StructField("order_time", T.LongType()),
    T.StructField("catagory_id", T.IntegerType()),
    T.StructField("catagory_name", T.StringType()),
    T.StructField("catagory_time", T.LongType()),
])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("xid", T.LongType()),
    T.StructField("commit", T.BooleanType()),
    T.StructField("data", DATA_SCHEMA),
])


def decode_changes(records: DataFrame) -> DataFrame:
    """Order and category rows of a change topic, with ``is_order`` and ``event_ms``.

    Malformed envelopes, rows of other tables, orders without ``order_time``
    and categories without ``catagory_id`` are dropped.
    """
    env = decode_objects(records, "value", ENVELOPE_SCHEMA, keep=KAFKA_COLS)
    table = F.col("table")
    is_order = table.startswith(ORDER_TABLE_PREFIX) & F.col("data.order_time").isNotNull()
    is_cat = (table == CATEGORY_TABLE) & F.col("data.catagory_id").isNotNull()
    rows = env.where(is_order | is_cat).select(*KAFKA_COLS, is_order.alias("is_order"), "data.*")
    event = F.when(F.col("is_order"), F.col("order_time")).otherwise(F.col("catagory_time"))
    return rows.withColumn("event_ms", event)


def _with_window(rows: DataFrame, size_ms: int) -> DataFrame:
    start = floor_to(F.col("event_ms"), size_ms)
    return rows.withColumn("window_start_ms", start).withColumn("window_end_ms",
                                                                start + F.lit(size_ms))


def order_category_window_join(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                               delay_ms: int = 2_000) -> DataFrame:
    """Inner join of orders and categories with the same id in the same 10 s window.

    A row takes part only while the join watermark (the smaller of the two
    inputs' watermarks) is still below its window's last millisecond.
    """
    rows = two_input_watermarks(decode_changes(read_table(spark, data_dir, "cdc_records")),
                                F.col("is_order"), "event_ms", delay_ms)
    rows = _with_window(rows.where(F.col("event_ms").isNotNull()), size_ms)
    on_time = rows.where(F.col("wm_join") < F.col("window_end_ms") - 1)
    orders = on_time.where("is_order").select("order_id", "catagory", "money", "order_time",
                                              "window_start_ms")
    cats = on_time.where(~F.col("is_order")).select(
        F.col("catagory_id").alias("catagory"), "catagory_name", "window_start_ms")
    joined = orders.join(cats, on=["catagory", "window_start_ms"], how="inner")
    return joined.select("order_id", "catagory", "money", "order_time", "catagory_name",
                         F.timestamp_millis("window_start_ms").alias("window_start"))


def enrich_orders(changes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Name orders by category with a window join, a late path and retries.

    Windows and retries that never fall due give nothing (no flush at end of input).
    """
    return enrich_step(changes, rules=rules)[0]


def cdc_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders named by category: window join, late orders and four retries."""
    changes = decode_changes(read_table(spark, data_dir, "cdc_records"))
    return enrich_orders(changes)


# --- sharded order upserts ---------------------------------------------------

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_order_lines(records: DataFrame) -> DataFrame:
    """``order_id,money,category`` lines; malformed lines are dropped.

    Money is a plain decimal (no spaces or grouping) rounded half-up to two
    places, and dropped if it has over 16 digits before the point; the category is an integer. Extra fields are ignored.
    """
    f = F.split(F.col("value"), ",", -1)
    money_txt, cat_txt = F.get(f, 1), F.get(f, 2)
    parsed = records.select(
        *KAFKA_COLS, F.get(f, 0).alias("order_id"),
        F.when(money_txt.rlike(DECIMAL_PATTERN), money_txt.try_cast("decimal(18,2)"))
         .alias("__money"),
        F.when(cat_txt.rlike(INTEGER_PATTERN), cat_txt.try_cast("int")).alias("catagory"),
        F.size(f).alias("__n"))
    ok = (F.col("__n") >= 3) & F.col("__money").isNotNull() & F.col("catagory").isNotNull()
    return parsed.where(ok).select(
        *KAFKA_COLS, "order_id", F.col("__money").alias("money"),
        "catagory")


def shard_table(category) -> F.Column:
    """Target table of an order: ``order1``..``order4`` by category, else ``order``."""
    return F.when(category.between(1, 4), F.concat(F.lit("order"), category.cast("string"))
                  ).otherwise(F.lit("order"))


def sharded_order_state(orders: DataFrame) -> DataFrame:
    """Final rows of the shard tables: per (table, order_id) the last arrival wins."""
    routed = orders.withColumn("target_table", shard_table(F.col("catagory")))
    last = routed.groupBy("target_table", "order_id").agg(
        F.max_by(F.struct("money", "catagory"), arrival_struct()).alias("__v"))
    return last.select("target_table", "order_id", "__v.money", "__v.catagory")


def order_category_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert state of the per-category order tables after the whole topic."""
    return sharded_order_state(parse_order_lines(read_table(spark, data_dir, "order_records")))


SHARD_TABLES = ["order1", "order2", "order3", "order4", "order"]


def run_order_category_sharding(spark: SparkSession, data_dir: str, connect,
                                save_offsets, topic_group: str = "orders_shards") -> None:
    """Upsert every order into its category table, then store each partition's
    next offset (``save_offsets`` takes the ledger rows)."""
    records = read_table(spark, data_dir, "order_records")
    upsert_routed(order_category_sharding(spark, data_dir), connect, "target_table",
                  ["order_id"], SHARD_TABLES)
    save_offsets(next_offsets(records, topic_group))


# --- per-batch token counts --------------------------------------------------

def split_tokens(value) -> F.Column:
    """Comma tokens with trailing empty tokens dropped (inner empty tokens kept).

    A value without a comma is one token, also when it is empty.
    """
    stripped = F.regexp_replace(value, r",+\z", "")
    return F.when((stripped == "") & (value != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1))


def batch_token_counts(records: DataFrame, seconds: int = 5) -> DataFrame:
    """Token counts per epoch-aligned arrival batch."""
    tokens = records.where(F.col("value").isNotNull()).select(
        ts_floor(F.col("kafka_ts"), seconds).alias("batch_start"),
        F.explode(split_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count_num"))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Stored state when each batch overwrites its tokens' counts."""
    last = counts.groupBy("word").agg(
        F.max_by(F.struct("count_num", "batch_start"), "batch_start").alias("__v"))
    return last.select("word", "__v.count_num", "__v.batch_start")


def resumable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the order topic as left by per-batch overwriting upserts."""
    return latest_counts(batch_token_counts(read_table(spark, data_dir, "order_records")))


# Reference SQL (DuckDB dialect) stating what the batch jobs above return.
_CHANGES_SQL = """
  SELECT kafka_partition, kafka_offset, kafka_ts, t LIKE 'order%' AS is_order,
         TRY_CAST(j->>'$.data.id' AS INTEGER) AS id, j->>'$.data.order_id' AS order_id,
         TRY_CAST(j->>'$.data.money' AS DECIMAL(18,2)) AS money,
         TRY_CAST(j->>'$.data.catagory' AS INTEGER) AS catagory,
         TRY_CAST(j->>'$.data.order_time' AS BIGINT) AS order_time,
         TRY_CAST(j->>'$.data.catagory_id' AS INTEGER) AS catagory_id,
         j->>'$.data.catagory_name' AS catagory_name,
         TRY_CAST(j->>'$.data.catagory_time' AS BIGINT) AS catagory_time
  FROM (SELECT *, j->>'$.table' AS t FROM (
          SELECT *, CAST(value AS JSON) AS j FROM cdc_records
          WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'))
  WHERE (t LIKE 'order%' AND TRY_CAST(j->>'$.data.order_time' AS BIGINT) IS NOT NULL)
     OR (t = 'catagory' AND TRY_CAST(j->>'$.data.catagory_id' AS INTEGER) IS NOT NULL)
"""

ORDER_CATEGORY_WINDOW_JOIN_SQL = f"""
WITH c AS (SELECT *, CASE WHEN is_order THEN order_time ELSE catagory_time END AS ev
           FROM ({_CHANGES_SQL})),
w AS (SELECT *, least(coalesce(mo - 2000, 0), coalesce(mc - 2000, 0)) AS wj,
             ev - ((ev % 10000) + 10000) % 10000 AS ws
      FROM (SELECT *,
              max(CASE WHEN is_order THEN ev END) OVER (ORDER BY kafka_ts, kafka_partition,
                  kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mo,
              max(CASE WHEN NOT is_order THEN ev END) OVER (ORDER BY kafka_ts, kafka_partition,
                  kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mc
            FROM c) WHERE ev IS NOT NULL),
ok AS (SELECT * FROM w WHERE wj < ws + 10000 - 1)
SELECT o.order_id, o.catagory, o.money, o.order_time, k.catagory_name,
       make_timestamp(o.ws * 1000) AS window_start
FROM ok o JOIN ok k ON o.is_order AND NOT k.is_order AND o.catagory = k.catagory_id
                   AND o.ws = k.ws
"""

ORDER_CATEGORY_SHARDING_SQL = """
WITH p AS (
  SELECT kafka_ts, kafka_partition, kafka_offset, string_split(value, ',') AS f
  FROM order_records),
ok AS (
  SELECT *, f[1] AS order_id, round(CAST(f[2] AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS money,
         CAST(f[3] AS INTEGER) AS catagory
  FROM p WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
SELECT target_table, order_id,
       arg_max(money, (kafka_ts, kafka_partition, kafka_offset)) AS money,
       arg_max(catagory, (kafka_ts, kafka_partition, kafka_offset)) AS catagory
FROM (SELECT *, CASE WHEN catagory BETWEEN 1 AND 4 THEN 'order' || catagory ELSE 'order' END
                  AS target_table FROM ok)
GROUP BY target_table, order_id
"""

RESUMABLE_WORD_COUNT_SQL = """
WITH t AS (
  SELECT make_timestamp((epoch_us(kafka_ts) // 5000000) * 5000000) AS batch_start,
         unnest(CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END) AS word
  FROM order_records WHERE value IS NOT NULL),
c AS (SELECT batch_start, word, count(*) AS count_num FROM t GROUP BY ALL)
SELECT word, arg_max(count_num, batch_start) AS count_num, max(batch_start) AS batch_start
FROM c GROUP BY word
"""

CDC_ORDER_ENRICHMENT_SQL = f"""
WITH c AS (SELECT *, CASE WHEN is_order THEN order_time ELSE catagory_time END AS ev
           FROM ({_CHANGES_SQL})),
a AS (SELECT *, row_number() OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset) AS k FROM c),
w AS (SELECT *,
        coalesce(max(CASE WHEN is_order THEN ev END) OVER (ORDER BY k) - 2000, 0) AS wo,
        coalesce(max(CASE WHEN NOT is_order THEN ev END) OVER (ORDER BY k) - 2000, 0) AS wc,
        ev - ((ev % 10000) + 10000) % 10000 + 10000 AS e
      FROM a),
j AS (SELECT k, least(wo, wc) AS wj FROM w),
cat AS (SELECT k, catagory_id, catagory_name, e FROM w WHERE NOT is_order),
o AS (SELECT * FROM w WHERE is_order),
ontime AS (SELECT o.*, (SELECT min(j.k) FROM j WHERE j.wj >= o.e - 1) AS f
           FROM o WHERE o.wo < o.e - 1),
fired AS (SELECT * FROM ontime WHERE f IS NOT NULL),
matched AS (SELECT fired.*, cat.catagory_name AS cname FROM fired JOIN cat
            ON cat.catagory_id = fired.catagory AND cat.e = fired.e AND cat.k < fired.f),
unmatched AS (SELECT * FROM fired WHERE NOT EXISTS (
                SELECT 1 FROM cat WHERE cat.catagory_id = fired.catagory AND cat.e = fired.e
                AND cat.k < fired.f)),
tries AS (SELECT u.*, t.a,
                 (SELECT min(j.k) FROM j WHERE j.wj >= u.e - 1 + (t.a - 1) * 10000) AS fa
          FROM unmatched u, range(1, 5) t(a))
SELECT order_id, id, catagory, money, order_time, cname AS catagory_name,
       'window' AS route, 0 AS attempt FROM matched
UNION ALL
SELECT order_id, id, catagory, money, order_time, NULL, 'window', 0 FROM unmatched
UNION ALL
SELECT order_id, id, catagory, money, order_time,
       (SELECT arg_max(cat.catagory_name, cat.k) FROM cat
        WHERE cat.catagory_id = tries.catagory AND cat.k <= tries.fa), 'retry', a
FROM tries WHERE fa IS NOT NULL
UNION ALL
SELECT order_id, id, catagory, money, order_time,
       (SELECT arg_max(cat.catagory_name, cat.k) FROM cat
        WHERE cat.catagory_id = o.catagory AND cat.k <= o.k), 'late', 0
FROM o WHERE o.wo >= o.e - 1
"""
