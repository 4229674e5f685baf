"""Reports that replay the change stream of the order database: what holds now, and what held when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.json import parse_object
from trafficlens.plans.orders import CATEGORY_TABLE, ENVELOPE_SCHEMA, ORDER_TABLE_PREFIX
from trafficlens.plans.visits import utc_day
from trafficlens.sources.tables import read_table


def table_changes(records: DataFrame) -> DataFrame:
    """Changes ``at, table, type`` with their row's fields; ``at`` sorts by arrival."""
    at = F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("at")
    decoded = records.select(at, parse_object(F.col("value"), ENVELOPE_SCHEMA).alias("e"))
    return decoded.where(F.col("e").isNotNull()).select("at", "e.table", "e.type", "e.data.*")


def category_versions(changes: DataFrame) -> DataFrame:
    """Every name that a category had, and from when to when.

    Changes that repeat the state before them are dropped within each hour
    first, so that a category with very many changes is not sorted in one task.
    """
    present = F.when(F.col("type") != "delete", F.struct(F.col("catagory_name").alias("name")))
    states = (changes.where((F.col("table") == CATEGORY_TABLE) & F.col("catagory_id").isNotNull()
                            & F.col("type").isin("insert", "update", "delete"))
              .select("catagory_id", "at", present.alias("state"), F.date_trunc("hour", "at.kafka_ts").alias("hour")))
    changed = ~F.col("state").eqNullSafe(F.col("before"))
    hourly = Window.partitionBy("catagory_id", "hour").orderBy("at")
    turns = (states.withColumns({"before": F.lag("state").over(hourly), "nth": F.row_number().over(hourly)})
             .where(changed | (F.col("nth") == 1)))
    ordered = Window.partitionBy("catagory_id").orderBy("at")
    return (turns.withColumn("before", F.lag("state").over(ordered)).where(changed)
            .withColumn("valid_to", F.lead("at.kafka_ts").over(ordered)).where("state is not null")
            .select("catagory_id", F.row_number().over(ordered).cast("long").alias("version"),
                    F.col("state.name").alias("catagory_name"), F.col("at.kafka_ts").alias("valid_from"), "valid_to"))


def catagory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the category table, rebuilt from its change records."""
    return category_versions(table_changes(read_table(spark, data_dir, "cdc_records")))


def top_categories(changes: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` categories with the highest revenue of each day, after updates and deletes."""
    orders = (changes.where(F.col("table").startswith(ORDER_TABLE_PREFIX) & F.col("order_id").isNotNull())
              .groupBy("table", "order_id")
              .agg(F.max_by(F.struct("type", "money", "catagory", "order_time"), "at").alias("last"))
              .select("last.*").where("not type <=> 'delete' and money is not null and catagory is not null"
                                      " and order_time is not null"))
    daily = (orders.groupBy(utc_day(F.col("order_time")).alias("day"), "catagory")
             .agg(F.count("*").alias("orders"), F.sum("money").alias("revenue")))
    ranked = daily.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("revenue"), "catagory"))).where(F.col("rank") <= most)
    names = (changes.where((F.col("table") == CATEGORY_TABLE) & F.col("catagory_id").isNotNull()
                           & ~F.col("type").eqNullSafe("delete"))
             .groupBy(F.col("catagory_id").alias("catagory")).agg(F.max_by("catagory_name", "at").alias("catagory_name")))
    return ranked.join(names, "catagory", "left").select("day", "rank", "catagory", "catagory_name", "orders", "revenue")


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling categories of each day."""
    return top_categories(table_changes(read_table(spark, data_dir, "cdc_records")))


_CHANGES_SQL = """
  SELECT *, j->>'$.table' AS tab, j->>'$.type' AS type, TRY_CAST(j->>'$.data.catagory_id' AS INTEGER) AS catagory_id,
         j->>'$.data.catagory_name' AS catagory_name
  FROM (SELECT kafka_ts, kafka_partition, kafka_offset, TRY_CAST(value AS JSON) AS j FROM cdc_records)
  WHERE json_type(j) = 'OBJECT'
"""

CATAGORY_HISTORY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN type <> 'delete' THEN {{'name': catagory_name}} END AS state FROM ({_CHANGES_SQL})
           WHERE tab = 'catagory' AND catagory_id IS NOT NULL AND type IN ('insert', 'update', 'delete')),
b AS (SELECT *, lag(state) OVER (PARTITION BY catagory_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS before
      FROM c),
v AS (SELECT *, lead(kafka_ts) OVER (PARTITION BY catagory_id ORDER BY kafka_ts, kafka_partition, kafka_offset)
                AS valid_to FROM b WHERE state IS DISTINCT FROM before)
SELECT catagory_id, row_number() OVER (PARTITION BY catagory_id ORDER BY kafka_ts, kafka_partition, kafka_offset)
         AS version, state.name AS catagory_name, kafka_ts AS valid_from, valid_to
FROM v WHERE state IS NOT NULL
"""

DAILY_TOP_CATEGORIES_SQL = f"""
WITH c AS ({_CHANGES_SQL}),
o AS (SELECT type, TRY_CAST(j->>'$.data.money' AS DECIMAL(18, 2)) AS money,
             TRY_CAST(j->>'$.data.catagory' AS INTEGER) AS catagory, TRY_CAST(j->>'$.data.order_time' AS BIGINT) AS ms
      FROM c WHERE starts_with(tab, 'order') AND j->>'$.data.order_id' IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tab, j->>'$.data.order_id'
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
d AS (SELECT CAST(epoch_ms(ms) AS DATE) AS day, catagory, count(*) AS orders, sum(money) AS revenue FROM o
      WHERE type IS DISTINCT FROM 'delete' AND money IS NOT NULL AND catagory IS NOT NULL AND ms IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, catagory) AS rank FROM d),
n AS (SELECT catagory_id, catagory_name FROM c
      WHERE tab = 'catagory' AND catagory_id IS NOT NULL AND type IS DISTINCT FROM 'delete'
      QUALIFY row_number() OVER (PARTITION BY catagory_id
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT day, rank, catagory, catagory_name, orders, revenue
FROM r LEFT JOIN n ON catagory = catagory_id WHERE rank <= 10
"""
