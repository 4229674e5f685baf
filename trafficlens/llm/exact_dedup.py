"""Exact duplicates: rows are combined per task, per salted digest and then per text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import materialize


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Say for each document which document of its group of equal texts stays.

    Each task first folds its own copies, then equal texts meet within a salt,
    then the winners of the salts meet. Texts take part in every grouping, so
    two texts are never joined for having the same digest. A text in most of
    the rows reaches a reducer as one row for each task of its salt.

    Returns ``id_col, keep_id, group_size, kept, digest``, one row per input
    row. The largest id of a group stays. A null text counts as empty. A null
    id never wins over another; rows that repeat an id and its text are counted
    and share one verdict. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest(text).alias("digest"))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "text")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = materialize(salted.groupBy("digest", "text")
                         .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                         .select("digest", "keep_id", "group_size"), "text_groups")
    # One digest with several texts: the text itself has to tell which group a row is in.
    shared = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("id", "digest").join(groups, "digest")
    else:
        winners = rows.join(shared, "digest", "left_semi").distinct().alias("w")
        by_text = (groups.alias("g").join(winners, (F.col("g.digest") == F.col("w.digest"))
                                          & F.col("g.keep_id").eqNullSafe(F.col("w.id")))
                   .select("g.*", "w.text"))
        found = (rows.select("id", "digest").join(groups.join(shared, "digest", "left_anti"), "digest")
                 .unionByName(rows.join(by_text, ["digest", "text"]).drop("text")))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays and the size of its group."""
    groups = duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumnRenamed("digest", "text_sha256")
