"""Data dictionary of a catalog database: one row per column of every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficlens.sinks.text import write_tsv

INPUT_TABLES = ["access_events", "cdn_lines", "log_records", "cdc_records", "order_records",
                "device_history", "device_views", "event_log_lines", "ip_ranges", "alert_words",
                "user_domains", "geo_responses"]
DICTIONARY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), False) for c in
                                  ("db", "table", "table_desc", "location", "column", "type",
                                   "column_desc")])


def register_tables(spark: SparkSession, data_dir: str, db: str,
                    tables: list[str] | None = None) -> None:
    """Register each ``<data_dir>/<name>.parquet`` as external table ``db.name``.

    An entry of that name is replaced, so that its columns are those of the files
    it now names; the files of an external table stay. A table that holds its own
    data is an error, because dropping it would delete the data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    for name in tables or INPUT_TABLES:
        location = f"{data_dir.rstrip('/')}/{name}.parquet"
        if spark.catalog.tableExists(f"`{db}`.`{name}`"):
            if spark.catalog.getTable(f"`{db}`.`{name}`").tableType != "EXTERNAL":
                raise ValueError(f"{db}.{name} holds its own data and is not replaced")
            spark.sql(f"DROP TABLE `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` USING parquet LOCATION '{location}'")


def data_dictionary(spark: SparkSession, db: str) -> DataFrame:
    """Every column of every (non-temporary) table of ``db`` with its type and comments.

    The listing is catalog metadata, one row per column; the location field is
    always empty.
    """
    rows = []
    for table in spark.catalog.listTables(db):
        if table.isTemporary:
            continue
        for col in spark.catalog.listColumns(f"`{db}`.`{table.name}`"):
            rows.append((db, table.name, table.description or "", "", col.name, col.dataType,
                         col.description or ""))
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def data_dictionary_export(spark: SparkSession, data_dir: str, db: str = "traffic") -> DataFrame:
    """Dictionary of the input tables registered in catalog database ``db``."""
    register_tables(spark, data_dir, db)
    return data_dictionary(spark, db)


def export_data_dictionary(spark: SparkSession, db: str, out_dir: str) -> None:
    """Write the dictionary of ``db`` as tab-separated text."""
    write_tsv(data_dictionary(spark, db), out_dir)
