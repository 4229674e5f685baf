"""Parquet tables of a data folder, one file or directory per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters from the
    consuming plan down into the Parquet reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
