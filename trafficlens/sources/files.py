"""File and socket sources: text lines, JSON with an inferred schema, ORC, one
day of a day-partitioned table, and a table replayed once as a finite stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of the text files under ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Text lines of files as they arrive in ``path``, as a stream."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).withColumnRenamed("value", "line")


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with a schema inferred from all records; malformed lines dropped."""
    return spark.read.option("mode", "DROPMALFORMED").json(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def read_day(spark: SparkSession, path: str, dt: str, fmt: str = "orc",
             column: str = "dt") -> DataFrame:
    """Rows of one day of a table partitioned by ``column``: only that day's
    folder is listed and read (partition pruning)."""
    return spark.read.format(fmt).load(path).where(F.col(column) == F.lit(dt))


def snapshot_stream(spark: SparkSession, table: DataFrame, folder: str,
                    rows_per_file: int | None = None) -> DataFrame:
    """Read ``table`` once, store the snapshot under ``folder`` (which must not
    exist yet) and return it as a stream that ends after the snapshot (run it
    with an ``availableNow`` trigger)."""
    writer = table.write
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(folder)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (for demos; not fault tolerant)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .withColumnRenamed("value", "line"))


def read_search_index(spark: SparkSession, resource: str, options: dict | None = None,
                      query: str | None = None) -> DataFrame:
    """A search-index resource as a table through the Elasticsearch connector
    (needs the connector on the classpath); ``query`` and filters on the
    result are pushed to the index by the connector."""
    reader = spark.read.format("es").options(**(options or {}))
    if query:
        reader = reader.option("es.query", query)
    return reader.load(resource)
