"""Wide-column cells ``(row_key, family, qualifier, value)``.

``write_cells`` stores cells as Parquet partitioned by column family, so a scan
of one family reads only that family's files (partition pruning) and only the
requested qualifiers (pushed-down filter). ``put_cells`` hands the same cells
to a live wide-column store through a client built on each executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_cells(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store cells under ``path``, one folder per family (an existing path is an
    error unless another ``mode`` is given)."""
    cells.write.mode(mode).partitionBy("family").parquet(path)


def scan_family(spark: SparkSession, path: str, family: str, qualifiers: list[str]) -> DataFrame:
    """Cells of one family restricted to ``qualifiers``."""
    cells = spark.read.parquet(path)
    return cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))


def put_cells(cells: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Send one put per row key and family to a live store.

    ``client_factory()`` runs on each executor and returns an object with
    ``put(row_key, family, {qualifier: value})`` and ``close()``; rows of one
    key arrive together because the cells are clustered by key first.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            current, family, values = None, None, {}
            for r in rows:
                if (r.row_key, r.family) != (current, family) and current is not None:
                    client.put(current, family, values)
                    values = {}
                current, family = r.row_key, r.family
                values[r.qualifier] = bytes(r.value)
            if current is not None:
                client.put(current, family, values)
        finally:
            client.close()

    (cells.repartition("row_key").sortWithinPartitions("row_key", "family")
          .foreachPartition(send))
