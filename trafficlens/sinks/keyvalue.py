"""Key-value, time-series and document stores reached through executor-side clients.

Each writer builds one client per partition with ``client_factory()`` and
sends rows in batches; the client objects are the only store-specific code.
The table functions next to them give the state each store ends up in, which
is what the batch jobs return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.sinks.relational import latest_per_key

ClientFactory = Callable[[], object]


def _for_each_batch(df: DataFrame, client_factory: ClientFactory, batch_size: int, send) -> None:
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append(r)
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            client.close()
    df.foreachPartition(run)


def hash_state(df: DataFrame, order: Column | None = None) -> DataFrame:
    """Final hash contents of ``(hash_key, field, value)`` writes: last write wins."""
    return latest_per_key(df, ["hash_key", "field"], order).select("hash_key", "field", "value")


def write_hash_fields(df: DataFrame, client_factory: ClientFactory, batch_size: int = 500) -> None:
    """``HSET hash_key field value`` for every row, pipelined per batch.

    The client needs ``hset_many([(hash_key, field, value), ...])`` and ``close()``.
    """
    rows = df.select("hash_key", "field", F.col("value").cast("string").alias("value"))
    _for_each_batch(rows, client_factory, batch_size,
                    lambda c, b: c.hset_many([(r.hash_key, r.field, r.value) for r in b]))


def write_points(df: DataFrame, client_factory: ClientFactory, line_col: str = "line",
                 batch_size: int = 3) -> None:
    """Send line-protocol points in batches (``write_lines([...])`` on the client)."""
    _for_each_batch(df.select(line_col), client_factory, batch_size,
                    lambda c, b: c.write_lines([r[0] for r in b]))


def write_documents(df: DataFrame, client_factory: ClientFactory, id_col: str = "id",
                    partial: bool = False, batch_size: int = 500) -> None:
    """Bulk upsert documents by id. With ``partial`` only the given fields change
    and absent documents are created from them (``bulk_upsert(docs, partial)``)."""
    def send(client, batch):
        client.bulk_upsert([(r[id_col], {k: v for k, v in r.asDict().items() if k != id_col})
                            for r in batch], partial)
    _for_each_batch(latest_per_key(df, [id_col]), client_factory, batch_size, send)
