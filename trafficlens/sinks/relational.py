"""Relational sinks: keyed upserts and appends from executors.

Upserts reduce the input to one row per key first (the last one in a given
order), so a replayed micro-batch writes the same rows again and leaves the
table unchanged. Each partition is written in batches inside one transaction
through a DB-API connection built on the executor by ``connect()``; the
statement defaults to ``REPLACE INTO`` (last write wins), which MySQL and
SQLite accept.

Partitions commit one by one, so a job that fails halfway leaves some of its rows.
``upsert_together`` shows either all or none: the partitions write to staging tables,
and one transaction then merges them into their targets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Connect = Callable[[], object]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (any row when None)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    value = F.struct(*others)
    pick = F.max_by(value, order) if order is not None else F.max(value)
    return df.groupBy(*keys).agg(pick.alias("__v")).select(*keys, "__v.*")


def _statement(verb: str, table: str, columns: Sequence[str], paramstyle: str,
               quote: str = "`") -> str:
    """Parameterised statement; identifiers are quoted (``order`` is a reserved word)."""
    marks = ", ".join(["?" if paramstyle == "qmark" else "%s"] * len(columns))
    cols = ", ".join(f"{quote}{c}{quote}" for c in columns)
    return f"{verb} INTO {quote}{table}{quote} ({cols}) VALUES ({marks})"


def _writer(connect: Connect, statement: str, columns: Sequence[str], batch_size: int):
    # Runs on executors: self-contained so that workers need not import this package.
    def write(rows: Iterable) -> None:
        from datetime import date, datetime
        from decimal import Decimal

        def plain(value):
            # values a DB-API driver accepts: decimals and dates as text
            if isinstance(value, Decimal):
                return str(value)
            if isinstance(value, datetime):
                return value.isoformat(sep=" ")
            if isinstance(value, date):
                return value.isoformat()
            return value

        conn = connect()
        try:
            cur = conn.cursor()
            batch = []
            for r in rows:
                batch.append(tuple(plain(r[c]) for c in columns))
                if len(batch) >= batch_size:
                    cur.executemany(statement, batch)
                    batch = []
            if batch:
                cur.executemany(statement, batch)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    return write


def upsert_rows(df: DataFrame, connect: Connect, table: str, keys: Sequence[str], *,
                order: Column | None = None, verb: str = "REPLACE", paramstyle: str = "qmark",
                batch_size: int = 1000) -> None:
    """Keyed upsert: latest row per key, then ``REPLACE INTO`` per partition."""
    rows = latest_per_key(df, keys, order)
    columns = rows.columns
    rows.foreachPartition(_writer(connect, _statement(verb, table, columns, paramstyle),
                                  columns, batch_size))


def upsert_together(tables: Mapping[str, DataFrame], connect: Connect, keys: Sequence[str], batch_id: str, *,
                    order: Column | None = None, paramstyle: str = "qmark", batch_size: int = 1000,
                    quote: str = "`") -> None:
    """Keyed upserts into several tables that take effect at once, or not at all.

    The rows of each table first go to ``<table>_staging``, marked with ``batch_id``. A
    batch that failed before the merge may be repeated under the same id: what it had
    staged is dropped then. Repeating a merged batch writes the same rows again.
    """
    mark = "?" if paramstyle == "qmark" else "%s"
    columns = {}

    def staging(table: str) -> str:
        return f"{quote}{table}_staging{quote}"

    with closing(connect()) as conn:
        cur = conn.cursor()
        for table in tables:
            cur.execute(f"CREATE TABLE IF NOT EXISTS {staging(table)} AS "
                        f"SELECT t.*, '{'0' * 64}' AS batch_id FROM {quote}{table}{quote} t WHERE 1 = 0")
            cur.execute(f"DELETE FROM {staging(table)} WHERE batch_id = {mark}", (batch_id,))
        conn.commit()
    for table, df in tables.items():
        rows = latest_per_key(df, keys, order)
        columns[table] = ", ".join(f"{quote}{c}{quote}" for c in rows.columns)
        append_rows(rows.withColumn("batch_id", F.lit(batch_id)), connect, f"{table}_staging", paramstyle=paramstyle,
                    batch_size=batch_size)
    with closing(connect()) as conn:
        cur = conn.cursor()
        try:
            for table, names in columns.items():
                # a retried task stages its rows again; the last of each key wins, and they are equal
                cur.execute(f"REPLACE INTO {quote}{table}{quote} ({names}) SELECT {names} FROM {staging(table)} "
                            f"WHERE batch_id = {mark}", (batch_id,))
                cur.execute(f"DELETE FROM {staging(table)} WHERE batch_id = {mark}", (batch_id,))
            conn.commit()
        except Exception:
            conn.rollback()
            raise


def append_rows(df: DataFrame, connect: Connect, table: str, *, paramstyle: str = "qmark",
                batch_size: int = 1000) -> None:
    """Plain batched ``INSERT`` of every row.

    A task retried after a failure inserts its rows again; prefer
    ``upsert_rows`` with the table's key where rows have one.
    """
    columns = df.columns
    df.foreachPartition(_writer(connect, _statement("INSERT", table, columns, paramstyle),
                                columns, batch_size))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append through Spark's JDBC writer (creates the table when missing)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read a relational table, split into ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def upsert_routed(df: DataFrame, connect: Connect, target_col: str, keys: Sequence[str],
                  targets: Sequence[str], *, order: Column | None = None, paramstyle: str = "qmark",
                  batch_size: int = 1000, batch_id: str | None = None) -> None:
    """Upsert each row into the table named by its ``target_col``.

    ``targets`` lists the possible tables (a fixed, small set); rows of each
    are reduced to one per key and written with ``upsert_rows``, or with
    ``upsert_together`` when a ``batch_id`` is given. The input is cached so it is
    computed once for all targets.
    """
    df = df.persist()
    try:
        parts = {table: df.where(F.col(target_col) == F.lit(table)).drop(target_col) for table in targets}
        if batch_id is not None:
            upsert_together(parts, connect, keys, batch_id, order=order, paramstyle=paramstyle, batch_size=batch_size)
            return
        for table, part in parts.items():
            upsert_rows(part, connect, table, keys, order=order, paramstyle=paramstyle,
                        batch_size=batch_size)
    finally:
        df.unpersist()
