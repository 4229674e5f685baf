"""Sinks: keyed upserts are idempotent, TSV has no quoting, clients get every row."""

from __future__ import annotations

import glob
import json
import os
import sqlite3
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trafficlens.plans.devices import from_cells, to_cells
from trafficlens.sinks.keyvalue import hash_state, write_hash_fields, write_points
from trafficlens.sinks.relational import append_rows, latest_per_key, upsert_rows
from trafficlens.sinks.text import write_tsv
from trafficlens.sinks.wide_column import scan_family, write_cells


def _sqlite(path):
    return lambda: sqlite3.connect(path, timeout=30)


def test_upsert_is_idempotent_and_last_wins(spark, scratch_dir):
    db = os.path.join(scratch_dir, "counts.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE risk_word (dt TEXT, word TEXT, count_num INTEGER, "
                "PRIMARY KEY (dt, word))")
    con.commit()
    df = spark.createDataFrame([("2026-03-02", "a", 1, 1), ("2026-03-02", "a", 5, 2),
                                ("2026-03-02", "b", 2, 1)], "dt string, word string, count_num long, seq int")
    rows = df.select("dt", "word", "count_num", "seq")
    for _ in range(2):  # a replayed batch must leave the table unchanged
        upsert_rows(rows.drop("seq"), _sqlite(db), "risk_word", ["dt", "word"],
                    order=F.col("count_num"))
    got = sorted(con.execute("SELECT dt, word, count_num FROM risk_word").fetchall())
    assert got == [("2026-03-02", "a", 5), ("2026-03-02", "b", 2)]


def test_append_rows(spark, scratch_dir):
    db = os.path.join(scratch_dir, "log.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE task_log (app_id TEXT, log_type TEXT, log_value REAL)")
    con.commit()
    df = spark.createDataFrame([("a", "x", 1.5), ("a", "y", 2.0), (None, "z", 0.0)],
                               "app_id string, log_type string, log_value double")
    append_rows(df.repartition(3), _sqlite(db), "task_log")
    assert con.execute("SELECT count(*) FROM task_log").fetchone()[0] == 3


def test_tsv_has_no_header_or_quotes(spark, scratch_dir):
    out = os.path.join(scratch_dir, "tsv")
    df = spark.createDataFrame([('a "q"', None, 3)], "a string, b string, c int")
    write_tsv(df, out)
    lines = [ln for f in glob.glob(f"{out}/part-*") for ln in open(f, encoding="utf-8")]
    assert lines == ['a "q"\t\t3\n']


def _file_client(folder):
    """Factory of a stand-in store client that appends what it receives to a file.

    The class is built inside the function so that Spark ships it by value.
    """
    def make():
        import json as _json
        import os as _os

        class FileClient:
            def __init__(self):
                path = _os.path.join(folder, f"{_os.getpid()}-{id(self)}.jsonl")
                self.fh = open(path, "a", encoding="utf-8")

            def hset_many(self, items):
                for item in items:
                    self.fh.write(_json.dumps(["hset", *item]) + "\n")

            def write_lines(self, lines):
                self.fh.write(_json.dumps(["points", lines]) + "\n")

            def close(self):
                self.fh.close()

        return FileClient()
    return make


def _received(folder):
    return [json.loads(ln) for f in glob.glob(f"{folder}/*.jsonl") for ln in open(f)]


def test_hash_and_point_clients(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    df = spark.createDataFrame([("h1", "f", 1, 1), ("h1", "f", 2, 2), ("h2", "g", 3, 1)],
                               "hash_key string, field string, value long, seq int")
    state = hash_state(df.select("hash_key", "field", "value", "seq"), order=F.col("seq"))
    assert sorted(tuple(r) for r in state.collect()) == [("h1", "f", 2), ("h2", "g", 3)]
    write_hash_fields(state, _file_client(folder))
    sent = sorted(tuple(x[1:]) for x in _received(folder) if x[0] == "hset")
    assert sent == [("h1", "f", "2"), ("h2", "g", "3")]
    lines = spark.createDataFrame([(f"m,t=a count={i}",) for i in range(7)], "line string")
    write_points(lines.coalesce(1), _file_client(folder), batch_size=3)
    batches = [x[1] for x in _received(folder) if x[0] == "points"]
    assert sorted(len(b) for b in batches) == [1, 3, 3]


def test_wide_column_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame([("d1", "c1", "2025-01-01"), ("d2", None, "2025-02-02"),
                                  ("d3", None, None)],
                                 "device_id string, new_cid string, first_visit_dt string")
    path = os.path.join(scratch_dir, "cells")
    write_cells(to_cells(rows), path)
    back = from_cells(scan_family(spark, path, "o", ["new_cid", "first_visit_dt"]))
    assert sorted(tuple(r) for r in back.collect()) == [("d1", "c1", "2025-01-01"),
                                                        ("d2", None, "2025-02-02")]
    plan = scan_family(spark, path, "o", ["new_cid"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "family" in plan


def test_latest_per_key_without_order(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect()) == [(1, "b"), (2, None)]


def test_routed_upsert_writes_each_target(spark, scratch_dir):
    from trafficlens.sinks.relational import upsert_routed
    db = os.path.join(scratch_dir, "shards.db")
    con = sqlite3.connect(db)
    for t in ("order1", "order"):
        con.execute(f"CREATE TABLE `{t}` (order_id TEXT PRIMARY KEY, money TEXT, catagory INTEGER)")
    con.commit()
    df = spark.createDataFrame([("order1", "A", "1.00", 1), ("order", "B", "2.00", 9),
                                ("order", "A", "3.00", 7)],
                               "target_table string, order_id string, money string, catagory int")
    upsert_routed(df, _sqlite(db), "target_table", ["order_id"], ["order1", "order"])
    assert con.execute("SELECT * FROM order1").fetchall() == [("A", "1.00", 1)]
    assert sorted(con.execute('SELECT * FROM "order"').fetchall()) == [("A", "3.00", 7),
                                                                     ("B", "2.00", 9)]


def test_cdn_export_round_trip(spark, data_root, scratch_dir):
    from trafficlens.plans.cdn import cdn_access_etl, run_cdn_access_etl
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "cdn_tsv")
    run_cdn_access_etl(spark, folder, out)
    lines = spark.read.text(out).select(F.split("value", "\t", -1).alias("f")).collect()
    back = sorted(tuple(r.f) for r in lines)
    rows = sorted(tuple("" if v is None else str(v) for v in r)
                  for r in cdn_access_etl(spark, folder).collect())
    assert back == rows and all(len(r) == 23 for r in back)


def test_upserts_show_all_rows_or_none(spark, scratch_dir):
    from trafficlens.sinks.relational import upsert_routed
    db = os.path.join(scratch_dir, "shards.db")
    con = sqlite3.connect(db)
    for table in ("order1", "order"):
        con.execute(f"CREATE TABLE `{table}` (order_id TEXT PRIMARY KEY, money INTEGER)")
    con.execute("INSERT INTO `order` VALUES ('old', 0)")
    con.commit()
    df = spark.range(200).select(F.concat(F.lit("o"), "id").alias("order_id"), F.col("id").alias("money"),
                                 F.when(F.col("id") % 2 == 0, "order1").otherwise("order").alias("target_table"))
    fails = F.when(F.col("id") == 151, F.raise_error(F.lit("broken row"))).otherwise(F.col("id"))
    broken = spark.range(0, 200, 1, 4).select(
        F.concat(F.lit("o"), "id").alias("order_id"), fails.cast("long").alias("money"),
        F.lit("order").alias("target_table"))

    def rows(table):
        return con.execute(f"SELECT count(*), coalesce(sum(money), 0) FROM `{table}`").fetchone()

    def write(df):
        upsert_routed(df, _sqlite(db), "target_table", ["order_id"], ["order1", "order"], batch_id="batch 7")

    with pytest.raises(Exception, match="broken row"):
        write(broken)
    assert rows("order1") == (0, 0) and rows("order") == (1, 0)
    for _ in range(2):
        write(df)
        assert rows("order1") == (100, 9_900) and rows("order") == (101, 10_000)
    assert rows("order_staging") == (0, 0)
