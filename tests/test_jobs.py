"""Jobs that deliver results to stores: relational tables, hashes, documents."""

from __future__ import annotations

import glob
import json
import os
import sqlite3

from trafficlens.plans.devices import device_last_visit_patch, run_device_index
from trafficlens.plans.orders import SHARD_TABLES, order_category_sharding, \
    run_order_category_sharding
from trafficlens.plans.traffic_reports import proctime_window_sum, run_proctime_window_sum


def _recording_client(folder):
    """Factory of a stand-in store client that records every call in a file.

    Built inside a function so that Spark ships it to workers by value.
    """
    def make():
        import json as _json
        import os as _os

        class Recorder:
            def __init__(self):
                self.fh = open(_os.path.join(folder, f"{_os.getpid()}-{id(self)}.jsonl"), "a")

            def hset_many(self, items):
                for item in items:
                    self.fh.write(_json.dumps(["hset", *item]) + "\n")

            def bulk_upsert(self, docs, partial):
                for doc_id, fields in docs:
                    self.fh.write(_json.dumps(["doc", partial, doc_id, fields]) + "\n")

            def close(self):
                self.fh.close()

        return Recorder()
    return make


def _calls(folder):
    return [json.loads(ln) for f in glob.glob(f"{folder}/*.jsonl") for ln in open(f)]


def test_proctime_sums_to_table_and_hash(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    db = os.path.join(scratch_dir, "t.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE domain_traffic (domain TEXT PRIMARY KEY, traffic_sum INTEGER)")
    con.commit()
    store = os.path.join(scratch_dir, "store")
    os.makedirs(store)
    run_proctime_window_sum(spark, data, lambda: sqlite3.connect(db, timeout=30),
                            _recording_client(store))
    latest = {}
    for r in proctime_window_sum(spark, data).collect():
        if r.domain is not None and (r.domain not in latest or r.window_start > latest[r.domain][0]):
            latest[r.domain] = (r.window_start, r.traffic_sum)
    table = dict(con.execute("SELECT domain, traffic_sum FROM domain_traffic").fetchall())
    assert table == {d: v for d, (_, v) in latest.items()}
    hashed = {c[2]: c[3] for c in _calls(store) if c[0] == "hset"}
    assert hashed == {d: None if v is None else str(v) for d, (_, v) in latest.items()}


def test_order_sharding_tables_and_offsets(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    db = os.path.join(scratch_dir, "shards.db")
    con = sqlite3.connect(db)
    for t in SHARD_TABLES:
        con.execute(f"CREATE TABLE `{t}` (order_id TEXT PRIMARY KEY, money TEXT, catagory INTEGER)")
    con.commit()
    ledger = []
    run_order_category_sharding(spark, data, lambda: sqlite3.connect(db, timeout=30),
                                lambda df: ledger.extend(df.collect()))
    got = {(t, o): (m, c) for t in SHARD_TABLES
           for o, m, c in con.execute(f"SELECT * FROM `{t}`").fetchall()}
    exp = {(r.target_table, r.order_id): (str(r.money), r.catagory)
           for r in order_category_sharding(spark, data).collect()}
    assert got == exp
    assert ledger and all(r.topic_group == "orders_shards" for r in ledger)


def test_device_index_load_then_patch(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "docs")
    os.makedirs(store)
    run_device_index(spark, data, _recording_client(store))
    docs = {}
    calls = [c for c in _calls(store) if c[0] == "doc"]
    for _, partial, doc_id, fields in sorted(calls, key=lambda c: c[1]):
        docs[doc_id] = {**docs.get(doc_id, {}), **fields} if partial else fields
    exp = {r.id: r.asDict() for r in device_last_visit_patch(spark, data).collect()}
    assert {k: {f: v.get(f) for f in ("device_id", "last_visit_dt")} for k, v in docs.items()} == \
        {k: {f: v[f] for f in ("device_id", "last_visit_dt")} for k, v in exp.items()}
