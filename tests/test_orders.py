"""Order jobs: the change-stream window join with late and retry paths."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import types as T

from trafficlens.plans.orders import CDC_ORDER_ENRICHMENT_SQL, decode_changes, enrich_orders, parse_order_lines, \
    sharded_order_state, split_tokens

CDC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

def _arrivals(seed: int) -> list[tuple]:
    """Made-up changes (kind, id, category, event ms, money): time moves on by about a second
    a change, some changes are late, and categories 8 and 9 get their names near the end."""
    rng, rows = random.Random(seed), []
    for i in range(90):
        ms = max(0, i * 1_100 + rng.choice([0, 0, 300, -900, -4_000, -25_000]))
        if i % 9 == 4:
            rows.append(("cat", None, rng.randint(1, 7 if i < 60 else 9), ms, None))
        else:
            rows.append(("order", 500 + i, rng.randint(1, 9), ms, f"{rng.randint(100, 9999) / 100:.2f}"))
    return rows


def _envelope(kind, oid, cat, ms, money):
    if kind == "cat":
        data = {"catagory_id": cat, "catagory_name": f"c{cat}", "catagory_time": ms}
        return {"database": "shop", "table": "catagory", "type": "insert", "data": data}
    data = {"id": oid, "order_id": str(oid), "money": float(money), "catagory": cat,
            "order_time": ms}
    return {"database": "shop", "table": "order_info", "type": "insert", "data": data}


def _records(spark, rows, extra=()):
    base = datetime(2026, 3, 2)
    out = [(0, i, base + timedelta(seconds=i), json.dumps(_envelope(*r)))
           for i, r in enumerate(rows)]
    out += list(extra)
    return spark.createDataFrame(out, CDC_SCHEMA)


def test_order_enrichment_matches_reference_sql(spark):
    # malformed and foreign-table events are made up for the test and must be ignored
    noise = [(1, 0, datetime(2026, 3, 2, 0, 0, 30), '{"table": "order_info", "data": '),
             (1, 1, datetime(2026, 3, 2, 0, 0, 31), '{"table": "user", "data": {"id": 1}}')]
    routes = Counter()
    for seed in (1, 2):
        records = _records(spark, _arrivals(seed), noise)
        got = Counter(tuple(r) for r in enrich_orders(decode_changes(records)).collect())
        con = duckdb.connect()
        con.register("cdc_records", pa.table(dict(zip(CDC_SCHEMA.names, zip(*records.collect())))))
        assert got == Counter(con.execute(CDC_ORDER_ENRICHMENT_SQL).fetchall())
        routes.update((r[6], r[5] is not None) for r in got)
    assert routes["window", True] and routes["window", False] and routes["late", True]
    assert routes["retry", True] and routes["retry", False]


def test_order_lines_parse_and_shard(spark):
    rows = [(0, 0, datetime(2026, 3, 2, 0, 0, 0), "A,1.005,1"),
            (0, 1, datetime(2026, 3, 2, 0, 0, 1), "A,2.50,7"),
            (0, 2, datetime(2026, 3, 2, 0, 0, 2), "A,3,1,extra"),
            (0, 3, datetime(2026, 3, 2, 0, 0, 3), "B, 5.0,2"),
            (0, 4, datetime(2026, 3, 2, 0, 0, 4), "C,N/A,3"),
            (0, 5, datetime(2026, 3, 2, 0, 0, 5), "D,1.00"),
            (0, 6, datetime(2026, 3, 2, 0, 0, 6), "E,1.00,x"),
            (0, 7, datetime(2026, 3, 2, 0, 0, 7), "F,-2.345,4"),
            (0, 8, datetime(2026, 3, 2, 0, 0, 8), "G,1.00499999999999,2"),
            (0, 9, datetime(2026, 3, 2, 0, 0, 9), "H,99999999999999999,2"),
            (0, 10, datetime(2026, 3, 2, 0, 0, 10), "I,1.00,2\n")]
    df = spark.createDataFrame(rows, CDC_SCHEMA)
    got = {(r.target_table, r.order_id): (r.money, r.catagory)
           for r in sharded_order_state(parse_order_lines(df)).collect()}
    assert got == {("order1", "A"): (Decimal("3.00"), 1), ("order", "A"): (Decimal("2.50"), 7),
                   ("order4", "F"): (Decimal("-2.35"), 4), ("order2", "G"): (Decimal("1.00"), 2)}


def test_split_tokens_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("x",), ("a,,\n",), ("",), (",",), ("\n",)], "value string")
    got = [r[0] for r in df.select(split_tokens(df.value)).collect()]
    assert got == [["a", "", "b"], [], ["x"], ["a", "", "\n"], [""], [], ["\n"]]


def test_changes_are_parsed_once(spark):
    """A made-up order: the filters and all columns share one parsing of its text."""
    value = json.dumps({"table": "order_info", "data": {"order_id": "o1", "catagory": 2, "order_time": 5}})
    found = decode_changes(spark.createDataFrame([(0, 1, datetime(2026, 3, 2), value)], CDC_SCHEMA).repartition(2))
    assert [(r.is_order, r.order_id, r.catagory, r.event_ms) for r in found.collect()] == [(True, "o1", 2, 5)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
