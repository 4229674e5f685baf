"""Column expressions: CDN parsing, URL and region parts, IPs, tags, JSON, points."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.cdn import (dash_as_zero_int, date_parts, int_or_zero, log_time,
                                       region_parts, url_parts)
from trafficlens.functions.ip import ipv4_to_long, register_parse_ip
from trafficlens.functions.json import parse_object
from trafficlens.functions.line_protocol import point_line
from trafficlens.functions.tags import explode_tags
from trafficlens.plans.service_logs import LOG_SCHEMA


def _one(spark, text, exprs):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(*exprs(F.col("t"))).first()


def test_log_time_and_date_parts(spark):
    row = _one(spark, "[07/Nov/2024:13:06:07 +0800]",
               lambda t: [*[c.alias(f"p{i}") for i, c in enumerate(date_parts(log_time(t)))]])
    assert tuple(row) == ("2024", "11", "07")
    # an instant just after midnight local time falls on the previous UTC day
    row = _one(spark, "[01/Jan/2025:00:10:00 +0800]",
               lambda t: [c.alias(f"p{i}") for i, c in enumerate(date_parts(log_time(t)))])
    assert tuple(row) == ("2024", "12", "31")
    for bad in ("[-]", "[31/Apr/2024:10:00:00 +0800]", "[07/Fév/2024:10:00:00 +0800]",
                "2024-11-07T10:00:00Z"):
        assert _one(spark, bad, lambda t: [log_time(t).alias("x")]).x is None


def test_url_parts(spark):
    cases = {
        "http://shop.test/items/list?page=3": ("http://", "shop.test", "/items/list", "page=3"),
        "http://shop.test/items/list": ("http://", "shop.test", "/items/list", ""),
        "http://shop.test": ("http://", "shop.test", "", ""),
        "https://h.test:8080/a/b#frag?x=1&y=2": ("https://", "h.test:8080", "/a/b#frag", "x=1&y=2"),
        "https://h.test?q=1": ("https://", "h.test", "", "q=1"),
        "h.test/a/b?z": ("", "", "", "z"),
        "/only/path": ("", "", "", ""),
        "http://h.test/ä/ö?": ("http://", "h.test", "/ä/ö", ""),
    }
    for url, exp in cases.items():
        row = _one(spark, url, lambda t: [c.alias(f"p{i}") for i, c in enumerate(url_parts(t))])
        assert tuple(row) == exp, url


def test_numeric_fields(spark):
    got = [(_one(spark, t, lambda c: [dash_as_zero_int(c).alias("x")]).x) for t in
           ["-", "-5", "12", "12ms", "", " 5", "+7"]]
    assert got == [0, 5, 12, None, None, None, 7]
    got = [(_one(spark, t, lambda c: [int_or_zero(c).alias("x")]).x) for t in
           ["-", "x", "42", None, "-3"]]
    assert got == [0, 0, 42, 0, -3]


def test_region_parts(spark):
    row = _one(spark, "Land|0|Prov|City|Op", lambda t: [c.alias(f"p{i}") for i, c in
                                                       enumerate(region_parts(t))])
    assert tuple(row) == ("Land", "Prov", "City", "Op")
    row = _one(spark, "Land|0|Prov", lambda t: [c.alias(f"p{i}") for i, c in
                                               enumerate(region_parts(t))])
    assert tuple(row) == ("Land", "Prov", "", "")


def test_ipv4_validation_and_parse_ip(spark):
    ips = ["1.2.3.4", "0.0.0.0", "255.255.255.255", "256.1.1.1", " 1.2.3.4", "1.2.3", "unknown",
           "::1", "", None, "10.0.0.5", "10.0.1.0"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = [r.n for r in df.select(ipv4_to_long(F.col("ip")).alias("n")).collect()]
    assert got == [16909060, 0, 4294967295, None, None, None, None, None, None, None,
                   167772165, 167772416]
    ranges = spark.createDataFrame([(167772160, 167772415, "A|0|p|c|o"), (0, 0, "Z")],
                                   "range_start long, range_end long, region string")
    register_parse_ip(spark, ranges, name="parseIpTest")
    df.createOrReplaceTempView("ips_for_test")
    out = {r.ip: r.loc for r in spark.sql("SELECT ip, parseIpTest(ip) AS loc FROM ips_for_test").collect()}
    assert out == dict.fromkeys(ips, "") | {"0.0.0.0": "Z", "10.0.0.5": "A|0|p|c|o"}


def test_tag_pairs_inner_and_outer(spark):
    rows = [(0, 1, "a:1#b#c:#a:2"), (0, 2, "b"), (0, 3, None), (0, 4, ""),
            (0, 5, "x:+3#y:2:9#z:99999999999#k: 4#K:-1")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, tags string")
    inner = sorted(tuple(r) for r in explode_tags(df, ["kafka_offset"]).collect())
    assert inner == [(1, 1, "a", 1), (1, 4, "a", 2), (5, 1, "x", 3), (5, 2, "y", 2),
                     (5, 5, "K", -1)]
    outer = explode_tags(df, ["kafka_offset"], outer=True).collect()
    empty = sorted(r.kafka_offset for r in outer if r.item_no is None)
    assert empty == [2, 3, 4]
    assert len(outer) == len(inner) + 3


def test_parse_object_drops_non_objects(spark):
    # made-up log values for the test, including truncated and non-JSON text
    vals = ['{"hostname": "h", "logtype": null}', '{"hostname": "h"', 'hostname=h',
            '[{"hostname": "h"}]', '"text"', "7", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.o for r in df.select(parse_object(F.col("v"), LOG_SCHEMA).alias("o")).collect()]
    assert got[0].hostname == "h" and got[0].logtype is None
    assert got[1:] == [None] * 6


def test_parse_object_reads_each_field_on_its_own(spark):
    # made-up change values for the test: fields of the wrong type, and text behind the object
    schema = "name string, ts long, data struct<money: decimal(18,2), id: int>"
    vals = ['{"name": "a", "ts": "x", "data": {"money": "n/a", "id": 3}}', '{"ts": 7.5, "name": 5, "data": [1]}',
            ' {} \n', '{"name": "a"} {"name": "b"}', '{"name": "a"}]', '{"name": "a"}}', '{"name": "a"}, 1']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.o and (r.o.name, r.o.ts, r.o.data and tuple(r.o.data)) for r in
           df.select(parse_object(F.col("v"), T.StructType.fromDDL(schema)).alias("o")).collect()]
    assert got == [("a", None, (None, 3)), ("5", None, None), (None, None, None), None, None, None, None]


def test_point_line_escaping(spark):
    df = spark.createDataFrame([("host a", "svc,x", None, 3)], "h string, s string, l string, n long")
    line = df.select(point_line("prewarning", "host_service_logType",
                                [F.col("h"), F.col("s"), F.col("l")], "count", F.col("n"))).first()[0]
    assert line == "prewarning,host_service_logType=host\\ a_svc\\,x_ count=3"


def test_tag_table_function_in_sql(spark):
    from trafficlens.functions.tags import register_tag_table_function
    register_tag_table_function(spark, "split_tags_test")
    spark.createDataFrame([(1, "a:1#b#a:2"), (2, "b"), (3, None)],
                          "id int, tags string").createOrReplaceTempView("tag_rows_test")
    inner = spark.sql("SELECT id, t.* FROM tag_rows_test, LATERAL split_tags_test(tags) t").collect()
    assert sorted(tuple(r) for r in inner) == [(1, 1, "a", 1), (1, 3, "a", 2)]
    outer = spark.sql("SELECT id, t.key FROM tag_rows_test LEFT JOIN LATERAL "
                      "split_tags_test(tags) t ON TRUE").collect()
    assert sorted((r.id, r.key) for r in outer) == [(1, "a"), (1, "a"), (2, None), (3, None)]


def test_point_line_with_time(spark):
    from datetime import datetime
    df = spark.createDataFrame([("h", 2, datetime(2026, 3, 2))], "h string, n long, t timestamp")
    line = df.select(point_line("m", "k", [F.col("h")], "count", F.col("n"), F.col("t"))).first()[0]
    assert line == "m,k=h count=2 1772409600000000000"


def test_line_ends_are_not_part_of_numbers_or_addresses(spark):
    row = _one(spark, "1.2.3.4\n", lambda t: [ipv4_to_long(t).alias("ip")])
    assert row.ip is None
    assert explode_tags(spark.createDataFrame([("a:3\n",)], "tags string"), []).isEmpty()
    ranges = spark.createDataFrame([(0, 2**32 - 1, "all")], "range_start long, range_end long, region string")
    region = register_parse_ip(spark, ranges, "region_of")
    found = spark.createDataFrame([("1.2.3.4\n",), ("1.2.3.4",)], "t string").select("t", region("t")).collect()
    assert dict(found) == {"1.2.3.4\n": "", "1.2.3.4": "all"}


def test_single_quoted_text_is_not_json(spark):
    assert _one(spark, "{'hostname': 'h'}", lambda t: [parse_object(t, LOG_SCHEMA).alias("x")]).x is None


def test_decoded_texts_are_parsed_once(spark):
    from trafficlens.functions.json import decode_objects

    texts = spark.createDataFrame([(1, '{"a": "x"}'), (2, "null"), (3, "[1]"), (4, None), (5, '{"b": "y"}'), (6, "{}")],
                                  "n int, value string").repartition(2)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    found = decode_objects(texts, "value", schema, keep=["n"])
    assert sorted(map(tuple, found.collect())) == [(1, "x", None), (5, None, "y"), (6, None, None)]
    used = found.where("a like 'x%' or b = 'y'").selectExpr("concat(a, b)", "upper(a)")
    assert used._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
