"""IPv4 text ↔ number, and the SQL-callable region lookup ``parseIp``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Exactly four dot-separated decimal octets, nothing else (no spaces, no line end).
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(text: Column) -> Column:
    """The address as a 32-bit number, or NULL unless it is a valid dotted IPv4."""
    octets = [F.regexp_extract(text, IPV4_PATTERN, i).cast("long") for i in range(1, 5)]
    valid = F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


#: The number of address ``ip``, as ``ipv4_to_long`` gives it.
IPV4_NUMBER_SQL = r"""
CASE WHEN ip RLIKE r'^([0-9]{1,3}\.){3}[0-9]{1,3}\z' AND forall(split(ip, r'\.'), part -> CAST(part AS INT) <= 255)
     THEN aggregate(split(ip, r'\.'), 0L, (number, part) -> number * 256 + CAST(part AS BIGINT)) END"""


def register_parse_ip(spark: SparkSession, ranges: DataFrame, name: str = "parseIp") -> Callable[[str], Column]:
    """Register ``name(ip_text) -> region text`` for SQL; '' when no range holds it.

    The range table (``range_start, range_end, region``; inclusive, never
    overlapping) is grouped by the first 16 bits of the addresses, in the view
    ``<name>_ranges``. Spark turns each call into a left join on those bits, so
    neither table has to fit into memory. Returns the function for use on columns.
    """
    first, last = F.shiftright("range_start", 16), F.shiftright("range_end", 16)
    (ranges.select(F.explode(F.sequence(first, last)).alias("prefix"),
                   F.struct("range_start", "range_end", "region").alias("range"))
     .groupBy("prefix").agg(F.collect_list("range").alias("ranges")).createOrReplaceTempView(f"{name}_ranges"))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(
            number BIGINT, ranges ARRAY<STRUCT<range_start: BIGINT, range_end: BIGINT, region: STRING>>)
        RETURNS STRING RETURN get(filter(ranges, r -> number BETWEEN r.range_start AND r.range_end), 0).region""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_of_number(number BIGINT) RETURNS STRING RETURN
        {name}_among(number, (SELECT max(ranges) FROM {name}_ranges WHERE prefix = shiftright(number, 16)))""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS STRING RETURN
        coalesce({name}_of_number({IPV4_NUMBER_SQL}), '')""")
    return partial(F.call_function, name)
