"""CDN access-log jobs: the enriched TSV export and daily traffic per province.

Lines are parsed with column expressions only (no Python per row); lines
that are short, carry a non-integer response time or an unparsable time are
rejected without failing the job. Client addresses are located with a
prefix-bucket range join against the IP range table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.cdn import (FIELDS, dash_as_zero_int, date_parts, int_or_zero,
                                       log_time, region_parts, split_fields, url_parts)
from trafficlens.functions.ip import ipv4_to_long
from trafficlens.operators.range_join import lookup_ranges
from trafficlens.session import run_folder
from trafficlens.sinks.text import write_tsv
from trafficlens.sources.tables import read_table

ENRICHED_COLUMNS = ["access_ip", "proxy_ip", "response_time", "referer", "method", "http_code",
                    "request_size", "response_size", "hit_cache", "user_agent", "file_type",
                    "country", "province", "city", "network_operator", "year", "month", "day",
                    "protocol", "domain", "path", "query", "user_id"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid log lines as typed fields plus the parsed instant ``__ts``."""
    parts = lines.select(split_fields(F.col("line")).alias("__f"))
    fields = parts.where(F.size("__f") >= len(FIELDS)).select(
        *[F.col("__f")[i].alias(name) for i, name in enumerate(FIELDS)])
    typed = fields.withColumns({"response_time": dash_as_zero_int(F.col("response_time")),
                                "__ts": log_time(F.col("time"))})
    return typed.where(F.col("response_time").isNotNull() & F.col("__ts").isNotNull())


def enrich(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add IP location, UTC date parts and URL parts to parsed lines."""
    located = lookup_ranges(parsed.withColumn("__ip", ipv4_to_long(F.col("access_ip"))),
                            "__ip", ranges, ["region"])
    country, province, city, operator = region_parts(F.col("region"))
    year, month, day = date_parts(F.col("__ts"))
    protocol, domain, path, query = url_parts(F.col("url"))
    return located.select(
        "access_ip", "proxy_ip", "response_time", "referer", "method", "http_code",
        "request_size", "response_size", "hit_cache", "user_agent", "file_type",
        country.alias("country"), province.alias("province"), city.alias("city"),
        operator.alias("network_operator"), year.alias("year"), month.alias("month"),
        day.alias("day"), protocol.alias("protocol"), domain.alias("domain"),
        path.alias("path"), query.alias("query"), F.lit("").alias("user_id"))


def cdn_access_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched 23-field records of every valid CDN log line."""
    lines = read_table(spark, data_dir, "cdn_lines")
    return enrich(parse_lines(lines), read_table(spark, data_dir, "ip_ranges"))


def run_cdn_access_etl(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the enriched records as tab-separated text (no header, no quoting)."""
    write_tsv(cdn_access_etl(spark, data_dir), out_dir)


def enriched_day() -> Column:
    """UTC date of an enriched record."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Enriched records written by day; a filter on ``dt`` reads only that day's folder."""
    stored = spark.read.text(path, lineSep="\n")
    if "dt" not in stored.columns:  # nothing was written
        stored = stored.withColumn("dt", F.lit(None).cast("date"))
    fields = F.split("value", "\t", -1)
    return stored.select(*[fields[i].cast("int" if name == "response_time" else "string").alias(name)
                           for i, name in enumerate(ENRICHED_COLUMNS)], "dt")


def cdn_access_etl_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched records as tab-separated text in one folder a day, and read them back."""
    path = run_folder(spark, "cdn_access_by_day")
    write_tsv(cdn_access_etl(spark, data_dir).withColumn("dt", enriched_day()), path, folders_by=("dt",))
    return read_days(spark, path)


def daily_traffic_by_province(enriched: DataFrame) -> DataFrame:
    """Requests and delivered bytes per (day, province, domain)."""
    return enriched.groupBy(enriched_day().alias("day"), "province", "domain").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(int_or_zero(F.col("response_size"))).alias("bytes"))


def cdn_daily_traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CDN requests and bytes per province and domain."""
    return daily_traffic_by_province(cdn_access_etl(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
PARSED_LINES_SQL = """
  SELECT f[2] AS access_ip, f[3] AS proxy_ip,
         CAST(replace(f[4], '-', '0') AS INTEGER) AS response_time, f[5] AS referer,
         f[6] AS method, f[7] AS url, f[8] AS http_code, f[9] AS request_size,
         f[10] AS response_size, f[11] AS hit_cache, f[12] AS user_agent, f[13] AS file_type,
         ts
  FROM (SELECT f, try_strptime(f[1], '[%d/%b/%Y:%H:%M:%S %z]') AS ts
        FROM (SELECT string_split(line, chr(9)) AS f FROM cdn_lines))
  WHERE len(f) >= 13 AND regexp_full_match(replace(f[4], '-', '0'), '\\+?[0-9]+')
    AND TRY_CAST(replace(f[4], '-', '0') AS INTEGER) IS NOT NULL AND ts IS NOT NULL
"""

_IP_OCTETS = [f"TRY_CAST(split_part(access_ip, '.', {k}) AS BIGINT)" for k in range(1, 5)]
_IP_NUM = (
    "CASE WHEN regexp_full_match(access_ip, "
    "'([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})') AND "
    + " AND ".join(f"{o} <= 255" for o in _IP_OCTETS)
    + f" THEN {_IP_OCTETS[0]} * 16777216 + {_IP_OCTETS[1]} * 65536 + {_IP_OCTETS[2]} * 256"
    f" + {_IP_OCTETS[3]} END")

CDN_ACCESS_ETL_SQL = f"""
WITH p AS (SELECT *, {_IP_NUM} AS ip, position('://' IN url) AS sp,
                  CAST(timezone('UTC', ts) AS DATE) AS d FROM ({PARSED_LINES_SQL})),
u AS (SELECT *, CASE WHEN sp > 0 THEN substr(url, sp + 3) END AS rest FROM p),
v AS (SELECT *, regexp_extract(rest, '^([^/?]*)', 1) AS dom FROM u),
r AS (SELECT v.*, string_split(g.region, '|') AS reg FROM v
      LEFT JOIN ip_ranges g ON v.ip BETWEEN g.range_start AND g.range_end)
SELECT access_ip, proxy_ip, response_time, referer, method, http_code, request_size,
       response_size, hit_cache, user_agent, file_type,
       coalesce(reg[1], '') AS country, coalesce(reg[3], '') AS province,
       coalesce(reg[4], '') AS city, coalesce(reg[5], '') AS network_operator,
       strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day,
       CASE WHEN sp > 0 THEN substr(url, 1, sp - 1) || '://' ELSE '' END AS protocol,
       CASE WHEN sp > 0 THEN dom ELSE '' END AS domain,
       CASE WHEN sp > 0 AND starts_with(substr(rest, length(dom) + 1), '/')
            THEN regexp_extract(substr(rest, length(dom) + 1), '^([^?]*)', 1) ELSE '' END AS path,
       CASE WHEN position('?' IN url) > 0 THEN substr(url, position('?' IN url) + 1)
            ELSE '' END AS query,
       '' AS user_id
FROM r
"""

CDN_ACCESS_ETL_BY_DAY_SQL = f"""
SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS dt
FROM ({CDN_ACCESS_ETL_SQL})
"""

CDN_DAILY_TRAFFIC_BY_PROVINCE_SQL = f"""
SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS day,
       province, domain, count(*) AS requests,
       sum(CASE WHEN regexp_full_match(response_size, '[+-]?[0-9]+')
                THEN coalesce(TRY_CAST(response_size AS BIGINT), 0) ELSE 0 END) AS bytes
FROM ({CDN_ACCESS_ETL_SQL}) GROUP BY ALL
"""
