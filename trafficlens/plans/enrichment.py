"""Enrichment of web access events: domain owners, reverse-geocoded places,
IP regions and exploded tag pairs.

Dimension tables (domain owners, geocoder answers, IP ranges) are reduced to
one row per lookup key first, so a join can never multiply events, and are
broadcast only when a row bound has been checked; otherwise the join is a
shuffle join that adaptive execution splits if one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.ip import register_parse_ip
from trafficlens.functions.tags import explode_tags
from trafficlens.operators.async_lookup import resolve_keys
from trafficlens.operators.broadcast import broadcast_if_small
from trafficlens.sources.tables import read_table

EVENT_KEY = ["kafka_partition", "kafka_offset"]


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_events")


# --- domain owners -----------------------------------------------------------

def current_owners(domains: DataFrame) -> DataFrame:
    """One owner per domain: latest ``updated_at``, then the largest ``user_id``."""
    return domains.groupBy("domain").agg(
        F.max_by("user_id", F.struct("updated_at", "user_id")).alias("owner_id"))


def with_owner(events: DataFrame, owners: DataFrame, default: int = 0) -> DataFrame:
    """Left-join the owner of each event's domain (exact text); ``default`` if none."""
    side, _ = broadcast_if_small(owners)
    out = events.join(side, on="domain", how="left")
    return out.withColumn("owner_id", F.coalesce(F.col("owner_id"), F.lit(default)).cast("int"))


def domain_user_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access event with the user id owning its domain, 0 when unowned."""
    events = access_events(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "event_ms", "domain", "traffic")
    owners = current_owners(read_table(spark, data_dir, "user_domains"))
    return with_owner(events, owners).select(*events.columns, "owner_id")


def owner_versions(domains: DataFrame) -> DataFrame:
    """Owner of each domain over time: (domain, valid_from, valid_to, owner_id).

    Rows with the same ``updated_at`` collapse to the largest ``user_id``; a
    version is valid from its ``updated_at`` until the next one's.
    """
    per_instant = domains.groupBy("domain", "updated_at").agg(F.max("user_id").alias("owner_id"))
    w = Window.partitionBy("domain").orderBy("updated_at")
    return per_instant.select("domain", F.col("updated_at").alias("valid_from"),
                              F.lead("updated_at").over(w).alias("valid_to"), "owner_id")


def with_owner_as_of(events: DataFrame, versions: DataFrame, at: str = "kafka_ts",
                     default: int = 0) -> DataFrame:
    """Owner of each event's domain as the domain table stood at time ``at``."""
    side, _ = broadcast_if_small(versions)
    cond = ((events["domain"] == side["domain"]) & (events[at] >= side["valid_from"])
            & (side["valid_to"].isNull() | (events[at] < side["valid_to"])))
    out = events.join(side, on=cond, how="left")
    return out.select(*[events[c] for c in events.columns],
                      F.coalesce(side["owner_id"], F.lit(default)).cast("int").alias("owner_id"))


def domain_user_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access event with its domain's owner as of the event's arrival."""
    events = access_events(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "event_ms", "domain", "traffic", "kafka_ts")
    versions = owner_versions(read_table(spark, data_dir, "user_domains"))
    return with_owner_as_of(events, versions).drop("kafka_ts")


# --- reverse geocoding -------------------------------------------------------

def parse_geocode(response):
    """(province, city, district) from a geocoder answer; '' unless status is '1'
    and the component is text."""
    v = F.try_parse_json(response)
    ok = F.coalesce(F.try_variant_get(v, "$.status", "string") == "1", F.lit(False))

    def component(name):
        path = f"$.regeocode.addressComponent.{name}"
        is_text = F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING"
        return F.when(ok & F.coalesce(is_text, F.lit(False)),
                      F.try_variant_get(v, path, "string")).otherwise(F.lit(""))

    return component("province"), component("city"), component("district")


def geocode_answers(responses: DataFrame) -> DataFrame:
    """One parsed answer per coordinate text pair: the smallest response text."""
    best = responses.where(F.col("response").isNotNull()).groupBy("longitude", "latitude").agg(
        F.min("response").alias("response"))
    province, city, district = parse_geocode(F.col("response"))
    return best.select("longitude", "latitude", province.alias("geo_province"),
                       city.alias("geo_city"), district.alias("geo_district"))


def with_geocode(events: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join parsed answers on the exact coordinate texts; '' when missing."""
    usable = (F.col("longitude").isNotNull() & (F.col("longitude") != "")
              & F.col("latitude").isNotNull() & (F.col("latitude") != ""))
    side, _ = broadcast_if_small(answers)
    ev = events.withColumn("__usable", usable)
    cond = (ev["__usable"] & (ev["longitude"] == side["longitude"])
            & (ev["latitude"] == side["latitude"]))
    out = ev.join(side, on=cond, how="left")
    return out.select(*[ev[c] for c in events.columns],
                      *[F.coalesce(side[c], F.lit("")).alias(c)
                        for c in ("geo_province", "geo_city", "geo_district")])


def reverse_geocode_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access event with province, city and district of its coordinates."""
    events = access_events(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "domain", "traffic", "longitude", "latitude")
    answers = geocode_answers(read_table(spark, data_dir, "geo_responses"))
    return with_geocode(events, answers)


def geocode_async(events: DataFrame, resolver_factory, *, max_in_flight: int = 10,
                  timeout_s: float = 1.0) -> DataFrame:
    """As ``with_geocode``, but asking the geocoding service itself: one call per
    distinct usable coordinate, at most ``max_in_flight`` calls outstanding per
    task, ``timeout_s`` per call (a timeout counts as no answer)."""
    usable = (F.col("longitude").isNotNull() & (F.col("longitude") != "")
              & F.col("latitude").isNotNull() & (F.col("latitude") != ""))
    coords = events.where(usable).select("longitude", "latitude").distinct()
    answered = resolve_keys(coords, ["longitude", "latitude"], resolver_factory,
                            max_in_flight=max_in_flight, timeout_s=timeout_s)
    province, city, district = parse_geocode(F.col("response"))
    answers = answered.select("longitude", "latitude", province.alias("geo_province"),
                              city.alias("geo_city"), district.alias("geo_district"))
    return with_geocode(events, answers)


# --- IP regions and tags -----------------------------------------------------

def ip_location_function(spark: SparkSession, data_dir: str,
                         view: str = "access_events_ip") -> DataFrame:
    """Region text of every event's client address via the SQL function ``parseIp``."""
    register_parse_ip(spark, read_table(spark, data_dir, "ip_ranges"))
    access_events(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT kafka_partition, kafka_offset, client_ip, "
                     f"parseIp(client_ip) AS location FROM {view}")


def tag_pairs_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid ``key:int`` tag item of each event."""
    return explode_tags(access_events(spark, data_dir), EVENT_KEY)


def tag_pairs_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``tag_pairs_inner``; an event without a valid item keeps one NULL row."""
    return explode_tags(access_events(spark, data_dir), EVENT_KEY, outer=True)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
DOMAIN_USER_ENRICHMENT_SQL = """
WITH owners AS (SELECT domain, arg_max(user_id, (updated_at, user_id)) AS owner_id
                FROM user_domains GROUP BY domain)
SELECT e.kafka_partition, e.kafka_offset, e.event_ms, e.domain, e.traffic,
       coalesce(o.owner_id, 0) AS owner_id
FROM access_events e LEFT JOIN owners o ON e.domain = o.domain
"""

DOMAIN_USER_LIVE_LOOKUP_SQL = """
SELECT e.kafka_partition, e.kafka_offset, e.event_ms, e.domain, e.traffic,
       coalesce((SELECT arg_max(u.user_id, (u.updated_at, u.user_id)) FROM user_domains u
                 WHERE u.domain = e.domain AND u.updated_at <= e.kafka_ts), 0) AS owner_id
FROM access_events e
"""

_GEO_PART = """CASE WHEN j->>'$.status' = '1'
                  AND json_type(j, '$.regeocode.addressComponent.{0}') = 'VARCHAR'
             THEN j->>'$.regeocode.addressComponent.{0}' ELSE '' END"""

REVERSE_GEOCODE_ENRICHMENT_SQL = f"""
WITH best AS (SELECT longitude, latitude, min(response) AS response FROM geo_responses
              WHERE response IS NOT NULL GROUP BY ALL),
ans AS (SELECT longitude, latitude,
               CASE WHEN json_valid(response) THEN CAST(response AS JSON) END AS j FROM best),
parsed AS (SELECT longitude, latitude,
                  coalesce({_GEO_PART.format('province')}, '') AS geo_province,
                  coalesce({_GEO_PART.format('city')}, '') AS geo_city,
                  coalesce({_GEO_PART.format('district')}, '') AS geo_district FROM ans)
SELECT e.kafka_partition, e.kafka_offset, e.domain, e.traffic, e.longitude, e.latitude,
       coalesce(p.geo_province, '') AS geo_province, coalesce(p.geo_city, '') AS geo_city,
       coalesce(p.geo_district, '') AS geo_district
FROM access_events e LEFT JOIN parsed p
  ON e.longitude = p.longitude AND e.latitude = p.latitude
 AND e.longitude <> '' AND e.latitude <> ''
"""

_IP_OCTETS = [f"TRY_CAST(split_part(client_ip, '.', {k}) AS BIGINT)" for k in range(1, 5)]
_IP_NUM = (
    "CASE WHEN regexp_full_match(client_ip, "
    "'([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})') AND "
    + " AND ".join(f"{o} <= 255" for o in _IP_OCTETS)
    + f" THEN {_IP_OCTETS[0]} * 16777216 + {_IP_OCTETS[1]} * 65536 + {_IP_OCTETS[2]} * 256"
    f" + {_IP_OCTETS[3]} END")

IP_LOCATION_FUNCTION_SQL = f"""
WITH ev AS (SELECT kafka_partition, kafka_offset, client_ip, {_IP_NUM} AS ip FROM access_events)
SELECT ev.kafka_partition, ev.kafka_offset, ev.client_ip, coalesce(r.region, '') AS location
FROM ev LEFT JOIN ip_ranges r ON ev.ip BETWEEN r.range_start AND r.range_end
"""

_TAG_ITEMS = """
  SELECT kafka_partition, kafka_offset, i AS item_no, parts[1] AS key,
         TRY_CAST(parts[2] AS INTEGER) AS content,
         len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
           AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL AS ok
  FROM (SELECT kafka_partition, kafka_offset,
               string_split(unnest(string_split(tags, '#')), ':') AS parts,
               generate_subscripts(string_split(tags, '#'), 1) AS i
        FROM access_events WHERE tags IS NOT NULL)
"""

TAG_PAIRS_INNER_SQL = f"""
SELECT kafka_partition, kafka_offset, item_no, key, content FROM ({_TAG_ITEMS}) WHERE ok
"""

TAG_PAIRS_OUTER_SQL = f"""
SELECT kafka_partition, kafka_offset, item_no, key, content FROM ({_TAG_ITEMS}) WHERE ok
UNION ALL
SELECT kafka_partition, kafka_offset, NULL, NULL, NULL FROM access_events a
WHERE NOT EXISTS (SELECT 1 FROM ({_TAG_ITEMS}) t WHERE t.ok
                  AND t.kafka_partition = a.kafka_partition AND t.kafka_offset = a.kafka_offset)
"""
