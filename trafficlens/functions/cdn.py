"""Column expressions that parse CDN access-log lines.

A line has 13 tab-separated fields: time ``[dd/MMM/yyyy:HH:mm:ss Z]``,
access_ip, proxy_ip, response_time, referer, method, url, http_code,
request_size, response_size, hit_cache, user_agent, file_type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ["time", "access_ip", "proxy_ip", "response_time", "referer", "method", "url",
          "http_code", "request_size", "response_size", "hit_cache", "user_agent", "file_type"]
# Log timestamp layout; month names are English abbreviations.
TIME_FORMAT = "'['d/MMM/yyyy:HH:mm:ss Z']'"
UNSIGNED_INT = r"^\+?[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Tab-separated fields, trailing empty fields kept."""
    return F.split(line, "\t", -1)


def dash_as_zero_int(text: Column) -> Column:
    """Integer after every '-' becomes '0' (so '-' is 0 and '-5' is 5); NULL otherwise."""
    t = F.translate(text, "-", "0")
    return F.when(t.rlike(UNSIGNED_INT), t.try_cast("int"))


def int_or_zero(text: Column) -> Column:
    """The text as a long integer; '-', non-integers and NULL count 0."""
    return F.coalesce(F.when(text.rlike(SIGNED_INT), text.try_cast("long")), F.lit(0).cast("long"))


def log_time(text: Column) -> Column:
    """The bracketed log time as an instant; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def date_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Four-digit year and two-digit month and day of an instant, in UTC."""
    d = utc_date(ts)
    return (F.lpad(F.year(d).cast("string"), 4, "0"),
            F.lpad(F.month(d).cast("string"), 2, "0"),
            F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))


def url_parts(url: Column) -> tuple[Column, Column, Column, Column]:
    """(protocol incl. '://', domain incl. port, path incl. fragment, query).

    Without '://' the protocol, domain and path are ''. The query is all text
    after the first '?', '' when there is none.
    """
    scheme_at = F.locate("://", url)
    has_scheme = scheme_at > 0
    rest = F.substr(url, scheme_at + 3)
    domain = F.regexp_extract(rest, r"^([^/?]*)", 1)
    after = F.substr(rest, F.length(domain) + 1)
    path = F.when(after.startswith("/"), F.regexp_extract(after, r"^([^?]*)", 1))
    query_at = F.locate("?", url)
    empty = F.lit("")
    return (F.when(has_scheme, F.concat(F.substr(url, F.lit(1), scheme_at - 1), F.lit("://")))
             .otherwise(empty),
            F.when(has_scheme, domain).otherwise(empty),
            F.when(has_scheme, F.coalesce(path, empty)).otherwise(empty),
            F.when(query_at > 0, F.substr(url, query_at + 1)).otherwise(empty))


def region_parts(region: Column) -> tuple[Column, Column, Column, Column]:
    """Country, province, city and operator: items 1, 3, 4 and 5 of a '|'-separated
    region; '' when the region or the item is missing."""
    items = F.split(region, r"\|", -1)
    return tuple(F.coalesce(F.get(items, i), F.lit("")) for i in (0, 2, 3, 4))
