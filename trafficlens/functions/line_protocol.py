"""Time-series points in line protocol: ``measurement,tag=value field=n``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_tag(text: Column) -> Column:
    """Backslash-escape the characters that delimit a tag value: comma, space, '='."""
    return F.regexp_replace(text, r"([, =])", r"\\$1")


def point_line(measurement: str, tag_key: str, tag_parts: list[Column], field: str,
               value: Column, at: Column | None = None) -> Column:
    """``<measurement>,<tag_key>=<parts joined by '_'> <field>=<value>``; NULL parts are ''.

    With ``at`` (a timestamp) the point carries it in nanoseconds, so a
    replayed micro-batch overwrites its points instead of adding new ones.
    """
    tag = F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in tag_parts])
    parts = [F.lit(f"{measurement},{tag_key}="), escape_tag(tag), F.lit(f" {field}="),
             value.cast("string")]
    if at is not None:
        parts += [F.lit(" "), (F.unix_micros(at) * 1000).cast("string")]
    return F.concat(*parts)
