"""The ``k:v#k:v`` tag text of access events as (key, content) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal integer: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def tag_items(tags: Column) -> Column:
    """Array of structs (item_no, key, content) for every valid ``k:v`` item.

    Items are the '#'-separated pieces, numbered from 1; an item is valid when
    it has at least two ':'-separated parts and the second is a decimal
    integer that fits an int. Keys are kept exactly (case, spaces).
    """
    items = F.split(tags, "#", -1)
    numbered = F.transform(items, lambda item, i: F.struct(
        (i + 1).alias("item_no"),
        F.split(item, ":", -1).alias("parts")))
    valid = F.filter(numbered, lambda x: (F.size(x["parts"]) >= 2)
                     & x["parts"][1].rlike(INTEGER_PATTERN)
                     & x["parts"][1].try_cast("int").isNotNull())
    return F.transform(valid, lambda x: F.struct(
        x["item_no"].alias("item_no"), x["parts"][0].alias("key"),
        x["parts"][1].try_cast("int").alias("content")))


def explode_tags(df: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per valid tag item; with ``outer`` an event without one keeps a NULL row."""
    gen = F.inline_outer if outer else F.inline
    items = F.coalesce(tag_items(F.col("tags")), F.array().cast(
        "array<struct<item_no:int,key:string,content:int>>"))
    return df.select(*keep, gen(items))


def register_tag_table_function(spark, name: str = "split_tags"):
    """Register ``name(tags)`` as a SQL table function yielding (item_no, key, content).

    For SQL users who write ``LATERAL name(tags)`` (inner) or
    ``LEFT JOIN LATERAL name(tags) ON TRUE`` (outer). It runs in Python per
    row; DataFrame pipelines use ``explode_tags``, which stays in the JVM.
    """
    import re

    from pyspark.sql.functions import udtf

    integer = re.compile(r"[+-]?[0-9]+")

    @udtf(returnType="item_no: int, key: string, content: int")
    class SplitTags:
        def eval(self, tags):
            if tags is None:
                return
            for i, item in enumerate(tags.split("#"), start=1):
                parts = item.split(":")
                if len(parts) >= 2 and integer.fullmatch(parts[1]):
                    value = int(parts[1])
                    if -2**31 <= value < 2**31:
                        yield i, parts[0], value

    spark.udtf.register(name, SplitTags)
    return SplitTags
