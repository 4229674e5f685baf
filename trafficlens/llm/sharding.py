"""Cutting a corpus into shards of equal bytes with a k-d tree over its metadata."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.numbering import with_position
from trafficlens.session import materialize

#: A coordinate has 20 bits for the value and 32 for a hash of the id, which splits equal values.
VALUE_STEPS, TIE_STEPS = 1 << 20, 1 << 32
BINS = 4096
ROWS_PER_BLOCK = 100_000


@dataclass
class Node:
    """A part of the corpus that becomes `shards` shards, the first of them `first`."""

    first: int
    shards: int
    axis: str | None = None
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.cut is None else [*self.left.leaves(), *self.right.leaves()]

    def place(self, at_leaf: Callable[[Node], Column]) -> Column:
        """Expression that sends a row down the tree and evaluates at_leaf(leaf) there."""
        if self.cut is None:
            return at_leaf(self)
        return F.when(F.col(self.axis) < F.lit(self.cut), self.left.place(at_leaf)).otherwise(
            self.right.place(at_leaf))


def text_coordinate(name: str) -> Column:
    """A text's first six bytes as a number, which keeps code-point order; null and empty give 0."""
    start = F.rpad(F.substring(F.coalesce(F.encode(F.col(name).cast("string"), "UTF-8"), F.lit(b"")), 1, 6),
                   6, F.lit(b"\0"))
    return F.conv(F.hex(start), 16, 10).cast("double")


def _cut_points(points: DataFrame, tree: Node, nodes: list[Node]) -> None:
    """Split all nodes at once where the bytes left of the cut make up the left shards' part."""
    low = {n.first: 0 for n in nodes}
    high = {n.first: VALUE_STEPS * TIE_STEPS for n in nodes}
    before, part, cuts = dict.fromkeys(low, 0), {}, {}
    open_ = {n.first: n for n in nodes}
    while open_:
        def bin_of(node: Node) -> Column:
            a, b = low.get(node.first, 0), high.get(node.first, 0)
            if node.first not in open_:
                return F.lit(None).cast("struct<node:int,bin:long>")
            width = -(-(b - a) // BINS)
            inside = (F.col(node.axis) >= F.lit(a)) & (F.col(node.axis) < F.lit(b))
            return F.when(inside, F.struct(F.lit(node.first).alias("node"),
                                           F.floor((F.col(node.axis) - F.lit(a)) / F.lit(width)).alias("bin")))

        rows = (points.select(tree.place(bin_of).alias("at"), "size").filter("at is not null")
                .groupBy("at").agg(F.sum("size").alias("size")).select("at.*", "size").collect())
        for first, node in list(open_.items()):
            bins = sorted((r["bin"], r["size"]) for r in rows if r["node"] == first)
            if first not in part:
                total = sum(size for _, size in bins)
                part[first] = total * (node.shards // 2) / node.shards, total / node.shards / 1000
            goal, slack = part[first]
            width, done = -(-(high[first] - low[first]) // BINS), before[first]
            for k, size in bins:
                if done + size >= goal:
                    break
                done += size
            else:
                k, size = BINS, 0
            edge = low[first] + k * width
            if width == 1 or size <= slack:
                # the nearer side of the bin that holds the goal
                cuts[first] = edge + (width if goal - done > size / 2 else 0)
                del open_[first]
            else:
                low[first], high[first], before[first] = edge, edge + width, done
    for node in nodes:
        half = node.shards // 2
        node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)
        node.cut = cuts[node.first]


def kd_shards(docs: DataFrame, shards: int = 24, axes: dict[str, Column] | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents out to shards of nearly equal bytes that hold similar metadata.

    The corpus is halved again and again at the weighted median of the axis along
    which a part is widest. Medians come from byte counts in bins, narrowed down
    until a bin is lighter than a thousandth of a shard; all parts of a level
    are counted together. Rows with equal values are parted by a hash of the id,
    so one frequent value can't overfill a shard.

    axes: numeric expressions by name; by default the source, the language, the
    size and the id. Returns ``id_col, size, text_crc32, shard, slot``: size is
    the UTF-8 bytes of the text plus 8, slot a gapless number in the shard.
    Null texts count as empty, null coordinates as the smallest. With fewer rows
    than shards some shards stay empty; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text) + F.lit(8)
    axes = axes or {"source": text_coordinate("source"), "lang": text_coordinate("lang"),
                    "size": F.log2(size), "id": F.col(id_col).cast("double")}
    names = [f"axis_{i}" for i in range(len(axes))]
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), size.cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(id_col).alias("draw"), *[c.cast("double").alias(n) for n, c in zip(names, axes.values())]),
        "shard_points")
    ends = rows.agg(F.count("*").alias("rows"), *[f(n).alias(f"{n}_{f.__name__}") for n in names
                                                  for f in (F.min, F.max)]).first()
    tie = F.shiftrightunsigned(F.col("draw"), 32)
    points = rows.select("id", "size", "text_crc32", "draw", *[
        (F.floor(F.coalesce((F.col(n) - F.lit(ends[f"{n}_min"]))
                            / F.lit(max((ends[f"{n}_max"] or 0) - (ends[f"{n}_min"] or 0), 1e-9)), F.lit(0.0))
                 * F.lit(VALUE_STEPS - 1)) * F.lit(TIE_STEPS) + tie).alias(n) for n in names])
    tree = Node(0, shards)
    while ends["rows"] and (nodes := [n for n in tree.leaves() if n.shards > 1]):
        spread = (points.groupBy(tree.place(lambda n: F.lit(n.first)).alias("node"))
                  .agg(*[(F.max(n) - F.min(n)).alias(n) for n in names]).collect())
        spread = {r["node"]: r for r in spread}
        for node in nodes:
            node.axis = max(names, key=lambda n: spread[node.first][n]) if node.first in spread else names[0]
        _cut_points(points, tree, nodes)
    placed = points.withColumn("shard", tree.place(lambda n: F.lit(n.first)))
    blocks = F.lit(1 + ends["rows"] // shards // ROWS_PER_BLOCK)
    return with_position(placed, ["shard"], blocks, "draw", "id", "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = kd_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
