"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.words import combine, in_slices, mix, words_of
from trafficlens.session import materialize

#: Bits that tell how many members of a set fall to each of them, even or odd; two sets differ in
#: at least as many members as in bits.
PARITY_BITS = 1024
PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]
#: Sets with more members than parity bits are compared by MinHash bits too.
LONG_BITS = 512
LONG = [f"long{i}" for i in range(LONG_BITS // 64)]
#: Members of a bucket that all others are compared with in one round.
LEADERS = 4
#: Part of the components that a round of leaders has to tie for another one to be worth its pairs.
WORTH_A_ROUND = 0.1
#: Counters that tell frequent shingles from rare ones; shingles of equal hash remainder share one.
COUNTERS = 1 << 18


def shingles(words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and where each document's begin.

    A text of fewer words than a shingle has is one shingle; without words there is none.
    """
    hashes, first = words.ngrams(width)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    short = [(np.flatnonzero(words.counts == n), n) for n in range(1, width)]
    hashes = np.concatenate([hashes, *[combine(words.hashes, n)[words.first[d]] for d, n in short if len(d)]])
    owner = np.concatenate([owner, *[d for d, _ in short if len(d)]]).astype(np.int64)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(first)))


def _signatures(batches: Iterator[pa.RecordBatch], width: int, groups: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        values, first = shingles(words_of(batch.column("text"), lower=True), width)
        # two sums over a set tell it from all others; equal sets form one class
        keys = []
        for salt in (1, 2):
            sums = np.concatenate([[0], np.cumsum(mix(values ^ np.uint64(salt)))]).astype(np.uint64)
            keys.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
        some = np.flatnonzero(np.diff(first))
        bands = np.zeros((len(batch), 2 * groups), np.uint64)
        for band in range(2 * groups) if len(some) else ():
            key = np.full(len(some), band, np.uint64)
            for i in range(hashes):
                # the shingle hashes are well spread already, so a short mix gives another hash function
                spread = (values ^ mix(np.array([band * hashes + i + 1], np.uint64))) * np.uint64(0x9E3779B97F4A7C15)
                key = mix(key * np.uint64(31) + np.minimum.reduceat(spread ^ (spread >> np.uint64(29)), first[some]))
            bands[some, band] = key
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * 2 * groups)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first).astype(np.int64)), *keys,
             pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))],
            ["id", "n", "key1", "key2", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int,
             columns: list[str]) -> Iterator[pa.RecordBatch]:
    # the two texts of a pair are about as long as each other
    for batch in in_slices(batches, "text_a", limit=2 << 20):
        (one, first_one), (two, first_two) = (
            shingles(words_of(batch.column(c), lower=True), width) for c in ("text_a", "text_b"))
        pair = np.concatenate([np.repeat(np.arange(len(batch)), np.diff(f)) for f in (first_one, first_two)])
        both = np.concatenate([one, two])
        order = np.lexsort((both, pair))
        both, pair = both[order], pair[order]
        twice = (both[1:] == both[:-1]) & (pair[1:] == pair[:-1])
        common = np.bincount(pair[1:][twice], minlength=len(batch))
        union = np.diff(first_one) + np.diff(first_two) - common
        yield batch.select(columns).filter(pa.array(100 * common >= percent * union))


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Parity bits of each set, and for long sets one bit of each of LONG_BITS further MinHashes."""
    for batch in in_slices(batches):
        values, first = shingles(words_of(batch.column("text"), lower=True), width)
        bit, word = np.uint64(1) << (values & np.uint64(63)), values >> np.uint64(6) & np.uint64(PARITY_BITS // 64 - 1)
        parity = [np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), first[:-1])
                  for i in range(PARITY_BITS // 64)]
        sketch = np.zeros((LONG_BITS // 64, len(batch)), np.uint64)
        for d in np.flatnonzero(np.diff(first) >= PARITY_BITS):
            own = values[first[d]:first[d + 1]]
            for i in range(LONG_BITS):
                spread = (own ^ mix(np.array([1_000_003 * (i + 1)], np.uint64))) * np.uint64(0x9E3779B97F4A7C15)
                least = mix(np.min(spread ^ (spread >> np.uint64(29)), keepdims=True))[0]
                sketch[i // 64, d] |= (least & np.uint64(1)) << np.uint64(i % 64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(x.view(np.int64)) for x in (*parity, *sketch)]],
                                         ["id", *PARITY, *LONG])


def _differ(names: list[str]) -> Column:
    return reduce(add, [F.bit_count(F.col(n).bitwiseXOR(F.col(f"other_{n}"))) for n in names])


def can_be_similar(percent: int) -> Column:
    """False only for sets ``n`` and ``other_n`` large that surely aren't similar enough."""
    # sets of this similarity differ in so many members at most, and so in no more parity bits
    return (100 + percent) * _differ(PARITY) <= (100 - percent) * (F.col("n") + F.col("other_n"))


def may_be_similar(percent: int) -> Column:
    """False for sets ``n`` and ``other_n`` large whose sketches show that they aren't similar enough."""
    # MinHash bits of sets at the threshold stray by four deviations from their mean once in 30,000 times
    share = (1 - percent / 100) / 2
    most = LONG_BITS * share + 4 * (LONG_BITS * share * (1 - share)) ** 0.5
    return can_be_similar(percent) & ((F.least("n", "other_n") < PARITY_BITS) | (_differ(LONG) <= most))


def _frequencies(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(COUNTERS, np.int64)
    for batch in in_slices(batches):
        values, _ = shingles(words_of(batch.column("text"), lower=True), width)
        seen += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["counter", "seen"])


def _rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, seen) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as it takes to share one with every similar set."""
    for batch in in_slices(batches):
        values, first = shingles(words_of(batch.column("text"), lower=True), width)
        size = np.diff(first)
        owner = np.repeat(np.arange(len(batch)), size)
        order = np.lexsort((values, seen.value[(values % np.uint64(COUNTERS)).astype(np.int64)], owner))
        place = np.arange(len(values)) - first[owner]
        # two similar sets share at least this part of the larger one
        kept = 100 * (size[owner] - place) >= percent * size[owner]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner[kept])), pa.array(values[order][kept].view(np.int64)),
             pa.array(place[kept])], ["id", "shingle", "place"])


def sharing_rare_shingles(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs of ``members`` (``id, n, component``) of different components that can be similar, and others.

    Similar sets share one of their rarest shingles, whatever order all sets agree on; frequent
    passages come last in it, so that texts which have only those in common don't meet.
    Of each shingle, pairs inside its largest component are never formed.
    """
    kind = members.schema["id"].dataType.simpleString()
    texts = texts.join(members.select("id"), "id", "left_semi")
    counted = (texts.mapInArrow(partial(_frequencies, width=width), "counter long, seen long")
               .groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow())
    seen = np.zeros(COUNTERS, np.int64)
    seen[counted["counter"].to_numpy()] = counted["seen"].to_numpy()
    seen = members.sparkSession.sparkContext.broadcast(seen)
    rare = materialize(texts.mapInArrow(partial(_rarest, width=width, percent=percent, seen=seen),
                                        f"id {kind}, shingle long, place long").join(members, "id"), "rare_shingles")
    shared = (rare.groupBy("shingle", "component").agg(F.count("*").alias("members"))
              .groupBy("shingle").agg(F.max_by("component", "members").alias("main"), F.count("*").alias("components"))
              .filter("components > 1").select("shingle", "main"))
    rare = rare.join(shared, "shingle")
    others = rare.filter(F.col("component") != F.col("main")).select(
        "shingle", *[F.col(c).alias(f"other_{c}") for c in ("n", "component", "place")], F.col("id").alias("other"))
    # from the first shingle that two similar sets share on, each has as many left as they have to share
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return rare.join(others, "shingle").filter(
        (F.col("component") != F.col("other_component"))
        & ((100 + percent) * left >= percent * (F.col("n") + F.col("other_n"))))


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs ``a, b``, with their further columns, whose full shingle sets are similar enough."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(partial(_similar, width=width, percent=percent, columns=pairs.columns), pairs.schema))


def shared_tables(classes: DataFrame, groups: int) -> DataFrame:
    """Buckets ``key, id, n`` of all tables, without those that hold a single class.

    A pair of groups can only be shared by classes that share both, so groups
    that one class has alone are left out before the pairs are formed.
    """
    bands = classes.select("id", "n", F.posexplode("bands").alias("band", "key"))
    common = bands.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    sides = [F.collect_list(F.when(side, F.col("key"))).alias(name) for side, name in
             ((F.col("band") < groups, "first"), (F.col("band") >= groups, "second"))]
    tables = (bands.join(common, "key").groupBy("id", "n").agg(*sides)
              .select("id", "n", F.explode("first").alias("x"), "second")
              .select("id", "n", "x", F.explode("second").alias("y"))
              .select(F.xxhash64("x", "y").alias("key"), "id", "n"))
    common = tables.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    return tables.join(common, "key")


def new_leaders(members: DataFrame, number: int) -> DataFrame:
    """A few leaders ``lead`` of each bucket ``key``, others in each round ``number``.

    The buckets of a group mostly agree on them, so the pairs of members and leaders stay few.
    """
    part = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(LEADERS))
    return members.groupBy("key", part.alias("part")).agg(
        F.max_by(F.struct("id", "n", "component"), F.xxhash64(F.lit(number), "id")).alias("lead")).drop("part")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, groups: int = 10, hashes: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` or more.

    Shingles are runs of ``width`` words of the text in lower case (A-Z). Texts
    with equal sets form one class, represented by its smallest id. Two
    collections of ``groups`` MinHash groups give ``groups`` squared tables: each
    table's key joins a group of one with a group of the other, so 60 hashes
    serve 100 tables of six hashes each. A pair at the threshold shares a table
    with 99.8 % probability, a more similar one almost surely.

    Within a table's bucket no pairs are listed at first. Each member is compared
    with one leader: the one whose id has the largest hash, so that the buckets of
    a group mostly agree on few leaders and its links stay few. Then it is compared
    with the member that has most links so far, which finds the text that the others
    were made from. Members of buckets that still hold several components go on in rounds:
    each is compared with a few new leaders of other components, unless bit sketches show that
    the sets differ too much, for as long as a round ties many components. The members of buckets that
    even then hold several components are compared exactly: all pairs of them that share a rare shingle,
    which every similar pair does. So further rounds would find nothing that this doesn't, and cost
    a pair for each member and leader. All links are confirmed on full sets.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input row;
    component_id is the smallest id reachable. Texts without words and null texts
    have an empty set and are linked with nothing. Rows that repeat an id share
    their verdict. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(docs.mapInArrow(partial(_signatures, width=width, groups=groups, hashes=hashes),
                                       f"id {kind}, n long, key1 long, key2 long, bands array<long>"), "signatures")
    classes = (rows.filter("n > 0").groupBy("n", "key1", "key2")
               .agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    tables = materialize(shared_tables(classes, groups), "buckets")
    texts = materialize(docs.join(tables.select("id").distinct(), "id").dropDuplicates(["id"]), "candidates")

    def led(members: DataFrame, rank) -> DataFrame:
        leaders = members.groupBy("key").agg(F.max_by(F.struct("id", "n"), rank).alias("lead"))
        return pairs_of(members.join(leaders, "key")
                        .select("id", "n", F.col("lead.id").alias("other"), F.col("lead.n").alias("other_n")))

    def pairs_of(found: DataFrame, *more: str) -> DataFrame:
        """Distinct pairs ``a, b`` with the smaller id first; of `more` columns, both ends' values."""
        # sets whose sizes differ too much can't be similar
        fits = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
        first = F.col("id") < F.col("other")
        ends = [(c, f"other_{c}") for c in more]
        return found.filter((F.col("id") != F.col("other")) & fits).select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"),
            *[F.when(first, F.col(c)).otherwise(F.col(o)).alias(c) for c, o in ends],
            *[F.when(first, F.col(o)).otherwise(F.col(c)).alias(o) for c, o in ends]).distinct()

    links = materialize(confirm(led(tables, F.xxhash64("id")), texts, width, percent), "links")
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    degree = ends.groupBy("id").agg(F.count("*").alias("links"))
    ranked = tables.join(degree, "id", "left")
    more = led(ranked, F.struct(F.coalesce("links", F.lit(0)), F.xxhash64("id"))).join(links, ["a", "b"], "left_anti")
    links = materialize(links.unionByName(confirm(more, texts, width, percent)), "links")
    placed = materialize(connected_components(links), "components")

    def still_split(members: DataFrame) -> DataFrame:
        """Members of the buckets that hold several components."""
        split = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low != high").select("key"))
        return members.join(split, "key", "left_semi")

    open_ = materialize(still_split(tables.join(placed, "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component"))), "open")
    sketches = materialize(texts.join(open_.select("id").distinct(), "id").mapInArrow(
        partial(_sketches, width=width), f"id {kind}, " + ", ".join(f"{n} long" for n in PARITY + LONG)), "sketches")
    others = sketches.toDF("b", *[f"other_{n}" for n in PARITY + LONG])
    bridges = None
    for number in count():
        led_by = open_.join(new_leaders(open_, number), "key").filter(F.col("component") != F.col("lead.component"))
        met = pairs_of(led_by.select(
            "id", "n", "component", F.col("lead.id").alias("other"), F.col("lead.n").alias("other_n"),
            F.col("lead.component").alias("other_component")), "n", "component")
        close = (met.join(sketches.withColumnRenamed("id", "a"), "a").join(others, "b").filter(may_be_similar(percent))
                 .select("a", "b", "component", "other_component"))
        late = materialize(confirm(close, texts, width, percent).select(
            F.col("component").alias("a"), F.col("other_component").alias("b")).distinct(), "bridges")
        if late.isEmpty():
            break
        bridges = late if bridges is None else bridges.unionByName(late)
        # tying each component to its smallest neighbour is enough to go on; what is left apart is tied below
        nearest = materialize(late.select(F.greatest("a", "b").alias("component"), F.least("a", "b").alias("to"))
                              .groupBy("component").agg(F.min("to").alias("to")), "nearest")
        if nearest.count() < WORTH_A_ROUND * open_.select("component").distinct().count():
            break
        open_ = materialize(still_split(open_.join(nearest, "component", "left").select(
            "key", "id", "n", F.coalesce("to", "component").alias("component"))), "open")
    # leaders can miss a link between two others, so the rest is compared in full
    tied = None
    if bridges is not None:
        tied = materialize(connected_components(bridges), "components").toDF("component", "tied")
        open_ = still_split(open_.join(tied, "component", "left").select(
            "key", "id", "n", F.coalesce("tied", "component").alias("component")))
    rest = materialize(open_.select("id", "n", "component").distinct(), "rest")
    met = pairs_of(sharing_rare_shingles(rest, texts, width, percent), "n", "component")
    close = (met.join(sketches.withColumnRenamed("id", "a"), "a").join(others, "b").filter(can_be_similar(percent))
             .select("a", "b", "component", "other_component"))
    late = materialize(confirm(close, texts, width, percent).select(
        F.col("component").alias("a"), F.col("other_component").alias("b")).distinct(), "bridges")
    if not late.isEmpty():
        bridges = late if bridges is None else bridges.unionByName(late)
        tied = materialize(connected_components(bridges), "components").toDF("component", "tied")
    reached = (rows.filter("n > 0").groupBy("n", "key1", "key2").agg(F.min("id").alias("id"))
               .join(placed, "id", "left")
               .select("n", "key1", "key2", F.coalesce("component", "id").alias("component")))
    if tied is not None:
        reached = (reached.join(tied, "component", "left")
                   .select("n", "key1", "key2", F.coalesce("tied", "component").alias("component")))
    found = (rows.filter("n > 0").join(reached, ["n", "key1", "key2"])
             .select("id", "n", F.col("component").alias("component_id"))
             .unionByName(rows.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
