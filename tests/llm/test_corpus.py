"""Source mix, shards, numbering and the whole pipeline over small rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm.mixing import fit_counts, mix_sources, share_budget
from trafficlens.llm.numbering import with_position
from trafficlens.llm.sharding import kd_shards


def test_budget_is_shared_up_to_the_limits():
    sizes = np.array([100, 10, 0, 1000])
    found = share_budget(sizes, np.array([1.0, 2, 3, 1]), 3)
    assert found.tolist() == [300, 30, 0, 780]


def test_counts_fit_the_budget_exactly():
    sizes, counts = np.array([7, 11, 50, 400]), np.array([40, 30, 20, 5])
    for budget in (0, 7, 123, 1999, 3603, 3610):
        taken = fit_counts(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (sizes * taken).sum() == budget
    assert (np.array([10]) * fit_counts(np.array([10]), np.array([9]), 47)).sum() == 50


def test_mix(docs, rows):
    found = mix_sources(docs).collect()
    assert sorted(found) == sorted(mix_sources(docs).collect())
    size = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    source = {r[0]: r[3] for r in rows}
    total, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.size == size[r.doc_id] and 0 <= r.repeats <= 3
        total[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.repeats
        target[source[r.doc_id]] = r.target
    assert {r.doc_id: r.source_size for r in found} == {i: total[source[i]] for i in size}
    order = sorted(total, key=lambda s: (s is None, s or ""))
    expected = share_budget(np.array([total[s] for s in order]), np.resize([1.0, 2, 3], len(order)), 3)
    assert np.allclose([target[s] for s in order], expected)
    longest = {s: max(n for i, n in size.items() if source[i] == s) for s in order}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in order)


def test_positions_have_no_gaps(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 3 == 0).cast("int").alias("part"), F.xxhash64("id").alias("h"))
    found = defaultdict(list)
    for r in with_position(rows, ["part"], F.lit(7), "h", "id").collect():
        found[r.part].append(r.position)
    assert all(sorted(v) == list(range(len(v))) for v in found.values())


def test_shards_have_equal_bytes(spark, rows):
    docs = spark.createDataFrame([(i, "x" * (i % 97), "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 11}")
                                  for i in range(4000)], "doc_id long, text string, lang string, source string")
    total, slots = Counter(), defaultdict(list)
    for r in kd_shards(docs, shards=7).collect():
        assert r.size == r.doc_id % 97 + 8
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(total) == list(range(7)) and max(total.values()) < 1.03 * min(total.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_shards_of_odd_rows(docs, no_docs, rows):
    found = kd_shards(docs, shards=3).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert kd_shards(no_docs).isEmpty() and mix_sources(no_docs).isEmpty()


def test_pipeline(spark, docs, no_docs, scratch_dir, rows):
    docs = docs.select("*", *[F.lit(n).alias(n) for n in ("lang_pred", "row", "col", "digest", "repeats", "odd.name")])
    docs.unionByName(docs.filter("doc_id = 1")).write.parquet(f"{scratch_dir}/documents.parquet")
    stage = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    sizes = []
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = corpus_pipeline.materialize(function(spark, stage, scratch_dir), "test_stage")
        assert stage.columns == docs.columns
        sizes.append(stage.count())
    # four texts have no letters; eight copies and the repeated row go
    assert sizes[0] == len(rows) + 1 - 4 and sizes[1] == sizes[0] - 9 and sizes[2] < sizes[1]
    assert corpus_pipeline.run(spark, scratch_dir).count() == sizes[3]
    no_docs.write.parquet(f"{scratch_dir}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").isEmpty()


def test_rows_that_share_an_id_are_judged_apart(spark, rows, scratch_dir):
    """Made-up table of several sources: ids 1, 2, 5, 6 and null stand for two texts each."""
    a, b, c, d, e, f, g = (r[1] for r in rows[10:17])
    clean = [(1, a), (3, b), (2, c), (5, d), (5, e), (6, f), (None, g)]
    table = [*clean, (1, "123 $$$"), (2, b), (6, e + " again"), (5, d), (None, b)]
    stage = spark.createDataFrame([(*r, "en", "s") for r in table], "doc_id long, text string, lang string, source string")
    for _, function in corpus_pipeline.STAGES[:3]:
        stage = corpus_pipeline.materialize(function(spark, stage, scratch_dir), "test_stage")
    assert Counter((r.doc_id, r.text) for r in stage.collect()) == Counter(clean)
