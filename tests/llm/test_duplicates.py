"""Exact and near duplicates and repeated passages against plain Python over small rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from trafficlens.llm import near_dedup
from trafficlens.llm.components import connected_components
from trafficlens.llm.exact_dedup import duplicate_groups
from trafficlens.llm.near_dedup import near_duplicates
from trafficlens.llm.substring_dedup import SuffixAutomaton, remove_repeated

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, lower: bool = False) -> list[bytes]:
    return ((text or "").translate(LOWER) if lower else text or "").encode().split()


def expected_groups(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_exact_duplicates(docs, rows):
    found = duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected_groups(rows)
    assert len(found) == len(rows)
    digest = {r.doc_id: r.digest for r in found}
    assert digest[0] == hashlib.sha256(rows[0][1].encode()).hexdigest()


def test_equal_digests_do_not_join_texts(docs, rows):
    found = duplicate_groups(docs, digest=lambda text: F.char_length(text) % 3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected_groups(rows)


def test_exact_duplicates_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (2, "a"), (None, "b"), (5, "c"), (5, "c")], "doc_id long, text string")
    found = sorted(duplicate_groups(rows).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in found] == [(2, 2, 2, True), (5, 5, 2, True), (5, 5, 2, True), (None, 2, 2, False),
                                         (None, None, 1, True)]


def similar_components(rows, width):
    sets = {}
    for r in rows:
        w = words(r[1], lower=True)
        sets[r[0]] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates(docs, rows):
    for width in (4, 5):
        found = near_duplicates(docs, width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_components(rows, width)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_copies_of_one_text_meet_through_it(spark):
    """Made-up texts: each copy changes another word, so copies resemble the original more than each other."""
    base = [f"w{i}" for i in range(60)]
    rows = [(100 + k, " ".join("changed" if i in (k, k + 30) else w for i, w in enumerate(base))) for k in range(2, 28)]
    rows.append((500, " ".join(base)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=73, width=4).collect()
    assert {r.component_id for r in found} == {102}


def test_links_that_leaders_miss_are_found(spark, monkeypatch):
    """Made-up forms, filled in differently: they share buckets, but only twins are similar enough."""
    rng = random.Random(1)

    def filled(form, fields, mark):
        changed = rng.sample(range(300), fields)
        return [f"{mark}x{i}" if i in changed else w for i, w in enumerate(form)]

    forms = [filled([f"w{i}" for i in range(300)], 7, f"a{k}") for k in range(400)]
    forms += [filled(forms[k], 6, f"b{k}") for k in range(15)]
    rows = [(i, " ".join(form), None) for i, form in enumerate(forms)]
    monkeypatch.setattr(near_dedup, "may_be_similar", lambda percent: F.lit(False))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, lang string"), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_components(rows, 4)


def test_buckets_of_a_group_agree_on_few_leaders(spark):
    """A made-up group of 400 texts: each of its 60 buckets holds another half of them."""
    rng = random.Random(5)
    members = spark.createDataFrame([(key, i, 50, i) for key in range(60) for i in rng.sample(range(400), 200)],
                                    "key long, id long, n long, component long")
    rounds = [near_dedup.new_leaders(members, number) for number in (0, 1)]
    led = [{r.lead.id for r in leaders.collect()} for leaders in rounds]
    assert all(leaders.count() == 60 * near_dedup.LEADERS for leaders in rounds)
    assert max(map(len, led)) <= 12 * near_dedup.LEADERS and len(led[0] & led[1]) < len(led[0]) / 2


def test_components(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {
        **dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_automaton_finds_longest_runs():
    text, other = "abcabxabcd", "zabcabcdxab"
    expected = [max(k for k in range(i + 2) if other[i + 1 - k:i + 1] in text) for i in range(len(other))]
    assert list(SuffixAutomaton(text).matches(other)) == expected


def without_repeated(rows, window):
    first, expected = {}, {}
    for r in sorted(rows):
        own = words(r[1])
        covered = [False] * len(own)
        for i in range(len(own) - window + 1):
            if first.setdefault(tuple(own[i:i + window]), r[0]) < r[0]:
                covered[i:i + window] = [True] * window
        expected[r[0]] = len(own), sum(covered), b" ".join(w for w, c in zip(own, covered) if not c).decode()
    return expected


def test_repeated_passages(docs, rows):
    for window in (50, 12):
        expected = without_repeated(rows, window)
        found = remove_repeated(docs, window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
        assert any(r.n_removed for r in found)


def test_passages_of_two_texts_with_one_id(spark):
    """Made-up rows: an id with two texts keeps what is new in either."""
    p, q, r = (" ".join(f"{c}{i}" for i in range(20)) for c in "pqr")
    rows = [(1, p), (2, p), (2, q), (3, q), (4, r), (4, f"{r} {q}"), (5, f"{q} x {r} y {p}"), (5, f"{q} x {r} y {p}")]
    found = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert sorted((r.doc_id, r.kept_text) for r in found) == sorted(
        [(1, p), (2, ""), (2, q), (3, ""), (4, r), (4, r), (5, "x y"), (5, "x y")])


def test_passages_in_changing_order(spark):
    """Made-up texts that are put together from the same passages, cut and joined at many places."""
    rng = random.Random(3)
    passages = [[f"{c}{i}" for i in range(30)] for c in "abcdef"]
    rows = [(i, " ".join(w for _ in range(6) for w in rng.choice(passages)[rng.randint(0, 12):rng.randint(14, 30)]))
            for i in range(60)]
    found = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == without_repeated(rows, 12)


def test_empty_tables(no_docs):
    assert duplicate_groups(no_docs).isEmpty()
    assert near_duplicates(no_docs).isEmpty()
    assert remove_repeated(no_docs).isEmpty()
