"""License scan: exact phrases against a plain search, altered notices against known edits."""

from __future__ import annotations

import random
import re

from trafficlens.llm.licenses import CHARACTERS_PER_EDIT, NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, base string, label string, id string"


def scan(spark, texts):
    rows = [(i, t, "b", "l", "i") for i, t in enumerate(texts)]
    return sorted(scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    pool = "GNU general Public license. Apache cc by, mit MIT-License \n the Ünter x".split(" ")
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "cc by cc by", "MIT", "License mit", "cc", "by", "mit license", "summit license",
              "mit licensed", "apache\tLICENSE" * 3, "word " * 50_000 + "Apache License"]
    for text, row in zip(texts, scan(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(at), min(at, default=None), max(at, default=None))
        assert set(row.base) == {label for _, label in places}
        assert (row.score == 1) == bool(places)
        assert {(label, i) for i, label in places} <= {(s.label, s.first_word) for s in row.spans}


def test_notices_are_found_with_every_allowed_edit(spark):
    rng = random.Random(4)
    texts, wanted = [], []
    for label, notice in NOTICES:
        for edits in range(len(notice) // CHARACTERS_PER_EDIT + 1):
            # change letters of long words only, as far from each other as possible
            spots = [m.start() + 2 for m in re.finditer(r"\w{5,}", notice)]
            altered = list(notice)
            for at in rng.sample(spots, min(edits, len(spots))):
                altered[at] = "q"
            texts.append("before it " + "".join(altered).title() + " after")
            wanted.append((label, 2, 1 + len(notice.split()), sum(a != b for a, b in zip(altered, notice))))
    for text, want, row in zip(texts, wanted, scan(spark, texts)):
        assert want in [tuple(s) for s in row.spans], text
        assert abs(row.score - 1) < 1e-9 or row.n_base == 0


def test_other_words_are_left_alone(spark):
    texts = ["with it license fees rise", "mit lizenz und ohne", "the general public may license a gnu", "accc byy",
             "cache licenses", "a bit license", "cc bye", "public license", "gnu", "mit", "mit licensexx"]
    assert all(row.score == 0 and not row.spans and not row.base for row in scan(spark, texts))


def test_empty_table(spark, no_docs):
    assert scan_licenses(no_docs).isEmpty()
