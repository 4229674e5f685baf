"""Importance resampling against a plain version that hashes every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trafficlens.llm.importance import importance_draw, run_crcs, shift
from trafficlens.llm.plain_words import plain_texts


def words(text: str | None) -> list[str]:
    small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def features(text: str | None) -> list[int]:
    w = words(text)
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(docs: list[tuple], target: list[str | None], percent: int, buckets: int) -> dict:
    source = Counter(f % buckets for _, text in docs for f in features(text))
    wanted = Counter(f % buckets for text in target for f in features(text))
    s, t = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(buckets)]
    out = {}
    for i, text in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f % buckets] for f in features(text))
        out[i] = [len(features(text)), weight,
                  weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((i for i, text in docs if len(words(text)) >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_shift_equals_appended_zero_bytes():
    size = np.array([0, 1, 63, 64, 65, 1000, 70_001])
    crc = np.arange(7, dtype=np.uint32) * np.uint32(0x01234567)
    for c, n, moved in zip(crc.tolist(), size.tolist(), shift(crc.copy(), size).tolist()):
        # the shift of c is where two texts stay apart by c after n more zero bytes
        zeros = b"\0" * n
        assert moved == zlib.crc32(zeros, c) ^ zlib.crc32(zeros, 0)


def test_runs_of_odd_texts():
    texts = ["", None, "One", "a--B  c\x7fd", "é ü\tß1 2", "x" * 5000 + " y " + "z" * 70, " \n ", "a b a b"]
    found = [[] for _ in texts]
    for crcs, owner in run_crcs(plain_texts(pa.array(texts).slice(0))):
        for crc, d in zip(crcs.tolist(), owner.tolist()):
            found[d].append(crc)
    assert found == [features(t) for t in texts]
    assert plain_texts(pa.array(texts).slice(3, 2)).counts.tolist() == [4, 4]


def test_draw_equals_the_plain_version(spark, docs, rows):
    target = [r[1] for r in rows[60:75]] + [None, ""]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, id int")
    for percent, buckets in ((5, 10_000), (40, 97)):
        found = importance_draw(docs, wanted, percent=percent, buckets=buckets).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected([r[:2] for r in rows], target, percent, buckets)


def test_draw_of_odd_tables(spark, docs, no_docs):
    nobody = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    found = importance_draw(nobody.unionByName(nobody), no_docs, percent=50).collect()
    ranks = [r.rank for r in found if r.rank]
    assert len(found) == 2 * docs.count() and sorted(ranks) == list(range(1, len(ranks) + 1))
    assert importance_draw(no_docs, docs).isEmpty()
