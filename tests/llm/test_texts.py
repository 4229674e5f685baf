"""Quality measures, tokens, languages and the class model against plain Python over small rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trafficlens.llm.class_model import class_model_scores, exchange_classes
from trafficlens.llm.language import forward_backward, label_languages, label_words
from trafficlens.llm.quality import jensen_shannon, judge_divergence
from trafficlens.llm.tokens import count_tokens, encode_words, load_tokenizer, tokenizer_text
from trafficlens.llm.words import words_of


def test_words_match_a_plain_split(rows):
    texts = [r[1] for r in rows]
    found = words_of(pa.array(texts, pa.string()))
    plain = [w for t in texts for w in (t or "").encode().split()]
    assert [found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == plain
    assert len(set(found.hashes.tolist())) == len(set(plain))


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in judge_divergence(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words))
        assert not (r.base_failed and r.kept)


def test_divergence_drops_strange_characters(spark):
    """Made-up texts: ordinary sentences and one of capitals and symbols."""
    plain = [" ".join(f"{a}{b} {('the', 'of', 'and')[b % 3]}" for b in range(40)) for a in ("cat", "dog", "sun", "sea", "oak", "elm") * 6]
    rows = [*enumerate(plain), (99, " ".join(f"#{chr(65 + i % 26)}$$ {chr(70 + i % 9)}%" for i in range(60)))]
    found = judge_divergence(spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.filter("kept").collect()} == set(range(len(plain)))


def test_divergence_drops_texts_without_common_words(spark):
    """Made-up texts of 60 words: a tenth of the English ones are common, hardly any of the German ones."""
    def text(common: str, seed: int) -> str:
        rare = [f"stone{chr(97 + seed)}{chr(97 + k % 26)}{'abc'[k // 26]}" for k in range(60)]
        return " ".join([*common.split(), *rare][:60])

    rows = [*((i, text("the of and the of and", i), "en") for i in range(20)), (50, text("", 20), "en"),
            *((100 + i, text("" if i else "der", i), "de") for i in range(20))]
    found = judge_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.filter("not kept").collect()} == {50}


def test_jensen_shannon(spark):
    row = spark.range(1).select(*[jensen_shannon(F.array(*map(F.lit, p)), F.array(*map(F.lit, q))) for p, q in (
        ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([0.9, 0.1], [0.4, 0.6]))]).first()
    m = [0.65, 0.35]
    expected = math.sqrt(sum(p * math.log2(p / m[i]) / 2 for s in ([0.9, 0.1], [0.4, 0.6]) for i, p in enumerate(s)))
    assert row == pytest.approx((0, 1, expected))


def test_token_counts_match_the_library(docs, rows):
    content = tokenizer_text(None, "byte_bpe_50k.json")
    tokenizer = load_tokenizer(content)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, content).collect()}
    odd = ["a  b", " a", "a ", "\n\na b\n", "don't  stop\r\n\tnow", "ünï 12,3 ...", "a՘b 😀", "  ", "\x1c x"]
    more = docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    found |= {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(more, content).collect()}
    for i, text in [*[r[:2] for r in rows], *((1000 + i, t) for i, t in enumerate(odd))]:
        assert found[i] == (len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False)))


def test_ids_and_decoding_match_the_library(docs, rows):
    content = tokenizer_text(None, "word_bpe_49k.json")
    tokenizer = load_tokenizer(content)
    found = {r.doc_id: (r.ids, r.decoded) for r in encode_words(docs, content).collect()}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_blocks_of_words_get_the_same_labels():
    rng = np.random.default_rng(1)
    counts, change = np.array([300, 1, 0, 129, 128, 2]), rng.random((3, 3)) + 0.1
    factors = rng.random((counts.sum(), 3)) + 0.01
    found, at = label_words(factors, counts, change), 0
    for n in counts:
        if n:
            assert np.allclose(forward_backward(factors[None, at:at + n], change)[0][0], found[at:at + n])
        at += n


def test_languages(docs, rows):
    held_out = F.col("doc_id") % 4 == 2
    found = {r.doc_id: r for r in label_languages(docs, learn=~held_out & (F.col("lang") != "xx")).collect()}
    plain = [r for r in rows[:75] if r[0] % 4 == 2]
    assert sum(found[r[0]].lang_pred == r[2] for r in plain) >= 0.95 * len(plain)
    for i, text, *_ in rows:
        assert 0 <= found[i].score <= 1
        assert (found[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))


def test_code_switching_is_found(docs, rows):
    both = rows[3][1] + " " + rows[28][1]
    mixed = docs.unionByName(docs.sparkSession.createDataFrame(
        [(900, both, None, *["x"] * 7)], docs.schema))
    runs = {r.doc_id: r.runs for r in label_languages(mixed).collect()}[900]
    share = Counter()
    for run in runs:
        share[run.lang, run.first_word < len(rows[3][1].split())] += run.words
    assert share["en", True] > 0.9 * len(rows[3][1].split()) and share["de", False] > 0.8 * len(rows[28][1].split())


def test_class_model(docs, rows):
    learn = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in class_model_scores(docs, learn, classes=6, frequent=40).collect()}
    tokens = {r[0]: [*(r[1] or "").lower().encode().split(), None] for r in rows if r[1] is None or r[1].isascii()}
    counts = Counter(t for r in rows if r[0] % 5 != 1 for t in [*(r[1] or "").lower().encode().split(), None])
    size = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(own), sum(t in counts for t in own), size)
        assert found[i].base_score == pytest.approx(base)
    held_out = [found[r[0]] for r in rows[:75] if r[0] % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_model_does_not_depend_on_partitions(docs):
    whole, cut = ({r.doc_id: r.score for r in class_model_scores(docs.repartition(n, "doc_id"), classes=6, frequent=40)
                   .collect()} for n in (1, 12))
    assert cut == pytest.approx(whole)


def test_exchange_parts_words_that_alternate():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:], pairs[4:, :4] = np.arange(16).reshape(4, 4), 10
    label = exchange_classes(pairs, 2)
    assert len(set(label[:4])) == len(set(label[4:])) == 1 and label[0] != label[7]


def test_empty_tables(no_docs):
    assert judge_divergence(no_docs).isEmpty()
    assert label_languages(no_docs).isEmpty()
    assert class_model_scores(no_docs).isEmpty()
    assert encode_words(no_docs, tokenizer_text(None, "word_bpe_49k.json")).isEmpty()
    assert count_tokens(no_docs, tokenizer_text(None, "byte_bpe_50k.json")).isEmpty()
