"""Language of words and documents by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.words import hash_spans, in_slices, mix, words_of

WEIGHTS = 1 << 18
#: Words that are labelled side by side; longer texts are cut into blocks of this size.
BLOCK = 128
LABEL = "array<struct<lang:string,first_word:int,words:int>>"


@dataclass
class LanguageModel:
    """Weights of hashed word features by language, and the factors of a change of language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words and the word of each: the word itself (its lexicon entry), its
    first one to three and last one to four bytes, and all runs of three bytes."""
    n = len(starts)
    spans = [(starts, ends), *[(starts, np.minimum(starts + k, ends)) for k in (1, 2, 3)],
             *[(np.maximum(ends - k, starts), ends) for k in (1, 2, 3, 4)]]
    runs = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(np.arange(n), runs)
    at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    spans.append((at, at + 3))
    hashes = [hash_spans(data, a, b) ^ mix(np.array([kind], np.uint64)) for kind, (a, b) in enumerate(spans)]
    return ((mix(np.concatenate(hashes)) % np.uint64(WEIGHTS)).astype(np.int64),
            np.concatenate([np.tile(np.arange(n), len(spans) - 1), owner]))


def emissions(features: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(owner, w[features], n) for w in weights.T], 1)


def forward_backward(factors: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language and expected changes of language, for
    sequences of equal length: factors[sequence, word, language]."""
    length = factors.shape[1]
    ahead, back, changes = np.empty_like(factors), np.ones_like(factors), np.zeros_like(transitions)
    for t in range(length):
        ahead[:, t] = factors[:, t] * (ahead[:, t - 1] @ transitions if t else 1)
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in range(length - 1, 0, -1):
        after = factors[:, t] * back[:, t]
        pairs = ahead[:, t - 1, :, None] * transitions * after[:, None, :]
        changes += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        back[:, t - 1] = after @ transitions.T
        back[:, t - 1] /= back[:, t - 1].sum(1, keepdims=True)
    found = ahead * back
    return found / found.sum(2, keepdims=True), changes


def label_words(factors: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each word's language for texts of any length, counts[text] words each.

    Texts are cut into blocks whose combined factors are matrices; passing states
    through those gives every block its exact start and end, so that all blocks
    can be labelled side by side.
    """
    languages = len(transitions)
    blocks = -(-counts // BLOCK)
    text_of = np.repeat(np.arange(len(counts)), blocks)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(text_of)) - first_block[text_of]
    start = (np.cumsum(counts) - counts)[text_of] + place * BLOCK
    size = np.minimum(counts[text_of] - place * BLOCK, BLOCK)
    order = np.argsort(-size, kind="stable")
    start, size, opens = start[order], size[order], (place == 0)[order]
    live = [int(np.searchsorted(-size, -t, "left")) for t in range(int(size[0]) if len(size) else 0)]

    def moved(state: np.ndarray, t: int) -> np.ndarray:
        """No change of language leads to the first word of a text."""
        if t:
            return state @ transitions
        fresh = opens[:len(state)].reshape(-1, *[1] * (state.ndim - 1))
        return np.where(fresh, state, state @ transitions)

    whole = np.tile(np.eye(languages), (len(order), 1, 1))
    for t, k in enumerate(live):
        part = moved(whole[:k], t) * factors[start[:k] + t][:, None, :]
        whole[:k] = part / part.sum((1, 2), keepdims=True)
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    before, after = np.ones((len(order), languages)), np.ones((len(order), languages))
    longest = np.argsort(-blocks, kind="stable")
    for j in range(1, int(blocks.max(initial=0))):
        texts = longest[:np.searchsorted(-blocks[longest], -j, "left")]
        here, last = at[first_block[texts] + j], at[first_block[texts] + j - 1]
        state = np.einsum("bi,bij->bj", before[last], whole[last])
        before[here] = state / state.sum(1, keepdims=True)
        end = first_block[texts] + blocks[texts] - j
        here, last = at[end - 1], at[end]
        state = np.einsum("bij,bj->bi", whole[last], after[last])
        after[here] = state / state.sum(1, keepdims=True)
    found, state = np.empty_like(factors), before
    for t, k in enumerate(live):
        part = moved(state[:k], t) * factors[start[:k] + t]
        state[:k] = part / part.sum(1, keepdims=True)
        found[start[:k] + t] = state[:k]
    for t in range(len(live) - 1, -1, -1):
        k = live[t]
        found[start[:k] + t] *= after[:k]
        part = (after[:k] * factors[start[:k] + t]) @ transitions.T
        after[:k] = part / part.sum(1, keepdims=True)
    return found / found.sum(1, keepdims=True)


def word_factors(features: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    scores = np.stack([np.bincount(owner, w[features], n) for w in weights.T], 1)
    return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))


def train(texts: list[str], langs: list[str], length: int = 48, sequences: int = 1500,
          steps: int = 50, rate: float = 0.1, seed: int = 3) -> LanguageModel:
    """Fit the field to code-switched sequences made of passages of labelled texts."""
    words = words_of(pa.array(texts, pa.string()), lower=True)
    languages = sorted({x for d, x in enumerate(langs) if words.counts[d]})
    if not languages:
        return LanguageModel([], np.zeros((WEIGHTS, 0)), np.zeros((0, 0)))
    docs = [[d for d, x in enumerate(langs) if x == lang and words.counts[d]] for lang in languages]
    rng = np.random.default_rng(seed)
    at, label = np.empty((sequences, length), np.int64), np.empty((sequences, length), np.int64)
    for s in range(sequences):
        cuts = [0, *sorted(rng.integers(1, length, rng.integers(0, 3))), length]
        for a, b in zip(cuts, cuts[1:]):
            k = int(rng.integers(len(languages)))
            d = docs[k][rng.integers(len(docs[k]))]
            at[s, a:b] = words.first[d] + (rng.integers(words.counts[d]) + np.arange(b - a)) % words.counts[d]
            label[s, a:b] = k
    _, shown, number = np.unique(words.hashes[at].reshape(-1), return_index=True, return_inverse=True)
    shown = at.reshape(-1)[shown]
    features, owner = word_features(words.data, words.starts[shown], words.ends[shown])
    truth = np.eye(len(languages))[label]
    seen = np.zeros((len(languages), len(languages)))
    np.add.at(seen, (label[:, :-1].reshape(-1), label[:, 1:].reshape(-1)), 1)
    weights, change = np.zeros((WEIGHTS, len(languages))), np.zeros_like(seen)
    past_w, past_c = np.full_like(weights, 1e-6), np.full_like(change, 1e-6)
    for _ in range(steps):
        factors = word_factors(features, owner, len(shown), weights)[number].reshape(truth.shape)
        found, changes = forward_backward(factors, np.exp(change))
        wrong = (truth - found).reshape(-1, len(languages))
        by_word = np.stack([np.bincount(number, w, len(shown)) for w in wrong.T], 1)
        slope = np.stack([np.bincount(features, w[owner], WEIGHTS) for w in by_word.T], 1) - 0.01 * weights
        past_w += slope ** 2
        weights += rate * slope / np.sqrt(past_w)
        slope = seen - changes - 0.01 * change
        past_c += slope ** 2
        change += rate * slope / np.sqrt(past_c)
    return LanguageModel(languages, weights, np.exp(change))


def labelled_sample(docs: DataFrame, per_language: int, characters: int) -> list:
    """At most `per_language` passages of each language, from documents drawn by hash."""
    sizes = docs.groupBy("lang").agg(F.count("*").alias("docs"))
    draw = F.shiftrightunsigned(F.xxhash64("id"), 33) / F.lit(float(1 << 31))
    # the hash leaves about twice the wanted number before the few that remain are ranked
    few = docs.join(F.broadcast(sizes), "lang").withColumn("draw", draw).filter(
        F.col("draw") * F.col("docs") < 2 * per_language)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    return (few.select("lang", "id", "draw", F.substring("text", 1, characters).alias("text"))
            .withColumn("rank", rank).filter(F.col("rank") <= per_language).select("lang", "text").collect())


def _label(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    names = pa.array(model.languages, pa.string())
    for batch in in_slices(batches, limit=2 << 20):
        words = words_of(batch.column("text"), lower=True)
        _, shown, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        features, owner = word_features(words.data, words.starts[shown], words.ends[shown])
        if len(names):
            factors = word_factors(features, owner, len(shown), model.weights)[number]
            found = label_words(factors, words.counts, model.transitions)
        else:
            found = np.zeros((len(number), 1))
        text_of = np.repeat(np.arange(len(batch)), words.counts)
        shares = np.stack([np.bincount(text_of, x, len(batch)) for x in found.T], 1)
        shares /= np.maximum(words.counts, 1)[:, None]
        best = found.argmax(1)
        new = np.ones(len(best), bool)
        new[1:] = (best[1:] != best[:-1]) | (text_of[1:] != text_of[:-1])
        new = np.flatnonzero(new)
        lengths = np.diff(np.append(new, len(best)))
        runs = pa.StructArray.from_arrays(
            [names.take(pa.array(best[new])) if len(names) else pa.nulls(len(new), pa.string()),
             pa.array((new - words.first[text_of[new]]).astype(np.int32)), pa.array(lengths.astype(np.int32))],
            ["lang", "first_word", "words"])
        offsets = np.searchsorted(text_of[new], np.arange(len(batch) + 1)).astype(np.int32)
        top = shares.argmax(1)
        known = (words.counts > 0) & bool(len(names))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"),
             names.take(pa.array(top, mask=~known)) if len(names) else pa.nulls(len(batch), pa.string()),
             pa.array(np.where(known, shares[np.arange(len(batch)), top], 0.0)),
             pa.ListArray.from_arrays(pa.array(offsets), runs)], ["id", "lang_pred", "score", "runs"])


def label_languages(docs: DataFrame, learn: Column | None = None, per_language: int = 400,
                    characters: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """Label every word of every whole text with a language, and the text with its main one.

    The field is trained on at most ``per_language`` passages of ``characters``
    characters of each language found in ``lang_col``, taken from the rows for
    which ``learn`` holds, and on nothing else. Its features are word parts and
    the words themselves; the change from one word's language to the next's is
    learned from sequences that switch between languages.

    Returns ``id_col, lang_pred, score, runs``, one row per input row. score is the
    mean probability of that language over all words; runs lists the stretches of
    words of one language. Null texts and texts without a letter are ``und`` with
    score 0, as is everything if no labelled text was found. Ties go to the first
    language by name. Repeated rows give repeated rows.
    """
    learn = F.lit(True) if learn is None else learn
    labelled = docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = sorted(labelled_sample(labelled, per_language, characters))
    model = docs.sparkSession.sparkContext.broadcast(train([r["text"] for r in sample], [r["lang"] for r in sample]))
    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    found = (docs.select(F.col(id_col).alias("id"), letters.alias("text"))
             .mapInArrow(partial(_label, model=model), f"id {kind}, lang_pred string, score double, runs {LABEL}"))
    return found.select(F.col("id").alias(id_col), F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"),
                        "score", "runs")


def is_held_out(id_col: str, parts: int) -> Column:
    """True for the documents, one in ``parts``, that no model may learn from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = label_languages(docs, learn=~is_held_out("doc_id", 4))
    return found.select("doc_id", is_held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", "runs")
