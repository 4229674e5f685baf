"""Documents made up for these tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, id string, size string, key string, "
          "kept string, band string, count string")

STEMS = {"en": "the of and to that with house river stone walking", "de": "der die und nicht mit haus fluss steine gehen zu",
         "fr": "la le et les des maison rivière pierre marcher vous"}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    stems = STEMS[lang].split()
    return " ".join(rng.choice(stems) + rng.choice(["", "", rng.choice(stems)]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [(sentence(rng, lang, rng.randint(40, 220)), lang) for lang in ("en", "de", "fr") for _ in range(25)]
    passage = sentence(rng, "en", 70)
    texts += [(sentence(rng, "en", 20) + "\n" + passage + " \t" + sentence(rng, "en", 30), "en") for _ in range(4)]
    texts += [texts[0]] * 5 + [texts[30]] * 3
    long_text = sentence(rng, "de", 120)
    for at in (3, 60, 119):
        words = long_text.split()
        words[at] = "anders"
        texts.append((" ".join(words).upper() if at == 60 else " ".join(words), "de"))
    # odd rows: no text, no words, one word, symbols, rare white space, a very long text
    texts += [(None, "en"), ("", None), (" \n\t ", "en"), ("a", None), ("Ä é", "fr"), ("123 $$$ ###", "en"),
              ("x y  z   \n\n w'll <|endoftext|>  end ", "en"), ("ab " * 30_000, "en"), ("ab ab", "xx")]
    return [(i, text, lang, [None, "s0", "s0", "s0", "s1", "s2", ""][i % 7], "x", "y", "z", "k", "b", "c")
            for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
