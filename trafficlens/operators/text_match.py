"""Semi-join of text rows against a table of literal substrings ("keywords").

Rows are kept when their text contains any keyword as a literal,
case-sensitive substring, optionally subject to an extra condition between
the row and the keyword (for example "the keyword was active when the row
arrived"). ``%``, ``_`` and quotes are ordinary characters.

* A keyword table proven small (row bound checked) is broadcast and matched
  with a nested-loop semi-join: one pass over the text rows, no shuffle.
* A larger one of up to ``MAX_LISTED_WORDS`` goes to every task as one automaton of
  all keywords, which finds those of a text in a single pass over it.
* Beyond that, keywords are matched through an index of text pieces: every
  keyword is keyed by its first ``gram`` characters, or by itself if it is
  shorter. Each text is exploded into its distinct pieces of one to ``gram``
  characters; the equi-join on the piece yields candidates that are then
  verified with ``contains``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.broadcast import broadcast_if_small, is_within

Condition = Callable[[], Column]
# Keywords that fit an automaton in every task, at about 1 KB each.
MAX_LISTED_WORDS = 200_000


def _by_automaton(rows: DataFrame, text_col: str, keywords: DataFrame, word_col: str) -> DataFrame:
    """Pairs of rows and the keywords that their text contains. Needs the package ``pyahocorasick``."""
    listed = rows.sparkSession.sparkContext.broadcast([r[0] for r in keywords.select(word_col).distinct().collect()])

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from ahocorasick import Automaton
        automaton = Automaton()
        for word in listed.value:
            automaton.add_word(word, word)
        automaton.make_automaton()
        for part in texts:
            yield part.map(lambda text: list({word for _, word in automaton.iter(text or "")}))

    found = F.explode(F.pandas_udf(find, "array<string>")(F.col(text_col)))
    return rows.withColumn("__word", found).join(keywords, F.col("__word") == F.col(word_col)).drop("__word")


def _pairs(rows: DataFrame, text_col: str, keywords: DataFrame, word_col: str, gram: int, max_listed: int) -> DataFrame:
    """Rows with each keyword that their text contains, for more keywords than an expression holds."""
    if is_within(keywords, max_listed):
        return _by_automaton(rows, text_col, keywords, word_col)
    return _by_piece(rows, text_col, keywords, word_col, gram).where(F.col(text_col).contains(F.col(word_col)))


def _by_piece(rows: DataFrame, text_col: str, keywords: DataFrame, word_col: str, gram: int) -> DataFrame:
    """Candidate pairs: rows and keywords that share the keyword's first characters."""
    text = F.col(text_col)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))

    def pieces_of(size: int) -> Column:
        return F.transform(starts, lambda i: F.substring(text, i, size))

    pieces = F.flatten(F.array(*[pieces_of(size) for size in range(1, gram + 1)]))
    return (rows.withColumn("__piece", F.explode(F.array_distinct(pieces)))
            .join(keywords.withColumn("__piece", F.substring(word_col, 1, gram)), on="__piece").drop("__piece"))


def keep_rows_containing_any(
    rows: DataFrame, text_col: str, keywords: DataFrame, word_col: str, *,
    row_key: Sequence[str], extra: Condition | None = None,
    max_broadcast_rows: int = 1_000, gram: int = 3, max_listed: int = MAX_LISTED_WORDS,
) -> DataFrame:
    """Rows of ``rows`` whose ``text_col`` contains some keyword.

    ``keywords`` must not contain NULL or empty words. ``row_key`` uniquely
    identifies a row (used only for large tables). ``extra`` builds a
    condition over columns of both sides.
    """
    def cond() -> Column:
        c = F.col(text_col).contains(F.col(word_col))
        return c & extra() if extra is not None else c

    small, proven = broadcast_if_small(keywords, max_broadcast_rows)
    if proven:
        return rows.join(small, on=cond(), how="left_semi")
    pairs = _pairs(rows, text_col, keywords, word_col, gram, max_listed)
    matched = (pairs.where(extra()) if extra else pairs).select(*row_key).distinct()
    return rows.join(matched, on=list(row_key), how="left_semi").dropDuplicates(list(row_key))


def match_pairs(rows: DataFrame, text_col: str, keywords: DataFrame, word_col: str, *,
                max_broadcast_rows: int = 1_000, gram: int = 3,
                max_listed: int = MAX_LISTED_WORDS) -> DataFrame:
    """One row per (text row, distinct keyword it contains): ``rows`` columns plus
    ``word_col``. Same ways as ``keep_rows_containing_any``."""
    words = keywords.select(word_col).distinct()
    small, proven = broadcast_if_small(words, max_broadcast_rows)
    if proven:
        return rows.join(small, on=F.col(text_col).contains(F.col(word_col)), how="inner")
    return _pairs(rows, text_col, words, word_col, gram, max_listed)
