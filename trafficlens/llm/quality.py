"""Quality rules: how far a text's characters and common words stray from its language."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.words import GAP_PATTERN
from trafficlens.session import materialize

#: Frequent function words by language code.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem",
           "nicht"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}
#: Character classes of the first histogram, besides white space: symbols, capitals, digits and
#: punctuation. All other characters, mostly small letters, form a last class.
CHARACTER_CLASSES = (r"[#*$%&|<>]+", r"\p{Lu}+", r"\p{N}+", r"[.,;:'\"!?()-]+")
#: Fewest common words to expect in a text before their histogram says anything about it.
EXPECTED_COMMON = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it as often as needed, inner lambdas included."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """Count the words covered by windows of three words that occur twice or more.

    windows: a column with one hash for each start of a window. Only texts that
    repeat a window are sorted to find its places.
    """
    def covered(s: Column) -> Column:
        again = F.filter(F.transform(s, lambda x, i: F.when(
            (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]), x["at"])),
            lambda at: at.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda at: F.array(at, at + 1, at + 2)))))

    places = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        bind(F.sort_array(places), covered))


def shares(counts: Column) -> Column:
    return bind(counts, lambda c: bind(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(
        c, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 if equal, 1 if they have nothing in common."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def text_measures(docs: DataFrame, id_col: str, text_col: str, lang_col: str,
                  common_words: dict[str, tuple[str, ...]]) -> DataFrame:
    """Counts and histograms of each whole text, one row per document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", GAP_PATTERN), ""))
    length = F.char_length("text")
    classes = [length - F.char_length(F.regexp_replace("text", c, "")) for c in CHARACTER_CLASSES]
    rows = rows.withColumns({
        "counts": F.array(length - F.char_length(F.array_join("words", "")), *classes, length),
        "windows": F.slice(F.transform("words", lambda w, i: F.xxhash64(
            w, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))})
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    *count, length = [F.get("counts", F.lit(i)) for i in range(len(classes) + 2)]

    def histogram(listed: tuple[str, ...]) -> Column:
        known = F.filter("words", lambda w: w.isin(*listed))
        return bind(known, lambda k: F.concat(
            F.transform(F.array(*map(F.lit, listed)), lambda c: F.size(k) - F.size(F.array_remove(k, c))),
            F.array(F.size("words") - F.size(k))))

    common = F.lit(None).cast("array<int>")
    for lang, listed in common_words.items():
        common = F.when(F.col("lang") == lang, histogram(listed)).otherwise(common)
    return rows.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        (length - count[0]).cast("long").alias("word_chars"),
        count[1].cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        shares(F.array(*count, length - sum(count[1:], count[0]))).alias("classes"),
        shares(common).alias("common"))


def judge_divergence(docs: DataFrame, common_words: dict[str, tuple[str, ...]] | None = None,
                     min_words: int = 50, max_class_distance: float = 0.25, max_common_share: float = 0.875,
                     id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Keep documents whose histograms stay near the average document of their language.

    A document has a histogram of character classes and one of its language's
    common words and all others. The reference of a language is the mean of the
    histograms of its documents that pass the base rules, so a long document
    weighs no more than a short one. A document is dropped if it has under
    ``min_words`` words, if over half of its words lie in repeated three-word
    windows, or if either Jensen-Shannon distance exceeds its limit. Texts under
    ``min_words`` words take no part in a reference and get no distance.

    How far common words can stray depends on how frequent they are in a language.
    So their limit is ``max_common_share`` of the distance that a text without any
    of them has there. It holds for texts in which the reference expects at least
    ``EXPECTED_COMMON`` of them; shorter ones may lack them by chance.

    Returns one row per input row: the id, the counts, ``base_failed``,
    ``class_distance``, ``common_distance`` and ``kept``. Null texts count as
    empty. Without a language, word list or reference a document has no
    distances and only the base rules judge it. An empty table gives no rows.
    """
    common_words = common_words or COMMON_WORDS
    rows = materialize(text_measures(docs, id_col, text_col, lang_col, common_words), "text_measures")
    failed = (F.col("n_words") < min_words) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    # whole parts per million add up to the same sum in any order
    parts = [F.sum(F.round(F.get(c, F.lit(i)) * 1_000_000).cast("long")) for c, n in
             (("classes", len(CHARACTER_CLASSES) + 2), ("common", max(map(len, common_words.values())) + 1))
             for i in range(n)]
    cut = len(CHARACTER_CLASSES) + 2
    reference = (rows.filter(~F.col("base_failed") & F.col("common").isNotNull()).groupBy("lang")
                 .agg(shares(F.array(*parts[:cut])).alias("usual_classes"),
                      shares(F.filter(F.array(*parts[cut:]), lambda x: x.isNotNull())).alias("usual_common"))
                 .withColumn("usual_others", F.element_at("usual_common", -1))
                 .withColumn("farthest", jensen_shannon(F.col("usual_common"), F.transform(
                     "usual_common", lambda _, i: (i == F.size("usual_common") - 1).cast("double")))))
    long_enough = F.col("n_words") >= min_words
    # at most one reference for each language that has a word list
    judged = (rows.join(F.broadcast(reference), "lang", "left")
              .withColumn("class_distance", F.when(long_enough, jensen_shannon(
                  F.col("classes"), F.col("usual_classes"))))
              .withColumn("common_distance", F.when(long_enough, jensen_shannon(
                  F.col("common"), F.col("usual_common")))))
    lacks_common = (F.col("common_distance") > max_common_share * F.col("farthest")) & (
        F.col("n_words") * (1 - F.col("usual_others")) >= EXPECTED_COMMON)
    strays = (F.coalesce(F.col("class_distance"), F.lit(0.0)) > max_class_distance) | (
        F.coalesce(lacks_common, F.lit(False)))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & ~strays).alias("kept"),
                         "class_distance", "common_distance")


def language_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
