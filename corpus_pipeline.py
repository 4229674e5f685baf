"""From raw documents to token ids: language, duplicates, source mix and encoding.

Each stage takes the documents that the one before it kept. Between stages they
are written to the shared checkpoint folder, so a lost executor never costs more
than the stage that is running. Further columns of the documents, whatever their
names, stay with their rows up to the last stage. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.exact_dedup import duplicate_groups
from trafficlens.llm.language import label_languages
from trafficlens.llm.mixing import mix_sources
from trafficlens.llm.near_dedup import near_duplicates
from trafficlens.llm.tokens import encode_words, tokenizer_text
from trafficlens.session import materialize


def text_digest(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def row_key() -> Column:
    """The id and a digest of the text: rows of several sources may share an id."""
    return F.struct("doc_id", text_digest(F.col("text")).alias("digest")).alias("key")


def keyed(docs: DataFrame) -> DataFrame:
    """Each document's key, and all its columns in one, so that none of their names can clash with others."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose key is not among the dropped ones.

    The keys are written first: Spark then knows their size, and moves the texts
    only if there are too many keys to send to every task.
    """
    return keyed(docs).join(materialize(dropped.select("key").distinct(), "dropped"), "key", "left_anti").select("row.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language, null texts among them; fill in the language of documents that came without one."""
    found = materialize(label_languages(docs.select(row_key(), "text", "lang"), id_col="key")
                        .select("key", "lang_pred"), "languages")
    kept = without(docs, found.filter("lang_pred = 'und'"))
    named = (keyed(kept.filter("lang is null")).join(found.dropDuplicates(["key"]), "key", "left")
             .select([(F.col("lang_pred") if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns]))
    return kept.filter("lang is not null").unionByName(named)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document of each text, once even if its row is repeated."""
    groups = materialize(duplicate_groups(docs, digest=text_digest)
                         .select(F.struct("doc_id", "digest").alias("key"), "kept"), "verdicts")
    kept = without(docs, groups.filter("not kept"))
    again = materialize(groups.filter("kept").groupBy("key").count().filter("count > 1").select("key"), "repeated")
    once = keyed(kept).join(again, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return without(kept, again).unionByName(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are no copies of each other."""
    return without(docs, near_duplicates(docs.select(row_key(), "text"), id_col="key").filter("not kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    Rows that share both id and text share the largest number of repeats. Texts
    without words are left out.
    """
    repeats = (mix_sources(docs.select(row_key(), "text", "source"), id_col="key")
               .groupBy("key").agg(F.max("repeats").cast("int").alias("repeats")))
    return (keyed(docs).join(repeats, "key")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in the mix, and the text they decode to."""
    return encode_words(docs, tokenizer_text(None, "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
