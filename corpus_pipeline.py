"""Prepare a training corpus: documents go through the stages below, each written before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_network, forced_splits, line_runs, near_duplicates, source_mixing
from ledgerline.llm.corpus_jobs import vocabulary_path
from ledgerline.llm.texts import held_out, word_count, written
from ledgerline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those without a letter, and name it where it is missing."""
    net = byte_network.train_documents(docs, ~held_out(F.col("doc_id")))
    return byte_network.identify_language(docs, net, into="_language").filter(
        F.col("_language.lang_pred") != byte_network.UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "_language.lang_pred")).drop("_language")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus; drop documents that lose all their words."""
    cut = line_runs.without_repeated_runs(docs)
    return (cut.filter((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights: a document appears as often as the mix takes it."""
    return source_mixing.repeated(source_mixing.mix_by_source(docs, word_count(F.col("text")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return forced_splits.encode_documents(docs, vocabulary_path(), with_ids=True).select(
        "doc_id", "source", "lang", "encoded.n_tokens", "encoded.ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
