"""Jobs over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (additive_model, byte_network, curve_neighbours, forced_splits, line_rules, line_runs,
                            longest_matches, near_duplicates, secret_layers, source_mixing, text_density,
                            token_alignment)
from ledgerline.llm.texts import held_out, word_count, written
from ledgerline.sources.tables import read_table


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file, in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of each document so that sources meet their target weights."""
    docs = written(read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text"))
                                                               .alias("size")), "sizes")
    return source_mixing.mix_by_source(docs, F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken")


def run_remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of lines that stand earlier in the corpus."""
    return line_runs.without_repeated_runs(read_table(spark, root, "documents")).select(
        "doc_id", "text", "removed_lines", "removed_words")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return curve_neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def run_encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return forced_splits.encode_documents(docs, vocabulary_path()).select("doc_id", "encoded.*")


def run_assess_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of all documents and whether line rules keep them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_rules.assess_documents(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "lost_words")])


def run_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return text_density.extract_pages(read_table(spark, root, "pages")).select("page_id", "url", "article.*")


def run_scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, also in encoded stretches."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return secret_layers.scan_documents(docs).select("doc_id", "secrets.*")


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = additive_model.fit_documents(docs, read_table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    scored = additive_model.score_documents(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    net = byte_network.train_documents(docs, ~held_out(F.col("doc_id")))
    return byte_network.identify_language(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level token counts of all documents, with digests of their ids and of the decoded bytes."""
    ranks = vocabulary_path(name="byte_bpe_multi_50k.tiktoken")
    docs = longest_matches.encode_bytes(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def align_tokens(docs: DataFrame) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary match in each text."""
    return token_alignment.summarize_alignment(docs, vocabulary_path(name="byte_bpe_50k.json"),
                                               vocabulary_path(name="piece_bpe_32k.model"))


def run_align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in all documents."""
    return align_tokens(read_table(spark, root, "documents"))
