"""A stored index of documents by word, and exact searches in it that look at few documents.

Similarity is the cosine of word-presence vectors, ``shared / sqrt(|a| * |b|)``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import _materialized
from ledgerline.operators.text import term_sets

#: Words of each query, rarest first, whose documents give the first scores.
PROBES = 4


class SimilarityIndex(NamedTuple):
    """Stored tables: documents with their words (as hashes), documents by word, and words with their frequency."""
    documents: DataFrame
    postings: DataFrame
    words: DataFrame


def open_index(spark: SparkSession, folder: str) -> SimilarityIndex:
    return SimilarityIndex(*[spark.read.parquet(f"{folder}/{name}") for name in SimilarityIndex._fields])


def build_index(tokens: DataFrame, folder: str) -> SimilarityIndex:
    """Index documents (``doc_id``, ``tokens``) in ``folder``; a repeated id contributes the words of all its rows."""
    spark = tokens.sparkSession
    sets = term_sets(tokens)
    sets.select("doc_id", "terms", F.size("terms").cast("long").alias("n")).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    documents.select(F.explode("terms").alias("term"), "doc_id").write.parquet(f"{folder}/postings")
    spark.read.parquet(f"{folder}/postings").groupBy("term").agg(F.count(F.lit(1)).alias("df")).write.parquet(
        f"{folder}/words")
    return open_index(spark, folder)


def _scored(pairs: DataFrame, queries: DataFrame, index: SimilarityIndex) -> DataFrame:
    """Exact scores of ``(query_id, doc_id)`` pairs.

    ``weight`` (shared words squared over the document's words) orders one query's documents as the score
    does; it is a single division of whole numbers, so equal scores stay equal.
    """
    shared = F.size(F.array_intersect("q_terms", "terms")).cast("long")
    return pairs.join(index.documents, "doc_id").join(queries, "query_id").withColumn("shared", shared).select(
        "query_id", "doc_id", "shared", (F.col("shared") * F.col("shared") / F.col("n")).alias("weight"),
        (F.col("shared") / F.sqrt(F.col("q_n") * F.col("n"))).alias("score"))


def _best(scored: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("weight"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def search_index(index: SimilarityIndex, tokens: DataFrame, n: int = 3) -> DataFrame:
    """``(query_id, rank, doc_id, score, shared)``: the ``n`` most similar indexed documents of each query, exactly.

    Equal scores go by ascending id; documents that share no word have score 0 and fill remaining places.
    The documents with a query's rarest words are scored first.  The n-th best of them sets a floor: a
    document that reaches it shares so many words that one of them is among the query's rarer words, up to
    a certain place.  Only documents with one of these are scored, so common words are rarely looked up.
    """
    queries = _materialized(term_sets(tokens).select(
        F.col("doc_id").alias("query_id"), F.col("terms").alias("q_terms"), F.size("terms").cast("long").alias("q_n")),
        "query_sets")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("df", "term"))
    words = queries.select("query_id", F.explode("q_terms").alias("term")).join(index.words, "term")
    words = _materialized(words.withColumn("place", place), "query_words")

    def documents_with(chosen: DataFrame) -> DataFrame:
        return chosen.select("query_id", "term").join(index.postings, "term").select("query_id", "doc_id").distinct()

    first = _best(_scored(documents_with(words.filter(F.col("place") <= PROBES)), queries, index), n)
    floor = first.filter(F.col("rank") == n).select("query_id", F.col("weight").alias("floor"))
    # Sharing s words with a document of at least s words and weight >= floor means s >= floor
    known = words.groupBy("query_id").agg(F.max("place").alias("known"))
    limits = known.join(floor, "query_id", "left").select("query_id", (
        F.col("known") + 1 - F.greatest(F.lit(1), F.ceil(F.coalesce("floor", F.lit(0.0)) - 1e-9))).alias("limit"))
    near = documents_with(words.join(limits, "query_id").filter(F.col("place") <= F.col("limit")))
    found = _materialized(_best(_scored(near, queries, index), n).select(
        "query_id", "doc_id", "shared", "weight", "score"), "matches")
    # The others share nothing; of the 2 n smallest ids, fewer than n can be among a query's matches if places remain
    spare = [row["doc_id"] for row in index.documents.select("doc_id").orderBy("doc_id").limit(2 * n).collect()]
    short = queries.select("query_id").join(
        found.groupBy("query_id").agg(F.count(F.lit(1)).alias("found")), "query_id", "left").filter(
        F.coalesce("found", F.lit(0)) < n)
    filler = short.select("query_id", F.explode(F.array(*map(F.lit, spare)).cast("array<bigint>")).alias("doc_id")).join(
        found.select("query_id", "doc_id"), ["query_id", "doc_id"], "left_anti")
    every = found.unionByName(filler.withColumns({
        "shared": F.lit(0).cast("long"), "weight": F.lit(0.0), "score": F.lit(0.0)}))
    return _best(every, n).select("query_id", "rank", "doc_id", "score", "shared")
