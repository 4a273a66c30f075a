"""Nearest neighbours by inner product along shifted Hilbert curves, completed by a block bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import written

DIMENSIONS, BITS = 8, 7  # of the projected vectors that the curves order
REACH = 256              # rows looked at on each side of a query along a curve
BLOCK, CHUNK = 4096, 1024  # vectors and queries that are compared as one matrix product
_SLACK = 1e-9            # rounding of a matrix product


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of integer points (one in each row) along the Hilbert curve through their grid."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for axis in x:
            turn = (axis & bit) != 0
            swap = np.where(turn, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turn, low, swap)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b) & 1
    return key


def _curve(curve: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Projection and shift of a curve, the same wherever it is computed."""
    random = np.random.default_rng(100 + curve)
    return np.linalg.qr(random.normal(size=(size, size)))[0][:, :DIMENSIONS], random.random(min(size, DIMENSIONS))


def curve_keys(vectors: np.ndarray, curve: int, longest: float) -> np.ndarray:
    """Keys of vectors no longer than ``longest`` along one shifted curve."""
    projection, shift = _curve(curve, vectors.shape[1])
    place = (vectors @ projection / longest + 1 + shift) / 3
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows for a query, ties to the smaller id.  Every score sums in the same order."""
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))
    order = order[ids[order] != own][:k]
    return ids[order], scores[order]


def _rows(queries: list, found: list) -> pd.DataFrame:
    sizes = [len(ids) for ids, _ in found]
    return pd.DataFrame({"query_id": np.repeat(np.array(queries, np.int64), sizes),
                         "vec_id": np.concatenate([i for i, _ in found] or [np.zeros(0, np.int64)]),
                         "score": np.concatenate([s for _, s in found] or [np.zeros(0)])})


def _along_curve(k: int):
    """Merge the rows near each query along the sorted keys; windows end at the edge of a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            ids, vectors, curve = batch["id"].to_numpy(np.int64), _matrix(batch["vector"]), batch["curve"].to_numpy()
            asked = np.flatnonzero(batch["query"].to_numpy(bool))
            found = []
            for i in asked:
                near = slice(max(0, i - REACH), i + REACH + 1)
                same = curve[near] == curve[i]
                found.append(_best(vectors[i], ids[near][same], vectors[near][same], ids[i], k))
            yield _rows(list(ids[asked]), found)
    return run


def _pack(size: int):
    """Blocks of up to ``size`` neighbouring rows with their centre and radius."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                vectors = _matrix(part["vector"])
                centre = vectors.mean(axis=0)
                yield pd.DataFrame([{
                    "centre": centre.tolist(), "radius": float(np.linalg.norm(vectors - centre, axis=1).max()),
                    "least": float(part["least"].min()), "ids": part["id"].to_numpy("<i8").tobytes(),
                    "floors": part["least"].to_numpy("<f8").tobytes(), "vectors": vectors.astype("<f8").tobytes()}])
    return run


def _compare(k: int):
    """The best rows of a block for each query of a chunk that reach the query's floor."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked, ids = np.frombuffer(row.q_ids, "<i8"), np.frombuffer(row.ids, "<i8")
                queries = np.frombuffer(row.q_vectors, "<f8").reshape(len(asked), -1)
                vectors = np.frombuffer(row.vectors, "<f8").reshape(len(ids), -1)
                hits = queries @ vectors.T >= np.frombuffer(row.q_floors, "<f8")[:, None] - _SLACK
                some = np.flatnonzero(hits.any(axis=1))
                yield _rows(list(asked[some]), [_best(queries[i], ids[hits[i]], vectors[hits[i]], asked[i], k)
                                                for i in some])
    return run


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            curves: int = 4) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k rows of largest inner product for each query row.

    Vectors are projected to a few dimensions and sorted along several shifted Hilbert curves, which
    Spark range-partitions.  The windows around a query on all curves merge into its first candidates,
    and their k-th score is a floor that the true neighbours reach.  Rows that the curves set apart are
    then checked exactly: blocks of rows that are neighbours on a curve are compared with chunks of
    queries, unless centre and radius prove that no row can reach a floor.  The result is exact.

    Vectors that are null, all zero, of another length than most, or that hold null or non-finite
    components take no part, nor do null keys.  Queries with fewer than k other rows get all of them.
    """
    value = F.col(vector).cast("array<double>")
    clean = vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector"), is_query.alias("query")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    stats = clean.agg(F.mode(F.size("vector")), F.max(norm)).first()
    size, longest = stats[0] or 0, stats[1] or 1.0
    clean = clean.filter(F.size("vector") == size)

    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = _matrix(batch).reshape(len(batch), size)
            yield pd.Series(np.stack([curve_keys(x, c, longest) for c in range(curves)], axis=1).tolist())

    places = F.pandas_udf(keys, "array<long>")
    keyed = written(clean.withColumn("places", places("vector")), "curves")
    along = (keyed.select("id", "vector", "query", F.posexplode("places").alias("curve", "place"))
             .repartitionByRange("curve", "place", "id").sortWithinPartitions("curve", "place", "id"))
    found = "query_id long, vec_id long, score double"
    first = written(along.drop("place").mapInPandas(_along_curve(k), found).distinct(), "candidates")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = (first.withColumn("nth", F.row_number().over(ranked)).filter(F.col("nth") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("least")))

    packed = "centre array<double>, radius double, least double, ids binary, floors binary, vectors binary"
    order = [F.col("places")[0], "id"]
    blocks = written(keyed.withColumn("least", F.lit(0.0)).repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("id", "vector", "least").mapInPandas(_pack(BLOCK), packed)
                     .withColumn("block", F.monotonically_increasing_id()), "blocks")
    asked = keyed.filter("query").join(floors, "id", "left").withColumn(
        "least", F.coalesce("least", F.lit(float("-inf"))))
    chunks = written(asked.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "vector", "least")
                     .mapInPandas(_pack(CHUNK), packed).select(*[F.col(c).alias(f"q_{c}") for c in (
                         "centre", "radius", "least", "ids", "floors", "vectors")])
                     .withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    length = F.sqrt(_dot("centre", "centre"))
    bound = (_dot("q_centre", "centre") + F.col("radius") * F.sqrt(_dot("q_centre", "q_centre"))
             + F.col("q_radius") * (length + F.col("radius")))
    pairs = (blocks.select("block", "centre", "radius").join(
        chunks.select("chunk", "q_centre", "q_radius", "q_least"), bound >= F.col("q_least") - _SLACK)
        .select("block", "chunk"))
    checked = (pairs.join(blocks.select("block", "ids", "vectors"), "block")
               .join(chunks.select("chunk", "q_ids", "q_floors", "q_vectors"), "chunk")
               .drop("block", "chunk").mapInPandas(_compare(k), found))
    return (first.unionByName(checked).distinct().withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
