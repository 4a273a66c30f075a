"""SimHash near duplicates found through counts of set bits per segment of a fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import numbered, spare_name, text_udf, written

#: Lowest bit of each of the 32 two-bit segments.
_LOW = 0x5555555555555555
_OFFSETS = 256 * np.arange(8)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
#: Runs of fingerprints in one grid cell up to this length are compared shift by shift.
_SHORT = 48


def simhash(data: bytes, size: int = 4) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    A-Z are lower-cased.  Each shingle of ``size`` words counts as often as it occurs; a text with
    fewer words is one shingle, and one without words gets 0.  A bit is set if it is set in over half
    of the shingles' XXH64 values (seed 42).
    """
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(42))), dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + _OFFSETS
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, packed in the segment's own place."""
    return prints - ((prints >> np.uint64(1)) & np.uint64(_LOW))


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts; never above the number of differing bits."""
    low, high = (a ^ b) & np.uint64(_LOW), ((a ^ b) >> np.uint64(1)) & np.uint64(_LOW)
    return np.bitwise_count(low) + 2 * np.bitwise_count(high & ~low)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Where two fingerprints differ in at most ``max_bits`` bits: first by the bound, then exactly."""
    near = _manhattan(segment_counts(a), segment_counts(b)) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near] if np.ndim(b) else a[near] ^ b) <= max_bits
    return near


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything reachable within one large cell, one for each joined fingerprint.

    Each fingerprint is compared only with those not reached yet, so a dense group costs little more
    than one pass and never yields all its pairs.
    """
    left = prints
    while len(left):
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            near = _near(left, waiting.pop(), max_bits)
            if near.any():
                found, left = left[near], left[~near]
                waiting.extend(found)
                yield np.full(len(found), root), found


def _cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the cells of sorted rows."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    lengths = np.diff(np.r_[starts, len(cells)])
    for i in np.flatnonzero(lengths > _SHORT):
        yield from _forest(prints[starts[i]:starts[i] + lengths[i]], max_bits)
    place = np.arange(len(cells)) - np.repeat(starts, lengths)
    ahead = np.repeat(np.where(lengths > _SHORT, 0, lengths), lengths) - place
    rows = np.flatnonzero(ahead > 1)
    shift = 1
    while len(rows):
        near = _near(prints[rows], prints[rows + shift], max_bits)
        yield prints[rows[near]], prints[rows[near] + shift]
        shift += 1
        rows = rows[ahead[rows] > shift]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, agree: int = 2, split: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Each fingerprint maps to its bit counts over 32 segments of two bits.  Manhattan distance between
    such counts is a lower bound of the bit distance.  The segments form ``max_bits + agree`` bands; a
    pair within the range must have equal counts in at least ``agree`` bands, so every choice of that
    many bands is one grid, and close fingerprints share a cell in at least one.  Rows of a cell are
    then checked by the bound and exactly.  More agreeing bands give more grids with smaller cells,
    for larger collections.

    Cells with over ``split`` fingerprints are cut into blocks, and each pair of blocks is a task's
    cell of its own, so no cell outgrows memory and no pair is missed.
    """
    bands = np.array_split(np.arange(32), max_bits + agree)
    masks = [sum(3 << 2 * int(k) for band in choice for k in band) for choice in combinations(bands, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    low, high = fp.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_LOW))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))  # as in segment_counts
    cells = prints.select(fp, F.explode(F.array(*[
        F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("cell"))
    large = cells.groupBy("cell").count().filter(F.col("count") > split)
    blocks = F.coalesce(F.ceil(F.col("count") / split), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col("cell"), F.least(own, other), F.greatest(own, other)))
    tasks = (cells.join(large, "cell", "left").select("fingerprint", F.explode(pairs).alias("cell"))
             .repartition("cell").sortWithinPartitions("cell"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, print_ = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy(np.int64)])
            print_ = np.concatenate([print_, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            yield from links(cell[:whole], print_[:whole])
            cell, print_ = cell[whole:], print_[whole:]
        yield from links(cell, print_)

    def links(cell: np.ndarray, print_: np.ndarray) -> Iterator[pd.DataFrame]:
        if len(cell) > 1:
            for a, b in _cell_links(cell, print_, max_bits):
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tasks.mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row: its SimHash and the smallest key reachable.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and components follow
    links of any length.  Texts without words, null ones included, have fingerprint 0 and link like any
    other.  Rows with equal keys share a component's fate by their own texts; null keys get a component
    but never name one, unless all its keys are null.  An empty table gives an empty result.
    """
    prints = written(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).select(
        "_key", text_udf(lambda: lambda data: (simhash(data, size),), "fingerprint long")(F.col("_text"))
        .alias("s")).select("_key", "s.fingerprint"), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("_key").alias("lowest")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits)).select(
        F.col("u").alias("fingerprint"), F.col("v").alias("root"))
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = members.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = members.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, null keys last.

    Rows are told apart by a number of their own, so keys may be null or repeated.
    """
    row = spare_name(docs, "_row")
    rows = numbered(docs, row)
    places = rows.select(F.struct(F.isnull(key).alias("none"), F.col(key).alias("key"), F.col(row).alias("row"))
                         .alias("_place"), F.col(text).alias("text"))
    others = near_duplicates(places, "_place", "text", size, max_bits).filter("_place != component_id")
    return rows.join(others.select(F.col("_place.row").alias(row)), row, "left_anti").select(*docs.columns)
