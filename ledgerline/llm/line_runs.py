"""Remove passages that already stand earlier in the corpus."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerline.llm.texts import WORD_PATTERN, numbered, spare_name, text_udf, written

MIN_WORDS = 50
STRETCHES = "print array<long>, start array<int>, last array<int>, content array<long>"
_FACTOR = 0x9E3779B97F4A7C15
#: A word of a line with the space after it.
_WORD = re.compile(WORD_PATTERN + r"[\x20\x09\x0B-\x0D]*")


def _word_hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh64_digest, data.split())), ">u8").astype(np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, f, np.uint64)]) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


class Spans:
    """Hashes of any stretches of a text's words, each in constant time: equal words give equal hashes."""

    def __init__(self, data: bytes):
        hashes = _word_hashes(data)
        self.n = len(hashes)
        up, self.down = _powers(1 << max(10, self.n.bit_length()))
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(hashes * up[:self.n], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def stretches(data: bytes, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Arrays of ``print``, ``start``, ``last`` and ``content`` for all windows of ``min_words`` words, neighbours taken together.

    The print of a window is the smallest hash of a few words in a row inside it, so equal windows have
    equal prints wherever they stand.  Windows that start at the words ``start`` to ``last`` share a
    print; ``content`` is a hash of all their words.
    """
    words = Spans(data)
    if words.n < min_words:
        return (np.zeros(0, np.int64),) * 4
    size = max(1, min_words // 4)
    grams = np.arange(words.n - size + 1)
    prints = _lowest(words.hash(grams, grams + size), min_words - size + 1)
    lasts = np.append(np.flatnonzero(prints[1:] != prints[:-1]), len(prints) - 1)
    starts = np.append(0, lasts[:-1] + 1)
    return (prints[starts].view(np.int64), starts.astype(np.int32), lasts.astype(np.int32),
            words.hash(starts, lasts + min_words).view(np.int64))


def _exploded(*arrays: str) -> Column:
    """One row for each place of equally long arrays."""
    return F.explode(F.arrays_zip(*arrays)).alias("each")


def _windows(min_words: int):
    """A UDF from texts and the places of some of their stretches to ``start`` and ``content`` of each single window."""
    def run(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        found = []
        for data, first, last in zip(texts, firsts, lasts):
            sizes = last - first + 1
            starts = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(first - np.cumsum(sizes) + sizes, sizes).astype(np.int32)
            found.append((starts, Spans(data).hash(starts, starts + min_words).view(np.int64)))
        return pd.DataFrame(found, columns=["start", "content"])

    return F.pandas_udf(run, "start array<int>, content array<long>").asNondeterministic()


def cut_words(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int, int]:
    """``text`` without the words from ``starts`` to before ``ends``, and how many lines and words went.

    Lines that lose all their words go, with the blank lines between them; others keep the rest.
    """
    lines = text.split("\n")
    edge = np.cumsum([0] + [len(line.split()) for line in text.encode().split(b"\n")])
    size = int(edge[-1]) + 1
    gone = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)) > 0  # never set at the end
    lost = np.r_[0, np.cumsum(gone)][edge]
    kept = []
    for line, at, end, cut in zip(lines, edge.tolist(), edge[1:].tolist(), np.diff(lost).tolist()):
        if cut == end - at if end > at else at and gone[at - 1] and gone[at]:
            continue
        if cut:
            words, mine = _WORD.findall(line), gone[at:end].tolist()
            indent = line[:len(line) - sum(map(len, words))]
            line = indent + "".join(word for word, g in zip(words, mine) if not g)
            line = line.rstrip(" \t\v\f\r") if mine[-1] else line
        kept.append(line)
    return "\n".join(kept), len(lines) - len(kept), int(lost[-1])


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(text, 0, 0) if first is None else cut_words(text, first, end)
                         for text, first, end in zip(texts, starts, ends)], columns=["text", "lines", "words"])


def _first() -> Column:
    """The earliest place: null keys come last."""
    return F.min(F.struct(F.isnull("key").alias("none"), "key", "row", "start")).alias("first")


def repeated_runs(docs: DataFrame, row: str, found: str, key: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, runs)``: spans of words of each document that repeat an earlier passage of the corpus.

    ``row`` numbers the rows, ``found`` holds their ``stretches`` and ``key`` only orders them, so keys
    may be null or repeated.  A window of ``min_words`` words is a repeat if it stands earlier by key, row
    and place without overlapping; null keys come last.  Only stretches whose print occurs again are
    looked at.  Where whole stretches are equal, all their windows are settled at once.  Single windows
    are compared only for the first of each kind of stretch, which is where passages begin and end.
    """
    def repeats() -> Column:
        return (F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.start") + min_words)

    marks = docs.select(F.col(row).alias("row"), F.col(key).alias("key"), 
                        _exploded(*[f"{found}.{name}" for name in ("print", "start", "last", "content")])).select(
        "row", "key", "each.*")
    shared = marks.groupBy("print").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min("content") != F.max("content")) | (F.max(F.col("last") - F.col("start")) >= min_words)).alias("mixed")
    ).filter("n > 1 or mixed").select("print", "mixed")
    marks = written(marks.join(shared, "print"), "stretches")
    first = marks.groupBy("print", "content").agg(_first())
    marks = written(marks.join(first, ["print", "content"]).withColumn("whole", repeats()), "stretches")
    # The first of each kind, and repeats that overlap it
    open_ = written(marks.filter("not whole and (mixed or row != first.row or start != first.start)")
                    .groupBy("row", "key").agg(F.collect_list(F.struct("start", "last")).alias("open")), "stretches")
    single = docs.select(F.col(row).alias("row"), F.col(text).cast("binary").alias("data")).join(open_, "row")
    single = written(single.select("row", "key", _windows(min_words)("data", "open.start", "open.last").alias("w"))
                     .select("row", "key", _exploded("w.start", "w.content")).select("row", "key", "each.*"), "windows")
    first = written(single.groupBy("content").agg(_first(), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
                    "windows")
    end = (F.col("last") + min_words).alias("end")
    spans = marks.filter("whole").select("row", "start", end).unionByName(
        single.join(first, "content").filter(repeats()).select("row", "start", (F.col("start") + min_words).alias("end")))
    return written(spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("runs")), "runs")


def without_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated passages; adds ``removed_lines`` and ``removed_words``.

    Passages of ``min_words`` or more words are removed wherever they stand again, in the same or a later
    document, also if they begin or end inside a line or are broken into lines differently; shorter
    repeats stay.  Every row stays, also when nothing is left of its text.  Null texts stay null.  Rows
    with null or repeated keys are documents of their own.  Existing columns of the added names are
    replaced.
    """
    scan = text_udf(lambda: lambda data: stretches(data, min_words), STRETCHES)
    docs = docs.drop("removed_lines", "removed_words")
    row, found, gone, rest = (spare_name(docs, name) for name in ("_row", "_found", "_runs", "_rest"))
    docs = numbered(docs.withColumn(found, scan(F.col(text))), row)
    runs = repeated_runs(docs, row, found, key, text, min_words).select(
        F.col("row").alias(row), F.col("runs").alias(gone))
    cut = F.pandas_udf(_without, "text string, lines int, words int").asNondeterministic()
    return (docs.drop(found).join(runs, row, "left").withColumn(rest, cut(F.col(text), F.col(f"{gone}.start"), F.col(f"{gone}.end")))
            .withColumns({text: F.col(f"{rest}.text"), "removed_lines": F.col(f"{rest}.lines"),
                          "removed_words": F.col(f"{rest}.words")}).drop(rest, row, gone))
