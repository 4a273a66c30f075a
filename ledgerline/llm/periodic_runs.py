"""Runs of words that repeat with a fixed period, and texts without the repeats."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

MIN_WORDS = 24
MIN_REPEATS = 3
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)


class SquareCatcher:
    """Finds the periodic runs of a sequence of words while it grows.

    The sequence is cut into blocks of ``size`` words, for every power of two from a smallest size on.
    A completed block stands on guard for its content: each appended word ends a stretch of ``size``
    words, which is compared, by a hash of its own, with the one block that lies ``size`` to
    ``2 * size - 1`` words before it.  A run with a period in that range and three or more repeats holds
    a whole block and its next copy, so it is caught as soon as that copy is complete.  Each catch is
    compared word by word to both sides, which gives the full stretch with that period, and stretches
    that reach the end grow with the next words.  What is found does not depend on how many words are
    appended at a time.
    """

    def __init__(self, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS):
        if min_repeats < 3 or min_words < 3:
            raise ValueError("runs need three or more repeats and words")
        self.min_words, self.min_repeats = min_words, min_repeats
        self.smallest = 1 << ((min_words // 3).bit_length() - 1)
        self.words = np.zeros(0, np.int64)
        self.hashes = []  # for every power of two: the first place kept, and hashes of stretches from there on
        self.stretches = {}  # by period: [start, end], in order

    def append(self, words: np.ndarray) -> None:
        """Take in more words, given as whole numbers."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words]) if old else np.asarray(words, np.int64)
        for period, spans in self.stretches.items():
            if spans[-1][1] == old:
                spans[-1][1] = self._end(old, period)
        size, level = 1, 0
        while level == 0 or 3 * size <= len(self.words):
            since, first, kept = self._hash(level, size, old)
            if size >= self.smallest:
                self._catch(size, since, first, kept)
            self.hashes[level] = max(first, len(self.words) - 6 * size), kept[max(0, len(self.words) - 6 * size - first):]
            size, level = 2 * size, level + 1

    def _hash(self, level: int, size: int, old: int) -> tuple[int, int, np.ndarray]:
        """The first new stretch of ``size`` words, the first one still needed, and the hashes from that on."""
        if level == len(self.hashes):
            self.hashes.append((0, np.zeros(0, np.uint64)))
        first, kept = self.hashes[level]
        if not level:
            new = self.words[old:].astype(np.uint64) + np.uint64(1)
        else:
            below, halves = self.lower
            start, half = first + len(kept) - below, size // 2
            left, right = halves[start:len(halves) - half], halves[start + half:]
            new = left * _LEFT + (right ^ (right >> _SHIFT)) * _RIGHT
        self.lower = first, np.concatenate([kept, new]) if len(kept) else new
        return first + len(kept), *self.lower

    def _catch(self, size: int, since: int, first: int, hashes: np.ndarray) -> None:
        """Compare the stretches that begin at ``since`` or later with the blocks on guard."""
        starts = np.arange(since, first + len(hashes))
        blocks = starts // size * size
        # Periods below the smallest size are left to the block in which the stretch begins
        guards = [blocks - size] if size > self.smallest else [blocks - size, blocks]
        caught = []
        for guard in guards:
            ready = np.flatnonzero((guard >= 0) & (guard < starts))
            hit = ready[hashes[guard[ready] - first] == hashes[starts[ready] - first]]
            if len(hit):
                caught.append((starts[hit] - guard[hit], guard[hit]))
        if not caught:
            return
        periods, blocks = map(np.concatenate, zip(*caught))
        fresh = ~self._covered(blocks, blocks + periods + size, size)
        periods, blocks = periods[fresh], blocks[fresh]
        order = np.lexsort((blocks, periods))
        periods, blocks = periods[order], blocks[order]
        # Neighbouring blocks with the same period belong to one stretch
        head = np.r_[True, (np.diff(periods) != 0) | (np.diff(blocks) != size)][:len(blocks)]
        for period, block in zip(periods[head].tolist(), blocks[head].tolist()):
            spans = self.stretches.get(period, [])
            if not spans or spans[-1][1] < block + period + size:
                end = self._end(block + period, period)
                if end >= block + period + size:  # else two different stretches had one hash
                    self.stretches.setdefault(period, []).append([self._start(block, period), end])

    def _covered(self, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """Which spans lie in a stretch of a period below ``size``; the period there is that one."""
        known = sorted(span for period, spans in self.stretches.items() if period < size for span in spans)
        if not known:
            return np.zeros(len(starts), bool)
        known = np.array(known)
        reach = np.r_[0, np.maximum.accumulate(known[:, 1])]
        return reach[np.searchsorted(known[:, 0], starts, "right")] >= ends

    def _end(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word differs from the one ``period`` words before."""
        words, step = self.words, 64
        while at < len(words):
            now = words[at:at + step]
            same = now == words[at - period:at - period + len(now)]
            if not same.all():
                return at + int(same.argmin())
            at, step = at + len(now), 2 * step
        return at

    def _start(self, at: int, period: int) -> int:
        """The smallest place from which all words up to ``at`` equal those ``period`` words later."""
        words, step = self.words, 64
        while at > 0:
            low = max(0, at - step)
            same = (words[low:at] == words[low + period:at + period])[::-1]
            if not same.all():
                return at - int(same.argmin())
            at, step = low, 2 * step
        return 0

    def _smallest_period(self, start: int, period: int) -> bool:
        """Whether ``period`` words from ``start`` on are no repeats of a shorter stretch."""
        once, rest, factor = self.words[start:start + period], period, 2
        while rest > 1:
            if factor * factor > rest:
                factor = rest
            if rest % factor == 0:
                part = period // factor
                if np.array_equal(once[part:], once[:-part]):
                    return False
                while rest % factor == 0:
                    rest //= factor
            factor += 1
        return True

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of all runs so far, by start, then period."""
        return sorted((start, end - start, period) for period, spans in self.stretches.items() for start, end in spans
                      if end - start >= max(self.min_words, self.min_repeats * period)
                      and self._smallest_period(start, period))


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    codes = {}
    return np.fromiter((codes.setdefault(word, len(codes)) for word in words), np.int64, len(words))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def find_runs(docs: DataFrame, text: str = "text", into: str = "repeats", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add the struct ``into`` with the periodic runs of each text and the text without their repeats.

    A run is a stretch of words in which each equals the one ``period`` words before, which no
    neighbouring word continues; it has its smallest period, ``min_words`` or more words and
    ``min_repeats`` (3 or more) or more periods.  ``runs`` holds start (counted in words from 0), length and
    period, by start, then period.  ``collapsed`` holds the words that remain when each run keeps its first
    period only, joined by one space.  Null, empty and blank texts have no runs and collapse to an empty
    text.  All rows and columns stay; a column already named ``into`` is replaced.
    """
    def collapse(data: bytes) -> tuple:
        words = data.split()
        if len(words) < min_words:
            return [], b" ".join(words).decode()
        catcher = SquareCatcher(min_words, min_repeats)
        catcher.append(word_codes(words))
        runs = catcher.runs()
        return runs, b" ".join(without_repeats(words, runs) if runs else words).decode()

    schema = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.withColumn(into, text_udf(lambda: collapse, schema)(F.col(text)))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first, then the shortest period."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def summarize_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: how many runs it has, the strongest one, and digests to compare results by.

    ``runs_sha256`` is of a line ``start,length,period`` for each run, ``collapsed_sha256`` of the text
    without repeats.  Texts without a run have nulls for the strongest.
    """
    found = find_runs(docs.select(key, text), text, "repeats").select(key, "repeats.*")
    top = found.withColumn("top", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"),
                                                   F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return top.select(
        key, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
