"""Periodic runs against a brute-force search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerline.llm.periodic_runs import SquareCatcher, find_runs, summarize_runs, without_repeats


def plain_runs(w, least=24, repeats=3):
    found = []
    for q in range(1, len(w) // repeats + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, repeats * q) and not any(
                    all(w[x] == w[x + p] for x in range(i, i + length - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = max(i + 1, j)
    return sorted(found)


def repetitive_words(rand):
    n, kinds = rand.randint(0, 150), rand.choice([1, 2, 2, 3, 5, 50])
    w = [rand.randrange(kinds) for _ in range(n)]
    for _ in range(rand.randint(0, 4) if n > 3 else 0):
        a = rand.randrange(n)
        q, end = rand.randint(1, max(1, (n - a) // 3)), rand.randint(a, n)
        for i in range(a + q, end):
            w[i] = w[i - q]
    return w


def test_runs_equal_a_search_over_all_periods():
    rand = random.Random(8)
    for _ in range(400):
        w, least = repetitive_words(rand), rand.choice([24, 24, 3, 10, 48])
        expected = plain_runs(w, least)
        whole, pieces = SquareCatcher(least), SquareCatcher(least)
        whole.append(np.array(w, np.int64))
        at = 0
        while at < len(w):  # the same runs, however the words arrive
            end = at + rand.choice([1, 1, 2, 7, 40])
            pieces.append(np.array(w[at:end], np.int64))
            at = end
        assert whole.runs() == pieces.runs() == expected


def test_very_long_runs_take_no_square_time():
    for period in (1, 7, 1000):
        catcher = SquareCatcher()
        catcher.append(np.arange(400_000) % period)
        assert catcher.runs() == [(0, 400_000, period)]


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        SquareCatcher(24, 2)


def test_summary_of_odd_texts(spark):
    rand = random.Random(2)
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a\x85b c " * 30, "x y\n" * 50 + "z " * 150]
    texts += [" ".join(map(str, repetitive_words(rand))) for _ in range(60)]
    rows = [(i if i != 3 else None, t, 1, "kept") for i, t in enumerate(texts)] + [(5, "b " * 30, 2, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, repeats string")
    assert find_runs(docs).select("doc_id", "text", "runs").count() == len(rows)
    expected = []
    for doc_id, text, *_ in rows:
        w = (text or "").encode().split()
        runs = plain_runs(w)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        kept = [x for i, x in enumerate(w) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert kept == without_repeats(w, runs)
        expected.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(kept)).hexdigest()))
    assert sorted(map(tuple, summarize_runs(docs).collect()), key=repr) == sorted(expected, key=repr)
    assert summarize_runs(docs.limit(0)).count() == 0
