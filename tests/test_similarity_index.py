"""Searches in the word index against scoring every document."""

import random
from fractions import Fraction

from ledgerline.operators import similarity_index


def plain_search(docs, queries, n):
    """``docs`` and ``queries`` map ids to sets of words."""
    found = {}
    for q, words in queries.items():
        weight = {d: Fraction(len(words & own) ** 2, len(own)) if own else Fraction(0) for d, own in docs.items()}
        for rank, d in enumerate(sorted(docs, key=lambda d: (-weight[d], d))[:n], 1):
            found[q, rank] = d, len(words & docs[d]) / max(1, len(words) * len(docs[d])) ** 0.5
    return found


def same(rows, expected):
    rows = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert {k: v[0] for k, v in rows.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(v[1] - expected[k][1]) < 1e-12 for k, v in rows.items())


def test_search_equals_scoring_everything(spark, tmp_out):
    rand = random.Random(5)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}" for i in range(100)]
    # Common words come first, so that most documents share some
    make = lambda: [words[min(99, int(rand.expovariate(0.08)))] for _ in range(rand.choice([0, 1, 4, 12, 40]))]
    docs = {i: make() for i in range(150)} | {200: ["only"], 201: ["only", "here"]}
    queries = {i: make() for i in range(1000, 1040)} | {1100: [], 1101: ["new"], 1102: ["only"], 1103: docs[7] + ["x"]}
    frame = lambda sets: spark.createDataFrame(list(sets.items()), "doc_id bigint, tokens array<string>")
    index = similarity_index.build_index(frame(docs), f"{tmp_out}/index")
    sets = lambda d: {i: set(w) for i, w in d.items()}
    for n in (1, 3):
        rows = similarity_index.search_index(index, frame(queries), n).collect()
        same(rows, plain_search(sets(docs), sets(queries), n))
    few = similarity_index.build_index(frame({5: ["a"], 4: []}), f"{tmp_out}/few")
    same(similarity_index.search_index(few, frame({9: ["b"]}), 3).collect(), plain_search({5: {"a"}, 4: set()}, {9: {"b"}}, 3))
    none = similarity_index.build_index(frame(docs).limit(0), f"{tmp_out}/none")
    assert similarity_index.search_index(none, frame(queries), 3).count() == 0
