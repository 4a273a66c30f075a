"""Token operators against the public libraries that read the same vocabulary files."""

import base64
import hashlib
import os
import random
import time
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import corpus_jobs, longest_matches, token_alignment

ODD_TEXTS = [None, "", " ", "\n\n  x", "a" * 30_000, " " * 5000 + "b", "naïve 中文字 🙂👍 ١٢٣ Ⅷ½", "it's we'LL 'd",
             "<|endoftext|> <s> <unk> <0x41>", "a\x00b\x1c\x85c d　e", "▁ under ▁▁x", "é é"]


def texts(n=150):
    rand = random.Random(4)
    alphabets = ["ab", "the an rstio ", "éàü ñ.", "\n\t  x", "0123.,", "中文字 の", "🙂a👍 ", "".join(map(chr, range(32, 127)))]
    return ODD_TEXTS + ["".join(rand.choices(rand.choice(alphabets), k=rand.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 5 else None, t, "extra", -1) for i, t in enumerate(texts())] + [(7, "a repeated id", "x", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, row int")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_library(docs):
    with open(path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=longest_matches.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = longest_matches.encode_bytes(docs, path("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.tokens.ids == library.encode_ordinary(row.text or "")
        assert row.tokens.decoded == (row.text or "").encode()
    assert longest_matches.encode_bytes(docs.limit(0), path("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_long_pieces_take_linear_time():
    with open(path("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        encoder = longest_matches.ByteEncoder(file.read())
    long_word = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    start = time.perf_counter()
    assert encoder.decode(encoder.encode(long_word)).decode() == long_word
    assert time.perf_counter() - start < 10


def test_ranks_without_all_bytes_are_refused():
    with pytest.raises(ValueError):
        longest_matches.ByteEncoder("YQ== 0\nYg== 1\n")


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Ids, groups and links by comparing every token's end with every other."""
    if not text:
        return [], [], [], []
    x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    p, q = [a_bytes(i) for i in x], [b_bytes(i) for i in y]
    if b"".join(p) != (" " + text).encode() or b"".join(q) != (" " + text).encode():
        return [], [], [], []
    ends = [{len(b"".join(t[:i + 1])): i for i in range(len(t))} for t in (p, q)]
    shared = sorted(ends[0].keys() & ends[1].keys())
    i = j = 0
    groups = []
    for end in shared:
        k, m = ends[0][end] + 1, ends[1][end] + 1
        groups.append(",".join(map(str, x[i:k])) + "|" + ",".join(map(str, y[j:m])))
        i, j = k, m
    return x, y, groups, [(x[ends[0][end]], y[ends[1][end]]) for end in shared]


def test_alignment_equals_comparing_all_ends(spark):
    rows = [(i if i != 5 else None, t, "extra", -1) for i, t in enumerate(texts()) if len(t or "") < 3000]
    docs = spark.createDataFrame(rows + [(7, "a repeated id", "x", -1)], "doc_id long, text string, links string, row int")
    a = Tokenizer.from_file(path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    value = {c: i for i, c in enumerate(token_alignment.byte_characters())}
    a_bytes = lambda i: bytes(value[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    plain = [(r.doc_id, *plain_alignment(r.text, a, b, a_bytes, b_bytes)) for r in docs.collect()]
    n = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, second), count in n.items():
        most[second] = max(most[second], count)
    expected = [(doc_id, len(x), len(y), len(groups), len(links), sum(n[l] == most[l[1]] for l in links),
                 sum(n[l] for l in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if x else "")
                for doc_id, x, y, groups, links in plain]
    found = corpus_jobs.align_tokens(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert corpus_jobs.align_tokens(docs.limit(0)).count() == 0


def test_repeated_words_are_aligned_once(monkeypatch):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as a, open(path("piece_bpe_32k.model"), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    plain = lambda rows: [(*row[:4], row[4].tolist()) for row in rows]
    data = [(t or "").encode() for t in texts() + ["one  two\n", "two\n", "two\n \n one", "two one \t", "one\x85 two"]]
    whole = plain(aligner.joined([], text) for text in data)
    for words, remembered in ((1000, 1_000_000), (2, 50)):
        monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", words)
        monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
        assert plain(aligner.align(data)) == plain(aligner.align(data)) == whole
    monkeypatch.undo()
    aligner.align([b"the first text"])
    encoded = []
    monkeypatch.setattr(aligner, "tokens", lambda text, tokens=aligner.tokens: encoded.append(text) or tokens(text))
    aligner.align([b"the first text", b"text the new text new"])
    assert encoded == [b"a new"]


def test_products_of_incidence_matrices():
    import numpy as np
    rand = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rand.integers(0, 2, (rand.integers(1, 6), 5)) for _ in range(2))
        sparse = [token_alignment.Incidence(np.r_[0, np.cumsum(m.sum(1))], np.nonzero(m)[1]) for m in (a, b)]
        dense = np.zeros((len(a), len(b)), int)
        for rows, columns, values in token_alignment.links(*sparse, 5):
            dense[rows, columns] = values
        assert (dense == a @ b.T).all()
    pairs = [list(zip(i.tolist(), j.tolist())) for i, j in token_alignment.shared_group_links(np.array([1, 2]), np.array([2, 1]))]
    assert pairs == [[(0, 0), (0, 1), (1, 2), (2, 2)]]
