"""Corpus operators against brute-force versions on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import (additive_model, byte_network, components, corpus_jobs, curve_neighbours, forced_splits,
                            line_rules, line_runs, near_duplicates, secret_layers, source_mixing, text_density)
from ledgerline.llm.texts import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n\t ", "one", "é\x85ö x", "a b c d", "A B C D", "same same same same same same same same same",
             "x " * 20_000]


def made_up_texts(n=80, seed=3):
    """Made-up prose with copies, edited copies, shared passages and repeated lines."""
    rand = random.Random(seed)
    vocabulary = ["".join(rand.choices("abcdefghiklmnoprstuv", k=rand.randint(2, 9))) for _ in range(600)]

    def line(k):
        return " ".join(rand.choices(vocabulary, k=k)).capitalize() + "."

    passage = "\n".join([line(30), line(30)])
    texts = ["\n".join(line(rand.randint(3, 70)) for _ in range(rand.randint(1, 6))) for _ in range(n)]
    texts += texts[:6] + [t + " " + line(1) for t in texts[6:12]] + [f"{line(9)}\n{passage}\n{line(5)}" for _ in range(5)]
    return texts + [t for t in ODD_TEXTS] + ["\n".join([line(60)] * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results and helpers must not get in the way.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra", 1.5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality string, score double")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words(text):
    return WORD.findall(text or "")


def test_line_rules_count_like_a_plain_version(docs):
    for row in line_rules.assess_documents(docs).collect():
        text, w, q = row["text"] or "", words(row["text"]), row["quality"]
        starts = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if starts[tuple(w[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"], q["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert q["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (q["kept"] and q["base_failed"])


def test_line_rules_remove_menus_and_notices(spark):
    prose = "This is a sentence that goes on for quite a few words and then ends well. "
    rows = [(1, prose * 1 + "\n" + "It has another line, which also ends as it should do here.\nAll rights reserved."),
            (2, "Home | News | Sport | Weather | Travel | Food | Music | Film | Books | Art | Work | Play"),
            (3, " ".join(f"W{i}!!" for i in range(30)))]
    got = by_id(line_rules.assess_documents(spark.createDataFrame(rows, "doc_id int, text string"), with_text=True))
    assert [got[i]["quality"]["kept"] for i in (1, 2, 3)] == [True, False, False]
    assert "reserved" not in got[1]["quality"]["clean_text"] and "another line" in got[1]["quality"]["clean_text"]


def test_near_duplicates_match_brute_force(docs):
    def simhash(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = words(text)
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = by_id(near_duplicates.near_duplicates(docs))
    prints = {r["doc_id"]: simhash(r["text"]) for r in docs.collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    root = {i: i for i in prints}
    for _ in root:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert near_duplicates.without_near_duplicates(docs).count() == len(set(root.values()))


def test_near_duplicates_with_null_and_repeated_keys(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(None, one), (None, one), (1, two), (1, two), (2, three), (2, two), (None, three)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (1, two), (2, three)])


def test_fingerprint_links_in_split_cells_and_dense_groups(spark):
    rand = random.Random(1)
    centre = rand.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rand.sample(range(64), 2)) for _ in range(300)}
    prints |= {rand.getrandbits(64) for _ in range(200)}
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    for split in (40, 20_000):
        links = near_duplicates.fingerprint_links(table, split=split)
        roots = {r["u"]: r["v"] for r in components.connected_components(links).collect()}
        groups = Counter(roots.values())
        near = {p for p in prints if (p ^ centre).bit_count() == 2}
        assert max(groups.values()) + 1 == len(near)
        assert links.count() < 100 * len(prints)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r["u"]: r["v"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_runs_match_a_sequential_pass(docs):
    got = by_id(line_runs.without_repeated_runs(docs))
    seen = {}
    for row in docs.orderBy("doc_id").collect():
        doc, text = row["doc_id"], row["text"]
        if text is None:
            assert got[doc]["text"] is None
            continue
        w, gone = words(text), set()
        for i in range(len(w) - 49):
            first = seen.setdefault(hash(tuple(w[i:i + 50])), (doc, i))
            if first[0] != doc or first[1] + 50 <= i:
                gone.update(range(i, i + 50))
        assert words(got[doc]["text"]) == [x for i, x in enumerate(w) if i not in gone]
        assert got[doc]["removed_words"] == len(gone)
        if not gone:
            assert (got[doc]["text"], got[doc]["removed_lines"]) == (text, 0)


def test_repeated_passage_inside_longer_lines(spark):
    passage = [f"w{i}" for i in range(60)]
    rows = [(1, f"It begins {' '.join(passage)} and ends."),
            (2, f"  Other  words {' '.join(passage[:25])}\n\n{' '.join(passage[25:40])}\n{' '.join(passage[40:])} follow  here.\n"),
            (3, f"Too short {' '.join(passage[:49])} to go.")]
    got = by_id(line_runs.without_repeated_runs(spark.createDataFrame(rows, "doc_id int, text string")))
    assert [got[i]["text"] for i in (1, 2, 3)] == [rows[0][1], "  Other  words\nfollow  here.\n", rows[2][1]]
    assert (got[2]["removed_lines"], got[2]["removed_words"]) == (2, 60)


def test_repeated_run_goes_up_to_its_last_short_line(spark):
    lines = [" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 30), ("b", 40), ("c", 5))]
    rows = [(1, "\n".join(["first", *lines, "end"])), (2, "\n".join([*lines, "another end"])), (3, lines[1])]
    got = by_id(line_runs.without_repeated_runs(spark.createDataFrame(rows, "doc_id int, text string")))
    assert [got[i]["text"] for i in (1, 2, 3)] == [rows[0][1], "another end", lines[1]]


def test_cutting_overlapping_spans_of_words():
    text = "  a b\n\nc d\n\n e\tf g \nh"
    for starts, ends, want in (([0, 1], [2, 4], ("\n e\tf g \nh", 3, 4)), ([1, 5], [2, 6], ("  a\n\nc d\n\n e\tg \nh", 0, 2)),
                               ([0], [8], ("", 6, 8)), ([3], [3], (text, 0, 0))):
        assert line_runs.cut_words(text, np.array(starts), np.array(ends)) == want


def test_repeated_runs_with_null_and_repeated_keys(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, f"{passage}\nend"), (None, f"start\n{passage}"), (None, f"{other}\nmiddle\nclean"), (None, None),
            (2, f"{passage}\nrest"), (2, "short"), (2, "clean\ntoo")]
    got = line_runs.without_repeated_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(
        [rows[0], (None, "start"), rows[2], (None, None), (2, "rest"), *rows[5:]])


def test_mix_reaches_targets_and_repeats_itself(docs):
    size = word_count(F.col("text"))
    mixed = source_mixing.mix_by_source(docs.filter("length(text) < 10000 or text is null"), size).withColumn("n", size)
    rows = by_id(mixed)
    assert {i: r["taken"] for i, r in rows.items()} == {r["doc_id"]: r["taken"] for r in mixed.collect()}
    for source in {r["source"] for r in rows.values()}:
        own = [r for r in rows.values() if r["source"] == source]
        assert own[0]["source_size"] == sum(r["n"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(50, 0.05 * own[0]["target"])
        assert all(r["taken"] <= 3 * r["n"] for r in own)
    assert source_mixing.repeated(mixed).count() == sum(
        r["taken"] // r["n"] for r in rows.values() if r["n"])


def test_mix_closes_the_gap_that_a_very_long_document_leaves(spark):
    docs = spark.range(3001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, 300_000).otherwise(
        100 + F.col("id") % 7).alias("size"), F.array(F.lit("a")).alias("of"))
    for seed in range(4):
        mixed = source_mixing.mix(docs, F.col("of"), F.col("size"), lambda sizes: {"a": 290_000}, seed=seed)
        assert 290_000 - 100 < mixed.agg(F.sum("taken")).first()[0] <= 290_000


def test_targets_stop_at_three_times_a_source():
    targets = source_mixing.share_targets({"a": 10, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1})
    assert targets == {"a": 30, "b": 300, "c": 780}
    assert source_mixing.share_targets({}, {}) == {}


def test_flow_serves_overlapping_sources():
    # All of "a" also belongs to "b"; "b" must leave it to "a" and use its own documents.
    patterns = {("a", "b"): 100, ("b",): 100}
    assert source_mixing.route_flow(patterns, {"a": 100, "b": 100}) == patterns
    # Both first passes are used up before any second one; which pattern repeats more costs the same.
    flow = source_mixing.route_flow(patterns, {"a": 150, "b": 200})
    assert sum(flow.values()) == 350 and max(flow.values()) <= 200
    assert source_mixing.route_flow({("a",): 10}, {"a": 100}) == {("a",): 30}


def test_encoder_equals_the_library(docs):
    from tokenizers import Tokenizer
    path = corpus_jobs.vocabulary_path()
    library = Tokenizer.from_file(path)
    more = ["It's WE'LL don't", "ΑΣ ΟΔΟΣ İ ẞ", "a<|endoftext|>b <|x|>", "日本語 12345 ①", "é ́x\x1cy　z", "a\x00b﻿"]
    extra = docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id long, text string")
    rows = forced_splits.encode_documents(docs.select("doc_id", "text").unionByName(extra), path, with_ids=True, with_decoded=True)
    for row in rows.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        got = row["encoded"]
        assert (got["ids"], got["decoded"], got["n_tokens"]) == (ids, decoded, len(ids))
        assert got["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_neighbours.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_equals_brute_force(spark):
    random_ = np.random.default_rng(5)
    x = random_.normal(size=(700, 12)).astype(np.float32)
    x[100:160] = x[100]  # a common vector: ties go to the smaller id
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    odd = [(700, None, 1.0), (720, [0.0] * 12, 1.0), (740, [float("nan")] + [1.0] * 11, 1.0), (760, [None] * 12, 1.0),
           (780, [1.0], 1.0), (None, [1.0] * 12, 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double")
    got = {}
    for r in curve_neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    for q in range(0, 700, 20):
        scores = (x.astype(np.float64) * x[q].astype(np.float64)).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        assert [got[q][k] for k in range(1, 21)] == want
    assert len(got) == 35
    few = curve_neighbours.nearest(table.filter("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert curve_neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_secrets_in_plain_and_encoded_text():
    # All credentials here are made up for the test.
    inner = base64.b64encode(gzip.compress(b"note api_key: 0123456789zyxwv")).decode()
    packed = base64.b64encode(zlib.compress(inner.encode())).decode()
    text = f"é TOKEN = 'abcdefghijklmn' pass%77ord%3Dhunter2hunter2 {packed} \\u0041KIAABCDEFGHIJKLMNOP token=short"
    plain, found = secret_layers.find_secrets(text)
    assert [text[a:b] for a, _, b in plain] == ["TOKEN = 'abcdefghijklmn"]
    spans = [(secret_layers.KINDS[k], text[a:b]) for a, k, b in found]
    assert ("assign", "pass%77ord%3Dhunter2hunter2") in spans and ("assign", packed) in spans
    assert ("access", "\\u0041KIAABCDEFGHIJKLMNOP") in spans
    assert secret_layers.find_secrets("") == ([], [])


def test_secrets_in_wrapped_shifted_and_escaped_layers():
    # All credentials here are made up for the test.
    secret = "password=hunter2hunter2"
    noise = "".join(random.Random(4).choices("ghijklmnop qrstuvwxyz", k=300))
    long = noise + " " + secret
    zipped = zlib.compress(long.encode())
    coded = {"text": base64.b64encode(long.encode()).decode(), "zip": base64.b64encode(zipped).decode()}
    layers = ["\n".join(c[i:i + width] for i in range(0, len(c), width)) for c in coded.values() for width in (64, 76)]
    layers += [base64.b64encode(f"{mark}a note: {secret}".encode()).decode() for mark in ("\u00a0", "\u200b", "\ufeff")]
    layers += ["".join(f"{mark}{b:02x}" for b in zipped) for mark in ("%", "\\x")]
    for layer in layers:
        text = f"see {layer} there"
        assert (4, 0, 4 + len(layer)) in secret_layers.find_secrets(text)[1], layer
    for before in ("a/", "ab-", "abc_", "some/path/"):
        for c in coded.values():
            found = secret_layers.find_secrets(f"{before}{c}")[1]
            assert any(start <= len(before) and end == len(before + c) for start, _, end in found), before
    assert secret_layers.find_secrets("an ordinary/path-with_many/parts\nInternationalisation\nwords")[1] == []


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>"</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
      <ul><li><a href="1">Home</a><li><a href="2">News</a><li><a href="3">Sport</a></ul>
      <div class="wrap"><main><article><h1>Bread &amp; butter</h1><section><p>A first <b>bold</b>
      paragraph with <a href="x">a link</a>.<p>A second one, somewhat longer than that.</section>
      <section><h2>More</h2><p>End.</p><ul><li>one<li>two</ul><aside>Side</aside></section><form>Mail</form></article>
      <div id="comments"><p>Reader comments can be a good deal longer than the article that they are about.</p></div>
      </main></div><footer>&copy; us</footer></body></html>"""
    want = ("Bread & butter\n\nA first bold paragraph with a link.\n\nA second one, somewhat longer than that.\n\n"
            "More\n\nEnd.\n\none\n\ntwo")
    rows = [(1, page), (2, None), (3, ""), (4, "<p>only"), (5, "<div>" * 3000 + "deep"), (6, "<script>x"), (7, "a < b")]
    got = by_id(text_density.extract_pages(spark.createDataFrame(rows, "page_id int, html string")), "page_id")
    assert [got[i]["article"]["text"] for i in range(1, 8)] == [want, "", "", "only", "deep", "", "a < b"]
    assert got[1]["article"]["n_chars"] == len(want)


def test_classifiers_learn_and_score_every_row(spark, docs):
    rand = random.Random(2)
    rows = []
    for i in range(400):
        words_ = rand.choices(["der", "und", "nicht", "schon"] if i % 2 else ["the", "and", "with", "thing"], k=40)
        rows.append((i, " ".join(w + "!!" * (i % 4 == 0) for w in words_), "de" if i % 2 else "en", int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learn = F.col("doc_id") % 3 != 0
    net = byte_network.train_documents(table, learn)
    found = byte_network.identify_language(table, net).filter(~learn).collect()
    assert np.mean([r["lang"] == r["language"]["lang_pred"] for r in found]) > 0.95
    odd = by_id(byte_network.identify_language(docs, net))
    assert len(odd) == docs.count() and all(
        (r["language"]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in odd.values())
    model = additive_model.fit_documents(table, table.select("doc_id", "quality"), learn)
    scored = additive_model.score_documents(table, model).filter(~learn).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in scored]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in additive_model.score_documents(docs, model).collect())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    size = word_count(F.col("text"))
    learn = F.lit(True)
    net = byte_network.train_documents(none.withColumn("lang", F.lit("x")), learn)
    model = additive_model.fit_documents(none, none.withColumn("quality", F.lit(1)), learn)
    for result in (line_rules.assess_documents(none), near_duplicates.near_duplicates(none),
                   line_runs.without_repeated_runs(none), source_mixing.mix_by_source(none, size),
                   secret_layers.scan_documents(none), byte_network.identify_language(none, net),
                   additive_model.score_documents(none, model)):
        assert result.count() == 0


def test_pipeline_names_missing_languages(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rand = random.Random(2)
    some = {"de": ["der", "und", "nicht", "schon"], "en": ["the", "and", "with", "thing"]}
    rows = [(i, " ".join(rand.choices(some[lang], k=40)), lang) for i in range(400) for lang in ["de" if i % 2 else "en"]]
    table = spark.createDataFrame([(i, text, lang if i % 10 > 1 else None) for i, text, lang in rows] + [(400, "12", None)],
                                  "doc_id long, text string, lang string")
    got = by_id(corpus_pipeline.keep_known_languages(spark, table, ""))
    assert len(got) == 400 and all(got[i]["lang"] for i in got)
    assert np.mean([got[i]["lang"] == lang for i, _, lang in rows]) > 0.95


def test_pipeline_keeps_one_of_each_group(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept
    groups = near_duplicates.near_duplicates(docs)
    assert groups.count() == groups.select("component_id").distinct().count()
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.filter("n_tokens != size(ids)").count() == 0 and tokens.count() > 0


@pytest.mark.parametrize("name", ["story related", "content social-history", "post notice-board", "menu-of-the-week",
                                  "banner-story"])
def test_articles_in_blocks_named_like_furniture(name):
    # A made-up page
    words = ["This paragraph is long and goes on about one thing. " * 3, "And this one ends the article at length. " * 3]
    page = (f"<div class=nav><a href=x>Home</a></div><div class='{name}'><p>{words[0]}</p><p>{words[1]}</p></div>"
            "<div class='cookie-notice'><p>We use cookies on this site.</p></div>")
    assert text_density.main_text(page) == "\n\n".join(w.strip() for w in words)


def test_broken_tags():
    assert text_density.main_text("<div><p>I like</p>this</div><3 for ever") == "I like\n\nthis\n\n<3 for ever"
    start = time.perf_counter()
    for broken in ("<a ", '<a "', "<!", "<div ", "</x>", "<a '\""):
        text_density.main_text(broken * 50_000)
    assert time.perf_counter() - start < 12


def test_columns_named_like_helpers_stay(spark):
    # Made-up rows
    names = ["_row", "_found", "_runs", "_rest", "_source", "_time"]
    rows = [(i, f"text {i} " * 30, "s", *range(len(names))) for i in range(4)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *[f"{n} int" for n in names]]))
    size = word_count(F.col("text"))
    for df in (line_runs.without_repeated_runs(table), near_duplicates.without_near_duplicates(table),
               source_mixing.repeated(source_mixing.mix_by_source(table, size))):
        found = df.collect()
        assert found and all([row[n] for n in names] == list(range(len(names))) for row in found)


def test_very_long_words_equal_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as file:
        encoder = forced_splits.Encoder(file.read())
    draw = random.Random(8)
    words = ["a" * 5000, "ab" * 3000, "".join(draw.choices("aeinrst", k=20_000)), "é" * 999, "ha" * 50_000]
    begun = time.perf_counter()
    got = [encoder.encode(word) for word in words]
    assert time.perf_counter() - begun < 5
    assert got == [library.encode(word, add_special_tokens=False).ids for word in words]


def test_sentences_of_other_scripts_are_prose():
    for sentence in ("今天天气很好，我们去公园散步。", "यह एक छोटा वाक्य है।", "هل هذا سؤال؟", "「はい」", "Ça va »"):
        assert not line_rules.failed_line(sentence.encode(), 4, True)
    for fragment in ("首页", "home", "मेनू"):
        assert line_rules.failed_line(fragment.encode(), 1, True)


def test_nearest_of_short_vectors(spark):
    rows = [(i, [float(i % 7 - 3), float(i % 5)]) for i in range(40)]
    found = curve_neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                     F.col("vec_id") % 20 == 0, k=5).collect()
    for query in (0, 20):
        score = {i: sum(a * b for a, b in zip(v, rows[query][1])) for i, v in rows if i != query}
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == sorted(
            score, key=lambda i: (-score[i], i))[:5]


def test_every_language_is_learned(spark):
    # Made-up labels, one document each.
    rows = [(i, f"text {i}", f"l{i:03}") for i in range(260)] + [(None, "more", "l000")]
    net = byte_network.train_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), most=90)
    assert len(net.languages) == 260
