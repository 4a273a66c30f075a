"""Which tokens of two tokenizers cover the same bytes of a text."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.forced_splits import byte_characters
from ledgerline.llm.longest_matches import PATTERN
from ledgerline.llm.texts import numbered, spare_name, text_udf

SPACE = "▁"
#: Tokens whose links are computed at a time.
ROWS = 100_000
#: A word with the white space before it, and after it at the end of a text.  Words end only before a space or a line
#: feed that follows a visible character; there both tokenizers end a token, whatever stands around it.
WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*(?:\s+\Z)?")
#: New words that are aligned side by side; the pieces of much longer texts take more time for each word.
WORDS_AT_ONCE = 1000
#: Characters of the words whose alignment a worker process remembers.
REMEMBERED = 1_000_000


class Incidence(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has its ones in ``columns[rows[i]:rows[i + 1]]``."""
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Incidence:
        """Row i covers the next ``lengths[i]`` columns: tokens and their bytes, or groups and their tokens."""
        rows = np.r_[0, np.cumsum(lengths)]
        return cls(rows, np.arange(rows[-1]))

    def transposed(self, width: int) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        owners = np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))
        return Incidence(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))], owners[order])

    def part(self, start: int, end: int) -> Incidence:
        return Incidence(self.rows[start:end + 1] - self.rows[start],
                         self.columns[self.rows[start]:self.rows[min(end, len(self.rows) - 1)]])


def row_products(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nonzero entries ``(row, column, value)`` of ``left`` times ``right``, in order.

    Row i of the product is the sum of those rows of ``right`` that row i of ``left`` selects.
    """
    sizes = np.diff(right.rows)[left.columns]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    columns = right.columns[np.arange(total) + np.repeat(right.rows[left.columns] - ends + sizes, sizes)]
    rows = np.repeat(np.repeat(np.arange(len(left.rows) - 1), np.diff(left.rows)), sizes)
    if total and ((step := np.diff(rows)) == 0)[np.diff(columns) < 0].any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        step = np.diff(rows)
    first = np.flatnonzero(np.r_[True, (step != 0) | (np.diff(columns) != 0)]) if total else np.zeros(0, int)
    return rows[first], columns[first], np.diff(np.r_[first, total])


def links(left: Incidence, right: Incidence, width: int):
    """Entries of ``left`` times the transpose of ``right``, some rows at a time; both have ``width`` columns."""
    flipped = right.transposed(width)
    for start in range(0, len(left.rows) - 1, ROWS):
        rows, columns, shared = row_products(left.part(start, start + ROWS), flipped)
        yield rows + start, columns, shared


def byte_level_encoding(spec: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file, without its special tokens.

    Ids serve as ranks, so they must follow the order of the merges.
    """
    spec = json.loads(spec)
    value = {character: byte for byte, character in enumerate(byte_characters())}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
    made = [spec["model"]["vocab"][left + right] for left, right in pairs]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
        raise ValueError("a byte-level vocabulary whose ids follow its merges is needed")
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Two tokenizers over the same bytes: A of a byte-level vocabulary, B of pieces with byte fallback.

    A gets the text after one space, which B adds by itself.
    """

    def __init__(self, first: str, second: bytes):
        """``first`` is the text of a tokenizer file in JSON, ``second`` the content of a piece model."""
        self.a = byte_level_encoding(first)
        self.b = SentencePieceProcessor(model_proto=second)
        self.a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(token)] = token
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(len(self.b))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # The text of each id with each sign that may follow: within and after A's and B's part of a group
        self.parts = [f"{i}{sign}" for ids, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
                      for sign in (",", last) for i in range(len(ids))]
        self.by_word = not any(re.search(f"[^{SPACE}][{SPACE}\n]", self.b.id_to_piece(i)) for i in range(len(self.b)))
        self.known, self.held = {}, 0

    @staticmethod
    def _piece_bytes(piece: str, is_byte: bool) -> bytes:
        return bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace(SPACE, " ").encode()

    def tokens(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A, which keeps all bytes, and by B; none if the text is empty or B changes a byte."""
        text = data.decode(errors="replace")
        if text:
            b = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + data:
                return self.a.encode_to_numpy(" " + text).astype(np.int64), np.array(b)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[bytes]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """For each text, token counts, number of groups, the groups as text, and a code for each link of tokens that
        end together.

        Words that were not met lately are aligned side by side, once for all texts.
        """
        cut = []
        for data in texts:
            text = " " + data.decode(errors="replace")
            cut.append(WORDS.findall(text) if self.by_word and SPACE not in text and "\ufffd" not in text else [])
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        new = []
        for word in dict.fromkeys(chain.from_iterable(cut)):
            if word not in self.known:
                new += [word, "\na"] if word[-1].isspace() else [word]
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = [" a", *new[start:start + WORDS_AT_ONCE]]  # B adds a space by itself, but not every word begins with one
            self.known.update(zip(part, self.stretches("".join(part)[1:].encode(), [len(w.encode()) for w in part])))
            self.held += sum(map(len, part))
        return [self.joined([*map(self.known.get, words)], data) for words, data in zip(cut, texts)]

    def joined(self, found: list, data: bytes) -> tuple[int, int, int, str, np.ndarray]:
        """The alignment of a text from those of its words, or from the whole text if a word has none."""
        if not found or None in found:
            found = self.stretches(data, [len(data) + 1])
        if not found:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        n_a, n_b, groups, codes = zip(*found)
        codes = np.frombuffer(b"".join(codes), np.int64)
        return sum(n_a), sum(n_b), len(codes), "".join(groups)[:-1], codes

    def stretches(self, data: bytes, lengths: list[int]) -> list[tuple[int, int, str, bytes]]:
        """Token counts, groups and link codes of each stretch of a text after one space; none if B changes a byte.

        Both tokenizers must end a token where a stretch ends.
        """
        a, b = self.tokens(data)
        if not len(a):
            return []
        a_lengths, b_lengths = self.a_lengths[a], self.b_lengths[b]
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        last = []
        for i, j, _ in links(Incidence.of_lengths(a_lengths), Incidence.of_lengths(b_lengths), len(data) + 1):
            together = a_ends[i] == b_ends[j]
            last.append((i[together], j[together]))
        i, j = map(np.concatenate, zip(*last))
        parts, codes = self.groups(a, b, i + 1, j + 1), (a[i] * len(self.b_bytes) + b[j]).tobytes()
        ends, found, before = np.cumsum(lengths), [], (0, 0, 0)
        for after in zip(*((np.searchsorted(x, ends) + 1).tolist() for x in (a_ends, b_ends, a_ends[i]))):
            (a_from, b_from, start), (a_to, b_to, end) = before, after
            found.append((a_to - a_from, b_to - b_from, "".join(parts[a_from + b_from:a_to + b_to]), codes[8 * start:8 * end]))
            before = after
        return found

    def groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3;`` token by token: the ids of each group, which ends before the given places."""
        parts = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_ends - 1] = b_last[b_ends - 1] = 1
        # A token follows all tokens of earlier groups; B's also follow those of A in their own group
        a_place = np.arange(len(a)) + np.repeat(np.r_[0, b_ends[:-1]], np.diff(a_ends, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
        parts[a_place] = a + len(self.a_bytes) * a_last
        parts[b_place] = b + len(self.b_bytes) * b_last + 2 * len(self.a_bytes)
        return [*map(self.parts.__getitem__, parts.tolist())]


def shared_group_links(a_sizes: np.ndarray, b_sizes: np.ndarray):
    """``(token of A, token of B)`` for all tokens in one group, some rows at a time.

    The sizes tell how many tokens each group has.  The product of the two group matrices has an entry for
    each such pair, so one long group alone has as many as its two sizes multiplied.
    """
    a, b = Incidence.of_lengths(a_sizes), Incidence.of_lengths(b_sizes)
    tokens = a.transposed(int(a.rows[-1]))
    for start in range(0, len(tokens.rows) - 1, ROWS):
        rows, columns, _ = row_products(tokens.part(start, start + ROWS), b)
        yield rows + start, columns


@lru_cache(maxsize=1)
def shared_aligner(first: str, second: bytes) -> Aligner:
    """The tokenizers of this worker process, which later tasks go on using."""
    return Aligner(first, second)


def align_documents(docs: DataFrame, first: str, second: str, text: str = "text", into: str = "alignment") -> DataFrame:
    """Encode each whole text by two tokenizers and match their tokens by bytes.

    ``first`` is the path of a byte-level tokenizer in JSON (A), ``second`` that of a piece model (B); both
    are read once where the job starts.  Adds the struct ``into``: ``n_a`` and ``n_b`` tokens,
    ``n_groups`` and ``groups`` (texts like ``a1,a2|b1;a3|b2,b3``, cut wherever both have a token's end), and
    ``links``, a code for each pair of tokens that end together: A's id times B's vocabulary size plus
    B's id.  Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens.  All rows and
    columns stay; a column already named ``into`` is replaced.
    """
    with open(first, encoding="utf-8") as file:
        a = file.read()
    with open(second, "rb") as file:
        b = file.read()
    schema = "n_a long, n_b long, n_groups long, groups string, links array<long>"
    return docs.withColumn(into, text_udf(lambda: shared_aligner(a, b).align, schema, together=True)(F.col(text)))


def score_links(aligned: DataFrame, key: str, second_size: int, links: str = "links") -> DataFrame:
    """``(key, n_links, n_best, count_sum)`` for rows with links, by how often the corpus links the same ids.

    ``n_best`` counts the links whose pair is the most frequent of its B id, ties included; ``count_sum`` adds
    up the frequencies.  Of two tokens that end together, one is the end of the other.  So there are fewer
    different pairs than both vocabularies have bytes, whatever the corpus, and their counts can be broadcast.
    """
    each = aligned.select(F.col(key).alias("key"), F.explode(links).alias("link"))
    pairs = each.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    second = (F.col("link") % second_size).alias("second")
    best = pairs.groupBy(second).agg(F.max("n").alias("most"))
    scored = pairs.withColumn("second", second).join(best, "second").select(
        "link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    return each.join(F.broadcast(scored), "link").groupBy("key").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")
    ).withColumnRenamed("key", key)


def summarize_alignment(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: tokens, groups and links of two tokenizers, and how usual these links are.

    ``groups_sha256`` is a digest of the groups, empty for texts without tokens.  Rows with null or repeated
    keys are texts of their own.
    """
    size = len(SentencePieceProcessor(model_file=second))
    docs = align_documents(docs.select(key, text), first, second, text, "_found").select(
        key, "_found.n_a", "_found.n_b", "_found.n_groups", "_found.links",
        F.when(F.col("_found.n_a") == 0, "").otherwise(F.sha2("_found.groups", 256)).alias("groups_sha256"))
    row = spare_name(docs, "row")
    docs = numbered(docs, row)
    scores = score_links(docs, row, size)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return docs.join(scores, row, "left").select(key, "n_a", "n_b", "n_groups", *counts, "groups_sha256")
