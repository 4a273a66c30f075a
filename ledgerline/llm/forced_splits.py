"""Byte-pair encoding by forced boundaries, and decoding, with a public vocabulary file."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

END = "</w>"
#: White space that ``str.split`` cuts at although the vocabulary's pattern keeps it.
_CONTROLS = re.compile("[\x1c-\x1f]")
#: Words whose ids a worker process remembers.
CACHED_WORDS = 500_000
#: Symbols from which on a queue finds the next pair sooner than a search of all pairs.
LONG_PART = 200


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Encoder(dict):
    """Token ids of a text.  The dictionary itself holds the ids of words met lately.

    Two neighbouring symbols that stand side by side in no vocabulary entry can never end up in one
    token, so a word is cut between them, the parts are merged on their own, and their ids are joined.
    """

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the text of a tokenizer file in JSON with a byte-pair model."""
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        self.numbers = {i: str(i) for i in self.tokens}
        self.characters = dict(enumerate(byte_characters()))
        self.adjacent = {a + b for token in self.ids for a, b in self._neighbours(token)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def _neighbours(token: str):
        symbols = list(token.removesuffix(END)) if token != END else list(token)
        if token.endswith(END) and token != END:
            symbols[-1] += END
        return zip(symbols, symbols[1:])

    def _merge(self, symbols: list[str]) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair is left."""
        if len(symbols) > LONG_PART:
            return self._merge_queued(symbols)
        ranks, none = self.ranks, len(self.ranks)
        order = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (best := min(order)) < none:
            i = order.index(best)
            symbols[i] += symbols.pop(i + 1)
            del order[i]
            if i:
                order[i - 1] = ranks.get((symbols[i - 1], symbols[i]), none)
            if i < len(order):
                order[i] = ranks.get((symbols[i], symbols[i + 1]), none)
        return [self.ids[s] for s in symbols if s in self.ids]

    def _merge_queued(self, symbols: list[str]) -> list[int]:
        """The same merges from a queue of pairs, for parts too long to search again after each merge."""
        ranks, end = self.ranks, len(symbols)
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = following[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # one of the two has been merged with another since
            symbols[i], symbols[j] = left + right, ""
            k = following[i] = following[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                    heappush(queue, (rank, a, symbols[a], symbols[b]))
        return [self.ids[s] for s in symbols if s in self.ids]

    def _piece(self, piece: str) -> list[int]:
        """Ids of one word: cut where symbols can never join, merge each part on its own."""
        symbols = list(piece if piece.isalpha() and piece.isascii() else
                       piece.encode().decode("latin-1").translate(self.characters))
        symbols[-1] += END
        pairs = list(map(add, symbols, symbols[1:]))
        if self.adjacent.issuperset(pairs):
            return self._merge(symbols)
        ids, start = [], 0
        for i, pair in enumerate(pairs, 1):
            if pair not in self.adjacent:
                ids += self._merge(symbols[start:i])
                start = i
        return ids + self._merge(symbols[start:])

    def __missing__(self, word: str) -> tuple[int, ...]:
        """Ids of a stretch of text without white space, which may hold several words."""
        if word.isascii():
            plain = word.lower()
            pieces = [plain] if plain.isalpha() else self.pattern.findall(plain)
        else:
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            pieces = self.pattern.findall(plain)
        ids = self._piece(word) if pieces == [word] else chain.from_iterable(map(self.__getitem__, pieces))
        ids = self[word] = tuple(ids)
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        if self.cut and "<|" in text:
            parts = self.cut.split(text)
            return [i for k, part in enumerate(parts)
                    for i in ([self.special[part]] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        words = regex.split(r"\p{White_Space}+", text) if _CONTROLS.search(text) else text.split()
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary entries of ``ids``, joined by spaces; the file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> Encoder:
    """The encoder of this worker process, which later tasks go on using."""
    return Encoder(vocabulary)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "encoded",
                     with_ids: bool = False, with_decoded: bool = False) -> DataFrame:
    """Encode whole texts and decode them again.

    ``vocabulary`` is the path of the tokenizer file, read once where the job starts and sent along.
    Adds the struct ``into`` with ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces)
    and ``decoded_sha256`` (of the decoded text); ``with_ids`` and ``with_decoded`` add ``ids`` and
    ``decoded`` themselves.  A null text counts as empty and has no tokens.  All rows and columns stay; a column
    already named ``into`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()

    def make():
        encoder = shared_encoder(content)

        def run(data: bytes) -> tuple:
            ids = encoder.encode(data.decode())
            decoded = encoder.decode(ids)
            row = (len(ids), _digest(" ".join(map(encoder.numbers.__getitem__, ids))), _digest(decoded))
            return row + ((np.array(ids, np.int32),) if with_ids else ()) + ((decoded,) if with_decoded else ())

        return run

    schema = ("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
              + ", decoded string" * with_decoded)
    return docs.withColumn(into, text_udf(make, schema)(F.col(text)))
