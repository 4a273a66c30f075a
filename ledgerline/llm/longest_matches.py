"""Byte-level byte-pair encoding by backtracking from longest matches, and decoding."""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain
from sys import maxsize

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids, and pairs whose compatibility, a worker process remembers.
CACHED_PIECES = 400_000
CACHED_PAIRS = 200_000


class ByteEncoder(dict):
    """Token ids of a text.  The dictionary itself holds the ids of pieces met lately.

    A token sequence is what the merges produce exactly if every two neighbours are compatible: if
    merging the bytes of both, on their own, gives these two tokens again.  So a piece is covered from
    left to right with the longest tokens that fit the one before.  Where nothing fits, the last token
    gives way to the next shorter one.  Each place has one valid way to reach it, so a place from which
    there is no way on is never tried again, and the work stays linear in the length of the piece.
    """

    def __init__(self, ranks: str, pattern: str = PATTERN):
        """``ranks`` is the text of a rank file: a base64 token and its rank on every line."""
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        # White space as Unicode defines it, which leaves out some control characters
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.ids = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        self.names = {rank: token for token, rank in self.ids.items()}
        self.made = {}  # when a token appears: its rank, or -1 for single bytes, which are there from the start
        self.halves = {}  # the two tokens whose merge makes a token
        self.fits = lru_cache(CACHED_PAIRS)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)
        self.matches = ahocorasick.Automaton()
        for rank in sorted(self.names, key=lambda r: (len(self.names[r]) > 1, r)):
            self._learn(rank, self.names[rank])
        if len(self.made) < 256 or any(chr(b) not in self.ids for b in range(256)):
            raise ValueError("the rank file must hold all single bytes")
        self.matches.make_automaton()

    def _learn(self, rank: int, name: str) -> None:
        """Find the merge that makes a token; tokens that no merge makes only stand for whole pieces."""
        if len(name) > 1:
            for cut in range(1, len(name)):
                left, right = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if left in self.made and right in self.made and self._fits(left, right, rank):
                    self.halves[rank] = left, right
                    break
            else:
                return
        self.made[rank] = rank if len(name) > 1 else -1
        self.matches.add_word(name, (rank, len(name) - 1))

    def _fits(self, left: int, right: int, before: int = maxsize) -> bool:
        """Whether merging the bytes of both tokens (with ranks below ``before``) leaves the two as they are.

        The merges inside the two are undone, latest first.  At each step, the two parts that meet at
        the border must not have a merge of their own that was due before one of them was taken up.  Of
        equal merges, the leftmost is done first.
        """
        made, names, ids = self.made, self.names, self.ids
        left_until = right_until = before
        while True:
            joined = ids.get(names[left] + names[right])
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if made[left] > made[right]:
                left_until, left = left, self.halves[left][1]
            elif made[right] >= 0:
                right_until, right = right, self.halves[right][0]
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The next shorter token with the same beginning."""
        name = self.names[token]
        for end in range(len(name) - 1, 0, -1):
            found = self.ids.get(name[:end])
            if found in self.made:
                return found
        return None

    def _cover(self, piece: str) -> list[int]:
        """Tokens of a piece, given as one Latin-1 character for each byte."""
        names, fits = self.names, self.fits
        longest = {last - before: token for last, (token, before) in self.matches.iter(piece)}
        path, at, closed, token = [], 0, set(), longest[0]
        while token is not None:
            end = at + len(names[token])
            if end not in closed and (not path or fits(path[-1], token)):
                path.append(token)
                at, token = end, longest.get(end)
                continue
            while (token := self.shorter(token)) is None:
                closed.add(at)
                token = path.pop()
                at -= len(names[token])
        return path

    def __missing__(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode().decode("latin-1")
        whole = self.ids.get(raw)
        ids = self[piece] = (whole,) if whole is not None else tuple(self._cover(raw))
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) > CACHED_PIECES:
            self.clear()
        return list(chain.from_iterable(map(self.__getitem__, self.pattern.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_encoder(ranks: str, pattern: str) -> ByteEncoder:
    """The encoder of this worker process, which later tasks go on using."""
    return ByteEncoder(ranks, pattern)


def encode_bytes(docs: DataFrame, ranks: str, text: str = "text", into: str = "tokens",
                 pattern: str = PATTERN) -> DataFrame:
    """Encode whole texts without special tokens, and decode them again.

    Adds the struct ``into`` with the token ``ids`` and the bytes that they stand for, ``decoded``.
    ``ranks`` is the path of the rank file, read once where the job starts and sent along.  Null and
    empty texts have no tokens.  All rows and columns stay; a column already named ``into`` is replaced.
    """
    with open(ranks, encoding="ascii") as file:
        content = file.read()

    def make():
        encoder = shared_encoder(content, pattern)

        def run(data: bytes) -> tuple:
            ids = encoder.encode(data.decode(errors="replace"))
            return np.array(ids, np.int32), encoder.decode(ids)

        return run

    return docs.withColumn(into, text_udf(make, "ids array<int>, decoded binary")(F.col(text)))
