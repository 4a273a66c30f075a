"""Line-first cleaning: rules remove failing lines, then documents that lose too much are rejected."""

from __future__ import annotations

import re
from itertools import count

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

#: Marks that may end a line of prose: those below, and the ends of clauses and quotes in all other scripts.
LINE_ENDS = frozenset(".!?…:;,\"')]") | frozenset(regex.findall(
    r"[\p{Terminal_Punctuation}\p{Pe}\p{Pf}]", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x20000)]))))
#: Lower-case phrases of notices that are not part of a text.
NOTICES = tuple(phrase.encode() for phrase in (
    "all rights reserved", "licensed under", "released under the", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "use cookies", "enable javascript", "click here", "read more", "sign up",
    "subscribe to", "lorem ipsum", "powered by"))
#: Separators between the entries of a menu or a breadcrumb trail.
SEPARATORS = re.compile(r" (?:[|>/•·»]|::) ".encode())
#: Runs of marks that prose does not hold, such as ``!!`` or ``%%%``.
MARK_RUNS = re.compile(rb"[!?#*$%&|<>=_~^+]{2,}")
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = np.arange(256) >> 6 == 2  # bytes that go on with a character

MAX_LOST = 0.5
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost_words long, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """How many words lie in a window of ``size`` words (a power of two) that occurs twice or more.

    Windows get exact numbers by doubling: equal pairs of windows of width w number those of 2 w.
    """
    if len(words) <= size:
        return 0
    first: dict[bytes, int] = {}
    ids = np.array(list(map(first.setdefault, words, count())), dtype=np.int64)
    if len(first) == len(words):
        return 0
    width = 1
    while width < size:
        distinct, ids = np.unique(ids[:-width] * len(words) + ids[width:], return_inverse=True)
        if len(distinct) == len(ids):
            return 0
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def failed_line(line: bytes, n_words: int, with_notices: bool) -> bool:
    """True if a line breaks the punctuation, navigation or boilerplate rule."""
    last = line.rstrip()[-4:].decode(errors="ignore")[-1:]
    if last not in LINE_ENDS and (n_words < 15 or b". " not in line):
        return True
    if 5 * len(MARK_RUNS.findall(line)) > n_words:
        return True
    if 6 * len(SEPARATORS.findall(line)) > n_words:
        return True
    return with_notices and any(phrase in line.lower() for phrase in NOTICES)


def assess(data: bytes, max_lost: float = MAX_LOST) -> tuple:
    """Counts and verdict for one text, in the order of ``SCHEMA``."""
    words = data.split()
    sizes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces = sizes[9:14].sum() + sizes[32]
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    lowered = data.lower()
    notices = any(phrase in lowered for phrase in NOTICES)
    lost = 0
    for line in lines:
        n_words = len(line.split())
        if failed_line(line, n_words, notices):
            lost += n_words
    return (len(words), int(len(data) - sizes[_CONTINUATION].sum() - spaces), int(sizes[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeats, lost, base_failed,
            not base_failed and lost <= max_lost * len(words))


def clean_lines(data: bytes) -> str:
    """The text without its failing lines; blank lines stay."""
    lowered = data.lower()
    notices = any(phrase in lowered for phrase in NOTICES)
    return b"\n".join(line for line in data.split(b"\n")
                      if not line.strip() or not failed_line(line, len(line.split()), notices)).decode()


def assess_documents(docs: DataFrame, text: str = "text", into: str = "quality", max_lost: float = MAX_LOST,
                     with_text: bool = False) -> DataFrame:
    """Add the struct column ``into`` with counts and the verdict ``kept`` for each document.

    Lines are judged first: a line must end like a sentence (or be a longer cut-off paragraph) and may
    not be strewn with runs of marks (punctuation), may not be a row of menu entries (navigation) and may not hold a licence or site
    notice (boilerplate).  A document is rejected if failing lines hold more than ``max_lost`` of
    its words, if it has under 20 words, or if over 30 % of its words lie in repeated 8-word windows.
    ``with_text`` adds ``clean_text``, the text without failing lines.

    Null and empty texts count 0 words and are rejected.  All rows and columns stay, repeated rows
    get equal results, and a column already named ``into`` is replaced.
    """
    schema = SCHEMA + ", clean_text string" * with_text

    def make():
        return lambda data: assess(data, max_lost) + ((clean_lines(data),) if with_text else ())

    return docs.withColumn(into, text_udf(make, schema)(F.col(text)))
