"""Secrets in texts and in the encoded layers inside them."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("passw", "secret", "token", "api")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
PIECE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: Where escaped compressed bytes begin, and the bytes that follow, escaped or not.
PACKED = re.compile(r"(?:%1f%8b|\\x1f\\x8b|(?:x|%78|\\x78)(?:\^|(?:%|\\x)(?:01|5e|9c|da)))", re.IGNORECASE)
BYTE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\([nrt\\'\"])|([\x20-\x7e])")
CONTROLS = {"n": 10, "r": 13, "t": 9}
SHORTEST = 16  # no secret, open or encoded once more, has fewer characters

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def plain_secrets(text: str) -> Iterator[Span]:
    """Secrets that stand openly in ``text``: assigned values of 12 or more characters, access keys of
    18 or more and runs of 16 or more hexadecimal digits."""
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12)
    yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18)
    yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def _unescape(run: str) -> str | None:
    """The characters of a run of escapes; None if they are not valid text."""
    try:
        if run[0] == "%" or run[1] == "x":
            return bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode()
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _inflate(data: bytes) -> tuple[str, int] | None:
    """The text that gzip or zlib data at the start of ``data`` holds, and the length of that data."""
    if data[:2] != b"\x1f\x8b" and (data[:1] != b"\x78" or int.from_bytes(data[:2]) % 31):
        return None
    parts, rest = [], data
    try:
        while not parts or rest[:2] == b"\x1f\x8b":  # gzip data may have several members
            member = zlib.decompressobj(47)
            parts.append(member.decompress(rest))
            if not member.eof:
                return None
            rest = member.unused_data
        return b"".join(parts).decode(), len(data) - len(rest)
    except (zlib.error, UnicodeDecodeError):
        return None


def _unpack(run: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, text)`` for what is readable behind a base64 run, compressed or not.

    A payload may begin at the start or after a ``/``, ``-`` or ``_``, which can also be part of it, and
    other characters may follow it.  Starts that are a multiple of four apart share one decoding.
    """
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    lanes: dict[int, tuple[int, bytes]] = {}
    done = [0] * 4
    for start in (0, *(m.end() for m in re.finditer("[/_-]", run))):
        lane = start % 4
        if start < done[lane] or 3 * (len(body) - start) < 4 * SHORTEST:
            continue
        if lane not in lanes:
            part = body[start:len(body) - ((len(body) - start) % 4 == 1)]
            lanes[lane] = start, base64.b64decode(part + "=" * (-len(part) % 4))
        first, data = lanes[lane]
        at = (start - first) // 4 * 3
        packed = _inflate(data[at:]) if data[at:at + 1] in (b"\x1f", b"\x78") else None
        if packed:
            text, size = packed
        else:
            try:
                data[at:at + SHORTEST].decode()
            except UnicodeDecodeError as error:
                if error.start < SHORTEST - 3:  # a character may be cut off at the end
                    continue
            try:
                text, size = data[at:].decode(), len(data) - at
            except UnicodeDecodeError as error:
                text, size = data[at:at + error.start].decode(), error.start
            if size < SHORTEST:
                continue
        end = len(run) if at + size == len(data) else start + -(-size * 4 // 3)
        done[lane] = end
        yield start, end, text


def _unpack_escaped(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, text)`` for compressed bytes written with percent or backslash escapes."""
    done = 0
    for head in PACKED.finditer(text):
        if head.start() < done:
            continue
        data, ends, at, trial = bytearray(), [], head.start(), zlib.decompressobj(47)
        while m := BYTE.match(text, at):
            data.append(int(m[1] or m[2], 16) if m[1] or m[2] else CONTROLS.get(m[3]) or ord(m[3] or m[4]))
            at = m.end()
            ends.append(at)
            if len(data) % 64 == 0 and not trial.eof:  # most places that look like a head soon fail
                try:
                    trial.decompress(data[-64:])
                except zlib.error:
                    break
        if packed := _inflate(bytes(data)):
            done = ends[packed[1] - 1]
            yield head.start(), done, packed[0]


def inner_layers(text: str, places: list[tuple[int, int]] | None) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Every layer one step below ``text``, with the original span of each of its characters.

    ``places`` holds the spans of the characters of ``text``; None means that it is the original.
    """
    def span(start: int, end: int) -> tuple[int, int]:
        return (start, end) if places is None else (places[start][0], places[end - 1][1])

    runs = [(m.start(), m.end(), decoded) for m in ESCAPES.finditer(text)
            if (decoded := _unescape(m[0]))] if "%" in text or "\\" in text else []
    if runs:
        parts, spans, at = [], [], 0
        for start, end, decoded in [*runs, (len(text), len(text), "")]:
            parts += [text[at:start], decoded]
            spans += [span(i, i + 1) for i in range(at, start)]
            if decoded:
                spans += [span(start, end)] * len(decoded)
            at = end
        yield "".join(parts), spans
    if "%" in text or "\\" in text:
        for start, end, decoded in _unpack_escaped(text):
            yield decoded, [span(start, end)] * len(decoded)
    for m in BASE64.finditer(text):
        for start, end, decoded in _unpack(m[0]):
            yield decoded, [span(m.start() + start, m.start() + end)] * len(decoded)
    for m in WRAPPED.finditer(text):
        places_ = [i for piece in PIECE.finditer(text, m.start(), m.end()) for i in range(*piece.span())]
        for start, end, decoded in _unpack("".join(PIECE.findall(m[0]))):
            yield decoded, [span(places_[start], places_[end - 1] + 1)] * len(decoded)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """``(plain, all)``: spans of open secrets, and those plus the ones in encoded layers.

    A worklist unwraps percent and backslash escapes and base64, also over several lines, with or without
    compression, scans
    each layer, and goes on inside it until nothing decodes; a layer seen before is not opened again.
    Spans are those of the encoded stretch in the original text.
    """
    plain = sorted(plain_secrets(text))
    found, seen, work = set(plain), {text}, [(text, None)]
    while work:
        for layer, places in inner_layers(*work.pop()):
            if layer not in seen:
                seen.add(layer)
                work.append((layer, places))
                found.update((places[start][0], kind, places[end - 1][1]) for start, kind, end in plain_secrets(layer))
    return plain, sorted(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the struct ``into``: counts of open secrets by kind, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in code points with an exclusive end, ordered by start, then kind.
    Null and empty texts have no spans.  All rows and columns stay; a column already named ``into`` is
    replaced.
    """
    def run(data: bytes) -> tuple:
        plain, found = find_secrets(data.decode())
        kinds = [kind for _, kind, _ in plain]
        return (*(kinds.count(k) for k in range(3)), hashlib.sha256(_joined(plain).encode()).hexdigest(),
                _joined(found))

    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.withColumn(into, text_udf(lambda: run, schema)(F.col(text)))
