"""Secrets in plain text and under nested encodings."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2}|[!-$&-~])*%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2}|[!-$&-~])*")
ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{16,}|[A-Za-z0-9_-]{16,})={0,2}(?![A-Za-z0-9+/_=-])")
#: Base64 in a path or over several lines.
JOINED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
PLAIN = str.maketrans("-_", "+/", "\r\n\t ")
BREAK = re.compile(r"/|\r?\n[ \t]*")
UNREADABLE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\ufffd]+")

FOUND = ("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
         "n_layers long, n_oversized long")


def plain_matches(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that stand openly in ``text``."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            yield m.start(), m.end(), "assign"
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 18:
                yield m.start(), m.end(), "access"
    for m in HEX.finditer(text):
        yield m.start(), m.end(), "hex"


def _readable(data: bytes) -> str | None:
    """``data`` as UTF-8 text, None if over a quarter of it is control characters or no UTF-8."""
    text = data.decode(errors="replace")
    return text if 4 * (len(text) - len(UNREADABLE.sub("", text))) <= len(text) else None


def _inflated(data: bytes, most: int) -> tuple[bytes | None, bool]:
    """Unpacked gzip or zlib ``data`` and whether it is over ``most`` bytes; None if it is neither."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        try:
            unpack = zlib.decompressobj(47)
            return unpack.decompress(data, most), bool(unpack.unconsumed_tail)
        except zlib.error:
            pass
    return None, False


class Layer:
    """A decoded text with, for each piece of it, the range it came from in the
    original text. Pieces copied as they were map character by character."""

    def __init__(self, text: str, starts: list[int], origins: list[tuple[int, int, bool]]) -> None:
        self.text, self.starts, self.origins = text, starts, origins

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The original range behind ``start`` to ``end`` of this layer."""
        a, b = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (low, _, copied), (_, high, also) = self.origins[a], self.origins[b]
        if copied:
            low += start - self.starts[a]
        if also:
            high = self.origins[b][0] + end - self.starts[b]
        return low, high


def _unescape(text: str) -> str:
    units = b"".join(int(h, 16).to_bytes(2, "big") for h in re.findall(r"\\[ux]([0-9A-Fa-f]+)", text))
    return units.decode("utf-16-be", "replace")


def _decoded(layer: Layer, most: int) -> Iterator[tuple[Layer | None, bool]]:
    """The layers one decoding step below ``layer``; (None, True) for one over ``most`` characters."""
    text = layer.text
    for pattern, decode in ((PERCENT, unquote), (ESCAPED, _unescape)):
        if ("%" if pattern is PERCENT else "\\") not in text:
            continue
        parts, starts, origins, at, length = [], [], [], 0, 0

        def add(piece: str, low: int, high: int, copied: bool) -> None:
            nonlocal length
            if piece:
                parts.append(piece)
                starts.append(length)
                origins.append((*layer.origin(low, high), copied))
                length += len(piece)

        plain = len(layer.starts) == 1 and layer.origins[0][2]
        for m in pattern.finditer(text):
            new = decode(m[0])
            if new != m[0]:
                add(text[at:m.start()], at, m.start(), plain)
                add(new, m.start(), m.end(), False)
                at = m.end()
        if at:
            add(text[at:], at, len(text), plain)
            yield Layer("".join(parts), starts, origins), False
    for start, end, data in _base64(text):
        unpacked, over = _inflated(data, most)
        if over:
            yield None, True
        new = _readable(data if unpacked is None else unpacked)
        if new:
            yield Layer(new, [0], [(*layer.origin(start, end), False)]), False


def _bytes_of(run: str) -> bytes:
    """What ``run`` encodes; a last character that is no whole byte is left out."""
    raw = run.rstrip("=").translate(PLAIN)
    raw = raw[:len(raw) - (len(raw) % 4 == 1)]
    return base64.b64decode(raw + "=" * (-len(raw) % 4))


def _base64(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, bytes) of what may be Base64 in ``text``: each run, each part
    of it between slashes, and what starts at a slash or line and goes on over
    the next ones. The last is tried only where its start can be read or unpacked."""
    runs = set()
    for m in BASE64.finditer(text):
        runs.add(m.span())
        yield m.start(), m.end(), _bytes_of(m[0])
    for m in JOINED.finditer(text):
        breaks = [(b.start(), b.end()) for b in BREAK.finditer(text, m.start(), m.end())]
        if not breaks:
            continue
        joined, removed, at = [], 0, m.start()
        starts = [(m.start(), 0)]
        for a, b in breaks:
            if text[a] != "/":
                joined.append(text[at:a])
                removed += b - a
                at = b
            starts.append((b, b - m.start() - removed))
        run = "".join([*joined, text[at:m.end()]])
        done = set()  # a later start in step with one that was read gives the end of the same bytes
        for (start, offset), (end, _) in zip(starts, [*breaks, (m.end(), 0)]):
            if offset % 4 in done:
                continue
            whole = False
            if len(run) - offset >= 16:
                head = _bytes_of(run[offset:offset + 24])
                if _readable(head) or _inflated(head, 1)[0] is not None:
                    data = _bytes_of(run[offset:])
                    packed = _inflated(data, 1)[0] is not None
                    whole = packed or _readable(data) is not None
                    if whole and not packed:
                        done.add(offset % 4)
                    if whole and (start, m.end()) not in runs:
                        yield start, m.end(), data
            if not whole and end - start >= 16 and (start, end) not in runs:
                yield start, end, _bytes_of(text[start:end])


def scan(text: str | None, most: int = 1 << 26) -> tuple:
    """The values of FOUND for one text.

    A worklist starts with the text itself; each layer is scanned and its
    encoded stretches are decoded into further layers, until nothing new
    appears. Layers already seen are skipped, which ends cycles. Secrets of
    decoded layers are reported at the encoded stretch of the original text.
    Unpacked data is read up to ``most`` bytes a layer, so a decompression
    bomb can't exhaust memory; n_oversized counts such layers.
    """
    text = text or ""
    base = set(plain_matches(text))
    spans, oversized = set(base), 0
    work, seen = [Layer(text, [0], [(0, len(text), True)])], {text}
    while work:
        for layer, over in _decoded(work.pop(), most):
            oversized += over
            if layer is None or layer.text in seen:
                continue
            seen.add(layer.text)
            work.append(layer)
            spans.update((*layer.origin(a, b), kind) for a, b, kind in plain_matches(layer.text))

    def listed(some: set) -> str:
        return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(some, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))

    counts = [sum(k == kind for *_, k in base) for kind in KINDS]
    return (*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans), len(seen) - 1, oversized)


def find_secrets(text: Column) -> Column:
    """Struct of FOUND for a text column: counts of openly written secrets, the
    digest of their spans, and all spans, decoded ones included. Spans read
    kind:start:end in code points. Null and empty texts have none."""
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in FOUND.split(", ")])

    return find(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets(docs["text"]).alias("s")).select("doc_id", "s.*")
