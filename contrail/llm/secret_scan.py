"""Secrets in texts, also under layers of encoding.

Besides the plain text, every readable layer inside it is scanned: text behind
percent and Unicode escapes, and base64 tokens, compressed or not. Layers found
in a layer join a worklist until none is new; a layer seen before is not
opened again, so data that unpacks to itself ends too. Whatever is found in
a layer is reported at the place in the original text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "api")

ESCAPES = (
    re.compile(r"(?:%[0-9A-Fa-f]{2})+"),
    re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2})+"),
)
ESCAPE_SIGNS = ("%", "\\")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lines of base64 below each other, and one of them.
WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{1,15}+\r?\n[ \t]*)?[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+={0,2}"
)
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: So many characters of a part tell whether it can be text or compressed data.
HEAD = 24

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """(kind, start, end) of the secrets readable in ``text`` as it stands."""
    found = []
    folded = text.lower()
    if any(name in folded for name in NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def _percent(escaped: str) -> str:
    return bytes.fromhex(escaped.replace("%", "")).decode("utf-8", "replace")


def _unicode(escaped: str) -> str:
    codes = [int(x, 16) for x in re.findall(r"[0-9A-Fa-f]+", re.sub(r"\\[uUx]\{?", " ", escaped))]
    text = "".join(chr(c) if c < 0x110000 else "\ufffd" for c in codes)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")  # joins surrogate pairs


def _compressed(data: bytes) -> bool:
    """Whether ``data`` begins like gzip, zlib or bzip2 data."""
    return data[:2] == b"\x1f\x8b" or data[:3] == b"BZh" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0


def _unpacked(data: bytes) -> bytes:
    """What is inside gzip, zlib or bzip2 data, however often compressed, or ``data`` itself."""
    seen = set()  # data can unpack to itself
    while _compressed(data) and data not in seen:
        seen.add(data)
        try:
            data = bz2.decompress(data) if data[:3] == b"BZh" else zlib.decompressobj(47).decompress(data)
        except (zlib.error, OSError, ValueError):
            break
    return data


def _is_text(text: str) -> bool:
    return text.isprintable() or all(c.isprintable() or c.isspace() for c in text)


def _readable(token: str) -> str | None:
    """The text behind a base64 token, if it is text."""
    body = token.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except (binascii.Error, ValueError):
        return None
    try:
        text = _unpacked(data).decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if _is_text(text) else None


def _promising(head: str) -> bool:
    """Whether a base64 token that begins so can be readable."""
    head = head.rstrip("=").replace("-", "+").replace("_", "/")
    data = base64.b64decode(head[: len(head) // 4 * 4])
    try:
        return _compressed(data) or _is_text(codecs.getincrementaldecoder("utf-8")().decode(data))
    except UnicodeDecodeError:
        return False


def _parts(token: str) -> Iterator[tuple[str, int, int]]:
    """The readable texts in a token that is none as a whole, between its '/', '-' and '_'."""
    cuts = [m.start() for m in re.finditer("[/_-]", token)]
    done = 0
    for start in [0, *(cut + 1 for cut in cuts)]:
        if start < done or len(token) - start < 16 or not _promising(token[start : start + HEAD]):
            continue
        for end in [len(token), *reversed(cuts)]:
            if end - start < 16:
                break
            if inner := _readable(token[start:end]):
                yield inner, start, end
                done = end
                break


def _wrapped(text: str) -> Iterator[tuple[str, int, int]]:
    """The readable texts behind base64 with line breaks.

    All lines but the first and the last are equally long. Words above and below
    can look like lines of it, so a shorter first or last line is tried both ways.
    """
    for m in WRAPPED.finditer(text):
        lines = [(line[0], line.start(), line.end()) for line in LINE.finditer(text, m.start(), m.end())]
        length = [len(line) for line, _, _ in lines]
        at = 0
        while at < len(lines):
            after = at + 1
            while after < len(lines) and length[after] == length[at]:
                after += 1
            first = at - 1 if at and length[at - 1] < length[at] else at
            last = after + 1 if after < len(lines) and length[after] < length[at] else after
            for a, b in dict.fromkeys(((at, last), (first, last), (at, after), (first, after))):
                joined = "".join(line for line, _, _ in lines[a:b])
                if b - a > 1 and len(joined) >= 16 and (inner := _readable(joined)):
                    yield inner, lines[a][1], lines[b - 1][2]
                    after = b
                    break
            at = after


def layers(text: str, places: list[tuple[int, int]] | None) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The texts one layer below ``text``, each with its characters' places in the original.

    ``places`` are those of ``text`` itself; None if it is the original.
    """
    origin = lambda a, b: (a, b) if places is None else (places[a][0], places[b - 1][1])
    for sign, escapes, plain in zip(ESCAPE_SIGNS, ESCAPES, (_percent, _unicode), strict=True):
        if sign not in text or not escapes.search(text):
            continue
        parts, where, end = [], [], 0
        for m in escapes.finditer(text):
            parts += [text[end : m.start()], plain(m[0])]
            where += [origin(i, i + 1) for i in range(end, m.start())]
            # each character comes from its own escape if they are as many
            step = len(m[0]) / max(1, len(parts[-1]))
            exact = step == int(step)
            for i in range(len(parts[-1])):
                a = m.start() + int(i * step) if exact else m.start()
                where.append(origin(a, a + int(step) if exact else m.end()))
            end = m.end()
        where += [origin(i, i + 1) for i in range(end, len(text))]
        yield "".join(parts) + text[end:], where
    joined = deque(_wrapped(text) if "\n" in text else ())
    for inner, a, b in joined:
        yield inner, [origin(a, b)] * len(inner)
    for m in BASE64.finditer(text):
        while joined and joined[0][2] <= m.start():
            joined.popleft()
        if joined and joined[0][1] <= m.start():
            continue
        if inner := _readable(m[0]):
            yield inner, [origin(m.start(), m.end())] * len(inner)
        else:
            for inner, a, b in _parts(m[0]):
                yield inner, [origin(m.start() + a, m.start() + b)] * len(inner)


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the plain text, and those that only deeper layers show; both sorted."""
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = sorted(scan(text), key=order)
    deeper: set[Span] = set()
    seen, waiting = {text}, list(layers(text, None))
    while waiting:
        layer, places = waiting.pop()
        if layer in seen:
            continue
        seen.add(layer)
        deeper.update((kind, places[a][0], places[b - 1][1]) for kind, a, b in scan(layer))
        waiting += layers(layer, places)
    return plain, sorted(deeper - set(plain), key=order)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda span: span[1:]):
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join(parts) + text[end:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layered", pa.bool_())]))


def _span_rows(text: str | None) -> list[dict]:
    plain, deeper = all_spans(text or "")
    return [
        {"kind": kind, "start": a, "end": b, "layered": layered}
        for spans, layered in ((plain, False), (deeper, True))
        for kind, a, b in spans
    ]


def span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by its spans."""
    for batch in batches:
        spans = pa.array([_span_rows(t.as_py()) for t in batch.column(batch.num_columns - 1)], SPANS)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans], [*batch.schema.names[:-1], "secrets"])


def secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``secrets``: kind, start, end and whether a layer hid it.

    Places count characters of the whole ``text``, the end exclusive. Spans of
    the plain text come first. One row per input row; null and empty texts
    have no secrets.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(span_batches, f"{kept}, secrets array<struct<kind:string,start:bigint,end:bigint,layered:boolean>>")


def _redacting(at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                spans = sum(all_spans(text), []) if text else []
                texts.append(redacted(text, spans) if spans else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return replaced


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows stay."""
    return docs.mapInArrow(_redacting(docs.columns.index("text")), docs.schema)
