"""Secrets in texts, also where they hide below layers of encoding.

Three kinds are searched: values assigned to names such as ``password``, access keys that
start with ``AKIA``, and long hexadecimal strings.  A worklist then unwraps what is encoded:
URL and Unicode escapes are undone in place, line by line, and base64 strings become texts of
their own, inflated first if they are compressed.  Each layer is searched and unwrapped again
until nothing new turns up; a layer met before at the same place isn't followed, so data that
contains itself comes to an end.  Every character of a layer keeps the range of the original
text that it came from, and so do the secrets.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.corpus import read, slices

KINDS = ("assign", "access", "hex")
NAMES = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Runs of escapes of one sort.
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+"
                     r"|(?:\\U[0-9A-Fa-f]{8})+")
#: How many characters an escape has before its hexadecimal digits, and what these encode.
ESCAPE = {"%": (1, "utf-8"), "\\x": (2, "utf-8"), "\\u": (2, "utf-16-be"), "\\U": (2, "utf-32-be")}
#: Base64 in either alphabet, in one piece or in lines of equal length.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{64}\r?\n)+|(?:[A-Za-z0-9+/]{76}\r?\n)+)?"
                    r"[A-Za-z0-9+/_-]{16,}")
#: First bytes of compressed data.
COMPRESSED = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", zlib.decompressobj),
              (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))

Span = tuple[str, int, int]
Layer = tuple[str, np.ndarray, np.ndarray]


class TooLarge(Exception):
    """Compressed data that inflates beyond the limit."""


def secrets_in(text: str) -> Iterator[Span]:
    """Secrets that stand in a text as it is: kind, start and end."""
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def inflated(data: bytes, largest: int) -> bytes:
    """``data`` without any layers of compression; as it is if it isn't compressed."""
    seen = set()
    while data not in seen:
        seen.add(data)
        for magic, reader in COMPRESSED:
            if data.startswith(magic):
                stream = reader()
                try:
                    inner = stream.decompress(data, largest)
                except (zlib.error, OSError, lzma.LZMAError):
                    break
                if len(inner) >= largest:
                    raise TooLarge
                data = inner or data
                break
    return data


def decoded(data: bytes, encoding: str, source: np.ndarray, largest: int) -> Layer | None:
    """The text that ``data`` holds, and where in its source each character starts and ends.

    ``source`` has the places of the characters that encode ``data``.  None if it isn't text.
    """
    plain = inflated(data, largest)
    try:
        text = plain.decode("utf-8" if plain is not data else encoding)
    except UnicodeDecodeError:
        return None
    if plain is not data:
        return text, np.full(len(text), source[0]), np.full(len(text), source[-1] + 1)
    ends = np.fromiter(accumulate(len(c.encode(encoding)) for c in text), np.int64, len(text))
    starts = np.append(0, ends)[:-1]
    # The last character of an encoded byte may hold bits of the next one too.
    return (text, source[starts * len(source) // len(data)],
            source[-(-ends * len(source) // len(data)) - 1] + 1)


def unescaped(text: str, largest: int) -> Layer:
    """A text with one layer of its escapes undone; escapes that aren't text stay."""
    parts, at = [], 0
    for m in ESCAPES.finditer(text):
        skip, encoding = ESCAPE[m[0][:1] if m[0][0] == "%" else m[0][:2]]
        data = bytes.fromhex(m[0].replace(m[0][:skip], ""))
        if inner := decoded(data, encoding, np.arange(*m.span()), largest):
            parts += [(text[at:m.start()], np.arange(at, m.start()), np.arange(at, m.start()) + 1), inner]
            at = m.end()
    rest = np.arange(at, len(text))
    new, starts, ends = zip(*parts, (text[at:], rest, rest + 1))
    return "".join(new), np.concatenate(starts), np.concatenate(ends)


def layers(text: str, largest: int) -> Iterator[Layer | None]:
    """What is encoded in a text, one layer down; None for what is too large to unwrap."""
    done = 0
    for m in ESCAPES.finditer(text) if "%" in text or "\\" in text else ():
        if m.start() >= done:
            start, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
            done = end if end >= 0 else len(text)
            try:
                inner, starts, ends = unescaped(text[start:done], largest)
                yield inner, starts + start, ends + start
            except TooLarge:
                yield None
    for m in BASE64.finditer(text):
        source = np.array([i for i, c in enumerate(m[0], m.start()) if c not in "\r\n"])
        code = re.sub(r"\s", "", m[0]).translate({45: "+", 95: "/"})
        if len(code) % 4 == 1:  # no byte ends there
            code, source = code[:-1], source[:-1]
        try:
            data = base64.b64decode(code + "=" * (-len(code) % 4))
            if inner := decoded(data, "utf-8", source, largest):
                yield inner
        except TooLarge:
            yield None


def hidden_secrets(text: str, largest: int = 1 << 24) -> tuple[set[Span], int]:
    """Secrets below layers of encoding, by their place in ``text``.

    Also the number of compressed layers that weren't read because they hold ``largest``
    bytes or more.
    """
    found, too_large, seen = set(), 0, set()
    todo: list[tuple[str, np.ndarray | None, np.ndarray | None]] = [(text, None, None)]
    while todo:
        outer, starts, ends = todo.pop()
        for layer in layers(outer, largest):
            if layer is None:
                too_large += 1
                continue
            inner, s, e = layer
            if not inner or inner == outer:
                continue
            if starts is not None:
                s, e = starts[s], ends[e - 1]
            place = (hashlib.sha256(inner.encode("utf-8", "replace")).digest(), int(s[0]), int(e[-1]))
            if place not in seen:
                seen.add(place)
                found.update((kind, int(s[a]), int(e[b - 1])) for kind, a, b in secrets_in(inner))
                todo.append((inner, s, e))
    return found, too_large


SECRETS = "array<struct<kind:string,start:long,end:long,hidden:boolean>>"


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the secrets of each whole text, by place.

    ``secrets`` has their places in characters, ends exclusive, and whether a secret is hidden
    below encodings or stands in the text as it is.  ``unread`` is the number of compressed
    layers too large to read.  A null text has none.  Other columns stay; those with one of
    these names are replaced.
    """
    rest = docs.drop(*{"secrets", "unread"} - {text})
    schema = T.StructType([*rest.schema.fields,
                           *T.StructType.fromDDL(f"secrets {SECRETS}, unread long").fields])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("hidden", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1000)):
            secrets, unread = [], []
            for value in batch.column(text):
                plain = value.as_py() or ""
                visible = set(secrets_in(plain))
                below, skipped = hidden_secrets(plain)
                ordered = sorted(visible | below, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
                secrets.append([{"kind": s[0], "start": s[1], "end": s[2], "hidden": s not in visible}
                                for s in ordered])
                unread.append(skipped)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(secrets, kind), pa.array(unread, pa.int64())],
                names=schema.names)

    return rest.mapInArrow(run, schema)


def written(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the visible ones by kind, and the places of all."""
    found = find_secrets(read(spark, base, "documents").select("doc_id", "text"))
    visible = F.filter("secrets", lambda s: ~s["hidden"])

    def count(kind: str) -> Column:
        return F.size(F.filter(visible, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(visible), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"), "unread")
