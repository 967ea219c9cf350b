"""Secret scan with structural confirmation.

Patterns find candidates; what looks encoded is decoded and parsed before it is reported:
private keys by their nested lengths, signed tokens by their header, and base64 or hex runs
by a readable secret inside them. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("token", "key", "encoded")
KINDS = BASE_KINDS + CONFIRMED_KINDS

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Parts of URL-safe base64 between dots; a signed token is three of them, the first from its header's start on.
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]*+)++")
HEADER = re.compile(r"\beyJ[A-Za-z0-9_-]")
ARMOURED_KEY = re.compile(
    r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----((?:\s*[A-Za-z-]++: [^\n]*+\n)*+[A-Za-z0-9+/=\s]++)-----END (?:[A-Z]+ )?PRIVATE KEY-----"
)
# The shortest secret, such as token=abcdef, has 12 bytes.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/]{16,}={0,2}")
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?![0-9A-Fa-f])")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def unbase64(text: str) -> bytes:
    """The bytes of a base64 text, plain or URL-safe, padded or not; empty when it is not base64."""
    text = text.rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def readable(data: bytes) -> str:
    """``data`` as UTF-8 text, without characters cut off at its ends; empty when it is not text."""
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(data.lstrip(bytes(range(0x80, 0xC0))))
    except UnicodeDecodeError:
        return ""
    return "" if CONTROL.search(text) else text


def der_elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the elements that fill ``data[start:end]`` exactly; None if they don't."""
    found = []
    while start < end:
        if end - start < 2:
            return None
        tag, length, start = data[start], data[start + 1], start + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or start + size > end:
                return None
            length, start = int.from_bytes(data[start : start + size], "big"), start + size
        if start + length > end:
            return None
        found.append((tag, start, start + length))
        start += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether nested lengths and leading fields are those of a private key.

    Accepts PKCS#1, PKCS#8 (plain and encrypted), SEC1 and OpenSSH layouts; public keys and
    certificates have other leading fields.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 8 < len(data)
    if data[:1] != b"\x30":
        return False
    outer = der_elements(data, 0, len(data))
    if not outer or len(outer) != 1:
        return False
    inner = der_elements(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _, _ in inner]
    if tags[0] == 0x02 and inner[0][2] - inner[0][1] == 1:
        return tags[1:3] == [0x30, 0x04] or tags[1] == 0x04 or (len(tags) >= 6 and set(tags) == {0x02})
    return tags == [0x30, 0x04] and der_elements(data, *inner[0][1:]) is not None


def is_token_header(text: str) -> bool:
    """Whether ``text`` decodes to the JSON header of a signed token."""
    try:
        header = json.loads(unbase64(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def signed_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Signed tokens in ``text``. Each run of dotted parts is read once, however often a header seems to begin in it."""
    for run in DOTTED.finditer(text) if "eyJ" in text else ():
        at, free = run.start(), run.start()
        parts = run[0].split(".")
        for first, second, third in zip(parts, parts[1:], parts[2:]):
            end = at + len(first)
            header = HEADER.search(text, at, end) if second and at >= free else None
            if header and is_token_header(text[header.start() : end]):
                free = end + len(second) + len(third) + 2
                yield "token", header.start(), free
            at = end + 1


def base_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    found = [*signed_tokens(text)]
    for m in ARMOURED_KEY.finditer(text):
        body = re.sub(r"(?m)^\s*[A-Za-z-]+: .*$|\s", "", m[1])
        if is_private_key(unbase64(body)) or "ENCRYPTED" in m[0]:
            found.append(("key", *m.span()))
    for pattern, decode, starts in ((BASE64_RUN, unbase64, range(4)), (HEX_RUN, lambda run: bytes.fromhex(run[: len(run) // 2 * 2]), (0,))):
        for m in pattern.finditer(text):
            for skipped in starts:  # up to three characters of a path may stand before what is encoded
                data = decode(m[0][skipped:])
                kind = "key" if is_private_key(data) else "encoded" if base_spans(readable(data)) else None
                if kind:
                    found.append((kind, m.start() + skipped, m.end()))
                    break
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of ``text`` by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    return sorted(base_spans(text) + confirmed_spans(text), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, spans)`` per row of ``docs``: the secrets of the whole text.

    Null and empty texts give no spans; repeated rows give repeated results; other columns of
    ``docs`` are ignored, whatever their names.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "spans": spans})

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInPandas(scan, f"key {kind}, spans {SPAN_SCHEMA}").withColumnRenamed("key", key)


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mark``; all rows and columns stay."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(value: str | None) -> str | None:
            out, at = [], 0
            for _, start, end in secret_spans(value):
                if start >= at:
                    out += [value[at:start], mark]
                at = max(at, end)
            return "".join([*out, value[at:]]) if out else value

        return texts.map(one, na_action="ignore")

    return docs.withColumn(text, masked(F.col(text)))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by base kind, a digest of the base spans, and all spans."""
    found = scan_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
