"""Finding leaked credentials in texts, confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from marketflow.llm.tables import read_table

# Base patterns: kind, pattern, group whose length counts, least length.
BASE_KINDS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
)
# Encoded text that may hold a key: signed tokens, PEM blocks, and runs of
# base64 or upper-case hex digits.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# In JSON and source strings a PEM block's line breaks and slashes are escaped.
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40})-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+)-----END \1-----")
PEM_FILLING = re.compile(r"\s|\\+[nrt]|\\+(?=/)")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}")
HEX_TEXT = re.compile(r"(?:[0-9A-Fa-f]{2}){16,}")
# First bytes of an OpenSSH private key file.
OPENSSH_MAGIC = b"openssh-key-v1\0"
# DER tags, the bit that marks elements made of others, and how deep those are
# followed. Keys nest four levels.
DER_INTEGER, DER_OCTETS, DER_SEQUENCE, DER_NESTED = 0x02, 0x04, 0x30, 0x20
DER_DEPTH = 16


def decoded(text: str) -> bytes | None:
    """The bytes behind a hex or base64 text (either alphabet), or None."""
    if HEX_TEXT.fullmatch(text):
        return bytes.fromhex(text)
    body = text.rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_element(data: bytes, start: int = 0) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of a DER element that fits ``data``."""
    if start + 2 > len(data):
        return None
    tag, length, body = data[start], data[start + 1], start + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or body + size > len(data):
            return None
        length, body = int.from_bytes(data[body:body + size], "big"), body + size
    return (tag, body, body + length) if body + length <= len(data) else None


def der_tags(data: bytes, start: int, end: int, depth: int = 0) -> list[int] | None:
    """Tags of the elements that fill ``data[start:end]`` exactly, or None.

    The elements inside them must fill them exactly too.
    """
    tags = []
    while start < end:
        part = der_element(data, start)
        if not part or part[2] > end or depth > DER_DEPTH:
            return None
        tag, body, start = part
        if tag & DER_NESTED and der_tags(data, body, start, depth + 1) is None:
            return None
        tags.append(tag)
    return tags


def is_der_key(data: bytes) -> bool:
    """A DER sequence that spans the data and lists the parts of a private key.

    Public keys and certificates are sequences too, but end in a bit string
    or hold two numbers only.
    """
    outer = der_element(data)
    if not outer or outer[0] != DER_SEQUENCE or outer[2] != len(data):
        return False
    tags = der_tags(data, outer[1], outer[2]) or []
    numbers = len(tags) >= 6 and set(tags[:6]) == {DER_INTEGER}
    return numbers or tags[:2] in ([DER_INTEGER, DER_OCTETS], [DER_SEQUENCE, DER_OCTETS]) or (
        tags[:3] == [DER_INTEGER, DER_SEQUENCE, DER_OCTETS])


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key file, whose length-prefixed fields add up.

    Three fields name the encryption; then come the number of keys, a public
    part for each, and one private part.
    """
    if not data.startswith(OPENSSH_MAGIC):
        return False

    def number(at: int) -> int:
        return int.from_bytes(data[at:at + 4], "big")

    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        at += 4 + number(at)
    fields, at = number(at) + 1, at + 4
    while fields > 1 and at + 4 <= len(data):
        at, fields = at + 4 + number(at), fields - 1
    return fields == 1 and at + 4 < len(data) and at + 4 + number(at) == len(data)


def is_signed_token(text: str) -> bool:
    """Three dotted parts whose first decodes to a JSON object naming ``alg``."""
    header = decoded(text.split(".", 1)[0])
    try:
        value = json.loads(header or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the base patterns' matches, by start."""
    found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(BASE_KINDS)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def structural_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of encoded runs that parse as a key or a token."""
    found = [(m.start(), "jwt", m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            data = decoded(PEM_FILLING.sub("", m[2]))
            if data and (is_der_key(data) or is_ssh_key(data)):
                found.append((m.start(), "pem", m.end()))
    for m in ENCODED.finditer(text):
        data = decoded(m[0])
        if data and (is_der_key(data) or is_ssh_key(data)):
            found.append((m.start(), "key", m.end()))
    return found


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [kind for kind, *_ in BASE_KINDS]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text or ""
            base = base_spans(text)
            listed = [f"{names[k]}:{start}:{end}" for start, k, end in base]
            counts = [sum(k == kind for _, kind, _ in base) for k in range(len(names))]
            known = {(start, end) for start, _, end in base}
            more = [(start, len(names), end, kind) for start, kind, end in structural_spans(text)
                    if (start, end) not in known]
            every = sorted([(start, k, end, names[k]) for start, k, end in base] + more)
            rows.append((doc_id, *counts, hashlib.sha256(",".join(listed).encode()).hexdigest(),
                         ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in every)))
        out = pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
        yield out.astype({"doc_id": "Int64"})


def secret_spans(docs: DataFrame) -> DataFrame:
    """Where each text holds credentials.

    Base kinds are credential assignments (``assign``), cloud access key ids
    (``access``) and long hex strings (``hex``), reported as matched. Runs of
    base64 or hex are reported only if their bytes have the structure of a
    secret: the nested DER lengths or SSH fields of a private key (``key``,
    ``pem`` for an armoured block), or a signed token's header (``jwt``).
    Public keys and certificates are no secrets.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the base spans as text) and ``spans``, all
    spans as ``kind:start:end`` by start, in code points, end exclusive. A
    NULL or empty text has none. Other columns are ignored.
    """
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInPandas(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials found in every document."""
    return secret_spans(read_table(spark, tables_dir, "documents"))
