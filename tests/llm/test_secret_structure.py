"""Which encoded structures count as secrets, and base spans against the plain patterns."""

import base64
import hashlib
import random
import re

import pytest

from marketflow.llm.secrets import is_der_key, is_ssh_key, secret_spans


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def field(data):
    return len(data).to_bytes(4, "big") + data


# Made-up structures: the forms of keys and certificates around filler bytes.
FILLER = hashlib.shake_256(b"filler").digest(140)
NUMBER, ZERO = der(2, b"\x01" + FILLER), der(2, b"\0")
ALGORITHM = der(0x30, der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01"), der(5))
SSH = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1"


@pytest.mark.parametrize(("data", "secret"), [
    (der(0x30, ZERO, *[NUMBER] * 8), True),
    (der(0x30, ZERO, ALGORITHM, der(4, FILLER)), True),
    (der(0x30, ALGORITHM, der(4, FILLER)), True),
    (der(0x30, der(2, b"\1"), der(4, FILLER), der(0xA0, der(6, b"\x2a\x86"))), True),
    (der(0x30, ALGORITHM, der(3, b"\0" + FILLER)), False),
    (der(0x30, NUMBER, der(2, b"\1\0\1")), False),
    (der(0x30, der(0x30, ZERO, ALGORITHM), ALGORITHM, der(3, b"\0" + FILLER)), False),
    (der(0x30, ZERO, der(0x30, b"\6\x50ab"), der(4, FILLER)), False),
    (der(0x30, ZERO, *[NUMBER] * 8)[:-1], False),
    (b"\x30\x80" * 5000, False), (b"", False),
])
def test_der_structures(data, secret):
    assert is_der_key(data) == secret


@pytest.mark.parametrize(("data", "secret"), [
    (SSH + field(b"public") + field(FILLER), True),
    (SSH + field(b"public") + field(FILLER) + b"x", False),
    (SSH + field(b"public"), False),
    (b"openssh-key-v1\0" + FILLER, False),
    (b"openssh-key-v1\0" + b"\xff" * 100, False),
    (field(b"ssh-ed25519") + field(FILLER[:32]), False),
])
def test_ssh_structures(data, secret):
    assert is_ssh_key(data) == secret


def test_certificates_are_not_reported(spark):
    certificate = der(0x30, der(0x30, ZERO, ALGORITHM), ALGORITHM, der(3, b"\0" + FILLER))
    block = f"-----BEGIN CERTIFICATE-----\n{base64.encodebytes(certificate).decode()}-----END CERTIFICATE-----"
    assert [r.spans for r in secret_spans(spark.createDataFrame([(1, block)], "doc_id long, text string")).collect()] == [""]


def test_base_spans_equal_the_plain_patterns(spark):
    patterns = [("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
                ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]
    # Made-up pieces that begin, break and join such matches.
    pieces = ["password", "ToKeN", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
              "deadbeef", "G", "é", "😀", "\n", "x-y_z.", "ſ"]
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000))]
    want = {}
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, (_, p, least) in enumerate(patterns)
                       for m in re.finditer(p, text or "") if len(m[1]) >= least)
        listed = ",".join(f"{patterns[n][0]}:{start}:{end}" for start, n, end in spans)
        want[k] = (*(sum(n == kind for _, n, _ in spans) for kind in range(3)), hashlib.sha256(listed.encode()).hexdigest())
    rows = secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == want
