"""Tests for secret scanning. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote

import zstandard

from aerotally.llm.secret_scan import find_secrets, secret_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    write_corpus,
)
from tests.support import rows

SECRET = b'api_key = "made-up-value"'
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]
ENCODERS = [
    base64.b64encode,
    base64.encodebytes,
    lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    lambda data: data.hex().upper().encode(),
    lambda data: quote(data, safe="").encode(),
    lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    *(
        lambda data, compress=compress: base64.b64encode(compress(data))
        for compress in COMPRESSORS
    ),
]


def scan(spark, texts, **options):
    result_df = find_secrets(make_corpus_df(spark, enumerate(texts)), **options)
    return [
        [tuple(secret.values()) for secret in row["secrets"]]
        for row in collect_records(result_df)
    ]


def reference_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, re.I, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
    ]
    spans = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, pattern, flags, group, min_length in [
            *rules,
            ("hex", "[0-9a-f]+", 0, 0, 24),
        ]
        for match in re.finditer(pattern, text or "", flags | re.ASCII)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, span in sorted(spans, key=lambda entry: entry[0]))


def test_plaintext_secrets_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "PASSWD",
        "apikey",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "é\U0001f600",
    ]
    parts += ["AKIA", "ABCD1234", "abcde", "0123456789ab", "token=", "secret='"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(300))]
    report_df = secret_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    for text, (_, *counts, digest, spans, _) in zip(
        texts, rows(report_df), strict=True
    ):
        expected_spans = reference_spans(text)
        assert counts == [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert set(expected_spans.split(",")) - {""} <= set(spans.split(","))


def test_assignment_span_covers_keyword_and_value(spark, tmp_path):
    text = f"\U0001f600 Token: '{'0' * 24}' passwd=short"
    [row] = rows(secret_spans(spark, write_corpus(tmp_path, documents=[(1, text)])))
    spans = "assign:2:34,hex:10:34"
    assert row == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)


def test_detects_secrets_in_nested_encodings(spark):
    rng = random.Random(0)
    blobs = [encode(SECRET) for encode in ENCODERS]
    for _ in range(150):
        blobs.append(
            rng.choice(ENCODERS)(
                rng.choice([blob for blob in blobs if len(blob) < 2000])
            )
        )
    findings = scan(spark, [f"héé {blob.decode()} end" for blob in blobs])
    for blob, secrets in zip(blobs, findings, strict=True):
        spans = [(start, end) for kind, start, end, _ in secrets if kind == "assign"]
        assert spans, blob
        assert all(4 <= start < end <= 4 + len(blob) for start, end in spans)


def test_reports_original_offsets_and_encoding_layers(spark):
    blob = base64.b64encode(gzip.compress(SECRET)).decode()
    fullwidth = "".join(chr(ord(char) + 0xFEE0) for char in "token=abcdef")
    texts = [
        "é\nx token%253Dabc%2564ef y",
        f"at /v1/{blob} now",
        f"a {fullwidth}",
        "token=abcdef %20",
    ]
    assert scan(spark, texts) == [
        [("assign", 4, 24, ["url", "url"])],
        [("assign", 3, 7 + len(blob), ["base64", "gzip"])],
        [("assign", 2, 14, ["lookalike"])],
        [("assign", 0, 12, [])],
    ]


def test_payloads_exceeding_decode_budget_are_reported_as_opaque(spark):
    bz2_bomb = base64.b64encode(bz2.compress(b" " * 5_000_000 + SECRET)).decode()
    bomb_findings, nested_findings = scan(
        spark, [f"{bz2_bomb} token=abcdef", "%" + "25" * 5000 + "41"], allowance=100_000
    )
    assert bomb_findings[0][:3] == ("opaque", 0, len(bz2_bomb))
    assert [secret[0] for secret in bomb_findings] == ["opaque", "assign"]
    assert nested_findings[0][:3] == ("opaque", 0, 10_003)
