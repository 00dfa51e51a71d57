"""Detect credentials in text, including those under arbitrarily nested encodings."""

import re
from collections import deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
)

from aerotally.llm.corpus import read_corpus, sanitize_text
from aerotally.llm.decoding import ENCODED_PATTERNS, Layer, decode_inner_layers
from aerotally.llm.frames import with_struct_fields

# Secret kind -> (regex, minimum capture group length). The full match is the reported span.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Kind reported for a span that exceeded the decoding budget and may still contain secrets.
OPAQUE = "opaque"

_COMPILED_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_len)
    for kind, (pattern, min_len) in RULES.items()
}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), *ENCODED_PATTERNS]
)
_KINDS = [*RULES, OPAQUE]
_SECRET_DDL = "struct<kind: string, start: long, end: long, layers: array<string>>"
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
# The decoding budget is this multiple of the text's size, plus the allowance.
_EXPANSION = 16
# Mapping a span back through one layer takes as long as scanning this many characters.
_COST_PER_LEVEL = 32


def find_secrets(docs: DataFrame, allowance: int = 32 << 20) -> DataFrame:
    """Add a ``secrets`` column of matches in ``text``, sorted by start, then :data:`RULES` order.

    Each secret has a ``kind``, ``start`` and ``end`` offsets in code points, and its encoding
    ``layers``, outermost first. A worklist decodes and rescans layers until no new ones appear.
    An assignment spans from its keyword to the end of its value. A secret inside base64,
    hexadecimal or a compressed stream spans the entire blob.

    To guard against decompression bombs, the total decoded size is capped at 16 times the text's
    size plus ``allowance`` characters. Content over that budget is reported as an ``opaque`` span,
    so nothing is silently skipped. Rows are scanned independently, and null text has no secrets.
    An existing ``secrets`` column is replaced; all other columns are preserved.
    """

    @arrow_udf(f"array<{_SECRET_DDL}>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        prefilter_hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        secrets = [
            _scan(t.as_py(), allowance) if hit else []
            for t, hit in zip(texts, prefilter_hits)
        ]
        return pa.array(secrets, pa.list_(_SECRET_TYPE))

    return with_struct_fields(
        docs, struct(scan_batch(sanitize_text()).alias("secrets"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its plaintext spans, and all its spans."""
    plaintext = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)

    def count_plaintext(kind: str) -> Column:
        return size(F.filter(plaintext, lambda secret: secret["kind"] == kind)).cast(
            "long"
        )

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in RULES),
        sha2(_format_secrets(plaintext), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext)).cast("long").alias("n_encoded"),
    )


def _format_secrets(secrets: Column) -> Column:
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")


def _scan(text: str, allowance: int) -> list[tuple]:
    budget = allowance + _EXPANSION * len(text)
    findings: dict[tuple[str, int, int], Layer] = {}
    seen, worklist = set(), deque([Layer(text)])
    while worklist:
        layer = worklist.popleft()
        for kind, (pattern, min_len) in _COMPILED_RULES.items():
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_len:
                    findings.setdefault((kind, *layer.locate(*match.span())), layer)
        depth = sum(1 for _ in layer.lineage())
        for inner in decode_inner_layers(layer, budget + 1):
            span = inner.locate(0, len(inner.text))
            # The same content at the same span means a cycle or another path to a visited layer.
            if (span, inner.text) in seen:
                continue
            cost = (
                len(inner.text.encode("utf-8", "surrogateescape"))
                + depth * _COST_PER_LEVEL
            )
            if cost > budget:
                findings.setdefault((OPAQUE, *span), inner)
                # Halve the budget so any number of decompression bombs costs no more than two.
                budget //= 2
            else:
                budget -= cost
                seen.add((span, inner.text))
                worklist.append(inner)
    sorted_keys = sorted(
        findings, key=lambda secret: (secret[1], _KINDS.index(secret[0]), secret[2])
    )
    return [
        (*key, [layer.encoding for layer in findings[key].lineage()][::-1])
        for key in sorted_keys
    ]
