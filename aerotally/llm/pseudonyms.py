"""Replace PII with keyed, format-preserving pseudonyms using only Spark SQL expressions.

A pseudonym is derived from the value and a secret, so equal values stay linked across documents and
runs without a lookup table or a shuffle. The secret's digest appears as a literal in the query
plan, so protect plans and event logs as you would the secret.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from aerotally.llm.corpus import read_corpus
from aerotally.llm.feistel import bind, permute
from aerotally.llm.frames import with_struct_fields
from aerotally.llm.personal_formats import FORMATS, Format, interleave

SECRET_SETTING = "spark.aerotally.pseudonym.secret"

_TRIAL_SECRET = "public secret for trial runs"


def get_session_secret(spark: SparkSession) -> str:
    """Return ``spark.aerotally.pseudonym.secret``, or warn and fall back to a public secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        message = "%s is not set, so anyone can reverse these pseudonyms"
        logging.getLogger(__name__).warning(message, SECRET_SETTING)
    return secret or _TRIAL_SECRET


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[Format] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize ``text`` and list each replacement's kind and value in ``pseudonyms``.

    Candidates that fail validation, such as an order number without a Luhn check digit, are left
    unchanged. ``inverse`` restores the originals given the same secret. The one exception is a
    ``dd/MM/yyyy`` date, which may not round-trip if its pseudonym also parses as ``MM/dd/yyyy``.

    Rows are processed independently, regardless of length. A null text stays null and has no
    pseudonyms. Other columns are kept, except an existing ``pseudonyms``.
    """
    return with_struct_fields(
        docs, pseudonymize_column(col("text"), secret, formats, inverse)
    )


def pseudonymize_column(
    text: Column,
    secret: str,
    formats: Sequence[Format] = FORMATS,
    inverse: bool = False,
) -> Column:
    """Return a struct of the new ``text`` and its ``pseudonyms``; see :func:`pseudonymize`."""
    text = text.cast("string")
    candidate_pattern = "|".join(dict.fromkeys(f"(?:{fmt.pattern})" for fmt in formats))
    # Every format contains a digit or an @, and this prefilter is far cheaper than the full regex.
    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate_pattern), 0)
    )
    replacements = transform(
        coalesce(candidates, array()),
        lambda value: _build_replacement(value, formats, secret, inverse),
    )

    def apply_replacements(entries: Column) -> Column:
        pseudonyms = F.filter(entries, lambda entry: entry["kind"].isNotNull())
        replaced_text = interleave(split(text, candidate_pattern), entries["value"])
        new_text = when(size(pseudonyms) > 0, replaced_text).otherwise(text)
        return struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    return bind(replacements, apply_replacements)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its replacement counts by PII kind."""
    docs = pseudonymize(read_corpus(spark, data_dir), get_session_secret(spark))
    kinds = col("pseudonyms.kind")
    counts = (
        (size(kinds) - size(array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in dict.fromkeys(fmt.kind for fmt in FORMATS)
    )
    return docs.select(
        "doc_id", "text", size(kinds).cast("long").alias("n_replaced"), *counts
    )


def _build_replacement(
    value: Column, formats: Sequence[Format], secret: str, inverse: bool
) -> Column:
    """Return a candidate's ``kind`` and new ``value``, or null and the original if invalid."""

    def parse_value(index: int, fmt: Format) -> Column:
        parsed = struct(
            lit(index).alias("format"),
            lit(fmt.kind).alias("kind"),
            fmt.symbols(value).cast("array<long>").alias("symbols"),
            fmt.radices(value).cast("array<long>").alias("radices"),
        )
        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), parsed)
        )

    def replace_value(parsed: Column) -> Column:
        def render_value(symbols: Column) -> Column:
            renderings = enumerate(fmt.write(value, symbols) for fmt in formats)
            return coalesce(
                *(
                    when(parsed["format"] == index, rendered)
                    for index, rendered in renderings
                )
            )

        permuted = permute(
            parsed["symbols"], parsed["radices"], parsed["kind"], secret, inverse
        )
        new_value = when(parsed.isNull(), value).otherwise(bind(permuted, render_value))
        return struct(parsed["kind"].alias("kind"), new_value.alias("value"))

    return bind(
        coalesce(*(parse_value(*entry) for entry in enumerate(formats))), replace_value
    )
