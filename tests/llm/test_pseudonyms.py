"""Tests for PII pseudonymization. All personal data is synthetic."""

import datetime as dt
import ipaddress
import re

import pytest
from pyspark.sql.functions import expr, lit

from aerotally.llm.feistel import permute
from aerotally.llm.pseudonyms import pseudonymize, pseudonymized_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    write_corpus,
)
from tests.support import get_physical_plan, rows

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (555) 555-0134": "phone",
    "555-555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "192.0.2.55": "ip",
    "1987-06-05": "date",
    "05.06.1987": "date",
    "06/05/1987": "date",
    "June 5, 1987": "date",
    "zoé.b7@mail.example.com": "email",
    "ZOÉ.B7@MAIL.EXAMPLE.COM": "email",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "order 4111111111111112 of 2021-02-30 from 300.1.2.3 and 1.2.3.4.5",
    "666-45-6789 GB83WEST12345698765432 ab4111111111111111cd9 version 4.0",
    "1" * 100_000,
    "a@" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    sentences = [f"See {value}, then ({value})." for value in PII_SAMPLES]
    return make_corpus_df(
        spark, enumerate([*sentences, *NON_PII_TEXTS, " ".join(PII_SAMPLES)])
    )


@pytest.fixture(scope="module")
def hidden(docs):
    return collect_records(pseudonymize(docs, "secret"))


@pytest.fixture(scope="module")
def new(hidden):
    return {
        value: row["pseudonyms"][0]["value"] for value, row in zip(PII_SAMPLES, hidden)
    }


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_pii_in_place_and_preserves_format(hidden, new):
    for (value, kind), row in zip(PII_SAMPLES.items(), hidden):
        assert row["text"] == f"See {new[value]}, then ({new[value]})."
        assert [pseudonym["kind"] for pseudonym in row["pseudonyms"]] == [kind, kind]
        assert new[value] != value
        if "June" not in value:
            assert re.sub(r"\w", "x", new[value]) == re.sub(r"\w", "x", value)
    assert hidden[-1]["text"] == " ".join(new.values())


def test_pseudonyms_pass_checksum_and_format_validation(new):
    for value, kind in PII_SAMPLES.items():
        if kind == "card":
            terms = (
                int(d) * (1 + n % 2)
                for n, d in enumerate(extract_digits(new[value])[::-1])
            )
            assert sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
        if kind == "iban":
            iban = new[value].replace(" ", "")
            assert (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
    assert ipaddress.ip_address(new["192.0.2.55"])
    assert new["+44 20 7946 0958"].startswith("+44")


def test_pseudonyms_are_consistent_across_input_formats(new):
    assert new["4111111111111111"] == extract_digits(new["4111 1111 1111 1111"])
    assert extract_digits(new["+1 (555) 555-0134"]) == "1" + extract_digits(
        new["555-555-0134"]
    )
    assert new["zoé.b7@mail.example.com"].upper() == new["ZOÉ.B7@MAIL.EXAMPLE.COM"]
    date = dt.date.fromisoformat(new["1987-06-05"])
    assert new["05.06.1987"] == f"{date:%d.%m.%Y}"
    assert new["06/05/1987"] == f"{date:%m/%d/%Y}"
    assert new["June 5, 1987"] == f"{date:%B} {date.day}, {date.year}"


def test_non_pii_text_is_unchanged(hidden):
    non_pii_rows = [
        (row["text"], row["pseudonyms"]) for row in hidden[len(PII_SAMPLES) : -1]
    ]
    assert non_pii_rows == [(text, []) for text in NON_PII_TEXTS]


def test_inverse_restores_text_only_with_same_secret(docs):
    pseudonymized_df = pseudonymize(docs, "secret")
    original = rows(docs["doc_id", "text"])
    assert pseudonymized_df.dtypes[:-1] == docs.dtypes
    assert (
        rows(pseudonymize(pseudonymized_df, "secret", inverse=True)["doc_id", "text"])
        == original
    )
    assert (
        rows(pseudonymize(pseudonymized_df, "another", inverse=True)["doc_id", "text"])[
            0
        ]
        != original[0]
    )


def test_feistel_network_is_a_permutation(spark):
    symbols = expr("array(id % 7, id div 7 % 10, id div 70)")
    permuted = permute(symbols, lit([7, 10, 3]), lit("tweak"), "secret")
    pairs = rows(spark.range(210).select(symbols, permuted))
    assert sorted(after for _, after in pairs) == [before for before, _ in pairs]
    assert sum(before == after for before, after in pairs) < 10


def test_report_counts_by_pii_type_without_python_udfs_or_shuffle(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, documents=[(1, "a@example.com b@example.com 192.0.2.1"), (2,)]
    )
    report_df = pseudonymized_documents(spark, corpus)
    assert rows(report_df["doc_id", "n_replaced", "n_email", "n_ip"]) == [
        (1, 3, 2, 1),
        (2, 0, 0, 0),
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))


def test_iban_match_uses_country_specific_length(spark):
    # Synthetic IBANs with valid check digits.
    cases = [
        ("BE68 5390 0754 7034", " 100 euros"),
        ("BE68539007547034", " 2024"),
        ("AT61 1904 3002 3457 3201", " BANK"),
        ("SC18 SSCB 1101 0000 0000 0000 1497 USD", " today"),
    ]
    docs_df = make_corpus_df(spark, enumerate(iban + suffix for iban, suffix in cases))
    actual = rows(pseudonymize(docs_df, "made-up secret").select("doc_id", "text"))
    for (iban, suffix), (_, text) in zip(cases, actual, strict=True):
        pseudonym = text[: len(iban)].replace(" ", "")
        assert text[len(iban) :] == suffix
        assert pseudonym != iban.replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in pseudonym[4:] + pseudonym[:4]))
            % 97
            == 1
        )
