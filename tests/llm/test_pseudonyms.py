"""Tests for keyed pseudonymisation. All PII and keys are synthetic."""

import datetime
import re
from ipaddress import IPv6Address

import pytest
from pyspark.sql.functions import lit

from barloom.llm import jobs
from barloom.llm.feistel import FeistelCipher
from barloom.llm.pseudonyms import pseudonymise
from tests.llm.texts import BLANK_TEXTS, document, numbered
from tests.support import assert_rows_equal

PII_VALUES = {
    "Made.Up.67@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "203.0.113.25": "ip",
    "2001:db8:85a3::8A2E:370:7334": "ip",
    "219-09-9999": "ssn",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "31/12/1999": "date",
    "3/4/1985": "date",
    "7 September 1961": "date",
    "March 3, 1985": "date",
    "09-DEC-2004": "date",
    "+1 (414) 555-0134": "phone",
    "+49 30 1234 5678": "phone",
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "DE00370400440532013000",
    "300.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "666-12-3456",
    "v2.0",
]
INVALID_PII_VALUES += [
    "31/13/1999",
    "February 30, 2001",
    "March 1985",
    "items[1::2]",
    "2001:db8::1::2",
    "2021:03:10",
]


def pseudonymise_texts(
    frame, texts: list[str], key: str = "key", **options
) -> list[str]:
    return [
        row.text
        for row in sorted(
            pseudonymise(frame(numbered(texts)), key, **options).collect()
        )
    ]


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 997, 1024])
def test_feistel_cipher_is_an_invertible_permutation(size):
    outputs = [
        FeistelCipher(b"key").permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size))
    assert [
        FeistelCipher(b"key", inverse=True).permute(value, size, "tweak")
        for value in outputs
    ] == list(range(size))


def test_pseudonyms_are_valid_format_preserving_and_reversible(frame):
    docs = frame(numbered([f"😀 {' and '.join(PII_VALUES)}."]))
    masked = pseudonymise(docs, "key")
    row = masked.first()
    pseudonyms = [row.text[span.start : span.end] for span in row.replaced]
    assert [span.kind for span in row.replaced] == list(PII_VALUES.values())
    assert list(map(shape, pseudonyms)) == list(map(shape, PII_VALUES))
    assert not set(pseudonyms) & set(PII_VALUES)
    assert_rows_equal(
        pseudonymise(masked, "key", restore=True), [(*docs.first(), row.replaced)]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    frame,
):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (414) 555-0134",
        "414.555.0134",
        "1999-12-31",
        "12/31/1999",
    ]
    card, dashed_card, phone, local_phone, date, us_date = (
        re.sub(r"\D", "", text) for text in pseudonymise_texts(frame, texts)
    )
    assert (card, phone, date) == (
        dashed_card,
        f"1{local_phone}",
        us_date[4:] + us_date[:4],
    )
    assert pseudonymise_texts(frame, texts, "another key")[0] != card


@pytest.mark.parametrize(
    "notation",
    ["{0:%d/%m/%Y}", "{0.month}/{0.day}/{0.year}", "{0:%B} {0.day}, {0.year}"],
)
def test_date_pseudonyms_do_not_collide_within_a_format(frame, notation):
    dates = [
        notation.format(datetime.date(2000, 1, 1) + datetime.timedelta(days))
        for days in range(366)
    ]
    pseudonyms = pseudonymise_texts(frame, dates)
    assert len(set(pseudonyms)) == len(dates)
    assert sum(map(str.__eq__, pseudonyms, dates)) <= 1
    assert pseudonymise_texts(frame, pseudonyms, restore=True) == dates


def test_compressed_and_exploded_ipv6_addresses_share_a_pseudonym(frame):
    address = IPv6Address("2001:db8::a0:1f")
    compressed, exploded = map(
        IPv6Address, pseudonymise_texts(frame, [address.compressed, address.exploded])
    )
    assert compressed == exploded != address


def test_skips_invalid_values_and_unselected_kinds_and_rejects_empty_key(frame):
    assert pseudonymise_texts(frame, INVALID_PII_VALUES) == INVALID_PII_VALUES
    assert pseudonymise_texts(frame, ["2020-02-29"], kinds=["card"]) == ["2020-02-29"]
    with pytest.raises(ValueError, match="key"):
        pseudonymise(frame([]), "")


def test_handles_edge_case_duplicate_and_long_rows_with_conflicting_column(frame):
    ip, long_text = "203.0.113.25", "word " * 200_000
    (pseudonym,) = pseudonymise_texts(frame, [ip])

    def build_rows(value: str) -> list[tuple]:
        return [
            *numbered([*BLANK_TEXTS, long_text + value]),
            *[document(None, value, None, None)] * 2,
        ]

    masked = pseudonymise(frame(build_rows(ip)).withColumn("replaced", lit(1)), "key")
    assert_rows_equal(masked.drop("replaced"), build_rows(pseudonym))


def test_job_uses_environment_key_or_derives_one_from_corpus(
    spark, frame, corpus, monkeypatch
):
    data_dir = corpus(documents=numbered(["203.0.113.25"]))
    monkeypatch.delenv(jobs.KEY_ENV_VAR, raising=False)
    first, second = (
        jobs.pseudonymised_texts(spark, data_dir).first() for _ in range(2)
    )
    assert first == second
    assert (first.n_ip, first.spans) == (1, "ip:0:12")
    assert jobs.pseudonymised_texts(spark, corpus()).isEmpty()
    monkeypatch.setenv(jobs.KEY_ENV_VAR, "key")
    assert (
        [jobs.pseudonymised_texts(spark, data_dir).first().text]
        == pseudonymise_texts(frame, ["203.0.113.25"])
        != [first.text]
    )
