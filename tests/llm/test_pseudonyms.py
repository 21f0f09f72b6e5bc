"""Tests for format-preserving, consistent and reversible pseudonymization. All keys and PII values are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from musterbook.llm import queries
from musterbook.llm.feistel import FeistelCipher
from musterbook.llm.pseudonyms import pseudonymize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import sample_folder

SECRET_KEY = "made-up key"

PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "5500 0000 0000 0004",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.1", "10.255.99.100"],
    "date": ["2024-02-29", "29.02.2024", "29/02/2024", "1900-01-01", "2099-12-31"],
    "phone": [
        "+1 (212) 555-0142",
        "212-555-0142",
        "+12125550142",
        "+1 (013) 555-0142",
        "+44 20 7946 0958",
    ],
    "email": [
        "Jo.Doe-42@mail.example.com",
        "jo.doe-42@MAIL.example.com",
        "2125550142@example.org",
    ],
}


def rewrite(spark, texts, key=SECRET_KEY, **options):
    return sorted(pseudonymize(create_corpus(spark, texts), key, **options).collect())


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    rows = rewrite(spark, [f"See: {value}." for _, value in samples])
    assert [[match.kind for match in row.pseudonyms] for row in rows] == [
        [kind] for kind, _ in samples
    ]
    assert all(row.text == f"See: {row.pseudonyms[0].value}." for row in rows)
    return {value: row.pseudonyms[0].value for (_, value), row in zip(samples, rows)}


def test_feistel_cipher_is_invertible_permutation_of_domain(spark):
    radices = lit([7, 1, 10, 3])
    domain_df = spark.range(210).select(
        expr("array(id div 30, 0, id div 3 % 10, id % 3)").alias("old")
    )
    encrypted_df = domain_df.withColumn(
        "new", FeistelCipher(SECRET_KEY)(col("old"), radices, "tweak")
    )
    rows = encrypted_df.withColumn(
        "back", FeistelCipher(SECRET_KEY, inverse=True)(col("new"), radices, "tweak")
    ).collect()
    assert (
        sorted(row.new for row in rows)
        == [row.old for row in rows]
        == [row.back for row in rows]
    )
    assert sum(row.new == row.old for row in rows) < 8


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    assert all(
        original != pseudonym and shape(original) == shape(pseudonym)
        for original, pseudonym in pseudonyms.items()
    )
    assert all(
        passes_luhn(extract_digits(pseudonyms[card])) for card in PII_SAMPLES["card"]
    )
    for iban in (
        pseudonyms[original].replace(" ", "") for original in PII_SAMPLES["iban"]
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms[ssn])
        for ssn in PII_SAMPLES["ssn"]
    )
    assert all(
        str(IPv4Address(pseudonyms[ip])) == pseudonyms[ip] for ip in PII_SAMPLES["ip"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "29/02/2024": "%d/%m/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[original], fmt)
                for original, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        len(
            {
                extract_digits(pseudonyms[phone])[-10:]
                for phone in PII_SAMPLES["phone"][:3]
            }
        )
        == 1
    )
    assert len({pseudonyms[email].lower() for email in PII_SAMPLES["email"][:2]}) == 1


def test_adjacent_values_are_replaced_and_restored_only_with_correct_key(
    spark, pseudonyms
):
    text = (
        "😀 "
        + ", ".join(pseudonyms)
        + " +1 (212) 555-0142 4111111111111111 192.0.2.1 2024-02-29T10:00"
    )
    (row,) = rewrite(spark, [text])
    assert (
        row.text.startswith("😀 " + ", ".join(pseudonyms.values()))
        and len(row.pseudonyms) == len(pseudonyms) + 4
    )
    assert rewrite(spark, [row.text], restore=True)[0].text == text
    assert rewrite(spark, [row.text], key="another", restore=True)[0].text != text


def test_date_pseudonyms_are_permutation_of_supported_range(spark):
    dates_df = spark.range(0, 73_049, 1, 4).select(
        expr("string(date '1900-01-01' + int(id))").alias("text")
    )
    summary_df = pseudonymize(dates_df, SECRET_KEY).agg(
        count_distinct("text"), F.min("text"), F.max("text")
    )
    assert summary_df.first() == (73_049, "1900-01-01", "2099-12-31")


def test_day_first_and_month_first_slash_dates_round_trip_without_collisions(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 29)]
    texts = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    (row,) = rewrite(spark, [" ".join(texts)])
    assert len(row.pseudonyms) == len(set(row.text.split())) == len(texts)
    assert rewrite(spark, [row.text], restore=True)[0].text.split() == texts


def test_grouped_iban_match_uses_country_specific_length(spark):
    iban = "BE68 5390 0754 7034"
    alphanumeric_iban = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"
    suffixes = ["", " 2024", " BANK", " 250 EUR"]
    *rows, alphanumeric_row = rewrite(
        spark, [*(iban + suffix for suffix in suffixes), alphanumeric_iban]
    )
    assert rows[0].text != iban and [row.text for row in rows] == [
        rows[0].text + suffix for suffix in suffixes
    ]
    assert alphanumeric_row.text != alphanumeric_iban and shape(
        alphanumeric_row.text
    ) == shape(alphanumeric_iban)


def test_card_match_excludes_adjacent_years(spark, pseudonyms):
    card = "5500 0000 0000 0004"
    templates = ["since 2024 {}", "2023 2024 {}", "1999 {} 2031"]
    rows = rewrite(spark, [template.format(card) for template in templates])
    assert [row.text for row in rows] == [
        template.format(pseudonyms[card]) for template in templates
    ]
    year_sequences = [
        " ".join(map(str, range(start_year, start_year + 4)))
        for start_year in range(2000, 2060)
    ]
    assert any(passes_luhn(extract_digits(text)) for text in year_sequences)
    assert [row.text for row in rewrite(spark, year_sequences)] == year_sequences


def test_cards_followed_by_year_keep_network_prefix_and_round_trip(spark):
    card_numbers = filter(
        passes_luhn, map(str, range(2221_0000_0000_0000, 2221_0000_0000_1000))
    )
    texts = [" ".join(re.findall("....", number)) + " 2031" for number in card_numbers]
    pseudonymized_texts = [row.text for row in rewrite(spark, texts)]
    assert all(
        text.startswith("22") and text not in texts for text in pseudonymized_texts
    )
    assert [
        row.text for row in rewrite(spark, pseudonymized_texts, restore=True)
    ] == texts


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB82WEST12345698765433",
        "666-12-3456",
        "123-00-4567",
        "256.1.1.1",
        "01.2.3.4",
    ]
    texts += [
        "1.2.3.4.5",
        "2023-02-29",
        "1899-12-31",
        "x2024-02-29",
        "112-555-0142",
        "a@b",
        "version 2.0.",
        "",
        None,
    ]
    assert [(row.text, row.pseudonyms) for row in rewrite(spark, texts)] == [
        (text, []) for text in texts
    ]
    assert rewrite(spark, ["2024-02-29"], kinds=["card"])[0].text == "2024-02-29"


def test_handles_long_texts_conflicting_columns_and_empty_input(spark, pseudonyms):
    filler = generate_text(1, 200_000) + " " + "7" * 50_000 + " " + "a." * 50_000 + " "
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, filler + "192.0.2.1 " * 500)] * 2),
        "Pseudonyms",
    )
    result_df = pseudonymize(docs_df, SECRET_KEY)
    assert_conflicting_columns_preserved(result_df)
    assert [row.text for row in result_df.collect()] == [
        filler + f"{pseudonyms['192.0.2.1']} " * 500
    ] * 2
    assert pseudonymize(create_corpus(spark, []), SECRET_KEY).collect() == []


def test_replaces_only_pii_in_sample_data(spark):
    source = sample_folder("sf0.01")
    pii_pattern = re.compile(
        r"\S+@\S+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    texts = dict(
        queries.read_table(spark, source, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.pii_pseudonyms(spark, source)
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for row in result_df.collect():
        candidates = pii_pattern.findall(texts[row.doc_id])
        pii_values = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and all(
            (value in row.text) != (value in pii_values) for value in candidates
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
