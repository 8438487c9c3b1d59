"""Test pseudonymisation with round trips and independent validation. All PII and secrets are synthetic."""

import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfcast.llm.feistel import permute
from shelfcast.llm.pseudonyms import pseudonymise, depseudonymise
from shelfcast.llm.queries import SAMPLE_SECRET, pseudonymised_documents
from shelfcast.llm.tables import load
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SECRET = "made up"
VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "18/11/1999",
    ],
    "email": [
        *("Jo.Doe-99@example.com", "jo.doe-99@Example.com", "éa.1@mail.example.org"),
        *("Иван.петров@example.com", "王小明@example.com", "İßςΣ7@example.com"),
    ],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ip_address": ["192.0.2.44", "203.0.113.255"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+44 20 7946 0958",
        "202 555 0143",
        "+33 (0)1 23 45 67 89",
    ],
    "ssn": ["123-45-6789", "899-99-9999"],
}
INVALID_PII = [
    "4111111111111112",
    "2023-02-30",
    "1850-01-01",
    "256.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "123-00-4567",
    "DE00370400440532013000",
    "x4111111111111111",
    "0.4111111111111111",
    "version 2.0",
    "@",
    "99999999999999999999999",
]
VALID_PII_VALUES = [value for values in VALID_PII.values() for value in values]
LONG_TEXT = "filler 1 " * 100_000 + VALID_PII_VALUES[0]
TEXTS = [
    *(f"See {value}, thanks." for value in VALID_PII_VALUES + INVALID_PII),
    " ".join(VALID_PII_VALUES[:5]),
    LONG_TEXT,
    "",
    None,
]


@pytest.fixture(scope="module")
def rows(spark) -> list[dict]:
    docs = documents(spark, [(None, text, text) for text in TEXTS + TEXTS[:1]])
    pseudonymised_df = pseudonymise(with_conflicting_columns(docs), SECRET)
    assert not uses_python_udf(pseudonymised_df)
    return collect_records(pseudonymised_df)


@pytest.fixture(scope="module")
def pseudonyms(rows) -> dict[str, str]:
    output_by_input = {row["source"]: row["text"] for row in rows}
    return {
        value: output_by_input[f"See {value}, thanks."]
        .removeprefix("See ")
        .removesuffix(", thanks.")
        for value in VALID_PII_VALUES
    }


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_feistel_permutation_is_invertible_and_key_dependent(spark):
    digits = expr("array(id % 7, id div 7 % 3, id div 21)")
    radices = lit([7, 3, 10])
    df = spark.range(210, numPartitions=1).select(digits.alias("plain"))
    df = df.withColumns(
        {key: permute(col("plain"), radices, lit(key)) for key in ("one", "two")}
    )
    rows = df.withColumn(
        "back", permute(col("one"), radices, lit("one"), inverse=True)
    ).collect()
    assert sorted(row.one for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.one in (row.two, row.plain) for row in rows) < 10


def test_replaces_only_valid_pii(rows, pseudonyms):
    row_by_input = {row["source"]: row for row in rows}
    assert len(rows) == len(TEXTS) + 1
    for kind, values in VALID_PII.items():
        assert [
            row_by_input[f"See {value}, thanks."]["pii_kinds"] for value in values
        ] == [[kind]] * len(values)
    assert all(pseudonym != original for original, pseudonym in pseudonyms.items())
    for text in [*(f"See {value}, thanks." for value in INVALID_PII), "", None]:
        assert (row_by_input[text]["text"], row_by_input[text]["pii_kinds"]) == (
            text,
            [],
        )
    assert row_by_input[" ".join(VALID_PII_VALUES[:5])]["text"] == " ".join(
        pseudonyms[value] for value in VALID_PII_VALUES[:5]
    )
    assert row_by_input[LONG_TEXT]["text"] == LONG_TEXT.replace(
        VALID_PII_VALUES[0], pseudonyms[VALID_PII_VALUES[0]]
    )
    assert_conflicting_columns_preserved(rows)


def test_pseudonyms_preserve_format_and_are_valid(pseudonyms):
    def get_char_classes(text):
        return [unicodedata.category(char) if char.isalnum() else char for char in text]

    assert all(
        get_char_classes(pseudonym) == get_char_classes(original)
        for original, pseudonym in pseudonyms.items()
        if not original.startswith("February")
    )
    for card in VALID_PII["card"]:
        reversed_digits = map(int, reversed(extract_digits(pseudonyms[card])))
        assert (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(reversed_digits)
            )
            % 10
            == 0
        )
    for iban in VALID_PII["iban"]:
        compact = pseudonyms[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    assert all(
        ipaddress.ip_address(pseudonyms[address]) for address in VALID_PII["ip_address"]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms[ssn])
        for ssn in VALID_PII["ssn"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    cards, phones, emails = (
        [pseudonyms[value] for value in VALID_PII[kind]]
        for kind in ("card", "phone", "email")
    )
    assert cards[0] == extract_digits(cards[1])
    assert extract_digits(phones[0]) == "1" + extract_digits(phones[1])
    assert phones[2].startswith("+44 ")
    assert emails[0].lower() == emails[1].lower()
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date_str], fmt)
                for date_str, fmt in zip(VALID_PII["date"], formats)
            }
        )
        == 1
    )


def test_adjacent_numbers_do_not_affect_pseudonyms(spark):
    rng = random.Random(0)

    def generate_digits(length: int) -> str:
        return "".join(rng.choices("0123456789", k=length))

    def is_valid_card(text: str) -> bool:
        luhn_terms = (
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(text))
        )
        return text[0] in "23456" and sum(luhn_terms) % 10 == 0

    cases = [
        ("exp 2024 ", "4111 1111 1111 1111", ""),
        ("pay ", "ES9121000418450200051332", " 50 EUR"),
    ]
    for _ in range(60):
        card, account = next(
            filter(is_valid_card, iter(lambda: generate_digits(16), None))
        ), generate_digits(20)
        iban = f"ES{98 - int(account + '142800') % 97:02}{account}"
        spaced_values = [" ".join(re.findall("....", value)) for value in (card, iban)]
        for value in (
            card,
            iban,
            *spaced_values,
            f"+44 20 {generate_digits(4)} {generate_digits(4)}",
            f"+34 {generate_digits(3)} {generate_digits(6)}",
        ):
            prefix, suffix = (generate_digits(rng.choice([2, 4])) for _ in range(2))
            # Skip ambiguous cases where the prefix also starts a valid card number.
            if len(prefix) < 4 or not is_valid_card(prefix + card[:12]):
                cases.append((f"no. {prefix} ", value, f" {suffix} units"))
    texts = {text for case in cases for text in (case[1], "".join(case))}
    pseudonymised_df = pseudonymise(
        documents(spark, [(None, text, text) for text in texts]), SECRET
    )
    output_by_input = {
        row["source"]: row["text"] for row in collect_records(pseudonymised_df)
    }
    for prefix, value, suffix in cases:
        assert (
            output_by_input[value] != value
            and output_by_input[prefix + value + suffix]
            == prefix + output_by_input[value] + suffix
        )


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    days = [date(1990, 1, 1) + timedelta(offset) for offset in range(3000)]
    date_strings = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    pseudonymised_text = (
        pseudonymise(documents(spark, [(1, ", ".join(date_strings))]), SECRET, ["date"])
        .first()
        .text
    )
    assert len(set(pseudonymised_text.split(", "))) == len(date_strings)
    assert depseudonymise(
        documents(spark, [(1, pseudonymised_text)]), SECRET, ["date"]
    ).first().text == ", ".join(date_strings)


def test_depseudonymise_restores_all_pii_kinds(spark, rows):
    restored_df = depseudonymise(
        documents(spark, [(None, row["text"], row["source"]) for row in rows]), SECRET
    )
    assert all(row["text"] == row["source"] for row in collect_records(restored_df))


def test_pseudonymised_documents_query_round_trips(spark, tiny_dir):
    with pytest.warns(UserWarning, match="anyone can restore"):
        pseudonymised_df = spark.createDataFrame(
            pseudonymised_documents(spark, tiny_dir).toArrow()
        )
    assert pseudonymised_df.filter("n_replaced > 0").count() > 0
    original_df = load(spark, tiny_dir, "documents").select("doc_id", "text")
    assert_same_rows(
        depseudonymise(pseudonymised_df, SAMPLE_SECRET).select("doc_id", "text"),
        original_df,
    )


def test_pii_kinds_are_configurable(spark):
    docs = documents(spark, [(1, "123-45-6789 192.0.2.44")])
    assert pseudonymise(docs, SECRET, ["ssn"]).first().text.endswith(" 192.0.2.44")
    assert pseudonymise(documents(spark, []), SECRET, ["ssn"]).collect() == []
    with pytest.raises(ValueError, match="kinds"):
        pseudonymise(docs, SECRET, ["passport"])
