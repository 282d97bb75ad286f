"""Test format-preserving pseudonymisation. All numbers, dates, addresses and keys are synthetic test data."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, size

from moodmill.llm import queries
from moodmill.llm.feistel import FeistelCipher
from moodmill.llm.pseudonyms import pseudonymise, restored
from moodmill.llm.tables import read_documents
from moodmill.runtime import session_settings
from tests.comparing import bag
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

KEY = "made-up key"
_rng = random.Random(1)


def fill_random_digits(pattern):
    return re.sub("#", lambda _: str(_rng.randrange(10)), pattern)


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_mod_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def is_date(value):
    first_field = int(re.match(r"\d+", value)[0])
    slash_format = (
        "%Y/%m/%d"
        if first_field > 31
        else "%d/%m/%Y" if first_field > 12 else "%m/%d/%Y"
    )
    date_format = (
        "%d.%m.%Y" if "." in value else slash_format if "/" in value else "%Y-%m-%d"
    )
    return 1900 <= datetime.strptime(value, date_format).year <= 2099


VALIDATORS = {
    "card": passes_luhn,
    "iban": lambda value: passes_mod_97(value) and "02" <= value[2:4] <= "98",
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "date": is_date,
    "ipv4": lambda value: max(map(int, value.split("."))) <= 255,
    "phone": bool,
    "email": lambda value: value.endswith("@mail.example.org"),
}


def generate_candidate(kind):
    day = date(1900, 1, 1) + timedelta(
        _rng.choice([0, 73048, *(_rng.randrange(73049) for _ in range(9))])
    )
    templates = {
        "card": [
            "################",
            "#### #### #### ####",
            "####-######-#####",
            "#############",
        ],
        "iban": ["DE####################", "GB## WEST #### #### #### ##"],
        "ssn": ["###-##-####"],
        "date": [f"{day:%Y-%m-%d}", f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"],
        "ipv4": ["1##.##.#.2##", "0##.1#.#.#"],
        "phone": ["+1 (###) ###-####", "###-###-####", "+49 ### #######", "+########"],
        "email": ["Ann.Lee##@mail.example.org", "zoë_#+иван#@mail.example.org"],
    }
    return fill_random_digits(_rng.choice(templates[kind]))


def shape(value):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    ]


def pseudonymize_and_restore(spark, texts, key=KEY):
    pseudonymised_df = pseudonymise(create_documents_df(spark, enumerate(texts)), key)
    return sorted(
        pseudonymised_df.withColumn("restored", restored(col("text"), key)).collect()
    )


def test_feistel_cipher_permutes_entire_domain(spark):
    symbols = expr("array(id % 7, id div 7 % 3, id div 21)")
    radices = lit([7, 3, 10])
    permuted_df = spark.range(210).select(
        FeistelCipher(KEY).permute(symbols, radices, "x")
    )
    ciphertexts = [tuple(ciphertext) for (ciphertext,) in permuted_df.collect()]
    plaintexts = [(i % 7, i // 7 % 3, i // 21) for i in range(210)]
    assert sorted(ciphertexts) == sorted(plaintexts)
    assert (
        sum(
            ciphertext == plaintext
            for ciphertext, plaintext in zip(ciphertexts, plaintexts)
        )
        < 8
    )


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    values = sorted(
        {
            (kind, value)
            for kind in VALIDATORS
            for _ in range(900)
            if VALIDATORS[kind](value := generate_candidate(kind))
        }
    )
    rows = pseudonymize_and_restore(
        spark, [f"See {value}, please." for _, value in values]
    )
    assert {kind for kind, _ in values} == VALIDATORS.keys()
    for (kind, value), row in zip(values, rows):
        ((detected_kind, pseudonym),) = row.replacements
        assert (detected_kind, shape(pseudonym)) == (kind, shape(value))
        assert VALIDATORS[kind](pseudonym)
        assert (row.text, row.restored) == (
            f"See {pseudonym}, please.",
            f"See {value}, please.",
        )
    assert sum(row.text == row.restored for row in rows) <= 1


def test_unpadded_and_day_first_dates_preserve_format_and_round_trip(spark):
    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    templates = (
        "{0:%d/%m/%Y}",
        "{0:%Y/%m/%d}",
        "{0.month}/{0.day}/{0.year}",
        "{0.day}.{0.month}.{0.year}",
    )
    values = sorted({template.format(day) for day in days for template in templates})
    rows = pseudonymize_and_restore(spark, values)
    assert [row.restored for row in rows] == values
    assert all(
        is_date(row.text) and shape(row.text) == shape(row.restored) for row in rows
    )
    assert sum(row.text == row.restored for row in rows) <= 1


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (202) 555-0143",
        "202.555.0143",
        "1984-03-09",
        "09.03.1984",
    ]
    card, dashed_card, phone, dotted_phone, iso_date, german_date = (
        re.sub(r"\D", "", row.text) for row in pseudonymize_and_restore(spark, texts)
    )
    assert (card, phone, iso_date) == (
        dashed_card,
        f"1{dotted_phone}",
        german_date[4:] + german_date[2:4] + german_date[:2],
    )
    assert pseudonymize_and_restore(spark, texts[:1], "another key")[0].text != card


def test_invalid_pii_candidates_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "2023-02-29",
        "666-12-3456",
        "1.2.3.256",
        "1.2.3.4.5",
        "x4111111111111111",
        "a@b",
    ]
    texts += ["13/13/1984", "31/4/1984", "0.7.1984", "1.2.3000", "1984/2/30"]
    assert [
        (row.text, row.replacements) for row in pseudonymize_and_restore(spark, texts)
    ] == [(text, []) for text in texts]


def test_replaces_adjacent_values_at_end_of_long_text(spark):
    (row,) = pseudonymize_and_restore(
        spark,
        [f"{LONG_TEXT} +1 (202) 555-0143 10.0.0.7 2020-01-02T10:00 4111111111111111"],
    )
    assert [replacement.kind for replacement in row.replacements] == [
        "phone",
        "ipv4",
        "date",
        "card",
    ]
    assert row.text.startswith(LONG_TEXT) and len(row.text) == len(row.restored)


def test_query_uses_key_from_session_config(spark, small_dir):
    with session_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY}):
        result_df = queries.pseudonymised_documents(spark, small_dir)
    originals = bag(read_documents(spark, small_dir).select("doc_id", "text"))
    assert bag(result_df.select("doc_id", restored(col("text"), KEY))) == originals
    assert bag(result_df.select("doc_id", "text")) != originals
    assert not result_df.first().public_key


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert bag(
        pseudonymise(odd_docs, KEY).select("doc_id", "text", size("replacements"))
    ) == Counter((doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_ROWS)
    assert pseudonymise(no_docs, KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(no_docs, "")
