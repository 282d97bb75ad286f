"""Replacing personal data by pseudonyms of the same format, with built-in expressions only.

A value is found by its shape, validated, and permuted under a key among the valid values of its
kind: a card number stays a card number with a right check digit, and a date stays a date.
Separators and length are kept. Equal values get equal pseudonyms in all documents, however they
are punctuated, without a lookup table or a shuffle. Whoever has the key can restore the originals.
A date in a layout that not every day fits, such as 3/7/1984, is linked only within that layout.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    instr,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from moodmill.llm.feistel import FeistelCipher
from moodmill.llm.frames import expand_struct, let

Permutation = Callable[[Column, Column], Column]

# The 73,049 days of the years 1900 to 2099, as a product of two radices.
EPOCH_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)
MONTHS = 12
# Over a fifth of all days fit any layout, so a walk of this length ends on one but for odds of 1e-27.
DATE_WALK_STEPS = 256

# US social security numbers have an area of 1 to 899 but not 666, a group from 1 and a serial from 1.
SSN_RADICES = (898, 99, 9999)
UNISSUED_AREA = 666

NATIONAL_PHONE_DIGITS = 10

# A character of a mailbox name is permuted within the alphabet that has it; any other stays.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


def _parts(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _parts(value, "[0-9]").cast("array<int>")


def _replace_matches(value: Column, pattern: str, parts: Column) -> Column:
    """The value with its matches of a pattern replaced by ``parts`` in turn."""
    pieces = zip_with(
        split(value, pattern),
        parts.cast("array<string>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(pieces, "")


def _permute_digits(value: Column, permute: Permutation) -> Column:
    digits = _extract_digits(value)
    return _replace_matches(
        value, "[0-9]", permute(digits, array_repeat(lit(10), size(digits)))
    )


def _luhn_digit(body: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = aggregate(
        transform(reverse(_extract_digits(body)), term), lit(0), lambda a, b: a + b
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymise_card(value: Column, permute: Permutation) -> Column:
    body = left(value, length(value) - 1)
    pseudonym = let(
        _permute_digits(body, permute), lambda new: concat(new, _luhn_digit(new))
    )
    return when(value.endswith(_luhn_digit(body)), pseudonym)


def _pseudonymise_iban(value: Column, permute: Permutation) -> Column:
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def with_check_digits(number: Column) -> Column:
        symbols = _parts(concat(number, country, lit("00")), "[0-9A-Z]")
        values = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
        rest = aggregate(
            values,
            lit(0),
            lambda so_far, n: (so_far * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, format_string("%02d", 98 - rest), number)

    return when(
        value == with_check_digits(account),
        let(_permute_digits(account, permute), with_check_digits),
    )


def _pseudonymise_ssn(value: Column, permute: Permutation) -> Column:
    area, group, serial = (split(value, "-")[place].cast("int") for place in range(3))
    valid = (
        area.between(1, SSN_RADICES[0] + 1)
        & (area != UNISSUED_AREA)
        & (group > 0)
        & (serial > 0)
    )
    symbols = array(
        area - 1 - (area > UNISSUED_AREA).cast("int"), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= UNISSUED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return when(valid, let(permute(symbols, lit(list(SSN_RADICES))), written))


def _pseudonymise_ipv4(value: Column, permute: Permutation) -> Column:
    """Each octet stays among those that are written with as many digits, padded or not."""

    def least(octet: Column) -> Column:
        return (
            when(octet.rlike("^[1-9]..$"), 100)
            .when(octet.rlike("^[1-9].$"), 10)
            .otherwise(0)
        )

    def beyond(octet: Column) -> Column:
        return (
            when(octet.rlike("^[1-9]..$"), 256)
            .when(octet.rlike("^([1-9]|0.).$"), 100)
            .otherwise(10)
        )

    octets = split(value, r"\.")
    offsets = transform(octets, lambda octet: octet.cast("int") - least(octet))
    moved = permute(
        offsets, transform(octets, lambda octet: beyond(octet) - least(octet))
    )
    written = zip_with(
        octets,
        moved,
        lambda old, new: lpad((least(old) + new).cast("string"), length(old), "0"),
    )
    return when(array_max(octets.cast("array<int>")) <= 255, array_join(written, "."))


def _pseudonymise_date(value: Column, permute: Permutation) -> Column:
    """Unless the year leads, dates with dots have the day first, and those with slashes the month if it can be one."""
    numbers = _parts(value, "[0-9]+")
    year_first = value.rlike("^[0-9]{4}")
    told_by_day = ~year_first & value.contains("/") & (numbers[0].cast("int") > MONTHS)
    order = (
        when(year_first, "ymd")
        .when(value.contains(".") | told_by_day, "dmy")
        .otherwise("mdy")
    )
    year, month, day = (numbers[instr(order, letter) - 1] for letter in "ymd")
    layout = struct(
        F.pow(10, length(month)).alias("months_below"),
        F.pow(10, length(day)).alias("days_below"),
        when(told_by_day, MONTHS).otherwise(0).alias("days_above"),
    )

    def written(new: Column) -> Column:
        def number(letter: Column, old: Column) -> Column:
            chosen = (
                when(letter == "y", F.year(new))
                .when(letter == "m", F.month(new))
                .otherwise(F.day(new))
            )
            return lpad(chosen.cast("string"), length(old), "0")

        return _replace_matches(
            value, "[0-9]+", zip_with(_parts(order, "."), numbers, number)
        )

    date = concat_ws("-", year, month, day).try_cast("date")
    in_range = datediff(date, lit(EPOCH_DATE)).between(0, math.prod(DAY_RADICES) - 1)
    return when(
        in_range, let(let(layout, partial(_cycle_walk_date, date, permute)), written)
    )


def _cycle_walk_date(start: Column, permute: Permutation, layout: Column) -> Column:
    """Cycle walking (Black and Rogaway, 2002): permute the date again until it can be written in the same layout."""
    first, (periods, days) = lit(EPOCH_DATE).cast("date"), DAY_RADICES

    def step(date: Column, number: Column) -> Column:
        day_fits = (F.day(date) > layout["days_above"]) & (
            F.day(date) < layout["days_below"]
        )
        arrived = (number > 1) & day_fits & (F.month(date) < layout["months_below"])
        offset = datediff(date, first)
        moved = permute(
            array(floor(offset / days), offset % days), lit([periods, days])
        )
        return when(arrived, date).otherwise(
            let(moved, lambda new: date_add(first, new[0] * days + new[1]))
        )

    return aggregate(sequence(lit(1), lit(DATE_WALK_STEPS)), start, step)


def _pseudonymise_phone(value: Column, permute: Permutation) -> Column:
    """Only the last digits change, so a number stays linked with and without its country code."""
    prefix = regexp_extract(
        value, rf"^(\+[0-9].*?|)(?:[^0-9]*[0-9]){{1,{NATIONAL_PHONE_DIGITS}}}$", 1
    )
    return concat(prefix, _permute_digits(substr(value, length(prefix) + 1), permute))


def _pseudonymise_email(value: Column, permute: Permutation) -> Column:
    """The mailbox name changes and the domain stays."""

    def alphabet_of(character: Column) -> Column:
        having = F.filter(
            lit(list(ALPHABETS)), lambda alphabet: alphabet.contains(character)
        )
        return coalesce(get(having, 0), character)

    characters = _parts(substring_index(value, "@", 1), ".")

    def renamed(alphabets: Column) -> Column:
        places = zip_with(
            characters,
            alphabets,
            lambda character, alphabet: position(character, alphabet) - 1,
        )
        moved = permute(places, transform(alphabets, lambda alphabet: length(alphabet)))
        return array_join(
            zip_with(
                alphabets, moved, lambda alphabet, at: substring(alphabet, at + 1, 1)
            ),
            "",
        )

    return concat_ws(
        "@",
        let(transform(characters, alphabet_of), renamed),
        substring_index(value, "@", -1),
    )


@dataclass(frozen=True)
class PiiType:
    """A kind of personal data: its shape, and its pseudonym, which is null for a value that is not valid."""

    name: str
    shape: str
    pseudonym: Callable[[Column, Permutation], Column]


MAILBOX_CHARACTER = r"[\p{L}\p{N}._%+-]"
EMAIL = PiiType(
    "email",
    rf"{MAILBOX_CHARACTER}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++){{1,8}}",
    _pseudonymise_email,
)
NUMERIC_PII_TYPES = (
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}",
        _pseudonymise_date,
    ),
    PiiType("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        _pseudonymise_phone,
    ),
)
PII_TYPES = (EMAIL, *NUMERIC_PII_TYPES)

# A number must not be part of a longer number or word, though a time of day may follow it.
NUMERIC_PII_PATTERN = rf"(?=[\dA-Z+(])(?<!\w)(?<!\d[.-])(?:{'|'.join(kind.shape for kind in NUMERIC_PII_TYPES)})(?!(?!T\d)\w|[.-]\d)"
PII_PATTERN = rf"(?<!{MAILBOX_CHARACTER}){EMAIL.shape}|{NUMERIC_PII_PATTERN}"
REPLACEMENTS_TYPE = "array<struct<kind: string, value: string>>"


def pseudonymise_text(text: Column, key: str) -> Column:
    """A struct of the new ``text`` and its ``replacements``: each value's ``kind`` and pseudonym, in order.

    Values that fail validation, such as a wrong check digit or 30 February, stay as they are. Texts
    of any length are taken whole; a null text stays null and has no replacements. The key is a
    literal of the query plan, so guard plans and event logs as you guard the key.
    """
    return _replace_pii(text, FeistelCipher(key))


def restored(text: Column, key: str) -> Column:
    """The original of a text that was pseudonymised with this key."""
    return _replace_pii(text, FeistelCipher(key, backwards=True))["text"]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Per input row ``doc_id`` and the fields of ``pseudonymised``. Ids, null or repeated, are only handed on."""
    return docs.select(
        "doc_id", expand_struct(pseudonymise_text(col("text").cast("string"), key))
    )


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    def replacement(value: Column) -> Column:
        def outcome(name: str, new: Column) -> Column:
            return struct(
                when(new.isNotNull(), name).alias("kind"),
                coalesce(new, value).alias("value"),
            )

        def of_kind(kind: PiiType) -> Column:
            pseudonym = kind.pseudonym(value, partial(cipher.permute, domain=kind.name))
            return when(
                value.rlike(f"^(?:{kind.shape})$"),
                let(pseudonym, partial(outcome, kind.name)),
            )

        return coalesce(*map(of_kind, PII_TYPES))

    def applied(found: Column) -> Column:
        new_text = when(
            size(found) > 0, _replace_matches(text, PII_PATTERN, found["value"])
        ).otherwise(text)
        valid = F.filter(found, lambda each: each["kind"].isNotNull())
        return struct(new_text.alias("text"), valid.alias("replacements"))

    replacements = transform(_parts(text, PII_PATTERN), replacement)
    return let(
        when(text.rlike("[0-9@]"), replacements).otherwise(
            array().cast(REPLACEMENTS_TYPE)
        ),
        applied,
    )
