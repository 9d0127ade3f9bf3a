"""Tests for parsing string cells. All malformed values are synthetic."""

import math
import re
from datetime import date, datetime
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowcast.functions import cells


def parse_texts(table, parser, texts):
    df = table("text string", [(text,) for text in texts])
    return dict(df.select("text", parser(F.col("text"))).collect())


def generate_typos(text, alphabet):
    """Return all variants of ``text`` with up to two characters replaced from ``alphabet``."""
    return {
        text[:i] + first + text[i + 1 : j] + second + text[j + 1 :]
        for i, j in combinations(range(len(text)), 2)
        for first, second in product(alphabet + text[i], alphabet + text[j])
    }


def test_parse_number_accepts_sign_fraction_exponent_and_padding(table):
    expected = {
        "+12": 12,
        "12.": 12,
        ".5": 0.5,
        "1.2E+01": 12,
        "-3": -3,
        "\u00a0 7\t": 7,
    }
    assert parse_texts(table, cells.parse_number, expected) == expected


def test_parse_number_is_stricter_than_cast(table):
    texts = [
        "12d",
        "5f",
        "1,200",
        "inf",
        "-Infinity",
        "NaN",
        "0x1p3",
        "1e999",
        "-",
        "",
        "\x017",
    ]
    assert parse_texts(table, cells.parse_number, [*texts, None]) == dict.fromkeys(
        [*texts, None]
    )


def test_parse_number_normalizes_negative_zero(table):
    assert (
        math.copysign(1, parse_texts(table, cells.parse_number, ["-0.0"])["-0.0"]) == 1
    )


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789+-.eE df,\n\u00a0", max_size=6), min_size=30, max_size=60
    )
)
def test_parse_number_matches_python_float(table, texts):
    def parse_reference(text):
        try:
            number = float(text)
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert parse_texts(table, cells.parse_number, texts) == {
        text: parse_reference(text) for text in texts
    }


def test_mistyped_numbers_parse_only_if_valid_decimals(table):
    def parse_reference(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    seed_texts = ("12", "0.125", "1.5e1", "0x1p3")
    texts = set().union(
        *(generate_typos(text, "01+-.edfxp_, \x01\u0663") for text in seed_texts)
    )
    assert parse_texts(table, cells.parse_number, texts) == {
        text: parse_reference(text) for text in texts
    }


def test_mistyped_ship_times_parse_only_if_valid_timestamps(table):
    def parse_reference(text):
        iso_text = re.sub(r"^(..)/(..)/(....)$", r"\3-\1-\2", text.strip())
        try:
            is_complete = re.fullmatch(
                r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", iso_text
            )
            return datetime.fromisoformat(iso_text) if is_complete else None
        except ValueError:
            return None

    seed_texts = ("2024-11-12", "2024-11-12 10:11:12", "11/12/2024")
    texts = set().union(
        *(generate_typos(text, "019+-.:/ TZ\x01") for text in seed_texts)
    )
    assert parse_texts(table, cells.parse_ship_time, texts) == {
        text: parse_reference(text) for text in texts
    }


def test_parse_ship_time_accepts_all_supported_formats(table):
    expected = {
        "2024-03-04": datetime(2024, 3, 4),
        "03/04/2024": datetime(2024, 3, 4),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "\u2003 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
    }
    assert parse_texts(table, cells.parse_ship_time, expected) == expected


def test_parse_ship_time_returns_null_for_invalid_or_partial_timestamps(table):
    texts = [
        *(
            "2023-02-29",
            "13/01/2024",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "0000-01-01",
        ),
        *(
            "2024-1-5",
            "2024",
            "1/5/2024",
            "2024-01-01T10:00:00Z",
            "2024-01-01 10:00",
            "today",
        ),
    ]
    assert parse_texts(table, cells.parse_ship_time, texts) == dict.fromkeys(texts)


def test_parse_iso_date_requires_valid_date_in_exact_format(table):
    rejected = dict.fromkeys(
        [" 2024-01-01", "2024-01-01\n", "2024-01-01 00:00:00", "2024-02-30"]
    )
    expected = {"2024-01-01": date(2024, 1, 1)} | rejected
    assert parse_texts(table, cells.parse_iso_date, expected) == expected


def test_parse_key_trims_and_uppercases(table):
    expected = {"café & tea": "CAFÉ & TEA", "\u00a0a b\t": "A B", "é": "É", "~x ": "~X"}
    expected[" \u3000"] = ""
    assert parse_texts(table, cells.parse_key, expected) == expected


def test_parse_key_returns_null_only_for_exact_null_tokens(table):
    expected = dict.fromkeys(cells.NULL_TOKENS) | {
        " NA": "NA",
        "Nan": "NAN",
        "none": "NONE",
    }
    assert parse_texts(table, cells.parse_key, expected) == expected


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    all_characters = "".join(map(chr, range(0x3100)))
    assert set(cells.WHITESPACE) == set(re.findall(r"\s", all_characters)) - set(
        separators
    )


def test_column_escapes_dots_and_backticks(table):
    df = table("a int", [(1,)]).toDF("no. `1`")
    assert df.select(cells.column("no. `1`")).first()[0] == 1
