"""Tests for column expressions against pure-Python equivalents and hand-computed cases."""

import json
import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.functions import salary, text
from offerloom.functions.columns import (
    parse_json_object,
    try_parse_number,
    sql_string_literal,
)
from offerloom.functions.dates import is_on_days, parse_iso_time, to_utc_date
from offerloom.sources.inputs import create_local_frame
from tests.support import records, parse_utc

ALPHABET = "aZ09 '\"-,.\\\r\n\t\x01\x7f\x85 \u3000éÉœÅǻệ\u0301\u0302’🚀歓"


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_local_frame(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row["result"]
        for row in records(df.select("place", expression.alias("result")), "place")
    ]


@settings(max_examples=10)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=20, max_size=40))
def test_text_cleaning_matches_python_reference(spark, texts):
    def tokenize(value: str) -> list[str]:
        decomposed = unicodedata.normalize("NFD", value.lower())
        return re.findall(
            "[a-z]{2,}",
            "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            ),
        )

    assert evaluate(spark, text.tokenize_words("value"), texts) == [
        tokenize(value) for value in texts
    ]
    normalized = [
        re.sub(r"[\s\x00-\x1f\x7f]+", " ", value).strip(" ") for value in texts
    ]
    assert evaluate(spark, text.squeezed("value"), texts) == normalized
    filtered = [re.sub("[^a-z]+", " ", value).strip() for value in texts]
    assert (
        evaluate(spark, text.keep_characters(F.col("value"), "a-z"), texts) == filtered
    )


def test_accent_mapping_covers_all_unicode():
    lowercase_chars = {
        letter
        for code in range(0x80, 0x110000)
        for letter in chr(code).lower()
        if not letter.isascii()
    }
    assert {
        c for c in lowercase_chars if "a" <= unicodedata.normalize("NFD", c)[0] <= "z"
    } == set(text.BASE_LETTERS)


def test_try_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0}
    invalid = ["1,5", "", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", None]
    assert evaluate(spark, try_parse_number("value"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_iso_time_defaults_to_utc_without_offset(spark):
    valid = [
        "2025-03-09T12:00:00Z",
        "2025-03-09 12:00:00",
        "2025-03-09T14:00:00+02:00",
        "2025-03-09T11:00-0100",
    ]
    invalid = [
        "2025-02-30T00:00:00",
        "2025-03-09T25:00:00",
        "hier",
        "now",
        "2025",
        "",
        None,
    ]
    assert evaluate(spark, parse_iso_time("value"), valid + invalid) == [
        parse_utc("2025-03-09T12:00")
    ] * 4 + [None] * len(invalid)


def test_date_functions_use_utc_day_boundaries(spark):
    timestamps = [
        parse_utc("1969-12-31T23:59:59.999999"),
        parse_utc("2025-07-01T00:00"),
        parse_utc("2025-07-02T23:59"),
        parse_utc("2025-07-03T01:00"),
    ]
    assert evaluate(spark, to_utc_date("value"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    nonconsecutive_days_filter = is_on_days(
        "value", [date(2025, 7, 3), date(2025, 7, 1)]
    )
    assert evaluate(spark, nonconsecutive_days_filter, timestamps, "timestamp") == [
        False,
        True,
        False,
        True,
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    # The malformed records are synthetic test data.
    valid = ['{"id": "1"}', ' {"id": 1, "other": [{}]}\n', '{"id": "0", "id": "1"}']
    malformed = [
        '{"id": "1"} x',
        '{"id": "1"}}',
        '{"id": "1"}]}',
        '{"id": "1"},{}',
        '{"id": "1",}',
        '{"id": "1", "a": NaN}',
    ]
    malformed += [
        '{"id": "1", "a": "\\q"}',
        '{"id": "1", "a": "cut',
        '[{"id": "1"}]',
        '"text"',
        "3",
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        spark, parse_json_object("value", "struct<id: string>"), valid + malformed
    )
    assert parsed == [{"id": str(json.loads(value)["id"])} for value in valid] + [
        None
    ] * len(malformed)


@pytest.mark.parametrize(
    "value", ["", "it's", "a\\b", "${spark.app.name}", "{0}", "é🚀\n"]
)
def test_sql_string_literal_round_trips(spark, value):
    assert evaluate(spark, F.expr(sql_string_literal(value)), [None]) == [value]


@pytest.mark.parametrize(
    ("wording", "lenient", "strict", "yearly"),
    [
        (
            "Mensuel de 1800,50 Euros à 2000,00 Euros sur 13 mois",
            [1800.5, 2000],
            [1800.5, None],
            23406.5,
        ),
        ("Horaire de 12.00 a 13.00 Euros", [13, 13], [12, 13], 21840),
        ("Horaire ou Annuel de 10.0 Euros", [10, 10], [10, None], 10),
        ("Annuel : 30000 € brut", [30000, 30000], [None, None], None),
        ("À convenir", [None, None], [None, None], None),
    ],
)
def test_parses_salary_text(spark, wording, lenient, strict, yearly):
    value = F.col("value")
    parsed_col = F.array(
        *salary.parse_range_lenient(value),
        *salary.parse_range_strict(value),
        salary.parse_annual_salary(value),
    )
    assert evaluate(spark, parsed_col, [wording]) == [[*lenient, *strict, yearly]]
