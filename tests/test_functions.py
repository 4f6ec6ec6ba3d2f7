"""Tests that compare column expressions with plain Python reference results."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.building import record
from tillroll.functions.csv_records import split_record, parse_value
from tillroll.functions.draws import weighted_choice
from tillroll.functions.money import (
    rounded_amount,
    rounded_ratio,
    with_fixed_point_columns,
)
from tillroll.functions.text import format_for_display, extract_terms, fold_case, words


def evaluate(spark, values, schema: str, expression) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def round_to_hundredths(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_rounding_is_exact_and_half_away_from_zero(spark):
    pairs = [
        (dividend, divisor)
        for dividend in (*range(-30, 31), 201, 10**13 + 1)
        for divisor in (-8, -3, 2, 8, 200, 1000)
    ]
    schema = "top bigint, bottom bigint"
    assert evaluate(spark, pairs, schema, rounded_ratio("top", "bottom")) == [
        round_to_hundredths(Fraction(dividend, divisor)) for dividend, divisor in pairs
    ]
    assert evaluate(spark, pairs, schema, rounded_amount("top", per="bottom")) == [
        round_to_hundredths(Fraction(dividend, 100 * divisor))
        for dividend, divisor in pairs
    ]


def test_rounded_ratio_is_null_for_zero_divisor_or_null_input(spark):
    pairs = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate(
            spark, pairs, "top bigint, bottom bigint", rounded_ratio("top", "bottom")
        )
        == [None] * 3
    )


def test_amounts_convert_to_exact_cents(spark):
    rng = Random(1)
    cents = [*range(-300, 300), *(rng.randrange(-(10**14), 10**14) for _ in range(500))]
    prices_df = spark.createDataFrame(
        [(value / 100,) for value in cents], "price double"
    )
    assert [
        row.price_cents for row in with_fixed_point_columns(prices_df).collect()
    ] == cents


def test_split_record_round_trips_fields(spark):
    rng = Random(1)
    rows = [
        ["".join(rng.choices('a,"\\\r\n é😀', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    rows.append(["1", 'a "long" text,\n' * 20_000, ""])
    lines = [record(dict(enumerate(row))) for row in rows]
    assert evaluate(spark, lines, "line string", expr(split_record("line"))) == rows


def test_split_record_returns_null_for_invalid_quoting(spark):
    # These records are intentionally malformed.
    lines = [
        '1,"open',
        '1,ab"c',
        '1,"a"b',
        '1, "a"',
        '"a" ,1',
        "1,a\nb",
        "1,a\r",
        '"""',
    ]
    assert evaluate(spark, lines, "line string", expr(split_record("line"))) == [
        None
    ] * len(lines)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        ("string", {" 007 ": " 007 "}, [""]),
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "٣", "-"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1L", ""],
        ),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0},
            ["1.", ".5", "1,5", "$1", "1e3", "NaN", "1d", "9" * 400],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "2024-01-01T00", "0000-01-01"],
        ),
    ],
)
def test_parse_value_casts_strictly(spark, kind, accepted, refused):
    parsed = evaluate(
        spark, [*accepted, *refused], "text string", expr(parse_value("text", kind))
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_display_format_has_two_decimals_without_exponent_or_negative_zero(spark):
    df = spark.createDataFrame([(1e12,), (-0.001,), (-2.5,), (None,)], "value double")
    formatted_df = df.select(
        format_for_display(col("value"), df.schema["value"].dataType)
    )
    assert [row[0] for row in formatted_df.collect()] == [
        "1000000000000.00",
        "0.00",
        "-2.50",
        "-",
    ]


def test_words_splits_on_non_letters(spark):
    tokens = evaluate(spark, ["Don't 4café😀ok", ""], "text string", words("text"))
    assert tokens == [["Don", "t", "café", "ok"], []]


def test_negation_attaches_to_next_word_within_sentence(spark):
    texts = ["Isn't good, NOT  good", "a knot tied", "No. Good", " "]
    assert evaluate(spark, texts, "text string", extract_terms(fold_case("text"))) == [
        ["NOT GOOD"],
        ["A", "KNOT", "TIED"],
        ["NO", "GOOD"],
        [],
    ]


def test_zero_weight_choice_is_never_sampled(spark):
    choice = weighted_choice(col("draw"), {"never": 0, "low": 1, "high": 3})
    assert evaluate(spark, [1e-12, 0.249, 0.25, 1 - 1e-12], "draw double", choice) == [
        "low",
        "low",
        "high",
        "high",
    ]
    with pytest.raises(ValueError, match="weights"):
        weighted_choice(col("draw"), {"only": 0})
