"""Tests for parsing, rounding, time arithmetic and risk bands. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from lanecast.functions import bands, numeric, parsing, times
from tests.comparing import settings
from tests.made_up import table


def evaluate(spark, column_fn, values, data_type="double"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_parse_text_converts_only_empty_strings_to_null(spark):
    actual = evaluate(spark, parsing.parse_text, ["", None, " ", "a "], "string")
    assert actual == [None, None, " ", "a "]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_requires_exact_format(spark, ansi):
    valid = ["2024-02-29 23:59:59", "1678-01-01 00:00:00", "2261-12-31 23:59:59"]
    invalid = [
        *("2023-02-29 10:00:00", "2024-13-01 10:00:00", "2024-00-10 10:00:00"),
        *("2024-01-01 24:00:00", "2024-01-01 10:60:00", "2024-01-01 23:59:60"),
        *("1677-12-31 23:59:59", "2262-01-01 00:00:00", "0000-00-00 00:00:00"),
        *("2024-01-01", "2024-1-1 1:00:00", "2024-01-01T10:00:00", "01/02/2024 10:00"),
        *(" 2024-01-01 10:00:00", "2024-01-01 10:00:00 ", "2024-01-01 10:00:00\n"),
        *(
            "2024-01-01 10:00:00Z",
            "2024-01-01 10:00:00.5",
            "202٤-01-01 10:00:00",
            "now",
            "",
        ),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, parsing.parse_time, valid + invalid, "string")
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_matches_grammar_for_all_short_strings(spark, ansi):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("9.e-+ ", repeat=length)
    ]
    texts += [
        "12,50",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1\n",
        "\t1",
        "٣",
        "1E+2",
    ]

    def parse_expected(text):
        return (
            float(text)
            if grammar.fullmatch(text) and math.isfinite(float(text))
            else None
        )

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parsing.parse_number, texts, "string") == list(
            map(parse_expected, texts)
        )


def test_parse_integer_accepts_only_whole_numbers_in_int32_range(spark):
    expected = {
        **{
            "2.0": 2,
            "02": 2,
            " 2e1 ": 20,
            "-0": 0,
            "2.5": None,
            "x": None,
            "1e999": None,
        },
        **{"2147483647": 2**31 - 1, "2147483648": None},
        **{"-2147483648": -(2**31), "-2147483649": None},
    }
    assert evaluate(spark, parsing.parse_integer, list(expected), "string") == [
        *expected.values()
    ]


@pytest.mark.parametrize("decimals", [1, 2, 4])
def test_rounding_matches_decimal_arithmetic(spark, decimals):
    exact = [Decimal(n).scaleb(-decimals - 1) for n in range(-3_000, 30_000, 7)]
    expected = [
        float(n.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_EVEN)) for n in exact
    ]
    for noise in (0.0, 5e-10, -5e-10):
        values = [float(value) + noise for value in exact]
        assert (
            evaluate(
                spark, lambda value: numeric.round_half_even(value, decimals), values
            )
            == expected
        )


def test_rounds_to_nearest_outside_tie_tolerance(spark):
    values = [0.125 + 3e-9, 0.135 - 3e-9, -0.001, None]
    rounded = evaluate(spark, lambda value: numeric.round_half_even(value, 2), values)
    assert list(map(str, rounded)) == ["0.13", "0.13", "0.0", "None"]


def test_clipping_preserves_nulls(spark):
    values = [-1.0, 0.5, 2.0, None]
    assert evaluate(spark, lambda value: numeric.clip(value, 0, 1), values) == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(spark, lambda value: numeric.clip_lower(value, 0), values) == [
        0,
        0.5,
        2,
        None,
    ]
    assert evaluate(spark, lambda value: numeric.clip_upper(value, 1), values) == [
        -1,
        0.5,
        1,
        None,
    ]


def test_fill_non_finite_replaces_null_nan_and_infinity(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(
        spark, lambda value: numeric.fill_non_finite(value, 7.0), values
    ) == [1.5, 7, 7, 7, 7]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_durations_ignore_daylight_saving_time(spark, zone):
    # In New York, 02:30 on this day does not exist.
    start = parsing.parse_time(lit("2024-03-10 02:30:00"))
    end_times = ["2024-03-10 03:30:00", "2024-11-05 02:30:00", "2024-03-09 02:30:00"]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        hours = evaluate(
            spark,
            lambda end: times.hours_between(start, parsing.parse_time(end)),
            end_times,
            "string",
        )
    assert hours == [1, 240 * 24, -24]


def test_boundary_score_maps_to_lower_risk_level_but_higher_tone(spark):
    levels = evaluate(
        spark, bands.risk_level, [0.0, 33.0, 33.1, 66.0, 66.1, 100.0, None]
    )
    assert levels == ["Low", "Low", "Medium", "Medium", "High", "High", None]
    tones = evaluate(spark, bands.tone, [37.9, 38.0, 65.9, 66.0 - 1e-12, 130.0])
    assert tones == ["Low", "Medium", "Medium", "High", "High"]
