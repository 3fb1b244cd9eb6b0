"""Column expressions. The damaged texts here are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starcensus.functions import bands, lists, numbers, text, times
from starcensus.scope import STAR_CEILING, Scope, star_bands
from tests.rows import make_df_from_tuples


def evaluate_expression(spark, dtype: str, inputs, expression) -> dict:
    df = make_df_from_tuples(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", expression).collect())


def test_parse_list_returns_null_unless_input_is_json_string_array(spark):
    expected = {
        '["a","a",""]': ["a", "a", ""],
        '[",","\\",\\"","null"]': [",", '","', "null"],
        '["",","]': ["", ","],
        ' [ "\\u00e9" ,\n null ] ': ["é", ""],
        '["🚀"]': ["🚀"],
        "[]": [],
        "[ ]": [],
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "oops",
        '["a"',
        "[1]",
        '["a",]',
        '["a"]]',
        "['a']",
        '["\\x"]',
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(spark, "string", expected, lists.parse_list("value"))
        == expected
    )


def test_parse_list_does_not_truncate_large_arrays(spark):
    entries = [f'topic "{i}"' for i in range(50_000)]
    parsed = evaluate_expression(
        spark, "string", [json.dumps(entries)], lists.parse_list("value")
    )
    assert list(parsed.values()) == [entries]


def test_round_scaled_uses_floating_point_value_not_decimal_digits(spark):
    rounded = evaluate_expression(
        spark, "double", [0.285, -0.125], numbers.round_scaled(F.col("value"), 2)
    )
    assert rounded == {0.285: 0.28, -0.125: -0.13}


def test_band_floor_boundaries(spark):
    expected = {
        None: 0,
        9: 0,
        10: 10,
        19: 10,
        20: 20,
        4999: 1000,
        STAR_CEILING + 1: 5000,
    }
    assert (
        evaluate_expression(spark, "int", expected, bands.band_floor("value"))
        == expected
    )


def test_parse_time_converts_to_utc_even_in_session_dst_gap(spark):
    expected = {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2020-02-29T23:30:00.123456789-05:30": datetime(2020, 3, 1, 5, 0, 0, 123456),
        "2020-01-01T00:00:00+23:59": datetime(2019, 12, 31, 0, 1),
    }
    assert (
        evaluate_expression(spark, "string", expected, times.parse_time("value"))
        == expected
    )


def test_time_slots_are_aligned_before_and_after_unix_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 500): datetime(1969, 12, 31, 23, 55),
        datetime(2026, 3, 8, 2, 34, 59, 999999): datetime(2026, 3, 8, 2, 30),
    }
    slot_start = times.slot_start(times.slot_number(F.col("value"), 300), 300)
    assert evaluate_expression(spark, "timestamp_ntz", expected, slot_start) == expected


def test_words_tokenizes_and_lowercases_text(spark):
    tokens = evaluate_expression(
        spark, "string", ["PuzzleViewer for_Korv++, É!"], text.words(F.col("value"))
    )
    assert list(tokens.values()) == [["puzzle", "viewer", "for", "korv++", "é"]]


@pytest.mark.parametrize(
    ("limits", "expected"),
    [
        ((1000, STAR_CEILING), [(1000, 4999), (5000, STAR_CEILING)]),
        ((10, 300), [(10, 19), (20, 49), (50, 99), (100, 199), (200, 300)]),
        ((15, 49), [(15, 19), (20, 49)]),
        ((0, 20), [(10, 19), (20, 20)]),
        ((0, 9), []),
    ],
)
def test_star_bands_are_clipped_to_range(limits, expected):
    assert star_bands(*limits) == expected


@pytest.mark.parametrize(
    "wrong", [{"first_day": date(2021, 1, 1)}, {"max_stars": 5}, {"cap": 0}]
)
def test_scope_rejects_empty_range_or_zero_cap(wrong):
    with pytest.raises(ValueError):
        Scope(last_day=date(2020, 1, 1), **wrong)
