"""Test parsing, rounding, mean and calendar expressions against exact arithmetic in Python."""

import math
import random
import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from quotemill.functions.dates import calendar_attributes, floor_to_minutes
from quotemill.functions.means import pooled_mean, rounded_mean, tally
from quotemill.functions.measures import daily_measures
from quotemill.functions.parsing import parse_date, parse_price, parse_volume
from quotemill.session import create_small_dataframe
from tests.support import collect_tuples, collect_sorted

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def expected_price(text):
    return (
        float(text)
        if re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
        else None
    )


def expected_volume(text):
    value = Fraction(text) if re.fullmatch(NUMBER_PATTERN, text) else Fraction(1, 2)
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def round_half_away_from_zero(value, decimals):
    scaled_magnitude = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**decimals


def test_parse_price_returns_null_for_invalid_strings(spark):
    # Synthetic, deliberately malformed inputs.
    texts = [
        None,
        "",
        "NaN",
        "-Infinity",
        "1e999",
        "0x1p3",
        "12.5d",
        "12,5",
        "\t5",
        "5\n",
        "1 2",
    ]
    assert evaluate(spark, parse_price, texts) == [None] * len(texts)


def test_parse_volume_is_exact_for_boundary_values(spark):
    cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808.000": -(2**63),
        "-9223372036854775809": None,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "12." + "0" * 60: 12,
        "12." + "0" * 60 + "1": None,
        "0." + "9" * 19: None,
        "0." + "9" * 60: None,
        "1" + "0" * 60 + "e-60": 1,
        "0" * 60 + "7": 7,
        "0e999999999999": 0,
        "-0.0": 0,
        "1e-99999999": None,
        "1e99999999": None,
    }
    assert evaluate(spark, parse_volume, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0159]{0,22}\.?[005]{0,22}([eE][+-]?[0-9]{1,3})? ?", fullmatch=True
        )
        | st.text("019.eE+- dx_", max_size=5),
        min_size=40,
    )
)
def test_numeric_parsing_matches_exact_arithmetic(spark, texts):
    actual = evaluate(
        spark, lambda col: struct(parse_price(col), parse_volume(col)), texts
    )
    assert actual == [(expected_price(text), expected_volume(text)) for text in texts]


def test_parse_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid = [
        "2023-02-29",
        "2023-4-3",
        "20230403",
        " 2023-04-03",
        "2023-04-03T",
        "0000-01-01",
        None,
    ]
    actual = evaluate(spark, parse_date, ["2024-02-29", "0001-01-01", *invalid])
    assert actual == [date(2024, 2, 29), date(1, 1, 1), *[None] * len(invalid)]


def collect_daily_measures(spark, open_close_pairs):
    rows = [
        (open_price, close, open_price, close) for open_price, close in open_close_pairs
    ]
    bars = create_small_dataframe(
        spark, rows, "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
    )
    return collect_tuples(
        bars.withColumns(daily_measures()), "daily_change", "daily_change_pct"
    )


def test_half_cent_changes_use_floating_point_rounding(spark):
    cases = {
        (304.005, 307.13): (3.12, 1.03),
        (304.135, 311.76): (7.62, 2.51),
        (283.205, 278.83): (-4.38, -1.55),
        (268.985, 269.0): (0.01, 0.0),
        (247.975, 247.99): (0.02, 0.01),
        (0.0, 1.0): (1.0, None),
        (None, 1.0): (None, None),
    }
    assert collect_daily_measures(spark, cases) == list(cases.values())


def test_measures_equal_numpy_rounding_bit_for_bit(spark):
    opens, closes = (
        np.random.default_rng(1).integers(1, 100_000, size=(2, 20_000)) / 200
    )
    changes = (closes - opens).round(2)
    actual = collect_daily_measures(spark, zip(opens.tolist(), closes.tolist()))
    assert actual == list(zip(changes, (changes / opens * 100).round(2)))


def test_small_loss_does_not_round_to_negative_zero(spark):
    assert [
        math.copysign(1, x) for x in collect_daily_measures(spark, [(10.001, 10.0)])[0]
    ] == [1, 1]


def test_means_round_ties_exactly_regardless_of_partitioning(spark):
    rng = random.Random(2)
    cents = {key: [rng.randint(-999, 999) for _ in range(4)] for key in range(600)}
    rows = [
        (key // 2, key, value / 100)
        for key, values in cents.items()
        for value in values
    ]
    df = create_small_dataframe(
        spark, [*rows, (0, 0, None)], "pair INT, key INT, value DOUBLE"
    )
    expected_by_key = [
        (key, round_half_away_from_zero(Fraction(sum(values), 400), 2))
        for key, values in cents.items()
    ]
    expected_by_pair = [
        (
            n,
            round_half_away_from_zero(
                Fraction(sum(cents[2 * n] + cents[2 * n + 1]), 800), 3
            ),
        )
        for n in range(300)
    ]
    for n_partitions in (1, 7):
        groups = df.repartition(n_partitions).groupBy("pair", "key")
        assert (
            collect_sorted(groups.agg(rounded_mean(F.col("value"), 2)).drop("pair"))
            == expected_by_key
        )
        pairs = groups.agg(tally(F.col("value")).alias("tally")).groupBy("pair")
        assert (
            collect_sorted(pairs.agg(pooled_mean(F.col("tally"), 3)))
            == expected_by_pair
        )


def test_pooled_mean_is_exact_when_sum_exceeds_int64(spark):
    n = 10**10
    on_tie = [((100_050.0 * n, n),)] * 20_000
    below_tie = [((100_050.0 * n - 1, n),), *on_tie[1:]]
    actual = [
        create_small_dataframe(spark, rows, "tally STRUCT<ticks: DOUBLE, n: BIGINT>")
        .agg(pooled_mean(F.col("tally"), 2))
        .first()[0]
        for rows in (on_tie, below_tie)
    ]
    assert actual == [10.01, 10.0]


def test_pooled_mean_handles_extreme_values_and_nulls(spark):
    df = create_small_dataframe(
        spark, [(1, 1e300), (1, 1.0), (2, None)], "key INT, value DOUBLE"
    )
    partial_aggs = df.groupBy("key").agg(tally(F.col("value")).alias("tally"))
    means = dict(
        collect_tuples(partial_aggs.groupBy("key").agg(pooled_mean(F.col("tally"), 2)))
    )
    assert math.isclose(means[1], 5e299) and means[2] is None


def test_calendar_attributes(spark):
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(500)]
    actual = evaluate(
        spark, lambda col: struct(*calendar_attributes(col).values()), days, "DATE"
    )
    assert actual == [
        (
            d.year,
            d.month,
            d.day,
            (d.month + 2) // 3,
            f"{d:%A}",
            (d + timedelta(days=1)).day == 1,
        )
        for d in days
    ]


def test_floor_to_minutes_ignores_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 39, 59, 999_999),
        datetime(1969, 12, 31, 23, 50),
    ]
    actual = evaluate(
        spark, lambda col: floor_to_minutes(col, 10), timestamps, "TIMESTAMP_NTZ"
    )
    assert actual == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 50)]
