"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from farehouse.functions import numbers, text, times
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import BIGINT, DOUBLE, STRING, TIME, build_schema
from tests.support import parse_timestamp, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each dict key to its value."""

    def assert_evaluates_to(expression, dtype, expected):
        input_df = create_literal_df(
            spark, build_schema(x=dtype), [(value,) for value in expected]
        )
        assert (
            dict(collect_rows(input_df.select("x", expression.alias("y")))) == expected
        )

    return assert_evaluates_to


def round_with_decimal(value):
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_rounds_half_away_from_zero(check):
    expected = {
        0.5: 1,
        1.5: 2,
        2.5: 3,
        -0.5: -1,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**60: 2**60,
        None: None,
    }
    check(numbers.round_half_away(col("x")), DOUBLE, expected)


def test_monetary_percentages_match_decimal_rounding(check):
    expected = {
        cents / 100: round_with_decimal(Decimal(cents) / 8)
        for cents in range(-300, 300)
    }
    check(
        numbers.percentage(numbers.to_hundredths("x"), numbers.to_hundredths(lit(8.0))),
        DOUBLE,
        expected,
    )


def test_safe_divide_by_zero_returns_null(check):
    check(numbers.safe_divide(lit(1), "x"), DOUBLE, {0.0: None, 4.0: 0.25, None: None})


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_do_not_depend_on_row_order(spark, partitions):
    rng = random.Random(3)
    cents_by_group = {
        group: [rng.randrange(-500, 10**6) for _ in range(rng.choice([2, 4, 50]))]
        for group in range(200)
    }
    rows = [
        (group, cents / 100)
        for group, amounts in cents_by_group.items()
        for cents in amounts
    ]
    amounts_df = create_literal_df(
        spark, build_schema(group=BIGINT, amount=DOUBLE), rows
    ).repartition(partitions)
    totals_df = amounts_df.groupBy("group").agg(
        numbers.rounded_sum("amount"), numbers.rounded_mean("amount")
    )
    for group, total, mean in collect_rows(totals_df):
        exact_total = Decimal(sum(cents_by_group[group])) / 100
        assert (total, mean) == (
            float(exact_total),
            round_with_decimal(exact_total / len(cents_by_group[group])),
        )


def test_epoch_microseconds_cover_years_1_to_9999(check):
    min_micros, max_micros = (
        (limit - times.EPOCH) // times.MICROSECOND
        for limit in (datetime.min, datetime.max)
    )
    expected = {
        min_micros: datetime.min,
        max_micros: datetime.max,
        -1: parse_timestamp("1969-12-31 23:59:59.999999"),
    }
    check(
        times.from_epoch("x"),
        BIGINT,
        expected
        | dict.fromkeys([min_micros - 1, max_micros + 1, 2**63 - 1, -(2**63), None]),
    )


def test_infers_epoch_unit_from_magnitude(check):
    positive_cases = {
        10**11 - 1: "seconds",
        10**11: "milliseconds",
        10**14 - 1: "milliseconds",
        10**14: "microseconds",
    }
    negative_cases = {-value: unit for value, unit in positive_cases.items()}
    check(
        times.infer_epoch_unit("x"),
        BIGINT,
        positive_cases | negative_cases | {-(2**63): "microseconds", None: "missing"},
    )


def test_timestamp_in_dst_gap_is_preserved_for_all_epoch_units(check):
    seconds = 1_710_037_800
    expected = dict.fromkeys(
        [seconds, seconds * 10**3, seconds * 10**6], parse_timestamp("2024-03-10 02:30")
    )
    check(times.from_epoch_inferred_unit("x"), BIGINT, expected)


def test_durations_use_whole_wall_clock_seconds(check):
    start = "TIMESTAMP_NTZ '2024-03-10 01:00:00.9'"
    expected = {
        parse_timestamp("2024-03-10 01:00:00.95"): 0,
        parse_timestamp("2024-03-10 01:00:02.1"): 2,
        parse_timestamp("2024-03-10 04:00"): 3 * 3600,
    }
    check(expr(times.seconds_between_sql(start, "x")), TIME, expected)


def test_hours_and_weekdays_use_stored_wall_clock_time(check):
    expected_hours = {
        parse_timestamp("2024-03-10 02:59:59.999999"): parse_timestamp(
            "2024-03-10 02:00"
        ),
        parse_timestamp("2024-11-03 01:00"): parse_timestamp("2024-11-03 01:00"),
    }
    check(
        times.from_epoch(times.epoch_hour("x"), times.HOUR),
        TIME,
        expected_hours | {None: None},
    )
    check(
        times.day_name("x"),
        TIME,
        {
            parse_timestamp("2024-01-01"): "Mon",
            parse_timestamp("2024-01-07 23:59:59.9"): "Sun",
            None: None,
        },
    )


def test_in_month_uses_half_open_interval(check):
    inside = dict.fromkeys(
        [parse_timestamp("2024-12-01"), parse_timestamp("2024-12-31 23:59:59.999999")],
        True,
    )
    outside = dict.fromkeys(
        [parse_timestamp("2024-11-30 23:59:59.999999"), parse_timestamp("2025-01-01")],
        False,
    )
    check(
        times.in_month("x", date(2024, 12, 31)), TIME, inside | outside | {None: None}
    )


def test_masks_sql_literals(check):
    expected = {
        "SELECT * FROM t1\n WHERE a IN (1, 2.5,'x''y')": "SELECT * FROM t? WHERE a IN (?)",
        " 'line\nbreak 7'\t": "?",
        "open ' quote 12": "open ' quote ?",
        f"IN ({', '.join(map(str, range(20_000)))}) AND b": "IN (?) AND b",
        "": "",
    }
    check(text.mask_sql_literals("x"), STRING, expected)


def test_lowercases_only_ascii_letters(check):
    check(
        text.ascii_lower("x"),
        STRING,
        {"SELECT Émile, İ": "select Émile, İ", None: None},
    )
