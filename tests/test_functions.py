"""Tests for column expressions, using Python's decimal and date arithmetic as the reference."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from starmart.functions import aggregates, dates, money, text
from starmart.operators.calendar import build_date_dimension
from tests.compare import collect_sorted_rows

THREE_AMOUNTS_SCHEMA = "a decimal(19,4), b decimal(19,4), c decimal(19,4)"


def generate_random_amounts(
    precisions: tuple[int, int, int],
) -> list[tuple[Decimal, ...]]:
    rng = random.Random(0)

    def generate_amount(max_digits: int) -> Decimal:
        ticks = rng.randrange(1, 10 ** rng.randint(1, max_digits))
        return rng.choice([-1, 1]) * ticks * money.TICK

    return [tuple(map(generate_amount, precisions)) for _ in range(3000)]


def test_money_multiplication_is_exact_and_rounds_once(spark):
    # Catch double rounding: rounding to six places first would give 0.00005, and then 0.0001.
    near_half = (Decimal("0.0001"), Decimal("0.5001"), Decimal(1))
    halves = [
        (sign * Decimal("0.0001"), Decimal("0.5"), Decimal(1)) for sign in (1, -1)
    ]
    df = spark.createDataFrame(
        [near_half, *halves, *generate_random_amounts((19, 5, 13))],
        THREE_AMOUNTS_SCHEMA,
    )
    a, b, c = map(F.col, df.columns)
    results = df.select("*", money.line_amount(a, b, c), money.times(a, b)).collect()
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for price, rate, quantity, line_amount, product in results:
            assert line_amount == (price * (1 - rate) * quantity).quantize(money.TICK)
            assert product == (price * rate).quantize(money.TICK)


def test_prorated_amounts_are_truncated_toward_zero(spark):
    rows = [
        (a, abs(b), abs(b) + abs(c))
        for a, b, c in generate_random_amounts((19, 18, 18))
    ]
    df = spark.createDataFrame(rows, THREE_AMOUNTS_SCHEMA)
    results = df.select("*", money.prorate_amount(*map(F.col, df.columns))).collect()
    with localcontext(prec=80, rounding=ROUND_DOWN):
        for amount, weight, total_weight, prorated in results:
            assert prorated == (amount * weight / total_weight).quantize(money.TICK)


def test_integer_average_truncates_toward_zero_and_ratio_handles_zero_denominator(
    spark,
):
    rows = [("down", -3), ("down", -4), ("up", 3), ("up", 4), ("up", None)]
    df = spark.createDataFrame(
        [*rows, ("none", None), ("zero", 0)], "name string, n int"
    )
    result = df.groupBy("name").agg(
        aggregates.integer_average("n"),
        aggregates.ratio_of_sums("n", "n"),
        aggregates.sum_or_zero("n"),
    )
    assert collect_sorted_rows(result) == [
        ("down", -3, 1.0, -7),
        ("none", None, None, 0),
        ("up", 3, 1.0, 7),
        ("zero", 0, None, 0),
    ]


def test_date_dimension_matches_python_calendar(spark):
    start, end = date(2000, 1, 1), date(2030, 12, 31)
    expected, week = [], 0
    for day in (start + timedelta(offset) for offset in range((end - start).days + 1)):
        weekday = day.isoweekday() % 7 + 1
        day_of_year = day.timetuple().tm_yday
        week = 1 if day_of_year == 1 else week + (weekday == 1)
        date_parts = (
            day.day,
            day_of_year,
            week,
            f"{day:%B}",
            day.month,
            (day.month + 2) // 3,
        )
        semester = 1 if day.month <= 6 else 2
        date_key = int(f"{day:%Y%m%d}")
        expected.append(
            (date_key, day, weekday, f"{day:%A}", *date_parts, day.year, semester)
        )
    assert collect_sorted_rows(build_date_dimension(spark, start, end)) == expected
    assert [row[0] for row in expected if row[6] == 54] == [20001231, 20281231]


def test_load_window_excludes_start_and_includes_end(spark):
    start = datetime(2020, 1, 1)
    end = datetime(2021, 1, 1)
    epsilon = timedelta(microseconds=1)
    timestamps = [(start,), (start + epsilon,), (end,), (end + epsilon,), (None,)]
    df = spark.createDataFrame(timestamps, "t timestamp_ntz")
    in_window_df = df.filter(dates.LoadWindow(start, end).contains("t"))
    assert collect_sorted_rows(in_window_df) == [(start + epsilon,), (end,)]


def test_month_end_is_null_for_invalid_year_or_month(spark):
    months = [
        (2024, 2),
        (2024, 0),
        (2024, 13),
        (0, 1),
        (10_000, 1),
        (None, 1),
        (2024, None),
    ]
    month_ends = spark.createDataFrame(months, "y int, m int").select(
        dates.month_end("y", "m")
    )
    assert [row[0] for row in month_ends.collect()] == [date(2024, 2, 29), *[None] * 6]


def test_full_name_propagates_nulls_and_display_name_skips_them(spark):
    name_parts = [
        (" Ann ", " Lee "),
        ("\tAnn", "Lee"),
        ("Ann", None),
        ("", "Lee"),
        (None, " "),
    ]
    names = spark.createDataFrame(name_parts, "a string, b string").select(
        text.full_name("a", "b"), text.display_name("a", "b")
    )
    assert list(map(tuple, names.collect())) == [
        ("Ann Lee", "Ann Lee"),
        ("\tAnn Lee", "\tAnn Lee"),
        (None, "Ann"),
        (" Lee", "Lee"),
        (None, ""),
    ]


def test_matches_code_ignores_only_case_and_trailing_spaces(spark):
    codes = spark.createDataFrame(
        ["en", "EN  ", " en", "en\t", "en-gb", None], "string"
    )
    assert collect_sorted_rows(codes.filter(text.matches_code("value", "En "))) == [
        ("EN  ",),
        ("en",),
    ]
