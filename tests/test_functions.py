"""Tests for amount, date, subscription cycle and display formatting column expressions."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from lapsewise.functions import amounts, cycles, dates, display
from lapsewise.session import create_small_dataframe
from tests.building import utc_timestamp, day
from tests.comparing import evaluate


def test_ratios_are_rounded_once_to_nine_decimal_places(spark):
    randint = random.Random(3).randint
    cents = [
        (randint(-(10**18), 10**18), randint(1, 10 ** randint(1, 20)))
        for _ in range(300)
    ]
    rounding_edge_cases = [(1, 2 * 10**9), (-1, 2 * 10**9), (10**13 - 1, 2 * 10**22)]
    pairs = [
        (Decimal(a) / 100, Decimal(b) / 100) for a, b in cents + rounding_edge_cases
    ]
    df = create_small_dataframe(spark, pairs, "a decimal(38,2), b decimal(38,2)")
    actual = df.select(amounts.safe_divide("a", "b")).toArrow().column(0).to_pylist()
    with localcontext(prec=80):
        assert actual == [
            (a / b).quantize(Decimal("1e-9"), ROUND_HALF_UP) for a, b in pairs
        ]


def test_dividing_by_zero_or_null_returns_null(spark):
    actual = evaluate(
        spark, lambda x: amounts.safe_divide(F.lit(1), x), "bigint", [0, None]
    )
    assert actual == {0: None, None: None}


def test_cycle_uses_first_matching_order_type_pattern(spark):
    expected = {
        "plan_3m": 3,
        "refill_6m": 6,
        "9m": 9,
        "9m then 6m": 6,
        "plan_13m": 3,
        "plan_36m": 6,
        "vial_3ml": 3,
        "plan_12m": 0,
        "PLAN_3M": 0,
        "": 0,
        None: 0,
    }
    assert evaluate(spark, cycles.cycle_of, "string", expected) == expected


def test_cycle_end_is_clamped_to_last_day_of_shorter_month(spark):
    def add_six_months(start):
        months = F.lit(6).alias("subscription_cycle_months")
        return cycles.cycle_end(F.struct(start.alias("order_date"), months))

    expected = {
        day("2024-08-31"): day("2025-02-28"),
        day("2024-02-29"): day("2024-08-29"),
    }
    assert evaluate(spark, add_six_months, "date", expected) == expected


def test_utc_date_ignores_session_time_zone(shuffling_spark):
    timestamps = [
        "2025-09-30 23:59:59.999999",
        "2025-10-01 00:00",
        "1969-12-31 23:59:59.5",
    ]
    expected = {utc_timestamp(ts): day(ts[:10]) for ts in timestamps}
    assert evaluate(shuffling_spark, dates.utc_date, "timestamp", expected) == expected


def test_windows_include_their_last_day():
    assert dates.window_start(day("2025-09-30"), 90) == day("2025-07-03")
    with pytest.raises(ValueError, match="at least one day"):
        dates.window_start(day("2025-09-30"), 0)


def test_month_ends_stay_within_date_range():
    actual = dates.month_ends(day("2023-12-31"), day("2024-03-30"))
    assert actual == [day("2023-12-31"), day("2024-01-31"), day("2024-02-29")]


@pytest.mark.parametrize(
    ("label", "sql_type", "texts"),
    [
        (
            display.whole_dollars,
            amounts.TOTAL_TYPE,
            {"1234.50": "$1,235", "-1234.50": "-$1,235", "2.50": "$3", "-0.49": "$0"},
        ),
        (
            display.percent,
            amounts.RATIO_TYPE,
            {
                "0.32": "32.0%",
                "0.0025": "0.3%",
                "-0.0004": "0.0%",
                "-12.3455": "-1,234.6%",
            },
        ),
    ],
)
def test_formatters_round_half_away_from_zero_without_negative_zero(
    spark, label, sql_type, texts
):
    expected = {None: None, **{Decimal(value): text for value, text in texts.items()}}
    assert evaluate(spark, label, sql_type, expected) == expected
