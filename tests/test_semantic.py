"""Tests for semantic layer queries."""

import json

import pytest

from lapsewise.operators.semantic import (
    SEGMENTATION,
    VIEWS,
    Filter,
    Request,
    UnknownFieldError,
    drill_through,
    explore,
    get_view,
)
from lapsewise.queries.reporting import explore_any_measures
from lapsewise.queries.reporting_sql import CYCLE_KPIS_BY_YEAR, PROVIDER_SEGMENTATION
from tests.building import make_df, to_decimal
from tests.comparing import assert_rows, run_sql


@pytest.fixture
def rows(spark):
    columns = (
        "provider_id",
        "current_cycle_months",
        "days_since_last_order",
        "revenue_total",
    )
    values = [
        ("A", 3, -1, to_decimal("10")),
        ("B", 3, 89, to_decimal("90")),
        ("C", None, None, to_decimal("0")),
    ]
    profiles = [
        {**dict(zip(columns, row)), "profit_total": to_decimal("9")} for row in values
    ]
    return make_df(spark, SEGMENTATION.table, profiles)


def test_profit_margin_is_ratio_of_sums_not_mean_of_ratios(rows):
    result_df = explore(SEGMENTATION, rows, ["current_cycle_months"], ["profit_margin"])
    assert_rows(result_df, [(3, to_decimal("0.18")), (None, None)])


def test_recency_buckets_round_down(rows):
    assert_rows(
        explore(SEGMENTATION, rows, ["order_recency_from"], []), [(-90,), (0,), (None,)]
    )


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (Filter("provider_id", "in", ["A", "C"]), [(3, 1), (None, 1)]),
        (Filter("current_cycle_months", "in", [None, 3]), [(3, 2), (None, 1)]),
        (Filter("current_cycle_months", "in", [3]), [(3, 2)]),
        (Filter("current_cycle_months", "=", None), [(None, 1)]),
        (Filter("days_since_last_order", "!=", 89), [(3, 1), (None, 1)]),
        (Filter("revenue_total", ">", 95), [(3, 2)]),
    ],
)
def test_filters_select_rows_by_dimension_and_groups_by_measure(
    rows, condition, expected
):
    result_df = explore(
        SEGMENTATION, rows, ["current_cycle_months"], ["providers"], [condition]
    )
    assert_rows(result_df, expected)


def test_drill_through_matches_null_dimension_value(rows):
    detail_df = drill_through(SEGMENTATION, rows, {"current_cycle_months": None})
    assert_rows(detail_df.select("provider_id"), [("C",)])


@pytest.mark.parametrize("name", VIEWS)
def test_all_view_fields_are_queryable(spark, name):
    view = get_view(name)
    result_df = explore(
        view, make_df(spark, view.table, []), view.dimensions, [*view.measures, "kpis"]
    )
    assert result_df.columns == [*view.dimensions, *view.measures]
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "request_part",
    [
        {"dimensions": ["revenue_total"]},
        {"measures": ["sum(1)"]},
        {"filters": [Filter("colour", "=", 1)]},
        {"filters": [Filter("provider_id", "like", "A")]},
    ],
)
def test_explore_rejects_unknown_fields(rows, request_part):
    with pytest.raises(UnknownFieldError, match="choose from"):
        explore(SEGMENTATION, rows, **request_part)


def test_overview_matches_both_reporting_tables(spark, sample_dir):
    cells = explore_any_measures(spark, sample_dir).collect()

    def get_measure_values(measure):
        measure_cells = (cell for cell in cells if cell.measure == measure)
        return {
            tuple(json.loads(cell.dimensions).values()): cell.value
            for cell in measure_cells
        }

    _, yearly_kpis = run_sql(CYCLE_KPIS_BY_YEAR, sample_dir)
    assert get_measure_values("cycle_revenue_total") == {
        row[:2]: row[2] for row in yearly_kpis if row[2] > 0
    }
    _, paying_provider_counts = run_sql(
        f"""SELECT current_cycle_months, count(*) FROM ({PROVIDER_SEGMENTATION})
            WHERE days_since_last_payment < 90 GROUP BY 1""",
        sample_dir,
    )
    assert get_measure_values("providers") == {
        row[:1]: row[1] for row in paying_provider_counts
    }


def test_request_without_measures_returns_distinct_groups(spark, sample_dir):
    cycle_filter = Filter("current_cycle_months", "in", [None, 3])
    request = Request(
        "provider_segmentation", ["current_cycle_months"], [], [cycle_filter]
    )
    assert_rows(
        explore_any_measures(spark, sample_dir, requests=[request]).drop("view_name"),
        [
            (f'{{"current_cycle_months":{cycle}}}', None, None, None)
            for cycle in ("null", 3)
        ],
    )
