"""Tests for renewal and retention analyses, using small hand-verifiable datasets."""

from datetime import timedelta

from lapsewise.operators import renewals, retention
from lapsewise.operators.terms import build_cycle_history
from tests.building import day, order, make_payment, star
from tests.comparing import assert_rows

CUTOFF_DATE = day("2025-09-30")


def test_subscription_period_continues_only_if_renewed_by_deadline(spark):
    # With no subscription cycle, an order placed on 1 January must be renewed by 1 April.
    renewal_dates = {"in time": "2025-04-01", "too late": "2025-04-02"}
    orders = [order("O", name, "2025-01-01", 0) for name in renewal_dates]
    orders += [order("O", name, date, 9) for name, date in renewal_dates.items()]
    amounts = {
        "2024-12-31": "1",
        "2025-04-01": "2",
        "2025-04-02": "4",
        "2025-10-01": "8",
    }
    payments = [
        make_payment("P", name, date, total)
        for name in renewal_dates
        for date, total in amounts.items()
    ]
    facts = star(spark, payments=payments, orders=orders)
    periods_df = retention.build_subscription_periods(
        facts.payments, facts.orders, CUTOFF_DATE
    )
    assert_rows(
        periods_df.select(
            "provider_id", "spell_number", "terms", "churn_date", "revenue"
        ),
        [
            ("in time", 1, 2, None, 6),
            ("too late", 1, 1, day("2025-04-01"), 2),
            ("too late", 2, 1, None, 4),
        ],
    )


def test_renewal_chain_skips_early_orders(spark):
    order_dates = [day(text) for text in ("2024-01-01", "2024-01-15", "2024-04-20")]
    facts = star(spark, orders=[order("O", "A", str(date)) for date in order_dates])
    assert_rows(
        renewals.build_renewal_chains(facts.orders, CUTOFF_DATE).drop(
            "provider_id", "cycle_months"
        ),
        [
            (order_dates[0], order_dates[2], 1, order_dates[2], True),
            (order_dates[1], order_dates[2], 1, order_dates[2], True),
            (order_dates[2], None, 0, order_dates[2], True),
        ],
    )


def test_renewal_chains_have_no_depth_limit(spark):
    order_dates = [CUTOFF_DATE - timedelta(days_ago) for days_ago in range(2050)]
    facts = star(spark, orders=[order("O", "A", str(date), 0) for date in order_dates])
    chains_df = renewals.build_renewal_chains(facts.orders, CUTOFF_DATE)
    assert_rows(
        chains_df.select(
            "order_date", "renewals_ahead", "final_order_date", "ends_in_churn"
        ),
        [
            (date, days_ago, CUTOFF_DATE, False)
            for days_ago, date in enumerate(order_dates)
        ],
    )


def test_censored_providers_count_as_at_risk_but_not_as_churned(spark):
    start_dates = {"churns": "2025-01-01", "young": "2025-09-20", "stays": "2025-06-22"}
    orders = [order("O", name, date, 0) for name, date in start_dates.items()]
    facts = star(spark, orders=[*orders, order("O", "stays", "2025-08-01")])
    assert_rows(
        retention.estimate_survival_curve(facts.orders, CUTOFF_DATE).drop(
            "first_cycle_months"
        ),
        [(10, 3, 0, 1, 1.0), (90, 2, 1, 0, 0.5), (100, 1, 0, 1, 0.5)],
    )


def test_cycle_history_adds_version_only_on_cycle_change(spark):
    cycles = {"2025-01-01": 3, "2025-02-01": 3, "2025-03-01": 0, "2025-04-01": 3}
    facts = star(
        spark,
        ["A"],
        orders=[order("O", "A", date, cycle) for date, cycle in cycles.items()],
    )
    assert_rows(
        build_cycle_history(facts.providers, facts.orders),
        [
            ("A", 1, 3, day("2025-01-01"), day("2025-03-01"), False),
            ("A", 2, 0, day("2025-03-01"), day("2025-04-01"), False),
            ("A", 3, 3, day("2025-04-01"), None, True),
        ],
    )


def test_revenue_bridge_reconciles_month_over_month(spark):
    totals = {"05": "10", "06": "15", "07": "12", "09": "7", "10": "99"}
    payments = [
        make_payment("P", "A", f"2025-{month}-15", total)
        for month, total in totals.items()
    ]
    assert_rows(
        retention.build_revenue_bridge(
            star(spark, payments=payments).payments, CUTOFF_DATE
        ),
        [
            (day("2025-05-01"), 0, 10, 0, 0, 0, 0, 10),
            (day("2025-06-01"), 10, 0, 0, 5, 0, 0, 15),
            (day("2025-07-01"), 15, 0, 0, 0, 3, 0, 12),
            (day("2025-08-01"), 12, 0, 0, 0, 0, 12, 0),
            (day("2025-09-01"), 0, 0, 7, 0, 0, 0, 7),
        ],
    )
