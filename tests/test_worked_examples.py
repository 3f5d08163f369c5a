"""Test the built-in queries on small edge-case inputs against hand-calculated results."""

import math

import pytest

from lapsewise.models.drift import feature_drift
from lapsewise.queries import churn, ingestion, quality, reporting, retention
from lapsewise.session import create_small_dataframe
from lapsewise.sources import tables
from tests.building import (
    add_extract_file,
    utc_timestamp,
    day,
    make_landing_file,
    to_decimal,
    make_landing_event,
    order,
    make_payment,
    provider,
)
from tests.comparing import assert_rows

JAN, FEB, MAR, APR = (day(f"2025-0{month}-01") for month in range(1, 5))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on extracts built from the given rows, forwarding other keyword arguments."""
    tables_by_name = {
        "providers": tables.DIM_PROVIDERS,
        "payments": tables.FACT_PAYMENTS,
        "orders": tables.FACT_ORDERS,
        "staged_payments": tables.STG_PAYMENTS,
        "staged_orders": tables.STG_ORDERS,
        "files": tables.LANDING_FILES,
        "notices": tables.LANDING_EVENTS,
    }

    def run_query(query, providers=(), **kwargs):
        extract_dir = tmp_path_factory.mktemp("worked")
        kwargs["providers"] = map(provider, providers)
        for name, table in tables_by_name.items():
            add_extract_file(extract_dir, table, kwargs.pop(name, ()))
        return query(spark, str(extract_dir), **kwargs)

    return run_query


def test_feature_window_includes_first_and_last_day(run):
    payments = [make_payment("1", "A", "2025-09-01", "3", profit="1")] * 2
    payments += [
        make_payment("2", "A", "2025-08-31", "-6"),
        make_payment("3", "A", "2025-10-01", "50"),
    ]
    orders = [
        order("1", "A", "2025-09-30", order_type=None),
        order("2", "A", "2025-08-31"),
    ]
    assert_rows(
        run(
            churn.churn_window_features,
            "AB",
            payments=payments,
            orders=orders,
            windows=[30, 31],
        ),
        [
            ("A", 30, 6, 2, 1, to_decimal("0.333333333"), 2, 1, 0),
            ("A", 31, 0, 2, 1, None, 3, 2, 1),
            ("B", 30, 0, 0, 0, None, 0, 0, 0),
            ("B", 31, 0, 0, 0, None, 0, 0, 0),
        ],
    )


def test_window_history_excludes_data_after_each_snapshot(run):
    orders = [order("1", "A", "2025-01-15"), order("2", "A", "2025-07-14")]
    orders += [order("3", "B", "2025-02-28"), order("4", "C", "2025-01-15", 9)]
    payments = [make_payment("1", "A", "2025-01-30", "8", profit="2")]
    payments += [make_payment("2", "A", "2025-02-01", "2")]
    january, february = snapshots = [day("2025-01-31"), day("2025-02-28")]
    kwargs = {
        "payments": payments,
        "orders": orders,
        "snapshots": snapshots,
        "windows": [29, 30],
    }
    assert_rows(
        run(churn.churn_window_history, "ABC", **kwargs).drop(
            "avg_profit", "distinct_order_types"
        ),
        [
            ("A", january, 29, 0, 8, 2, to_decimal("0.25"), 1, 1),
            ("A", january, 30, 0, 8, 2, to_decimal("0.25"), 1, 1),
            ("A", february, 29, 0, 2, 0, 0, 1, 0),
            ("A", february, 30, 0, 10, 2, to_decimal("0.2"), 2, 0),
            ("B", february, 29, 1, 0, 0, None, 0, 1),
            ("B", february, 30, 1, 0, 0, None, 0, 1),
        ],
    )


# Each cycle ends on 2025-02-28, so its churn window closes on 2025-05-29.
EXPIRING_ORDERS = [order(name, name, "2024-11-30") for name in "ABC"]


def test_churn_window_excludes_cycle_end_and_includes_last_day(run):
    orders = [*EXPIRING_ORDERS, *[order("a", "A", "2025-05-29")] * 2]
    orders += [order("b", "B", "2025-02-28"), order("c", "C", "2025-05-30")]
    payments = [
        make_payment("b", "B", "2025-03-01", None),
        make_payment("c", "C", "2025-02-28"),
    ]
    cycle_end = day("2025-02-28")
    assert_rows(
        run(
            churn.churn_label_orders_and_payments,
            "ABC",
            payments=payments,
            orders=orders,
        ),
        [
            ("A", cycle_end, 2, 0, 0, 0),
            ("B", cycle_end, 0, 1, 1, 0),
            ("C", cycle_end, 0, 0, 1, 1),
        ],
    )


def test_longer_churn_window_finds_more_renewals_but_censors_more_labels(run):
    orders = [
        *EXPIRING_ORDERS,
        order("a", "A", "2025-03-30"),
        order("b", "B", "2025-03-31"),
    ]
    settings = {"observed_through": day("2025-03-31"), "windows": [30, 31, 32]}
    assert_rows(
        run(churn.churn_window_sweep, "AB", orders=orders, **settings),
        [(30, 3, 2, 2, 1, 0.5), (31, 3, 2, 2, 0, 0.0), (32, 3, 2, 0, 0, None)],
    )


def test_rows_loaded_at_or_after_midnight_restate_snapshot(run):
    on_time = "2025-09-30 23:59:59.999999"
    late = "2025-10-01"
    payments = [make_payment("1", "A", "2025-07-03", "5", on_time)]
    payments += [
        make_payment("2", "A", "2025-07-03", None, late),
        make_payment("3", "C", "2025-07-02"),
    ]
    orders = [order("1", "B", "2025-04-03", loaded=late)]
    assert_rows(
        run(churn.churn_feature_restatement, "ABC", payments=payments, orders=orders),
        [
            ("A", None, None, 5, 5, 1, 2, 0, 0),
            ("B", None, day("2025-07-03"), 0, 0, 0, 0, 0, 0),
        ],
    )


def test_revenue_at_risk_lists_overdue_providers_not_yet_churned(run):
    cycle_ends = {
        "A": "09-30",
        "B": "09-29",
        "C": "07-03",
        "D": "07-02",
        "E": "08-01",
        "F": "08-01",
    }
    orders = [order(name, name, f"2025-{end}", 0) for name, end in cycle_ends.items()]
    payments = [make_payment(name, name, "2025-09-01", "7") for name in "ACDF"]
    assert_rows(
        run(
            churn.overdue_revenue_at_risk,
            cycle_ends,
            payments=payments,
            orders=orders,
            size=3,
        ),
        [
            ("C", 1, 0, 89, day("2025-10-01"), 7),
            ("F", 2, 0, 60, day("2025-10-30"), 7),
            ("B", 3, 0, 1, day("2025-12-28"), 0),
        ],
    )


def test_provider_id_aliases_reveal_false_churn(run):
    orders = [order("1", "É1", "2025-01-01"), order("2", " é1", "2025-09-01")]
    orders += [order("3", "\té1", "2025-01-01")]
    payments = [
        make_payment("1", "É1", "2026-01-01", None),
        make_payment("2", " é1", "2025-01-01", "4"),
    ]
    assert_rows(
        run(churn.provider_id_aliases, ["é1 "], payments=payments, orders=orders),
        [
            ("É1", " é1", 1, 1, 0, True, False),
            (" é1", " é1", 1, 1, 4, False, False),
            ("é1 ", " é1", 0, 0, 0, False, False),
        ],
    )


def test_drift_merges_equal_deciles_and_counts_empty_bins(spark):
    training_df = create_small_dataframe(
        spark, [(0, 1)] * 6 + [(5, 1)] * 3 + [(9, 1)], "x long, flat long"
    )
    scoring_df = create_small_dataframe(
        spark, [(-1, 1), (5, 1), (3, 1)], "x long, flat long"
    )

    def compute_psi(training_counts, scoring_counts):
        proportions = (
            [(n + 0.5) / (sum(counts) + len(counts) / 2) for n in counts]
            for counts in (training_counts, scoring_counts)
        )
        return sum((s - t) * math.log(s / t) for t, s in zip(*proportions))

    drift_rows = feature_drift(training_df, scoring_df, ["x", "flat"]).collect()
    assert {row[0]: row[1:] for row in drift_rows} == {
        "x": pytest.approx((10, 3, 2.4, 7 / 3, 3, compute_psi([6, 3, 1], [1, 2, 0]))),
        "flat": pytest.approx((10, 3, 1, 1, 2, compute_psi([10, 0], [3, 0]))),
    }
    assert feature_drift(training_df, scoring_df.limit(0), ["x"]).isEmpty()


# Terms ending on 2025-04-15 (churn window through 2025-07-14) and their renewal orders.
TERM_ORDERS = [
    *(
        order(name, name, "2025-01-15")
        for name in ("renews", "early", "late", "lost", "lost")
    ),
    order("superseded", "lost", "2025-01-15", 9, loaded="2025-09-01"),
    order("r", "renews", "2025-07-14", 6),
    order("e", "early", "2025-04-15", 6),
    order("l", "late", "2025-07-15", 3),
]


def test_each_term_has_one_outcome(run):
    outcomes_df = run(retention.renewal_outcomes_by_month, orders=TERM_ORDERS)
    assert_rows(outcomes_df, [(3, APR, 4, 1, 1, 1, 1, 0.75)])


def test_early_renewal_counts_as_switch_and_late_renewal_as_churn(run):
    assert_rows(
        run(retention.cycle_switch_matrix, orders=TERM_ORDERS),
        [("3", "6", 2, 0.5), ("3", "churned", 2, 0.5)],
    )


def test_projection_retains_providers_in_cycle_without_observed_outcomes(run):
    assert_rows(
        run(retention.cycle_mix_projection, orders=TERM_ORDERS, steps=2),
        [(0, "3", 1), (0, "6", 2), (0, "churned", 0)]
        + [
            (step, *state)
            for step in (1, 2)
            for state in [("3", 0), ("6", 2.5), ("churned", 0.5)]
        ],
    )


def test_renewal_outlook_applies_lapse_rate_per_cycle(run):
    provider_ids = ["renews", "early", "late", "lost"]
    payments = [make_payment("1", "late", "2025-07-03", "9")]
    result_df = run(
        retention.renewal_outlook, provider_ids, payments=payments, orders=TERM_ORDERS
    )
    assert_rows(
        result_df,
        [
            (3, day("2025-10-01"), 1, 9, 0.5, 0.5),
            (6, day("2025-10-01"), 1, 0, None, None),
            (6, day("2026-01-01"), 1, 0, None, None),
        ],
    )


def test_provider_churns_on_last_day_of_churn_window(run):
    orders = [order("1", "A", "2024-12-31", 0), order("2", "A", "2025-04-30", 0)]
    orders += [order("3", "B", "2025-01-01", 0)]
    month_range = {"first": day("2025-01-31"), "last": day("2025-04-30")}
    assert_rows(
        run(retention.monthly_provider_movement, orders=orders, **month_range),
        [
            (day("2025-01-31"), 1, 1, 0, 0, 2, 0.0),
            (day("2025-02-28"), 2, 0, 0, 0, 2, 0.0),
            (day("2025-03-31"), 2, 0, 0, 1, 1, 0.5),
            (day("2025-04-30"), 1, 0, 1, 1, 1, 1.0),
        ],
    )


def test_cohort_includes_every_month_and_excludes_earlier_payments(run):
    orders = [order("1", "A", "2025-07-31"), order("2", "B", "2025-07-01")]
    payments = [make_payment("1", "A", "2025-07-01", "4")] * 2 + [
        make_payment("2", "A", "2025-06-30")
    ]
    payments += [
        make_payment("3", "B", "2025-09-30", None),
        make_payment("4", "C", "2025-08-01"),
    ]
    july = day("2025-07-01")
    assert_rows(
        run(retention.cohort_revenue_retention, payments=payments, orders=orders),
        [
            (july, 0, 2, 1, 0.5, 8, 8),
            (july, 1, 2, 0, 0.0, 0, 8),
            (july, 2, 2, 1, 0.5, 0, 8),
        ],
    )


MONTHLY_FACTS = {
    "payments": [make_payment("1", "A", "2025-01-31", "4", cost="1")] * 2
    + [
        make_payment("2", "A", "2025-02-01", None),
        make_payment("3", "B", "2025-01-05", "5"),
    ],
    "orders": [
        order("a", "A", "2025-01-02", 3),
        order("b", "A", "2025-01-02", 0),
        order("c", "B", "2025-01-20", 6),
        order("d", "B", "2025-03-01", 9),
    ],
}


def test_month_with_only_payments_or_only_orders_is_active(run):
    assert_rows(
        run(reporting.provider_monthly_activity, **MONTHLY_FACTS),
        [
            ("A", JAN, 8, 2, None, 1, 2, 0),
            ("A", FEB, None, None, None, 1, 0, None),
            ("B", JAN, 5, None, None, 1, 1, 6),
            ("B", MAR, None, None, None, 0, 1, 9),
        ],
    )


def test_coverage_accounts_for_all_revenue(run):
    assert_rows(
        run(quality.cycle_mart_coverage, **MONTHLY_FACTS),
        [
            (JAN, "unmapped_cycle", 1, 1, 2, 8),
            (JAN, "covered", 1, 0, 1, 5),
            (FEB, "no_order", 1, 0, 1, 0),
        ],
    )


def test_foreign_key_orphans_use_exact_id_match(run):
    assert_rows(
        run(quality.foreign_key_orphans, ["a", "A ", "B"], **MONTHLY_FACTS),
        [
            ("fact_payments", "A", 3, day("2025-01-31"), FEB, 8),
            ("fact_orders", "A", 2, day("2025-01-02"), day("2025-01-02"), None),
        ],
    )


DUPLICATE_PAYMENTS = [
    make_payment("1", "A", "2025-02-01", "4"),
    make_payment("1", "A", "2025-02-01", "4", loaded="2025-10-02"),
    make_payment("1", "A", "2025-02-01", None),
    make_payment("1", "A", "2025-01-01", "7", loaded="2025-10-03"),
    make_payment("1 ", "A", "2025-01-01", "1"),
]


def test_primary_key_version_count_ignores_load_time(run):
    orders = [order("O", "A", "2025-01-01", order_type=None)] * 2
    assert_rows(
        run(quality.primary_key_violations, payments=DUPLICATE_PAYMENTS, orders=orders),
        [
            (
                "fact_payments",
                "1",
                4,
                3,
                utc_timestamp("2025-10-01"),
                utc_timestamp("2025-10-03"),
            ),
            (
                "fact_orders",
                "O",
                2,
                1,
                utc_timestamp("2025-10-01"),
                utc_timestamp("2025-10-01"),
            ),
        ],
    )


def test_duplicate_rows_inflate_revenue_in_their_own_month(run):
    assert_rows(
        run(quality.duplicate_revenue_inflation, payments=DUPLICATE_PAYMENTS),
        [(JAN, 2, 1, 8, 7, 1), (FEB, 3, 2, 8, 4, 4)],
    )


def test_amount_check_flags_one_cent_mismatch_and_ignores_nulls(run):
    off_by_one_cent = make_payment(
        "off", "A", "2025-01-01", "3.01", copay="1", insurance="2", profit="9"
    )
    refund = make_payment("refund", "A", "2025-01-01", "-3", copay="-1", insurance="-2")
    loss = make_payment(
        "loss", "A", "2025-01-01", "3", copay="1", insurance="2", cost="5", profit="2"
    )
    assert_rows(
        run(
            quality.amount_identity_violations,
            payments=[off_by_one_cent, off_by_one_cent, refund, loss],
        ),
        [("off", "A", JAN, to_decimal("0.01"), None)] * 2 + [("loss", "A", JAN, 0, 4)],
    )


def test_cycle_mapping_is_validated_against_months_in_order_type(run):
    cycles_by_type = {
        "plan_3m": 3,
        "plan_13m": 3,
        "vial_3ml": 3,
        "1236m 9M": 6,
        "PLAN_6M": 0,
        None: 0,
    }
    orders = [
        order("O", "A", "2025-01-01", months, order_type=order_type)
        for order_type, months in cycles_by_type.items()
    ]
    assert_rows(
        run(quality.cycle_mapping_audit, orders=orders + orders[:1]),
        [
            ("plan_3m", 3, 2, 1, 3, "agrees"),
            ("plan_13m", 3, 1, 1, 13, "suspect"),
            ("vial_3ml", 3, 1, 1, None, "suspect"),
            ("1236m 9M", 6, 1, 1, 9, "suspect"),
            ("PLAN_6M", 0, 1, 1, 6, "unmapped"),
            (None, 0, 1, 1, None, "unmapped"),
        ],
    )


def test_every_staged_row_is_merged_pending_or_ignored(run):
    staged = [make_payment("1", "A", "2025-02-01", None, loaded="2025-12-01")] * 2
    staged += [
        make_payment("1", "A", "2025-03-01", "4"),
        make_payment("2", "A", "2025-02-01"),
    ]
    assert_rows(
        run(
            quality.reconcile_staging_with_facts,
            payments=DUPLICATE_PAYMENTS,
            staged_payments=staged,
        ),
        [("payments", FEB, 3, 2, 1, 0), ("payments", MAR, 1, 0, 0, 1)],
    )


def test_loads_use_microsecond_precision_and_lag_uses_utc_days(run):
    before_midnight = "2025-01-31 23:59:59.999999"
    midnight = "2025-02-01"
    orders = [order("1", "A", "2025-01-30", loaded=before_midnight)] * 2
    orders += [
        order("2", "a", "2025-02-02", 3, before_midnight),
        order("1", "A", "2025-01-30", 3, midnight),
    ]
    assert_rows(
        run(quality.load_audit, orders=orders),
        [
            ("fact_orders", utc_timestamp(before_midnight), 3, 2, 2, 2, -2, 1),
            ("fact_orders", utc_timestamp(midnight), 1, 1, 1, 1, 2, 2),
        ],
    )
    assert_rows(
        run(quality.fact_completeness_by_lag, orders=orders),
        [
            ("fact_orders", -2, 1, 0.25),
            ("fact_orders", 1, 2, 0.75),
            ("fact_orders", 2, 1, 1.0),
        ],
    )


# Synthetic landing files.
FILES = [
    make_landing_file(1, "orders late.csv", "é", landed_at="2025-12-21"),
    make_landing_file(3, "PAYMENTS.csv", "é"),
    make_landing_file(2, "orders.csv", "é", bucket="other"),
    make_landing_file(4, "notes.csv", "é", landed_at="2025-12-01"),
    make_landing_file(5, "orders 2.csv", "é", ""),
    make_landing_file(6, "orders empty.csv"),
    make_landing_file(7, "orders empty too.csv"),
]


def test_duplicate_uploads_reference_earliest_landed_file(run):
    assert_rows(
        run(ingestion.find_repeated_uploads, files=FILES),
        [(1, "orders late.csv", 2, 3, 2), (3, "PAYMENTS.csv", 2, 3, 2)],
    )


def test_landing_event_matches_only_exact_bucket_and_key(run):
    events = [
        make_landing_event(1, "orders late.csv"),
        make_landing_event(2, "payments.csv"),
        make_landing_event(3, "orders.csv"),
    ]
    result_df = run(ingestion.find_unannounced_files, files=FILES[:4], notices=events)
    assert_rows(result_df.select("file_id", "entity"), [(3, "payments"), (2, "orders")])
