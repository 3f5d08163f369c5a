"""Tests for reporting tables, incremental refreshes, approximate aggregates and tiers."""

import bisect
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from lapsewise.operators import marts, sketches
from lapsewise.operators.tiers import with_tiers
from lapsewise.plans import reporting
from lapsewise.plans.install import import_rows
from lapsewise.plans.load import load_star
from lapsewise.queries.reporting import (
    approx_payment_quantiles,
    approx_providers_by_cycle,
)
from lapsewise.queries.reporting_sql import EXACT_PROVIDERS_BY_CYCLE
from lapsewise.session import create_small_dataframe
from lapsewise.sources import tables
from lapsewise.sources.extracts import read_extract
from tests.building import RUN_TIME, day, to_decimal, order, make_payment, staging, star
from tests.comparing import assert_rows, collect_row_counts, run_sql

TODAY = day("2025-12-31")


def test_duplicates_affect_amounts_but_not_counts_and_missing_facts_stay_null(spark):
    payments = [
        make_payment("P", "pays", "2025-12-30", "1.50", cost="1", profit="0.50")
    ] * 2
    payments += [make_payment("Z", "zero", "2026-01-02", "0", profit="1")]
    payments += [make_payment("U", "unknown", "2025-01-01")]
    orders = [
        order("b", "orders", "2025-01-01", 0),
        order("a", "orders", "2025-01-01", 9),
        order("c", "orders", "2025-01-01", 6, loaded="2025-09-01"),
    ]
    facts = star(spark, ["pays", "zero", "orders"], payments, orders)
    columns = "revenue_total profit_margin payments_count days_since_last_payment orders_count"
    assert_rows(
        marts.segmentation(facts, TODAY).select(
            "provider_id",
            *columns.split(),
            "distinct_cycle_types",
            "current_cycle_months",
        ),
        [
            ("pays", 3, to_decimal("0.333333333"), 1, 1, None, (), None),
            ("zero", 0, None, 1, -2, None, (), None),
            ("orders", None, None, None, None, 3, (0, 6, 9), 0),
        ],
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    months = {
        "moves": "01",
        "leaves": "02",
        "enters": "03",
        "still": "04",
        "waiting": "05",
    }
    payments = [
        make_payment(name, name, f"2025-{month}-10") for name, month in months.items()
    ]
    orders = [
        order(name, name, f"2025-{months[name]}-01")
        for name in ("moves", "leaves", "still")
    ]
    initial_facts = star(spark, list(months)[:-1], payments, orders)
    import_rows(warehouse, dict(zip(tables.STAR_TABLES, initial_facts)))
    reporting.rebuild_reports(warehouse, warehouse.star(), day("2025-11-16"))
    cycles = {"moves": 6, "leaves": 0, "enters": 9, "waiting": None}
    late_batch = staging(
        spark,
        orders=[
            order(f"late {p}", p, f"2025-{months[p]}-20", c) for p, c in cycles.items()
        ],
    )
    load_star(warehouse, late_batch, RUN_TIME)
    expected = collect_row_counts(marts.segmentation(warehouse.star(), TODAY))

    for _ in range(2):
        reporting.refresh_segmentation(warehouse, late_batch, TODAY)
        reporting.refresh_cycle_analysis(warehouse, late_batch)
        assert (
            collect_row_counts(warehouse.read(tables.PROVIDER_SEGMENTATION)) == expected
        )
        assert_rows(
            warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS).select(
                "month", "cycle_months"
            ),
            [(day("2025-01-01"), 6), (day("2025-03-01"), 9), (day("2025-04-01"), 3)],
        )


def test_tiers_match_exact_rank_quartiles(spark):
    randint = random.Random(5).randint
    cents = [randint(-3, 3) for _ in range(60)] + [
        10**24 + randint(0, 50) for _ in range(140)
    ]
    values = [Decimal(amount) / 100 for amount in cents]
    df = create_small_dataframe(
        spark, [(v, None) for v in [*values, None]], "x decimal(38,2), none bigint"
    )
    expected = [
        (v, 1 + 4 * sum(w < v for w in values) // len(values), None) for v in values
    ]
    tiered_df = with_tiers(df, {"x_tier": "x", "none_tier": "none"}).drop("none")
    assert_rows(tiered_df, [*expected, (None, None, None)])


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert 1 <= estimates[key] and abs(estimates[key] - count) <= max(
            2, 0.05 * count
        ), key


def test_approximate_provider_counts_are_close_to_exact_counts(
    spark, sample_dir, odd_dir
):
    for data_dir in (sample_dir, odd_dir):
        _, exact = run_sql(EXACT_PROVIDERS_BY_CYCLE, data_dir)
        estimated = approx_providers_by_cycle(spark, data_dir).collect()
        assert_close(
            *({row[:2]: row[2] for row in rows} for rows in (estimated, exact))
        )


def test_range_estimate_counts_distinct_providers_across_months(spark):
    # Month m has 20,000 provider IDs starting at 10,000 * m, so adjacent months overlap by half.
    month_index = F.expr("int(id DIV 20000)")
    event_date = F.add_months(F.lit("2025-01-15"), month_index)
    facts_df = spark.range(80_000).select(
        (F.col("id") - month_index * 10_000).cast("string").alias("provider_id"),
        *(event_date.alias(c) for c in ("order_date", "payment_date")),
        *(
            F.col("id").alias(c)
            for c in ("order_id", "payment_id", "dw_load_timestamp")
        ),
        *(
            F.lit(3).alias(c)
            for c in ("subscription_cycle_months", *sketches.QUANTILE_MEASURES)
        ),
    )
    monthly_sketches_df = sketches.build_provider_sketches(facts_df, facts_df)
    estimates_df = sketches.estimate_providers_in_range(
        monthly_sketches_df, day("2025-02-20"), day("2025-04-01")
    )
    assert_close(dict(estimates_df.collect()), {3: 40_000})


def assert_quantiles_within_tolerance(estimates_df, payments_df):
    groups = defaultdict(list)
    for row in (
        payments_df.select("payment_date", *sketches.QUANTILE_MEASURES)
        .toArrow()
        .to_pylist()
    ):
        for measure in sketches.QUANTILE_MEASURES:
            if row[measure] is not None:
                groups[row["payment_date"].replace(day=1), measure].append(row[measure])
    actual = {(row.month, row.measure): row for row in estimates_df.collect()}
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = sorted(groups[key])
        assert row.value_count == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect.bisect_left(values, row[name])
            upper_rank = bisect.bisect(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(values) + 1
            assert upper_rank >= (quantile - 0.005) * len(values) - 1


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, odd_dir
):
    for data_dir in (sample_dir, odd_dir):
        payments_df = read_extract(spark, data_dir, tables.FACT_PAYMENTS)
        assert_quantiles_within_tolerance(
            approx_payment_quantiles(spark, data_dir), payments_df
        )


def test_quantiles_stay_within_tolerance_for_groups_exceeding_sketch_size(spark):
    payments_df = spark.range(150_000).selectExpr(
        "DATE '2025-01-01' AS payment_date",
        "CAST(hash(id) * 0.01 AS decimal(18,2)) AS total_amount",
        "CAST(9999999999999999.99 - id * 0.03 AS decimal(18,2)) AS cost_amount",
        "CAST(NULL AS decimal(18,2)) AS profit_amount",
    )
    assert_quantiles_within_tolerance(
        sketches.estimate_payment_quantiles(payments_df), payments_df
    )
