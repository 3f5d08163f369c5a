"""Approximate distinct counts and quantiles using mergeable sketches."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import AMOUNT_TYPE
from lapsewise.functions.cycles import UNMAPPED_CYCLE
from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators.marts import PROVIDER_MONTH, monthly_orders, monthly_payments

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# About 6,000 values retained per sketch, with a rank error near 0.15%.
_KLL_K = 2048

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("total_amount", "cost_amount", "profit_amount")


def build_provider_sketches(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of provider IDs for each row of the cycle analysis."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("provider_id"), _HLL_LOG_REGISTERS)
    return (
        monthly_orders(orders)
        .filter(F.col("cycle_months") > UNMAPPED_CYCLE)
        .join(monthly_payments(payments), PROVIDER_MONTH)
        .groupBy("cycle_months", "month")
        .agg(sketch.alias("sketch"))
    )


def _estimate_distinct_providers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("providers")


def estimate_providers_in_range(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct providers per cycle over an inclusive range of months."""
    sketches_in_range = sketches.filter(
        F.col("month").between(first_month.replace(day=1), last_month)
    )
    return sketches_in_range.groupBy("cycle_months").agg(_estimate_distinct_providers())


def estimate_providers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per cycle by month, by year and over all time."""
    periods = F.array(
        *(F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("cycle_months", "period")
        .agg(_estimate_distinct_providers())
    )


def estimate_payment_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of revenue, cost and profit per payment.

    The KLL sketches store integer cents, so each estimate is an observed amount. percentile_approx
    uses doubles internally and would not preserve all 18 digits of precision.
    """

    def build_summary(measure: str) -> Column:
        cents = (F.col(measure) * 100).cast("bigint")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_K).alias("sketch"),
        )

    def estimate_quantile(rank: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (cents * Decimal("0.01")).cast(AMOUNT_TYPE)

    return (
        payments.groupBy(truncate_to_month("payment_date").alias("month"))
        .agg(F.array(*map(build_summary, QUANTILE_MEASURES)).alias("summaries"))
        .select("month", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select(
            "month",
            "measure",
            "value_count",
            *(estimate_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
        )
    )
