"""Renewal, retention and provider lifetime queries based on the churn rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import renewals, retention
from lapsewise.queries.dates import FIRST_SNAPSHOT, SNAPSHOT
from lapsewise.sources.extracts import read_extract, read_facts, read_star
from lapsewise.sources.tables import FACT_ORDERS, FACT_PAYMENTS


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, FACT_ORDERS)


def payments_by_order_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the latest order as of its date to attribute revenue to a cycle."""
    return retention.attribute_payments(*read_facts(spark, data_dir))


def renewal_outcomes_by_month(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Compute churn rate by cycle and expiry month, separating losses from early/late renewals."""
    return renewals.compute_renewal_outcomes(_read_orders(spark, data_dir), through)


def monthly_provider_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_SNAPSHOT,
    last: date = SNAPSHOT,
) -> DataFrame:
    """Count active, new, reactivated and churned providers between consecutive month ends."""
    return retention.compute_provider_movement(
        _read_orders(spark, data_dir), first, last
    )


def cohort_revenue_retention(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Compute paying-provider retention and revenue over time for each monthly cohort."""
    return retention.compute_cohort_retention(*read_facts(spark, data_dir), through)


def monthly_revenue_bridge(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and lost."""
    return retention.build_revenue_bridge(
        read_extract(spark, data_dir, FACT_PAYMENTS), through
    )


def renewal_outlook(
    spark: SparkSession, data_dir: str, *, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Return upcoming renewals by month, with their revenue and expected lapses."""
    return renewals.renewal_outlook(read_star(spark, data_dir), snapshot)


def cycle_switch_matrix(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Build the transition matrix from each cycle to the same cycle, another cycle or churn."""
    return renewals.build_transition_matrix(_read_orders(spark, data_dir), through)


def cycle_mix_projection(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT, steps: int = 12
) -> DataFrame:
    """Project active providers' cycle mix over future renewals using observed transition rates."""
    return renewals.project_cycle_mix(_read_orders(spark, data_dir), through, steps)


def subscription_spells(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Return each provider's continuous subscription periods with their revenue and profit."""
    return retention.build_subscription_periods(*read_facts(spark, data_dir), through)


def provider_survival_curve(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over provider tenure, grouped by first cycle."""
    return retention.estimate_survival_curve(_read_orders(spark, data_dir), through)


def renewal_chains(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Return each term with its number of subsequent renewals and the outcome of that chain."""
    return renewals.build_renewal_chains(_read_orders(spark, data_dir), through)
