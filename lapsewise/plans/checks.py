"""Data quality checks that a scheduler can run after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators import quality
from lapsewise.session import run_concurrently
from lapsewise.sources.tables import ORDERS, PAYMENTS, Star


def run_checks(star: Star) -> dict[str, DataFrame]:
    """Return the findings of each check by name. An empty DataFrame means the check passed."""
    providers, payments, orders = star
    return {
        "repeated payment ids": quality.find_key_violations(payments, PAYMENTS),
        "repeated order ids": quality.find_key_violations(orders, ORDERS),
        "unknown providers with payments": quality.find_orphan_providers(
            payments, providers, PAYMENTS
        ),
        "unknown providers with orders": quality.find_orphan_providers(
            orders, providers, ORDERS
        ),
        "payments that do not add up": quality.find_unbalanced_payments(payments),
        "suspect order types": quality.check_cycle_mappings(orders).filter(
            F.col("verdict") == "suspect"
        ),
    }


def count_findings(star: Star) -> dict[str, int]:
    """Return the number of findings for each check."""
    reports = run_checks(star)
    counts = run_concurrently(
        star.providers.sparkSession, (df.count for df in reports.values())
    )
    return dict(zip(reports, counts, strict=True))
