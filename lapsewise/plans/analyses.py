"""Registry of analyses that need only the star schema and an as-of date, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from lapsewise.operators import aliases, features, labels, renewals, retention
from lapsewise.sources.tables import Star

ANALYSES: dict[str, Callable[[Star, date], DataFrame]] = {
    "status": lambda star, as_of: labels.label_status(
        star.providers, star.orders, as_of
    ),
    "aliases": aliases.provider_aliases,
    "call-list": features.overdue_call_list,
    "renewal-outlook": renewals.renewal_outlook,
    "renewal-outcomes": lambda star, as_of: renewals.compute_renewal_outcomes(
        star.orders, as_of
    ),
    "cycle-switches": lambda star, as_of: renewals.build_transition_matrix(
        star.orders, as_of
    ),
    "survival": lambda star, as_of: retention.estimate_survival_curve(
        star.orders, as_of
    ),
    "spells": lambda star, as_of: retention.build_subscription_periods(
        star.payments, star.orders, as_of
    ),
    "cohorts": lambda star, as_of: retention.compute_cohort_retention(
        star.payments, star.orders, as_of
    ),
    "revenue-bridge": lambda star, as_of: retention.build_revenue_bridge(
        star.payments, as_of
    ),
}
