"""Subscription term outcomes: renewals, cycle transitions and churn."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero, total
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS, UNMAPPED_CYCLE
from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators.features import recent_payments
from lapsewise.operators.labels import CYCLE_END, label_status
from lapsewise.operators.terms import (
    due_date,
    build_order_terms,
    with_lapse_status,
    with_renewals,
)
from lapsewise.sources.tables import Star

CHURNED = "churned"


def compute_renewal_outcomes(
    orders: DataFrame, as_of_date: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Count decided terms by cycle and expiry month as renewed on time, early, late or lost.

    Like the churn label, ``churn_rate`` counts every outcome except on-time renewal as churn.
    """
    outcome = (
        F.when(F.col("renewed_on").isNotNull(), "renewed")
        .when(F.col("next_order_date") <= F.col("cycle_end_date"), "early")
        .when(F.col("next_order_date").isNotNull(), "late")
        .otherwise("lost")
    )
    outcome_counts = (
        F.count_if(outcome == o).alias(o) for o in ("renewed", "early", "late", "lost")
    )
    terms = with_lapse_status(
        build_order_terms(orders, as_of_date), as_of_date, window_days
    )
    return (
        with_renewals(terms, window_days)
        .filter(F.col("decided") & (F.col("cycle_months") > UNMAPPED_CYCLE))
        .groupBy("cycle_months", truncate_to_month("cycle_end_date").alias("end_month"))
        .agg(F.count("*").alias("terms"), *outcome_counts)
        .withColumn("churn_rate", (F.col("terms") - F.col("renewed")) / F.col("terms"))
    )


def renewal_outlook(
    star: Star, snapshot: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Summarize active cycles by expiry month, with recent revenue and expected lapses.

    ``lapse_rate`` is the share of the cycle's decided terms that lapsed, or null if none is decided.
    """
    lapse_rates = (
        with_lapse_status(
            build_order_terms(star.orders, snapshot), snapshot, window_days
        )
        .filter("decided")
        .groupBy("cycle_months")
        .agg((F.count_if("lapsed") / F.count("*")).alias("lapse_rate"))
    )
    return (
        label_status(star.providers, star.orders, snapshot, window_days)
        .filter(F.col("status") == "in_cycle")
        .join(recent_payments(star.payments, snapshot), "provider_id", "left")
        .withColumnRenamed("last_cycle_months", "cycle_months")
        .groupBy("cycle_months", truncate_to_month(CYCLE_END).alias("end_month"))
        .agg(
            F.count("*").alias("providers"),
            coalesce_zero(total("total_revenue_last_90d")).alias(
                "total_revenue_last_90d"
            ),
        )
        .join(lapse_rates, "cycle_months", "left")
        .withColumn("expected_lapses", F.col("providers") * F.col("lapse_rate"))
    )


def _count_transitions(
    orders: DataFrame, as_of_date: date, window_days: int
) -> DataFrame:
    """Count decided terms per state transition, and providers still ``active`` in each state."""
    to_state = F.when(F.col("lapsed"), CHURNED).otherwise(
        F.col("next_cycle_months").cast("string")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return (
        with_lapse_status(
            build_order_terms(orders, as_of_date), as_of_date, window_days
        )
        .withColumns(
            {"from_state": F.col("cycle_months").cast("string"), "to_state": to_state}
        )
        .groupBy("from_state", "to_state")
        .agg(
            F.count_if("decided").alias("transitions"),
            F.count_if(~F.col("decided") & F.col("next_order_date").isNull()).alias(
                "active"
            ),
        )
        .withColumn("share", F.try_divide(F.col("transitions"), outgoing_total))
    )


def build_transition_matrix(
    orders: DataFrame, as_of_date: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Return the count and share of each cycle's decided terms that led to each cycle or to churn."""
    return (
        _count_transitions(orders, as_of_date, window_days)
        .filter(F.col("transitions") > 0)
        .drop("active")
    )


def project_cycle_mix(
    orders: DataFrame,
    as_of_date: date,
    steps: int,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Project the expected number of currently active providers per state after each renewal step.

    The transition matrix has one row per pair of cycles, so the whole Markov chain fits in one row.
    """
    transition = F.struct("from_state", "to_state", "share", "active")
    markov_chain = _count_transitions(orders, as_of_date, window_days).agg(
        F.sort_array(F.collect_list(transition)).alias("moves"),
        F.array_append(F.collect_set("from_state"), CHURNED).alias("states"),
    )

    def build_state_map(value_fn: Callable[[Column], Column]) -> Column:
        return F.map_from_arrays("states", F.transform("states", value_fn))

    def sum_over_transitions(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "moves", F.lit(0.0), lambda acc, t: acc + coalesce_zero(value_fn(t))
        )

    def count_active(state: Column) -> Column:
        return sum_over_transitions(lambda t: F.when(t.from_state == state, t.active))

    def apply_transitions(mix: Column) -> Column:
        def compute_expected_count(state: Column) -> Column:
            inflow = sum_over_transitions(
                lambda t: F.when(t.to_state == state, mix[t.from_state] * t.share)
            )
            # 'churned' and cycles with no decided terms yet are absorbing states.
            has_outgoing = F.exists(
                "moves", lambda t: (t.from_state == state) & t.share.isNotNull()
            )
            return inflow + F.when(has_outgoing, 0.0).otherwise(mix[state])

        return build_state_map(compute_expected_count)

    mixes = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array(build_state_map(count_active)).cast("array<map<string,double>>"),
        lambda acc, _: F.array_append(acc, apply_transitions(F.element_at(acc, -1))),
    )
    return markov_chain.select(F.posexplode(mixes).alias("step", "mix")).select(
        F.col("step").cast("bigint"),
        F.explode("mix").alias("state", "expected_providers"),
    )


def build_renewal_chains(
    orders: DataFrame, as_of_date: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Resolve each term to the final term in its renewal chain using pointer jumping.

    A provider's terms, at most one per day, form an array in which each points to its renewal.
    Replacing every pointer with its target's pointer doubles the distance covered, so log2(n) passes
    reach the end of every chain, regardless of length.
    """
    term = F.struct(
        "order_date",
        "cycle_months",
        "renewed_on",
        due_date(window_days).alias("due_date"),
        "later",
    )
    histories = (
        with_renewals(build_order_terms(orders, as_of_date), window_days)
        .withColumnRenamed("terms_after_end", "later")
        .groupBy("provider_id")
        .agg(F.sort_array(F.collect_list(term)).alias("terms"))
    )
    terms = F.col("terms")

    def make_pointer(target: Column, steps: Column) -> Column:
        return F.struct(
            target.cast("int").alias("target"), steps.cast("bigint").alias("steps")
        )

    def init_pointer(term: Column, position: Column) -> Column:
        is_renewed = term.renewed_on.isNotNull()
        return make_pointer(
            F.when(is_renewed, F.size(terms) - term.later).otherwise(position),
            is_renewed,
        )

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(
            pointers,
            lambda p: make_pointer(
                pointers[p.target].target, p.steps + pointers[p.target].steps
            ),
        )

    def build_chain_row(term: Column, pointer: Column) -> Column:
        final_term = terms[pointer.target]
        return F.struct(
            term.order_date.alias("order_date"),
            term.cycle_months.alias("cycle_months"),
            term.renewed_on.alias("renewed_on"),
            pointer.steps.alias("renewals_ahead"),
            final_term.order_date.alias("final_order_date"),
            (final_term.due_date <= as_of_date).alias("ends_in_churn"),
        )

    passes = F.array_repeat(F.lit(0), F.ceil(F.log2(F.size(terms))).cast("int"))
    pointers = F.aggregate(passes, F.transform(terms, init_pointer), jump_pointers)
    return histories.select(
        "provider_id", F.inline(F.zip_with(terms, pointers, build_chain_row))
    )
