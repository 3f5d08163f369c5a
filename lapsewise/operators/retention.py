"""Provider retention, churn and revenue analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero, total
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.functions.dates import days_between, truncate_to_month, month_sequence
from lapsewise.operators.dated import filter_date_range
from lapsewise.operators.skew import salted_join
from lapsewise.operators.terms import (
    due_date,
    build_order_terms,
    provider_term_window,
    with_lapse_status,
)


def attribute_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """As-of join each payment to the provider's latest order on or before the payment date.

    Each provider's timeline is split into intervals at every order and at the start of every month
    with a payment. A payment joins only to the intervals in its month (at most 31) and matches
    exactly one, so no task has to sort or buffer all of a provider's payments.
    """
    columns = ["payment_id", "provider_id", "payment_date", "total_amount"]
    keyed_payments = payments.select(
        *columns, truncate_to_month("payment_date").alias("month")
    )
    term = F.struct("order_id", "cycle_months", "cycle_end_date").alias("term")
    term_starts = build_order_terms(orders).select(
        "provider_id", F.col("order_date").alias("since"), term
    )
    month_starts = keyed_payments.select(
        "provider_id", F.col("month").alias("since")
    ).distinct()
    provider_window = Window.partitionBy("provider_id").orderBy(
        "since", F.isnull("term")
    )
    running_window = provider_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = term_starts.unionByName(
        month_starts, allowMissingColumns=True
    ).withColumns(
        {
            "month": truncate_to_month("since"),
            "until": F.lead("since").over(provider_window),
            "term": F.last("term", ignorenulls=True).over(running_window),
        }
    )
    payment_date = F.col("payment_date")
    within_cycle = F.coalesce(
        payment_date <= F.col("term.cycle_end_date"), F.lit(False)
    )
    return (
        salted_join(keyed_payments, intervals, ["provider_id", "month"], "inner")
        .filter(
            (payment_date >= F.col("since"))
            & (F.isnull("until") | (payment_date < F.col("until")))
        )
        .select(*columns, "term.*", within_cycle.alias("within_cycle"))
    )


def compute_provider_movement(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Count new, won-back, churned and active providers at each month end in the date range.

    Each term keeps its provider active for an interval of month ends. Intervals with the same
    bounds are aggregated before being exploded into months, so the cost does not scale with
    providers times months.
    """
    inactive_from = F.least("due_date", "next_order_date")
    entry_type = (
        F.when(F.lag("stop").over(provider_term_window()) == F.col("start"), "stayed")
        .when(F.col("joined") == F.col("start"), "new")
        .otherwise("won_back")
    )
    # An interval covers the month ends from start (inclusive) to stop (exclusive).
    active_intervals = (
        with_lapse_status(build_order_terms(orders, end_date), end_date, window_days)
        .withColumns(
            {
                "joined": truncate_to_month(
                    F.min("order_date").over(provider_term_window())
                ),
                "start": truncate_to_month("order_date"),
                "stop": truncate_to_month(inactive_from),
            }
        )
        .filter(F.col("start") < F.col("stop"))
        .withColumn("entry", entry_type)
        .groupBy("start", "stop", "entry")
        .count()
        .withColumn("month", F.explode(month_sequence(F.col("start"), F.col("stop"))))
    )
    calendar = orders.sparkSession.range(1, numPartitions=1).select(
        F.explode(month_sequence(F.lit(start_date), F.lit(end_date))).alias("month")
    )

    def count_providers(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    month = F.col("month")
    is_start_month = F.col("month") == F.col("start")
    active_start = count_providers(month > F.col("start"))
    active_end = count_providers(month < F.col("stop"))
    new = count_providers(is_start_month & (F.col("entry") == "new"))
    won_back = count_providers(is_start_month & (F.col("entry") == "won_back"))
    return (
        active_intervals.unionByName(calendar, allowMissingColumns=True)
        .groupBy(F.last_day(month).alias("month_end"))
        .agg(
            active_start.alias("active_start"),
            new.alias("new_providers"),
            won_back.alias("won_back"),
            (active_start + new + won_back - active_end).alias("churned"),
            active_end.alias("active_end"),
        )
        .filter(F.col("month_end").between(start_date, end_date))
        .withColumn("churn_rate", F.try_divide("churned", "active_start"))
    )


def _aggregate_monthly_revenue(payments: DataFrame, as_of: date) -> DataFrame:
    return (
        filter_date_range(payments, "payment_date", last=as_of)
        .groupBy("provider_id", truncate_to_month("payment_date").alias("month"))
        .agg(coalesce_zero(F.sum("total_amount")).alias("revenue"))
    )


def compute_cohort_retention(
    payments: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly paying providers and revenue per first-order cohort, zero-filling gaps."""
    cohorts = (
        filter_date_range(orders, "order_date", last=as_of)
        .groupBy("provider_id")
        .agg(truncate_to_month(F.min("order_date")).alias("cohort_month"))
    )
    cohort_activity = (
        _aggregate_monthly_revenue(payments, as_of)
        .join(cohorts, "provider_id")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("paying_providers"), total("revenue").alias("revenue"))
    )
    month_spine = (
        cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "month", F.explode(month_sequence(F.col("cohort_month"), F.lit(as_of)))
        )
    )
    paying_providers = coalesce_zero("paying_providers")
    revenue = coalesce_zero("revenue")
    running_window = Window.partitionBy("cohort_month").orderBy("month")
    return month_spine.join(cohort_activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "cohort_size",
        paying_providers.alias("paying_providers"),
        (paying_providers / F.col("cohort_size")).alias("retention_rate"),
        revenue.alias("revenue"),
        F.sum(revenue).over(running_window).alias("cumulative_revenue"),
    )


def build_revenue_bridge(payments: DataFrame, as_of: date) -> DataFrame:
    """Break down the month-over-month change in revenue.

    closing = opening + new + returned + expansion - contraction - lost. A provider is new in the
    month of its first payment, lost in the first month without one, and returned when they resume.
    """
    provider_window = Window.partitionBy("provider_id").orderBy("month")
    month = F.col("month")
    revenue = F.col("revenue")
    prev_revenue = F.col("revenue_before")
    next_month = F.add_months(month, 1)
    paid_prev_month = F.col("paid_before") == F.add_months(month, -1)
    lost_next_month = ~F.col("paid_next").eqNullSafe(next_month)
    # Map each bridge component to its reporting month and amount for a provider-month.
    components = {
        "opening": (next_month, revenue),
        "new": (month, F.when(F.isnull("paid_before"), revenue)),
        "returned": (month, F.when(~paid_prev_month, revenue)),
        "expansion": (
            month,
            F.when(paid_prev_month & (revenue > prev_revenue), revenue - prev_revenue),
        ),
        "contraction": (
            month,
            F.when(paid_prev_month & (revenue < prev_revenue), prev_revenue - revenue),
        ),
        "lost": (next_month, F.when(lost_next_month, revenue)),
        "closing": (month, revenue),
    }
    aggregates = (
        coalesce_zero(total(F.when(F.col("bridged") == report_month, amount))).alias(
            f"{name}_revenue"
        )
        for name, (report_month, amount) in components.items()
    )
    return (
        _aggregate_monthly_revenue(payments, as_of)
        .withColumns(
            {
                "paid_before": F.lag(month).over(provider_window),
                "paid_next": F.lead(month).over(provider_window),
                "revenue_before": F.lag(revenue).over(provider_window),
            }
        )
        .withColumn("bridged", F.explode(F.array(month, next_month)))
        .filter(F.col("bridged") <= as_of)
        .groupBy("bridged")
        .agg(*aggregates)
        .withColumnRenamed("bridged", "month")
    )


def build_subscription_periods(
    payments: DataFrame,
    orders: DataFrame,
    as_of: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Sessionize each provider's terms into continuous periods, totaling payments until churn.

    Terms and daily payment totals are unioned into one timeline, so each day is assigned to the
    most recently started period without being compared with the provider's other periods.
    """
    terms = build_order_terms(orders, as_of).select(
        "provider_id",
        F.col("order_date").alias("day"),
        due_date(window_days).alias("due"),
    )
    daily_payments = (
        filter_date_range(payments, "payment_date", last=as_of)
        .groupBy("provider_id", F.col("payment_date").alias("day"))
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum("profit_amount").alias("profit"),
        )
    )
    day = F.col("day")
    is_term = F.col("due").isNotNull()
    provider_window = Window.partitionBy("provider_id").orderBy(
        "day", F.asc_nulls_last("due")
    )
    prev_due_date = F.last("due", ignorenulls=True).over(
        provider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = F.col("covered")
    order_date = F.when(is_term, day)
    last_due_date = F.max_by("due", order_date)
    return (
        terms.unionByName(daily_payments, allowMissingColumns=True)
        .withColumn("covered", F.coalesce(day <= prev_due_date, F.lit(False)))
        .filter(is_term | is_covered)
        .withColumn(
            "spell_number", F.count(F.when(~is_covered, 1)).over(provider_window)
        )
        .groupBy("provider_id", "spell_number")
        .agg(
            F.min(order_date).alias("start_date"),
            F.max(order_date).alias("last_order_date"),
            F.count(order_date).alias("terms"),
            F.when(last_due_date <= as_of, last_due_date).alias("churn_date"),
            coalesce_zero(total("revenue")).alias("revenue"),
            coalesce_zero(total("profit")).alias("profit"),
        )
    )


def estimate_survival_curve(
    orders: DataFrame, as_of: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days to first churn, by initial cycle length."""
    lapsed_order_date = F.when(F.col("lapsed"), F.col("order_date"))
    lifetimes = (
        with_lapse_status(build_order_terms(orders, as_of), as_of, window_days)
        .groupBy("provider_id")
        .agg(
            F.min("order_date").alias("start_date"),
            F.min_by("cycle_months", "order_date").alias("first_cycle_months"),
            F.min_by("due_date", lapsed_order_date).alias("churn_date"),
        )
    )
    tenure = days_between("start_date", F.coalesce("churn_date", F.lit(as_of)))
    event_counts = lifetimes.groupBy(
        "first_cycle_months", tenure.alias("tenure_days")
    ).agg(
        F.count("churn_date").alias("churned"),
        F.count_if(F.col("churn_date").isNull()).alias("censored"),
    )
    cycle_window = Window.partitionBy("first_cycle_months")
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        cycle_window.orderBy(F.desc("tenure_days"))
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        cycle_window.orderBy("tenure_days")
    )
    return event_counts.select(
        "first_cycle_months",
        "tenure_days",
        at_risk.alias("at_risk"),
        "churned",
        "censored",
    ).withColumn("survival", survival)
