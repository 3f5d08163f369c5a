"""DuckDB reference SQL for the ``reporting`` queries."""

from lapsewise.queries.shared_sql import (
    BASE_STAR,
    NEWEST_FIRST,
    TODAY,
    merged_star_sql,
    month,
    quotient_sql,
)

SEGMENTS = f"""
    SELECT d.provider_id,
           p.revenue AS revenue_total, p.cost AS total_cost_to_serve, p.profit AS profit_total,
           {quotient_sql("p.profit", "p.revenue")} AS profit_margin,
           nullif(p.ids, 0) AS payments_count,
           {quotient_sql("p.cost", "p.revenue")} AS cost_ratio,
           nullif(o.ids, 0) AS orders_count,
           coalesce(list_sort(o.cycles), []) AS distinct_cycle_types,
           o.earliest AS first_order_date, o.latest AS last_order_date,
           {TODAY} - o.latest AS days_since_last_order,
           p.earliest AS first_payment_date, p.latest AS last_payment_date,
           {TODAY} - p.latest AS days_since_last_payment,
           o.cycle AS current_cycle_months
    FROM providers d,
    LATERAL (
        SELECT sum(total_amount) AS revenue, sum(cost_amount) AS cost, sum(profit_amount) AS profit,
               count(DISTINCT payment_id) AS ids,
               min(payment_date) AS earliest, max(payment_date) AS latest
        FROM pays WHERE pays.provider_id = d.provider_id
    ) p,
    LATERAL (
        SELECT count(DISTINCT order_id) AS ids, list(DISTINCT subscription_cycle_months) AS cycles,
               min(order_date) AS earliest, max(order_date) AS latest,
               first(subscription_cycle_months ORDER BY {NEWEST_FIRST}) AS cycle
        FROM ords WHERE ords.provider_id = d.provider_id
    ) o
"""

# Join each payment to the cycle, if any, of its provider's latest order in the same month.
PAYMENTS_WITH_CYCLE = f"""(
    FROM (SELECT *, {month("payment_date")} AS month FROM pays)
    LEFT JOIN (
        SELECT provider_id, {month("order_date")} AS month,
               first(subscription_cycle_months ORDER BY {NEWEST_FIRST}) AS cycle_months,
               count(DISTINCT subscription_cycle_months) AS cycles
        FROM ords GROUP BY ALL
    ) USING (provider_id, month)
)"""

_CYCLE_MONTHS = f"""
    SELECT cycle_months, month, count(DISTINCT provider_id) AS providers_in_cycle_month,
           sum(total_amount) AS cycle_revenue_total, sum(cost_amount) AS cycle_cost_total,
           sum(profit_amount) AS cycle_profit_total,
           {quotient_sql("sum(profit_amount)", "sum(total_amount)")} AS cycle_profit_margin,
           count(DISTINCT (provider_id, payment_id)) AS payments_count
    FROM {PAYMENTS_WITH_CYCLE}
    WHERE cycle_months > 0
    GROUP BY cycle_months, month
"""

PROVIDER_SEGMENTATION = f"WITH {BASE_STAR} {SEGMENTS}"
SEGMENTATION_AFTER_LOAD = f"WITH {merged_star_sql()} {SEGMENTS}"
CYCLE_ANALYSIS = f"WITH {BASE_STAR} {_CYCLE_MONTHS}"
CYCLE_ANALYSIS_AFTER_LOAD = f"WITH {merged_star_sql()} {_CYCLE_MONTHS}"

_PROVIDER_KPIS = f"""
    sum(s.revenue_total) AS revenue_total, sum(s.total_cost_to_serve) AS total_cost_to_serve,
    sum(s.profit_total) AS profit_total,
    {quotient_sql("sum(s.profit_total)", "sum(s.revenue_total)")} AS profit_margin,
    sum(s.payments_count)::BIGINT AS payments_count, sum(s.orders_count)::BIGINT AS orders_count
    FROM ({PROVIDER_SEGMENTATION}) s
"""

_CYCLE_KPIS = f"""
    sum(c.cycle_revenue_total) AS cycle_revenue_total, sum(c.cycle_cost_total) AS cycle_cost_total,
    sum(c.cycle_profit_total) AS cycle_profit_total,
    {quotient_sql("sum(c.cycle_profit_total)", "sum(c.cycle_revenue_total)")} AS cycle_profit_margin,
    sum(c.payments_count)::BIGINT AS payments_count,
    sum(c.providers_in_cycle_month)::BIGINT AS providers_in_cycle_month
    FROM ({CYCLE_ANALYSIS}) c
"""


def _format_dollars_sql(amount: str) -> str:
    return f"if({amount} <= -0.5, '-$', '$') || format('{{:,}}', abs(round({amount}))::BIGINT)"


KPI_TILES = f"""
    SELECT * EXCLUDE (permille),
           {_format_dollars_sql("revenue_total")} AS revenue_label,
           {_format_dollars_sql("total_cost_to_serve")} AS cost_label,
           {_format_dollars_sql("profit_total")} AS profit_label,
           if(permille < 0, '-', '')
               || format('{{:,}}.{{}}%', abs(permille) // 10, abs(permille) % 10) AS margin_label
    FROM (SELECT *, round(profit_margin * 1000)::BIGINT AS permille FROM (SELECT {_PROVIDER_KPIS}))
"""

KPIS_BY_CYCLE = f"SELECT current_cycle_months, {_PROVIDER_KPIS} GROUP BY 1"

KPIS_BY_RECENCY = f"""
    SELECT 90 * floor(days_since_last_order / 90)::BIGINT AS order_recency_from,
           90 * floor(days_since_last_payment / 90)::BIGINT AS payment_recency_from,
           count(*) AS providers, {_PROVIDER_KPIS}
    GROUP BY 1, 2
"""

QUARTERLY_PLAN_PROVIDERS = f"""
    SELECT provider_id, current_cycle_months, revenue_total, total_cost_to_serve, profit_total,
           payments_count, orders_count, days_since_last_order, days_since_last_payment
    FROM ({PROVIDER_SEGMENTATION}) WHERE current_cycle_months = 3
"""

CYCLE_KPIS_BY_MONTH = (
    f"SELECT strftime(month, '%Y-%m') AS year_month, {_CYCLE_KPIS} GROUP BY 1"
)

CYCLE_KPIS_BY_YEAR = (
    f"SELECT year(month) AS year, cycle_months, {_CYCLE_KPIS} GROUP BY 1, 2"
)


def _quartile_sql(measure: str) -> str:
    zero_based_rank = f"(rank() OVER (ORDER BY {measure} NULLS LAST) - 1)"
    return f"if({measure} IS NULL, NULL, 1 + 4 * {zero_based_rank} // nullif(count({measure}) OVER (), 0))"


VALUE_SEGMENTS = f"""
    SELECT provider_id, current_cycle_months,
           {_quartile_sql("revenue_total")} AS revenue_tier,
           {_quartile_sql("total_cost_to_serve")} AS cost_tier,
           {_quartile_sql("profit_total")} AS profit_tier,
           {_quartile_sql("days_since_last_order")} AS recency_tier
    FROM ({PROVIDER_SEGMENTATION})
"""

MONTHLY_ACTIVITY = f"""
    SELECT provider_id, {month("coalesce(payment_date, order_date)")} AS month,
           sum(total_amount) AS revenue_total, sum(cost_amount) AS cost_total,
           sum(profit_amount) AS profit_total,
           count(DISTINCT payment_id) AS payments_count, count(DISTINCT order_id) AS orders_count,
           first(subscription_cycle_months ORDER BY {NEWEST_FIRST})
               FILTER (order_id IS NOT NULL) AS cycle_months
    FROM (FROM fact_payments UNION ALL BY NAME FROM fact_orders)
    GROUP BY 1, 2
"""

# Exact distinct counts for validating the sketch estimates.
EXACT_PROVIDERS_BY_CYCLE = f"""
    WITH {BASE_STAR}
    SELECT cycle_months, period, count(DISTINCT provider_id) AS providers
    FROM (
        SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
        FROM {PAYMENTS_WITH_CYCLE} WHERE cycle_months > 0
    )
    GROUP BY ALL
"""
