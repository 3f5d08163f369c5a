"""DuckDB reference SQL for the final output of the ``streams`` jobs."""

from lapsewise.queries.churn_sql import MEAN_PROFIT
from lapsewise.queries.shared_sql import (
    TERMS_WITH_LAPSE_STATUS,
    ORDER_VALUES,
    latest_terms_sql,
)

FIRST_NEW_ORDERS = f"""
    SELECT DISTINCT ON (order_id) order_id, {ORDER_VALUES}, load_timestamp AS dw_load_timestamp
    FROM stg_orders ANTI JOIN fact_orders USING (order_id)
    WHERE subscription_cycle_months IS NOT NULL
    ORDER BY load_timestamp, {ORDER_VALUES}
"""

NEW_PROVIDERS = """
    SELECT DISTINCT ON (provider_id) provider_id, load_timestamp AS dw_load_timestamp, first_source
    FROM (
        SELECT provider_id, load_timestamp, 'payments' AS first_source FROM stg_payments
        UNION ALL SELECT provider_id, load_timestamp, 'orders' FROM stg_orders
    )
    ANTI JOIN dim_providers USING (provider_id)
    ORDER BY load_timestamp, first_source DESC
"""

PAYMENT_TOTALS = """
    SELECT provider_id, count(DISTINCT payment_id) AS payments_count,
           sum(total_amount) AS revenue_total, sum(cost_amount) AS cost_total,
           sum(profit_amount) AS profit_total,
           min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
    FROM fact_payments GROUP BY ALL
"""

CURRENT_CYCLES = f"""
    SELECT provider_id, order_id AS last_order_id, order_date AS last_order_date,
           cycle AS current_cycle_months, ends AS expected_cycle_end_date
    FROM {latest_terms_sql()}
"""

MONTH_END_PAYMENT_FEATURES = f"""
    SELECT provider_id, snapshot_date, coalesce(sum(total_amount), 0) AS total_revenue_last_90d,
           coalesce({MEAN_PROFIT}, 0) AS avg_profit_last_90d, count(*) AS num_payments_last_90d
    FROM (SELECT *, payment_date + unnest(range(90))::INT AS snapshot_date FROM fact_payments)
    WHERE snapshot_date = last_day(snapshot_date)
    GROUP BY 1, 2
"""

LAPSE_ALERTS = f"""
    WITH {TERMS_WITH_LAPSE_STATUS}
    SELECT provider_id, order_date AS last_order_date, cycle AS cycle_months,
           ends + 90 AS churn_date, next_date AS returned_on
    FROM followed WHERE lapsed
"""
