"""DuckDB SQL equivalents of the queries in ``quality``."""

from lapsewise.queries.reporting_sql import PAYMENTS_WITH_CYCLE
from lapsewise.queries.shared_sql import (
    BASE_STAR,
    ORDER_VALUES,
    PAYMENT_VALUES,
    PARSED_CYCLE_MONTHS,
    month,
)


def _layer_rows_sql(layer: str, loaded_at: str) -> str:
    """Build SQL that unions a layer's payments and orders, serializing row values as JSON."""
    return f"""(
        SELECT '{layer}_payments' AS table_name, 'payments' AS entity, payment_id AS id,
               provider_id, payment_date AS day, total_amount, {loaded_at} AS loaded_at,
               row({PAYMENT_VALUES})::JSON::VARCHAR AS said
        FROM {layer}_payments
        UNION ALL
        SELECT '{layer}_orders', 'orders', order_id, provider_id, order_date, NULL, {loaded_at},
               row({ORDER_VALUES})::JSON::VARCHAR
        FROM {layer}_orders
    )"""


_FACTS = _layer_rows_sql("fact", "dw_load_timestamp")
_STAGED = _layer_rows_sql("stg", "load_timestamp")

KEY_VIOLATIONS = f"""
    SELECT table_name, id AS key_value, count(*) AS row_count, count(DISTINCT said) AS versions,
           min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM {_FACTS} GROUP BY 1, 2 HAVING count(*) > 1
"""

ORPHAN_PROVIDERS = f"""
    SELECT table_name, provider_id, count(*) AS row_count, min(day) AS first_date,
           max(day) AS last_date, sum(total_amount) AS revenue
    FROM {_FACTS} ANTI JOIN dim_providers USING (provider_id)
    GROUP BY 1, 2
"""

UNBALANCED_PAYMENTS = """
    SELECT payment_id, provider_id, payment_date,
           total_amount::DECIMAL(38,2) - copay_amount - insurance_amount AS total_gap,
           profit_amount::DECIMAL(38,2) - total_amount + cost_amount AS profit_gap
    FROM fact_payments WHERE total_gap <> 0 OR profit_gap <> 0
"""

CYCLE_MAPPINGS = f"""
    SELECT order_type, subscription_cycle_months, count(*) AS row_count,
           count(DISTINCT provider_id) AS providers, {PARSED_CYCLE_MONTHS} AS stated_months,
           CASE subscription_cycle_months WHEN 0 THEN 'unmapped' WHEN stated_months THEN 'agrees'
                ELSE 'suspect' END AS verdict
    FROM fact_orders GROUP BY 1, 2
"""

RECONCILIATION = f"""
    WITH facts AS {_FACTS}
    SELECT entity, {month("day")} AS month, count(*) AS staged_rows,
           count(*) FILTER (merged) AS merged_rows, count(*) FILTER (NOT known) AS pending_rows,
           count(*) FILTER (known AND NOT merged) AS ignored_rows
    FROM (
        SELECT *, EXISTS (FROM facts f WHERE f.entity = s.entity AND f.id = s.id) AS known,
               EXISTS (FROM facts f WHERE f.entity = s.entity AND f.id = s.id AND f.said = s.said)
                   AS merged
        FROM {_STAGED} s
    )
    GROUP BY 1, 2
"""

LOADS = f"""
    SELECT table_name, loaded_at, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT provider_id) AS providers,
           count(DISTINCT {month("day")}) AS months_touched,
           min(lag) AS min_lag_days, max(lag) AS max_lag_days
    FROM (
        SELECT *, make_timestamp(epoch_us(loaded_at))::DATE - day AS lag
        FROM (FROM {_FACTS} UNION ALL FROM {_STAGED})
    )
    GROUP BY 1, 2
"""

REVENUE_INFLATION = f"""
    SELECT {month("payment_date")} AS month, count(*) AS row_count,
           count(*) FILTER (copy > 1) AS surplus_rows,
           coalesce(sum(total_amount), 0) AS reported_revenue,
           coalesce(sum(total_amount) FILTER (copy > 1), 0) AS surplus_revenue,
           coalesce(sum(total_amount) FILTER (copy = 1), 0) AS clean_revenue
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY payment_id ORDER BY dw_load_timestamp, payment_date, total_amount
        ) AS copy
        FROM fact_payments
    )
    GROUP BY 1
"""

CYCLE_COVERAGE = f"""
    WITH {BASE_STAR}
    SELECT month,
           CASE sign(cycle_months) WHEN 1 THEN 'covered' WHEN 0 THEN 'unmapped_cycle'
                ELSE 'no_order' END AS coverage,
           count(DISTINCT provider_id) AS providers,
           count(DISTINCT provider_id) FILTER (cycles > 1) AS ambiguous_providers,
           count(*) AS payment_rows, coalesce(sum(total_amount), 0) AS revenue
    FROM {PAYMENTS_WITH_CYCLE} GROUP BY 1, 2
"""

COMPLETENESS_BY_LAG = """
    SELECT DISTINCT table_name, lag_days,
           count(*) OVER (PARTITION BY table_name, lag_days) AS row_count,
           cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS share_arrived
    FROM (
        SELECT table_name, make_timestamp(epoch_us(loaded))::DATE - day AS lag_days
        FROM (
            SELECT 'fact_payments', dw_load_timestamp, payment_date FROM fact_payments
            UNION ALL SELECT 'fact_orders', dw_load_timestamp, order_date FROM fact_orders
        ) AS facts(table_name, loaded, day)
    )
"""
