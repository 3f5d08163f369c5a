"""DuckDB reference SQL for the ``warehouse`` queries."""

from lapsewise.queries.shared_sql import (
    ORDER_VALUES,
    PAYMENT_VALUES,
    RUN_TIME,
    merged_star_sql,
    month,
    terms_sql,
)

MONTHLY_ROW_COUNTS = f"""
    SELECT table_name, {month("day")} AS month, count(*) AS row_count,
           count(DISTINCT provider_id) AS providers
    FROM (
        SELECT 'stg_payments' AS table_name, payment_date AS day, provider_id FROM stg_payments
        UNION ALL SELECT 'stg_orders', order_date, provider_id FROM stg_orders
        UNION ALL SELECT 'dim_providers', NULL, provider_id FROM dim_providers
        UNION ALL SELECT 'fact_payments', payment_date, provider_id FROM fact_payments
        UNION ALL SELECT 'fact_orders', order_date, provider_id FROM fact_orders
    )
    GROUP BY 1, 2
"""

MERGED_PROVIDERS = f"""
    WITH {merged_star_sql()}
    SELECT provider_id, coalesce(dw_load_timestamp, {RUN_TIME}) AS dw_load_timestamp
    FROM providers LEFT JOIN dim_providers USING (provider_id)
"""

MERGED_PAYMENTS = f"WITH {merged_star_sql()} FROM pays"

MERGED_ORDERS = f"WITH {merged_star_sql()} FROM ords"


def _load_report_sql(
    table: str, merged_cte: str, key: str, rejected_count_sql: str = "0"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           count(*) - (SELECT count(*) FROM {table}) AS rows_inserted,
           ({rejected_count_sql})::BIGINT AS rows_refused, 0::BIGINT AS rerun_inserted,
           count(*) AS rows_after, count(DISTINCT {key}) AS distinct_keys_after
    FROM {merged_cte}"""


_REJECTED_ORDER_COUNT = """
    SELECT count(*) FROM stg_orders ANTI JOIN fact_orders USING (order_id)
    WHERE subscription_cycle_months IS NULL
"""

LOAD_REPORT = f"""
    WITH {merged_star_sql()}
    {_load_report_sql("dim_providers", "providers", "provider_id")}
    UNION ALL {_load_report_sql("fact_payments", "pays", "payment_id")}
    UNION ALL {_load_report_sql("fact_orders", "ords", "order_id", _REJECTED_ORDER_COUNT)}
"""

FIRST_NEW_PAYMENTS = f"""
    SELECT DISTINCT ON (payment_id)
           payment_id, {PAYMENT_VALUES}, load_timestamp AS dw_load_timestamp
    FROM stg_payments ANTI JOIN fact_payments USING (payment_id)
    ORDER BY load_timestamp, {PAYMENT_VALUES}
"""

CORRECTED_PAYMENTS = f"""
    FROM fact_payments ANTI JOIN stg_payments USING (payment_id)
    UNION ALL (
        SELECT DISTINCT ON (payment_id) *
        FROM (FROM fact_payments UNION ALL FROM stg_payments)
        WHERE payment_id IN (SELECT payment_id FROM stg_payments)
        ORDER BY dw_load_timestamp DESC, {PAYMENT_VALUES}
    )
"""

CORRECTED_ORDERS = f"""
    WITH usable AS (
        SELECT order_id, {ORDER_VALUES}, load_timestamp
        FROM stg_orders WHERE subscription_cycle_months IS NOT NULL
    )
    FROM fact_orders ANTI JOIN usable USING (order_id)
    UNION ALL (
        SELECT DISTINCT ON (order_id) *
        FROM (FROM fact_orders UNION ALL FROM usable)
        WHERE order_id IN (SELECT order_id FROM usable)
        ORDER BY dw_load_timestamp DESC, {ORDER_VALUES}
    )
"""

DEDUPLICATED_ORDERS = f"""
    SELECT DISTINCT ON (order_id) * FROM fact_orders ORDER BY dw_load_timestamp, {ORDER_VALUES}
"""

CYCLE_HISTORY = f"""
    SELECT provider_id, row_number() OVER later AS version, cycle AS cycle_months, valid_from,
           lead(valid_from) OVER later AS valid_to, valid_to IS NULL AS is_current
    FROM (
        SELECT provider_id, cycle, min(order_date) AS valid_from
        FROM (
            SELECT *, rank() OVER (PARTITION BY provider_id ORDER BY order_date)
                    - rank() OVER (PARTITION BY provider_id, cycle ORDER BY order_date) AS island
            FROM {terms_sql()} SEMI JOIN dim_providers USING (provider_id)
        )
        GROUP BY provider_id, cycle, island
    )
    WINDOW later AS (PARTITION BY provider_id ORDER BY valid_from)
"""
