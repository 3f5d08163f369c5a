"""DuckDB SQL equivalents of the queries in ``maintenance``."""

from lapsewise.queries.churn_sql import PROVIDER_ALIASES
from lapsewise.queries.shared_sql import (
    ORDER_VALUES,
    PAYMENT_VALUES,
    SNAPSHOT,
    PARSED_CYCLE_MONTHS,
    latest_terms_sql,
    merged_star_sql,
    month,
    status,
)


def _row_locations_sql(entity: str, column_prefix: str, value_columns: str) -> str:
    values_match = " AND ".join(
        f"f.{name} IS NOT DISTINCT FROM s.{name}" for name in value_columns.split(", ")
    )
    return f"""
    SELECT '{entity}' AS entity, {column_prefix}_id AS record_id, provider_id, {column_prefix}_date AS business_date,
           load_timestamp,
           if(bool_and(settled) OVER (PARTITION BY {column_prefix}_id), 'archive', 'staging') AS place
    FROM (
        SELECT *, load_timestamp < TIMESTAMPTZ '2025-11-01 00:00:00+00'
                  AND provider_id IN (SELECT provider_id FROM dim_providers)
                  AND EXISTS (FROM fact_{entity} f WHERE f.{column_prefix}_id = s.{column_prefix}_id AND {values_match})
                  AS settled
        FROM stg_{entity} s
    )"""


ROW_LOCATIONS_AFTER_ARCHIVING = f"""
    {_row_locations_sql("payments", "payment", PAYMENT_VALUES)}
    UNION ALL {_row_locations_sql("orders", "order", ORDER_VALUES)}
"""


def _is_bad_load_sql(loaded_at: str) -> str:
    return f"timezone('UTC', {loaded_at})::DATE BETWEEN DATE '2025-11-09' AND DATE '2025-11-15'"


def _rollback_report_sql(
    entity: str, column_prefix: str, merged_table: str, revenue_expr: str
) -> str:
    return f"""
    SELECT 'fact_{entity}' AS table_name, month, coalesce(before, 0) AS rows_before,
           coalesce(removed, 0) AS rows_removed, coalesce(inserted, 0) AS rows_inserted,
           coalesce(resent, 0) AS rows_resent, coalesce(after, 0) AS rows_after, revenue_after
    FROM (
        SELECT {month(f"{column_prefix}_date")} AS month, count(*) AS before,
               count(*) FILTER ({_is_bad_load_sql("dw_load_timestamp")}) AS removed
        FROM fact_{entity} GROUP BY 1
    )
    FULL JOIN (
        SELECT month, count(*) AS after, count(*) FILTER (is_new) AS inserted,
               count(*) FILTER (is_new AND was_known) AS resent,
               sum({revenue_expr})::DECIMAL(38,2) AS revenue_after
        FROM (
            SELECT *, {month(f"{column_prefix}_date")} AS month,
                   {column_prefix}_id NOT IN (SELECT {column_prefix}_id FROM sound_{entity}) AS is_new,
                   {column_prefix}_id IN (SELECT {column_prefix}_id FROM fact_{entity}) AS was_known
            FROM {merged_table}
        )
        GROUP BY 1
    ) USING (month)"""


ROLLBACK_REPORT = f"""
    WITH sound_payments AS (FROM fact_payments WHERE NOT {_is_bad_load_sql("dw_load_timestamp")}),
    sound_orders AS (FROM fact_orders WHERE NOT {_is_bad_load_sql("dw_load_timestamp")}),
    left_payments AS (FROM stg_payments WHERE NOT {_is_bad_load_sql("load_timestamp")}),
    left_orders AS (FROM stg_orders WHERE NOT {_is_bad_load_sql("load_timestamp")}),
    {merged_star_sql("left_payments", "left_orders", facts="sound")}
    {_rollback_report_sql("payments", "payment", "pays", "total_amount")}
    UNION ALL {_rollback_report_sql("orders", "order", "ords", "NULL::INT")}
"""

REMAPPED_PROVIDERS = f"""
    WITH remapped AS (
        SELECT * REPLACE (coalesce({PARSED_CYCLE_MONTHS}, 0) AS subscription_cycle_months),
               fact_orders.subscription_cycle_months AS former
        FROM fact_orders
    )
    SELECT provider_id, orders_changed, a.cycle AS cycle_before, b.cycle AS cycle_after,
           c.ends AS cycle_end_before, d.ends AS cycle_end_after,
           {status("c.ends")} AS status_before, {status("d.ends")} AS status_after
    FROM (
        SELECT provider_id, count(*) AS orders_changed
        FROM remapped SEMI JOIN dim_providers USING (provider_id)
        WHERE subscription_cycle_months <> former GROUP BY 1
    )
    JOIN {latest_terms_sql()} a USING (provider_id)
    JOIN {latest_terms_sql(orders="remapped")} b USING (provider_id)
    LEFT JOIN {latest_terms_sql(SNAPSHOT)} c USING (provider_id)
    LEFT JOIN {latest_terms_sql(SNAPSHOT, "remapped")} d USING (provider_id)
"""


def _resolve_aliases_sql(table: str) -> str:
    return f"""(
        SELECT t.* REPLACE (coalesce(main_id, t.provider_id) AS provider_id)
        FROM {table} t LEFT JOIN aliases a ON a.provider_id = t.provider_id
    )"""


CANONICAL_PROVIDER_TOTALS = f"""
    WITH aliases AS ({PROVIDER_ALIASES})
    FROM (SELECT DISTINCT provider_id FROM {_resolve_aliases_sql("dim_providers")})
    LEFT JOIN (
        SELECT provider_id, count(DISTINCT payment_id) AS payments_count,
               sum(total_amount) AS revenue_total
        FROM {_resolve_aliases_sql("fact_payments")} GROUP BY 1
    ) USING (provider_id)
    LEFT JOIN (
        SELECT provider_id, count(DISTINCT order_id) AS orders_count,
               max(order_date) AS last_order_date
        FROM {_resolve_aliases_sql("fact_orders")} GROUP BY 1
    ) USING (provider_id)
"""
