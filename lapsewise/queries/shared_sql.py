"""DuckDB SQL fragments shared by the reference queries.

The queries deliberately use straightforward ranking windows, correlated subqueries and integer
arithmetic so that they share no optimizations with the Spark plans they validate.
"""

TODAY = "DATE '2025-12-31'"
SNAPSHOT = "DATE '2025-09-30'"
PAST_SNAPSHOT = "DATE '2024-12-31'"
RUN_TIME = "TIMESTAMPTZ '2025-12-31 00:00:00+00'"
PREVIOUS_RUN_TIME = "TIMESTAMPTZ '2025-11-16 00:00:00+00'"

NEWEST_FIRST = "order_date DESC, dw_load_timestamp DESC, order_id DESC, subscription_cycle_months DESC"

PAYMENT_VALUES = (
    "provider_id, payment_date, copay_amount, insurance_amount, total_amount, cost_amount, "
    "profit_amount"
)
ORDER_VALUES = "provider_id, order_date, order_type, subscription_cycle_months"

PARSED_CYCLE_MONTHS = """try_cast(
    regexp_extract(order_type, '(?:^|[^0-9])([0-9]{1,3})[mM](?:$|[^A-Za-z])', 1) AS BIGINT
)"""

MONTH_ENDS = """(
    SELECT last_day(DATE '2022-01-01' + to_months(n::INT)) AS day FROM range(45) AS months(n)
)"""

# Queries read the star schema through these three CTEs so they also work on post-merge tables.
BASE_STAR = """
    providers AS (FROM dim_providers),
    pays AS (FROM fact_payments),
    ords AS (FROM fact_orders)
"""


def merged_star_sql(
    staged_payments: str = "stg_payments",
    staged_orders: str = "stg_orders",
    provider_sources: tuple[str, str] | None = None,
    facts: str = "fact",
) -> str:
    """Return CTEs for the star schema after an insert-only load of the given staging relations."""
    payment_source, order_source = provider_sources or (staged_payments, staged_orders)
    return f"""
    providers AS (
        SELECT provider_id FROM dim_providers
        UNION SELECT provider_id FROM {payment_source}
        UNION SELECT provider_id FROM {order_source}
    ),
    pays AS (
        FROM {facts}_payments
        UNION ALL
        SELECT payment_id, {PAYMENT_VALUES}, load_timestamp
        FROM {staged_payments} ANTI JOIN {facts}_payments USING (payment_id)
    ),
    ords AS (
        FROM {facts}_orders
        UNION ALL
        SELECT order_id, {ORDER_VALUES}, load_timestamp
        FROM {staged_orders} ANTI JOIN {facts}_orders USING (order_id)
        WHERE subscription_cycle_months IS NOT NULL
    )"""


def month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def status(cycle_end: str) -> str:
    """Return SQL for a provider's status at the snapshot, given its latest cycle end date."""
    return f"""CASE WHEN {SNAPSHOT} - {cycle_end} <= 0 THEN 'in_cycle'
                WHEN {SNAPSHOT} - {cycle_end} < 90 THEN 'overdue'
                WHEN {SNAPSHOT} - {cycle_end} >= 90 THEN 'churned'
                ELSE 'no_order' END"""


def quotient_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides in integer cents, rounding half away from zero to nine decimals."""
    n = f"(({numerator}) * 100)::HUGEINT"
    d = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    scaled_quotient = f"sign({n}) * sign({d}) * ((2000000000 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(({scaled_quotient})::DECIMAL(28,0) * 0.000000001)::DECIMAL(38,9)"


def terms_sql(through: str = "DATE '9999-12-31'", orders: str = "fact_orders") -> str:
    """Return SQL for the latest order per provider and day, with its cycle end date."""
    return f"""(
        SELECT provider_id, order_id, order_date, subscription_cycle_months AS cycle,
               (order_date + to_months(subscription_cycle_months::INT))::DATE AS ends
        FROM {orders}
        WHERE order_date <= {through}
        QUALIFY row_number() OVER (PARTITION BY provider_id, order_date ORDER BY {NEWEST_FIRST}) = 1
    )"""


def latest_terms_sql(
    through: str = "DATE '9999-12-31'", orders: str = "fact_orders"
) -> str:
    """Return SQL for each provider's latest term."""
    return f"""(
        SELECT DISTINCT ON (provider_id) * FROM {terms_sql(through, orders)} ORDER BY order_date DESC
    )"""


# CTEs for all terms up to the snapshot, each with the provider's next term and a lapse flag.
TERMS_WITH_LAPSE_STATUS = f"""
    term AS {terms_sql(SNAPSHOT)},
    followed AS (
        SELECT *, ends + 90 <= {SNAPSHOT} AS decided,
               decided AND NOT coalesce(next_date <= ends + 90, false) AS lapsed
        FROM term t, LATERAL (
            SELECT min(n.order_date) AS next_date, arg_min(n.cycle, n.order_date) AS next_cycle
            FROM term n WHERE n.provider_id = t.provider_id AND n.order_date > t.order_date
        )
    )
"""
