"""DuckDB SQL equivalents of the queries in ``churn``."""

from lapsewise.queries.shared_sql import (
    BASE_STAR,
    MONTH_ENDS,
    PAST_SNAPSHOT,
    PREVIOUS_RUN_TIME,
    RUN_TIME,
    SNAPSHOT,
    latest_terms_sql,
    merged_star_sql,
    quotient_sql,
    status,
    terms_sql,
)

MEAN_PROFIT = quotient_sql("sum(profit_amount)", "count(profit_amount)")


def _features_sql(snapshots: str, run_time: str) -> str:
    """Build SQL for each provider's features as of each ``day`` in the ``snapshots`` relation."""
    return f"""
    SELECT g.provider_id, g.day AS snapshot_date, g.order_date AS last_order_date,
           g.day - g.order_date AS days_since_last_order, g.cycle AS last_cycle_months,
           g.ends AS expected_last_cycle_end_date,
           coalesce(p.revenue, 0) AS total_revenue_last_90d,
           coalesce(p.mean, 0) AS avg_profit_last_90d,
           p.n AS num_payments_last_90d, o.n AS total_orders_last_180d,
           o.types AS distinct_order_types_last_180d, {run_time} AS feature_generation_timestamp
    FROM (
        SELECT grid.*, t.order_date, t.cycle, t.ends
        FROM (SELECT provider_id, day FROM providers, {snapshots}) grid
        ASOF LEFT JOIN {terms_sql(orders="ords")} t
            ON t.provider_id = grid.provider_id AND grid.day >= t.order_date
    ) g,
    LATERAL (
        SELECT sum(total_amount) AS revenue, {MEAN_PROFIT} AS mean, count(*) AS n
        FROM pays WHERE provider_id = g.provider_id AND g.day - payment_date BETWEEN 0 AND 89
    ) p,
    LATERAL (
        SELECT count(*) AS n, count(DISTINCT order_type) AS types
        FROM ords WHERE provider_id = g.provider_id AND g.day - ords.order_date BETWEEN 0 AND 179
    ) o"""


def _training_rows_sql(
    star_ctes: str, snapshots: str, observed_through: str, run_time: str = RUN_TIME
) -> str:
    return f"""
    WITH {star_ctes}
    SELECT provider_id, snapshot_date,
           (
               SELECT count(*) = 0 FROM ords
               WHERE provider_id = f.provider_id
                 AND order_date - f.expected_last_cycle_end_date BETWEEN 1 AND 90
           )::BIGINT AS churn_label,
           * EXCLUDE (provider_id, snapshot_date)
    FROM ({_features_sql(snapshots, run_time)}) f
    WHERE {observed_through} - expected_last_cycle_end_date >= 90"""


def training_slice_sql(
    star_ctes: str, snapshot: str = SNAPSHOT, run_time: str = RUN_TIME
) -> str:
    """Build SQL for one snapshot's training rows, labelled using only data up to that date."""
    return _training_rows_sql(
        star_ctes, f"(SELECT {snapshot} AS day)", snapshot, run_time
    )


def snapshot_features_sql(star_ctes: str, snapshot: str) -> str:
    """Build SQL for each provider's features as of ``snapshot``."""
    return f"WITH {star_ctes} {_features_sql(f'(SELECT {snapshot} AS day)', RUN_TIME)}"


TRAINING_SLICE = training_slice_sql(BASE_STAR)
OBSERVED_SLICE = _training_rows_sql(
    BASE_STAR, f"(SELECT {PAST_SNAPSHOT} AS day)", SNAPSHOT
)
TRAINING_HISTORY = _training_rows_sql(BASE_STAR, MONTH_ENDS, SNAPSHOT)

TRAINING_AFTER_RERUN = f"""
    FROM ({training_slice_sql(BASE_STAR, "DATE '2025-06-30'", PREVIOUS_RUN_TIME)})
    UNION ALL FROM ({training_slice_sql(merged_star_sql())})
"""

SCORING_FEATURES = snapshot_features_sql(BASE_STAR, SNAPSHOT)


def _window_features_sql(spine_sql: str, as_of_date: str) -> str:
    """Build SQL adding features over the ``window_days`` up to ``as_of_date`` to each spine row."""
    return f"""
    SELECT g.*, coalesce(p.revenue, 0) AS total_revenue, coalesce(p.profit, 0) AS total_profit,
           coalesce(p.mean, 0) AS avg_profit,
           {quotient_sql("coalesce(p.profit, 0)", "p.revenue")} AS profit_margin,
           p.n AS num_payments, o.n AS total_orders, o.types AS distinct_order_types
    FROM ({spine_sql}) g,
    LATERAL (
        SELECT sum(total_amount) AS revenue, sum(profit_amount) AS profit, {MEAN_PROFIT} AS mean,
               count(*) AS n
        FROM fact_payments
        WHERE provider_id = g.provider_id AND {as_of_date} - payment_date BETWEEN 0 AND g.window_days - 1
    ) p,
    LATERAL (
        SELECT count(*) AS n, count(DISTINCT order_type) AS types
        FROM fact_orders
        WHERE provider_id = g.provider_id AND {as_of_date} - order_date BETWEEN 0 AND g.window_days - 1
    ) o"""


_WINDOWS = "unnest([30, 60, 90, 180])::BIGINT AS window_days"

WINDOW_FEATURES = _window_features_sql(
    f"SELECT provider_id, {_WINDOWS} FROM dim_providers", SNAPSHOT
)

WINDOW_HISTORY = _window_features_sql(
    f"SELECT provider_id, snapshot_date, {_WINDOWS}, churn_label FROM ({TRAINING_HISTORY})",
    "g.snapshot_date",
)

_FEATURE_COLUMNS = "COLUMNS('^days_since|^last_cycle|_last_[0-9]+d$')::DECIMAL(38,9)"

FEATURE_DRIFT = f"""
    WITH observed AS (
        UNPIVOT (
            SELECT true AS trains, {_FEATURE_COLUMNS} FROM ({TRAINING_HISTORY})
            UNION ALL
            SELECT false, {_FEATURE_COLUMNS} FROM ({SCORING_FEATURES}) WHERE last_order_date IS NOT NULL
        ) ON COLUMNS(* EXCLUDE trains) INTO NAME feature VALUE x
    ),
    edged AS (
        SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)])
                        AS edges
        FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM observed WHERE trains GROUP BY 1)
    ),
    binned AS (
        SELECT feature, bin, count(*) FILTER (trains) AS t, count(*) FILTER (NOT trains) AS s,
               sum(x) FILTER (trains) AS t_sum, sum(x) FILTER (NOT trains) AS s_sum
        FROM (SELECT feature, unnest(range(len(edges) + 1)) AS bin FROM edged)
        LEFT JOIN (
            SELECT *, len([edge FOR edge IN edges IF edge < x]) AS bin
            FROM observed JOIN edged USING (feature)
        ) USING (feature, bin)
        GROUP BY 1, 2
    )
    SELECT feature, sum(t)::BIGINT AS training_rows, sum(s)::BIGINT AS scoring_rows,
           sum(t_sum) / sum(t) AS training_mean, sum(s_sum) / sum(s) AS scoring_mean,
           count(*) AS bins, sum((s_share - t_share) * ln(s_share / t_share)) AS stability_index
    FROM (
        SELECT *, (t + 0.5) / sum(t + 0.5) OVER one AS t_share,
               (s + 0.5) / sum(s + 0.5) OVER one AS s_share
        FROM binned WINDOW one AS (PARTITION BY feature)
    )
    GROUP BY 1 HAVING sum(s) > 0
"""

LABEL_STATUS = f"""
    SELECT provider_id, order_id AS last_order_id, order_date AS last_order_date,
           cycle AS last_cycle_months, ends AS expected_last_cycle_end_date,
           ends + 90 AS label_due_date,
           {status("ends")} AS status,
           if(status = 'churned', 1, NULL)::BIGINT AS churn_label
    FROM dim_providers LEFT JOIN {latest_terms_sql(SNAPSHOT)} USING (provider_id)
"""

_PAST_LAST_TERMS = f"(FROM {latest_terms_sql(PAST_SNAPSHOT)} SEMI JOIN dim_providers USING (provider_id))"

LABELS_BY_DEFINITION = f"""
    SELECT *, (orders_in_window = 0)::BIGINT AS label_orders,
           (orders_in_window = 0 AND payments_in_window = 0)::BIGINT AS label_orders_and_payments
    FROM (
        SELECT provider_id, ends AS expected_last_cycle_end_date,
               (SELECT count(*) FROM fact_orders o
                WHERE o.provider_id = t.provider_id AND o.order_date - t.ends BETWEEN 1 AND 90
               ) AS orders_in_window,
               (SELECT count(*) FROM fact_payments p
                WHERE p.provider_id = t.provider_id AND p.payment_date - t.ends BETWEEN 1 AND 90
               ) AS payments_in_window
        FROM {_PAST_LAST_TERMS} t WHERE {SNAPSHOT} - ends >= 90
    )
"""

WINDOW_SWEEP = f"""
    SELECT window_days, cycle AS last_cycle_months, count(*) AS providers,
           count(*) FILTER (decided) AS labelled,
           count(*) FILTER (decided AND renewals = 0) AS churned,
           churned / nullif(labelled, 0) AS churn_rate
    FROM (
        SELECT *, {SNAPSHOT} - ends >= window_days AS decided,
               (SELECT count(*) FROM fact_orders o
                WHERE o.provider_id = t.provider_id
                  AND o.order_date - t.ends BETWEEN 1 AND t.window_days) AS renewals
        FROM (
            SELECT *, unnest([30, 60, 90, 120, 180])::BIGINT AS window_days FROM {_PAST_LAST_TERMS}
        ) t
    )
    GROUP BY 1, 2
"""


def _filtered_features_sql(condition: str) -> str:
    return f"""(
        WITH providers AS (FROM dim_providers),
             pays AS (FROM fact_payments WHERE {condition}),
             ords AS (FROM fact_orders WHERE {condition})
        SELECT provider_id, expected_last_cycle_end_date AS ends, total_revenue_last_90d AS revenue,
               num_payments_last_90d AS payments, total_orders_last_180d AS orders
        FROM ({_features_sql(f"(SELECT {SNAPSHOT} AS day)", RUN_TIME)})
    )"""


RESTATED_FEATURES = f"""
    SELECT provider_id, a.ends AS cycle_end_then, b.ends AS cycle_end_now,
           a.revenue AS revenue_90d_then, b.revenue AS revenue_90d_now,
           a.payments AS payments_90d_then, b.payments AS payments_90d_now,
           a.orders AS orders_180d_then, b.orders AS orders_180d_now
    FROM {_filtered_features_sql("dw_load_timestamp < TIMESTAMPTZ '2025-10-01 00:00:00+00'")} a
    JOIN {_filtered_features_sql("true")} b USING (provider_id)
    WHERE (a.ends, a.revenue, a.payments, a.orders)
          IS DISTINCT FROM (b.ends, b.revenue, b.payments, b.orders)
"""

OVERDUE_CALL_LIST = f"""
    SELECT provider_id,
           row_number() OVER (ORDER BY total_revenue_last_90d DESC, provider_id) AS priority,
           last_cycle_months, snapshot_date - expected_last_cycle_end_date AS days_overdue,
           expected_last_cycle_end_date + 90 AS churn_date, total_revenue_last_90d
    FROM ({SCORING_FEATURES})
    WHERE days_overdue BETWEEN 1 AND 89
    QUALIFY priority <= 50
"""

PROVIDER_ALIASES = f"""
    WITH ids AS (
        SELECT provider_id, lower(trim(provider_id, ' ')) AS folded,
               (SELECT count(*) FROM fact_payments
                WHERE provider_id = i.provider_id) AS payment_rows,
               (SELECT count(*) FROM fact_orders WHERE provider_id = i.provider_id) AS order_rows,
               (SELECT coalesce(sum(total_amount), 0) FROM fact_payments
                WHERE provider_id = i.provider_id) AS revenue
        FROM (
            SELECT provider_id FROM dim_providers
            UNION SELECT provider_id FROM fact_payments UNION SELECT provider_id FROM fact_orders
        ) i
    ),
    pooled AS (SELECT * REPLACE (lower(trim(provider_id, ' ')) AS provider_id) FROM fact_orders)
    SELECT ids.provider_id,
           first(ids.provider_id) OVER (
               PARTITION BY folded ORDER BY payment_rows + order_rows DESC, ids.provider_id
           ) AS main_id,
           payment_rows, order_rows, revenue,
           {status("own.ends")} = 'churned' AS churned_alone,
           {status("shared.ends")} = 'churned' AS churned_together
    FROM ids
    LEFT JOIN {latest_terms_sql(SNAPSHOT)} own ON own.provider_id = ids.provider_id
    LEFT JOIN {latest_terms_sql(SNAPSHOT, "pooled")} shared ON shared.provider_id = folded
    QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""
