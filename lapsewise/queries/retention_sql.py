"""DuckDB reference SQL for the ``retention`` queries."""

from lapsewise.queries.shared_sql import (
    TERMS_WITH_LAPSE_STATUS,
    MONTH_ENDS,
    SNAPSHOT,
    month,
    terms_sql,
)

PAYMENTS_BY_ORDER = f"""
    SELECT p.payment_id, p.provider_id, p.payment_date, p.total_amount, t.order_id,
           t.cycle AS cycle_months, t.ends AS cycle_end_date,
           coalesce(p.payment_date <= t.ends, false) AS within_cycle
    FROM fact_payments p
    ASOF LEFT JOIN {terms_sql()} t ON t.provider_id = p.provider_id AND p.payment_date >= t.order_date
"""

_RENEWED_TERMS = f"""
    {TERMS_WITH_LAPSE_STATUS},
    renewed_terms AS (
        SELECT *, (
            SELECT min(order_date) FROM term
            WHERE provider_id = f.provider_id AND order_date - f.ends BETWEEN 1 AND 90
        ) AS renewed_on
        FROM followed f
    )
"""

RENEWAL_OUTCOMES = f"""
    WITH {_RENEWED_TERMS}
    SELECT cycle AS cycle_months, {month("ends")} AS end_month, count(*) AS terms,
           count(renewed_on) AS renewed,
           count(*) FILTER (renewed_on IS NULL AND next_date <= ends) AS early,
           count(*) FILTER (next_date > ends + 90) AS late,
           count(*) FILTER (next_date IS NULL) AS lost,
           (early + late + lost) / terms AS churn_rate
    FROM renewed_terms WHERE decided AND cycle > 0 GROUP BY 1, 2
"""

PROVIDER_MOVEMENT = f"""
    WITH term AS {terms_sql()},
    grid AS (
        SELECT day, {month("day")} - 1 AS previous, provider_id
        FROM {MONTH_ENDS} LEFT JOIN (SELECT DISTINCT provider_id FROM term) ON true
    ),
    standing AS (
        SELECT g.day, before.ends IS NOT NULL AS had_ordered,
               coalesce(g.previous < before.ends + 90, false) AS was_active,
               coalesce(g.day < after.ends + 90, false) AS is_active
        FROM grid g
        ASOF LEFT JOIN term before
            ON before.provider_id = g.provider_id AND g.previous >= before.order_date
        ASOF LEFT JOIN term after ON after.provider_id = g.provider_id AND g.day >= after.order_date
    )
    SELECT day AS month_end, count(*) FILTER (was_active) AS active_start,
           count(*) FILTER (is_active AND NOT had_ordered) AS new_providers,
           count(*) FILTER (is_active AND NOT was_active AND had_ordered) AS won_back,
           count(*) FILTER (was_active AND NOT is_active) AS churned,
           count(*) FILTER (is_active) AS active_end,
           churned / nullif(active_start, 0) AS churn_rate
    FROM standing GROUP BY 1
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT provider_id, {month("min(order_date)")} AS cohort_month
        FROM fact_orders WHERE order_date <= {SNAPSHOT} GROUP BY 1
    ),
    grid AS (
        SELECT *, unnest(range(date_diff('month', cohort_month, {SNAPSHOT}) + 1)) AS months_since
        FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
    ),
    paid AS (
        SELECT *, date_diff('month', cohort_month, {month("payment_date")}) AS months_since
        FROM fact_payments JOIN members USING (provider_id) WHERE payment_date <= {SNAPSHOT}
    )
    SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)
              AS cumulative_revenue
    FROM (
        SELECT cohort_month, months_since, cohort_size,
               count(DISTINCT provider_id) AS paying_providers,
               paying_providers / cohort_size AS retention_rate,
               coalesce(sum(total_amount), 0) AS revenue
        FROM grid LEFT JOIN paid USING (cohort_month, months_since) GROUP BY 1, 2, 3
    )
"""

TRANSITION_MATRIX = f"""
    WITH {TERMS_WITH_LAPSE_STATUS}
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_state) AS share
    FROM (
        SELECT cycle::VARCHAR AS from_state, if(lapsed, 'churned', next_cycle::VARCHAR) AS to_state,
               count(*) AS transitions
        FROM followed WHERE decided GROUP BY 1, 2
    )
"""

CYCLE_MIX_PROJECTION = f"""
    WITH RECURSIVE {TERMS_WITH_LAPSE_STATUS},
    opening AS (
        SELECT cycle::VARCHAR AS state,
               (count(*) FILTER (next_date IS NULL AND NOT decided))::DOUBLE AS amount
        FROM followed GROUP BY 1
        UNION ALL SELECT 'churned', 0
    ),
    observed AS ({TRANSITION_MATRIX}),
    shares AS (
        SELECT state AS from_state, coalesce(to_state, state) AS to_state,
               coalesce(share, 1) AS share
        FROM opening LEFT JOIN observed ON from_state = state
        UNION ALL SELECT state, state, 0 FROM opening
    ),
    mix AS (
        SELECT 0::BIGINT AS step, state, amount FROM opening
        UNION ALL
        SELECT step + 1, to_state, sum(amount * share)
        FROM mix JOIN shares ON from_state = state WHERE step < 12 GROUP BY 1, 2
    )
    SELECT step, state, amount AS expected_providers FROM mix
"""

SUBSCRIPTION_PERIODS = f"""
    WITH {TERMS_WITH_LAPSE_STATUS},
    spell AS (
        SELECT provider_id, spell_number, min(order_date) AS start_date,
               max(order_date) AS last_order_date, count(*) AS terms,
               max(ends + 90) FILTER (lapsed) AS churn_date
        FROM (
            SELECT *, 1 + (
                SELECT count(*) FROM followed
                WHERE provider_id = f.provider_id AND order_date < f.order_date AND lapsed
            ) AS spell_number
            FROM followed f
        )
        GROUP BY 1, 2
    )
    SELECT s.*, coalesce(p.revenue, 0) AS revenue, coalesce(p.profit, 0) AS profit
    FROM spell s, LATERAL (
        SELECT sum(total_amount) AS revenue, sum(profit_amount) AS profit FROM fact_payments
        WHERE provider_id = s.provider_id
          AND payment_date BETWEEN s.start_date AND coalesce(s.churn_date, {SNAPSHOT})
    ) p
"""

SURVIVAL_CURVE = f"""
    WITH {TERMS_WITH_LAPSE_STATUS},
    life AS (
        SELECT first(cycle ORDER BY order_date) AS first_cycle_months,
               first(ends + 90 ORDER BY order_date) FILTER (lapsed) AS churn_date,
               coalesce(churn_date, {SNAPSHOT}) - min(order_date) AS tenure_days
        FROM followed GROUP BY provider_id
    )
    SELECT *, product(1 - churned / at_risk)
              OVER (PARTITION BY first_cycle_months ORDER BY tenure_days) AS survival
    FROM (
        SELECT first_cycle_months, tenure_days,
               (SELECT count(*) FROM life
                WHERE first_cycle_months = l.first_cycle_months AND tenure_days >= l.tenure_days
               ) AS at_risk,
               count(churn_date) AS churned, count(*) - count(churn_date) AS censored
        FROM life l GROUP BY 1, 2
    )
"""

RENEWAL_CHAINS = f"""
    WITH RECURSIVE {_RENEWED_TERMS},
    chain AS (
        SELECT provider_id, order_date, cycle AS cycle_months, renewed_on,
               0::BIGINT AS renewals_ahead, order_date AS final_order_date, decided AS ends_in_churn
        FROM renewed_terms WHERE renewed_on IS NULL
        UNION ALL
        SELECT t.provider_id, t.order_date, t.cycle, t.renewed_on, c.renewals_ahead + 1,
               c.final_order_date, c.ends_in_churn
        FROM renewed_terms t
        JOIN chain c ON c.provider_id = t.provider_id AND c.order_date = t.renewed_on
    )
    FROM chain
"""

REVENUE_BRIDGE = f"""
    WITH paid AS (
        SELECT provider_id, {month("payment_date")} AS month,
               coalesce(sum(total_amount), 0) AS amount
        FROM fact_payments WHERE payment_date <= {SNAPSHOT} GROUP BY 1, 2
    ),
    shifted AS (
        SELECT provider_id, (month + INTERVAL 1 MONTH)::DATE AS month, amount AS earlier FROM paid
    ),
    joined AS (SELECT provider_id, min(month) AS first_month FROM paid GROUP BY 1)
    SELECT month,
           coalesce(sum(earlier), 0) AS opening_revenue,
           sum(if(month = first_month, amount, 0)) AS new_revenue,
           sum(if(month > first_month AND earlier IS NULL, amount, 0)) AS returned_revenue,
           sum(if(amount > earlier, amount - earlier, 0)) AS expansion_revenue,
           sum(if(amount < earlier, earlier - amount, 0)) AS contraction_revenue,
           sum(if(amount IS NULL, earlier, 0)) AS lost_revenue,
           coalesce(sum(amount), 0) AS closing_revenue
    FROM paid FULL JOIN shifted USING (provider_id, month) JOIN joined USING (provider_id)
    WHERE month <= {SNAPSHOT}
    GROUP BY 1
"""

RENEWAL_OUTLOOK = f"""
    WITH {TERMS_WITH_LAPSE_STATUS}
    SELECT *, providers * lapse_rate AS expected_lapses
    FROM (
        SELECT cycle AS cycle_months, {month("ends")} AS end_month,
               count(DISTINCT t.provider_id) AS providers,
               coalesce(sum(total_amount), 0) AS total_revenue_last_90d
        FROM (FROM followed SEMI JOIN dim_providers USING (provider_id)) t
        LEFT JOIN fact_payments p
               ON p.provider_id = t.provider_id AND {SNAPSHOT} - payment_date BETWEEN 0 AND 89
        WHERE next_date IS NULL AND ends >= {SNAPSHOT}
        GROUP BY 1, 2
    )
    LEFT JOIN (
        SELECT cycle AS cycle_months, avg(lapsed::INT) AS lapse_rate
        FROM followed WHERE decided GROUP BY 1
    ) USING (cycle_months)
"""
