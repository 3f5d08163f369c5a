"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from lapsewise.queries.churn_sql import snapshot_features_sql, training_slice_sql
from lapsewise.queries.reporting_sql import SEGMENTS
from lapsewise.queries.shared_sql import PAYMENT_VALUES, TODAY, merged_star_sql

# CTEs for files tagged with their entity, their non-blank lines, and the parsed records.
PARSED_FILES = r"""
    files AS (
        SELECT *, CASE WHEN contains(lower(object_name), 'payments') THEN 'payments'
                       WHEN contains(lower(object_name), 'orders') THEN 'orders' END AS entity
        FROM landing_files
    ),
    lines AS (
        SELECT *, line_number = min(line_number) OVER (PARTITION BY file_id) AS is_header
        FROM (
            SELECT file_id, entity, landed_at, unnest(texts) AS line,
                   generate_subscripts(texts, 1) AS line_number
            FROM (
                SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                          AS texts
                FROM files WHERE entity IS NOT NULL
            )
        )
        WHERE trim(line, ' ' || chr(9)) <> ''
    ),
    records AS (
        SELECT *,
               CASE WHEN array_to_string(raw, ',') IS DISTINCT FROM line
                      OR len(f) <> if(entity = 'payments', 8, 4) THEN 'malformed'
                    WHEN list_count(f[1:3]) < 3 THEN 'missing_required'
                    WHEN strftime(try_cast(f[3] AS DATE), '%Y-%m-%d') IS DISTINCT FROM f[3]
                      OR length(f[3]) <> 10 OR f[3] < '0001' THEN 'bad_date'
                    WHEN list_count(amounts) < list_count(f[4:]) AND entity = 'payments'
                         THEN 'bad_amount' END AS reason
        FROM (
            SELECT *, [
                if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                   try_cast(try_cast(x AS DECIMAL(38,21)) AS DECIMAL(18,2)), NULL)
                FOR x IN f[4:]
            ] AS amounts
            FROM (
                SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw]
                          AS f
                FROM (
                    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
                    FROM lines WHERE NOT is_header
                )
            )
        )
    ),
    accepted AS (
        FROM records WHERE file_id NOT IN (SELECT file_id FROM records WHERE reason IS NOT NULL)
    )
"""

LANDED_ROWS = f"""
    {PARSED_FILES},
    landed_payments AS (
        SELECT f[1] AS payment_id, f[2] AS provider_id, try_cast(f[3] AS DATE) AS payment_date,
               amounts[1] AS copay_amount, amounts[2] AS insurance_amount,
               amounts[3] AS total_amount, amounts[4] AS cost_amount, amounts[5] AS profit_amount,
               landed_at AS load_timestamp
        FROM accepted WHERE entity = 'payments'
    ),
    landed_orders AS (
        SELECT f[1] AS provider_id, f[2] AS order_id, try_cast(f[3] AS DATE) AS order_date,
               f[4] AS order_type,
               coalesce(list_min([n FOR n IN [3, 6, 9] IF contains(f[4], n || 'm')]), 0)::BIGINT
                   AS subscription_cycle_months,
               landed_at AS load_timestamp
        FROM accepted WHERE entity = 'orders'
    )
"""

STAGED_PAYMENTS = f"WITH {LANDED_ROWS} FROM landed_payments"

STAGED_ORDERS = f"WITH {LANDED_ROWS} FROM landed_orders"

BAD_RECORDS = f"""
    WITH {PARSED_FILES}
    SELECT file_id, line_number, entity, reason, line FROM records WHERE reason IS NOT NULL
"""

NOTIFICATION_OUTCOMES = f"""
    WITH {PARSED_FILES}
    SELECT event_id, deliveries, if(complete, named, NULL) AS entity,
           CASE WHEN NOT complete THEN 'incomplete'
                WHEN named IS NULL THEN 'unrouted'
                WHEN file_id IS NULL THEN 'missing'
                WHEN file_id IN (SELECT file_id FROM records WHERE reason IS NOT NULL)
                     THEN 'rejected'
                ELSE 'loaded' END AS outcome,
           complete::INT * deliveries
               * (SELECT count(*) FROM accepted WHERE file_id = files.file_id) AS rows_appended
    FROM (
        SELECT event_id, bucket, object_name, count(*) AS deliveries,
               coalesce(bucket, '') <> '' AND coalesce(object_name, '') <> '' AS complete,
               [e FOR e IN ['payments', 'orders'] IF contains(lower(object_name), e)][1] AS named
        FROM landing_events GROUP BY 1, 2, 3
    )
    LEFT JOIN files USING (bucket, object_name)
"""

HEADER_VALIDATION = f"""
    WITH {PARSED_FILES}
    SELECT file_id, entity,
           CASE WHEN names = [] THEN 'empty'
                WHEN names = expected THEN 'match'
                WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
                ELSE 'different' END AS verdict,
           len(names) AS field_count,
           len([name FOR name IN expected IF NOT list_contains(names, name)]) AS missing_names
    FROM (
        SELECT file_id, files.entity,
               coalesce([lower(trim(name, ' "')) FOR name IN string_split(line, ',')], []) AS names,
               string_split(if(files.entity = 'payments', 'payment_id, {PAYMENT_VALUES}',
                               'provider_id, order_id, order_date, order_type'), ', ') AS expected
        FROM files LEFT JOIN (FROM lines WHERE is_header) USING (file_id)
        WHERE files.entity IS NOT NULL
    )
"""

DUPLICATE_UPLOADS = """
    SELECT file_id, object_name,
           first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id)
               AS original_file_id,
           count(*) OVER (PARTITION BY content) AS copies, strlen(content) AS size_bytes
    FROM landing_files
    WHERE content <> '' AND regexp_matches(lower(object_name), 'payments|orders')
    QUALIFY file_id <> original_file_id
"""

UNNOTIFIED_FILES = f"""
    WITH {PARSED_FILES}
    SELECT file_id, bucket, object_name, entity, landed_at
    FROM files f
    WHERE entity IS NOT NULL AND NOT EXISTS (
        FROM landing_events e
        WHERE e.bucket = f.bucket AND e.object_name = f.object_name AND e.bucket <> ''
    )
"""

SEGMENTATION_OF_LANDED_FILES = f"""
    WITH {LANDED_ROWS},
    pays AS (SELECT *, load_timestamp AS dw_load_timestamp FROM landed_payments),
    ords AS (SELECT *, load_timestamp AS dw_load_timestamp FROM landed_orders),
    providers AS (SELECT provider_id FROM pays UNION SELECT provider_id FROM ords)
    {SEGMENTS}
"""

_STAR_AFTER_INGEST = f"""
    {LANDED_ROWS},
    all_payments AS (FROM stg_payments UNION ALL FROM landed_payments),
    all_orders AS (FROM stg_orders UNION ALL FROM landed_orders),
    {merged_star_sql("all_payments", "all_orders")}
"""

TRAINING_AFTER_FULL_RUN = training_slice_sql(_STAR_AFTER_INGEST)

FEATURES_AFTER_DAILY_RUN = snapshot_features_sql(_STAR_AFTER_INGEST, f"{TODAY} - 1")
