"""Straightforward DuckDB reference implementations of the ``queries`` that SQL can express."""

REPEATED_PASSAGES = r"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
    ),
    windows AS (
        SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS passage
        FROM placed
        WINDOW fifty AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
        QUALIFY count(*) OVER fifty = 50
    ),
    removed AS (
        SELECT DISTINCT doc_id, place + unnest(range(50)) AS place, true AS gone
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
    )
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
               AS kept_sha256
    FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_LOWERCASE_WORDS_SQL} AS words FROM benchmark),
    passages AS (
        SELECT item_id, least(len(words), 10) AS size,
               unnest([array_to_string(words[i:i + 9], ' ')
                       FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM items WHERE len(words) > 0
    ),
    ahead AS (
        SELECT doc_id, place, list(word) OVER ten AS words
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
        )
        WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    ),
    hits AS (
        SELECT doc_id, item_id, place + unnest(range(size)) AS place
        FROM (
            SELECT doc_id, place, size, array_to_string(words[:size], ' ') AS passage
            FROM ahead, (SELECT DISTINCT size FROM passages)
        )
        JOIN passages USING (size, passage)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""
