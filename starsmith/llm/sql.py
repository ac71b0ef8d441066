"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

CONTAMINATION = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, NULL AS item_text, text FROM documents
        UNION
        SELECT NULL, item_id, md5(text), text FROM benchmark
    ),
    words AS (
        SELECT doc_id, item_id, item_text, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM texts)
    ),
    ahead AS (
        SELECT *, [word, lead(word, 1) OVER t, lead(word, 2) OVER t, lead(word, 3) OVER t, lead(word, 4) OVER t] AS five
        FROM words
        WINDOW t AS (PARTITION BY doc_id, item_id, item_text ORDER BY place)
    ),
    shingles AS (
        SELECT DISTINCT doc_id, item_id, item_text, array_to_string(five[1:width], ' ') AS run
        FROM ahead, (SELECT DISTINCT least(n, 5) AS width FROM words WHERE doc_id IS NULL)
        WHERE place + width - 1 <= n AND (doc_id IS NOT NULL OR width = least(n, 5))
    ),
    items AS (SELECT *, count(*) OVER (PARTITION BY item_id, item_text) AS size FROM shingles WHERE doc_id IS NULL),
    leaks AS (
        SELECT d.doc_id, i.item_id, count(*) / i.size AS containment
        FROM shingles d JOIN items i USING (run)
        GROUP BY d.doc_id, i.item_id, i.item_text, i.size
        HAVING 5 * count(*) >= 4 * i.size
    )
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
           coalesce(array_to_string(list_sort(list(DISTINCT item_id)), ','), '') AS items,
           max(containment) AS containment
    FROM documents LEFT JOIN leaks USING (doc_id)
    GROUP BY doc_id
"""
