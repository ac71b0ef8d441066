"""Brute-force reference queries in DuckDB SQL. Tests compare the mining results against them on small tables."""

_ENTRIES = "entries AS (SELECT DISTINCT salesorderid, productid FROM src_detail WHERE productid IS NOT NULL)"
_ALL_BASKETS = "(SELECT count(DISTINCT salesorderid) FROM entries)"

PRODUCT_PAIRS = f"""
    WITH {_ENTRIES},
    counted AS (SELECT *, count(*) OVER (PARTITION BY productid) AS n FROM entries)
    SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
           count(*) * {_ALL_BASKETS} / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
    GROUP BY a.productid, b.productid, a.n, b.n
    HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {_ENTRIES},
    holders AS (
        SELECT DISTINCT salesorderid, []::BIGINT[] AS productids FROM entries
        UNION ALL
        SELECT salesorderid, grown
        FROM (
            SELECT salesorderid, list_append(productids, productid) AS grown
            FROM holders JOIN entries USING (salesorderid)
            WHERE coalesce(productid > productids[-1], true)
        )
        QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(20, {_ALL_BASKETS} / 1000)
    )
    SELECT productids, len(productids)::INT AS set_size, count(*) AS baskets, count(*) / {_ALL_BASKETS} AS support
    FROM holders
    WHERE len(productids) > 0
    GROUP BY productids
"""

_NORMAL_NAME = "lower(trim(regexp_replace(fullname, ' +', ' ', 'g'), ' '))"
_CURRENT_NAMES = """
    SELECT customerid, firstname || ' ' || lastname AS fullname, territoryid
    FROM src_customer JOIN src_person ON personid = businessentityid
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
    WITH RECURSIVE identities AS (
        SELECT customerid, {_NORMAL_NAME} AS name, territoryid
        FROM ({_CURRENT_NAMES} UNION ALL SELECT customerid, fullname, territoryid FROM prior_dimcustomer)
        WHERE territoryid != 0 AND name != '' AND ' ' || name || ' ' NOT LIKE '% unknown %'
    ),
    links AS (
        SELECT a.customerid, b.customerid AS other FROM identities a JOIN identities b USING (name, territoryid)
        UNION
        SELECT a.customerid, b.customerid FROM src_customer a JOIN src_customer b USING (personid)
    ),
    reached AS (
        SELECT customerid AS origin, customerid
        FROM (SELECT customerid FROM src_customer UNION SELECT customerid FROM prior_dimcustomer)
        UNION
        SELECT origin, other FROM reached JOIN links USING (customerid)
    )
    SELECT origin AS customerid, min(reached.customerid) AS group_id, count(*) AS group_size
    FROM reached
    GROUP BY origin
"""

# DuckDB's edit distance counts bytes, so it is only a prefilter; the edit itself is verified by code point.
SIMILAR_CUSTOMER_NAMES = f"""
    WITH names AS (
        SELECT territoryid, {_NORMAL_NAME} AS name, count(*) AS customers
        FROM ({_CURRENT_NAMES})
        WHERE name != '' AND territoryid IS NOT NULL
        GROUP BY 1, 2
    ),
    near AS MATERIALIZED (
        SELECT a.territoryid, a.name AS name_a, b.name AS name_b, a.customers AS customers_a, b.customers AS customers_b
        FROM names a JOIN names b ON a.territoryid = b.territoryid AND a.name < b.name
        WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN levenshtein(a.name, b.name) <= 4 END
    )
    SELECT DISTINCT * EXCLUDE (i)
    FROM (SELECT *, unnest(generate_series(1, length(name_a) + 1)) AS i FROM near)
    WHERE left(name_a, i - 1) = left(name_b, i - 1)
      AND (substr(name_a, i + 1) IN (substr(name_b, i), substr(name_b, i + 1))
           OR substr(name_a, i) = substr(name_b, i + 1))
"""
