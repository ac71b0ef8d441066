"""DuckDB reference queries over the source tables, used by tests to verify each stream's final output."""

from starsmith.plans import sql as load

# Surrogate keys are excluded because they depend on arrival order.
CUSTOMERS_WITH_LATEST_RECORD = f"""
    WITH latest AS (
        SELECT customerid, fullname, territoryid, batchid AS last_batchid, recordid AS last_recordid
        FROM ({load.CLEANED_RECORDS})
        WHERE territoryid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY batchid DESC, recordid DESC) = 1
    )
    FROM latest
    UNION ALL BY NAME
    SELECT customerid, fullname, territoryid FROM prior_dimcustomer ANTI JOIN latest USING (customerid)
"""

LANDED_RECORDS = "SELECT DISTINCT * FROM customer_batches"

DAILY_REVENUE = f"""
    SELECT orderdate::DATE AS order_day, territoryid, count(*) AS line_count,
           coalesce(sum(orderqty), 0)::BIGINT AS units, coalesce(sum(linetotal), 0) AS revenue
    FROM ({load.STAGED_SALES})
    WHERE orderdate IS NOT NULL AND territoryid IS NOT NULL
    GROUP BY 1, 2
"""
