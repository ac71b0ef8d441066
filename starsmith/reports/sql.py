"""DuckDB reference queries over the source tables. Tests compare each exact report against its query."""

from starsmith.plans import sql as load

_SALES_CTE = f"sales AS ({load.FIRST_LOAD_SALES})"
_UNITS = "coalesce(sum(orderqty), 0)::BIGINT AS units"
_REVENUE = "coalesce(sum(linetotal), 0) AS revenue"

REVENUE_BY_YEAR_TERRITORY = f"""
    WITH {_SALES_CTE}
    SELECT calendar_year, coalesce(name, 'UNKNOWN') AS territoryname, count(*) AS line_count, {_UNITS}, {_REVENUE}
    FROM sales JOIN src_territory USING (territoryid)
    GROUP BY 1, 2
"""

REVENUE_ROLLUP_BY_CATEGORY = f"""
    WITH {_SALES_CTE}
    SELECT (3 - grouping(calendar_year) - grouping(categoryname) - grouping(subcategoryname))::INT AS depth,
           calendar_year, categoryname, subcategoryname,
           count(*) AS line_count, count(DISTINCT salesorderid) AS order_count, {_REVENUE}
    FROM sales JOIN ({load.STAGED_PRODUCTS}) USING (productid)
    GROUP BY ROLLUP (calendar_year, categoryname, subcategoryname)
    HAVING count(*) > 0
"""

MONTHLY_REVENUE_GROWTH = f"""
    WITH {_SALES_CTE},
    months AS (
        SELECT unnest(generate_series(date_trunc('month', min(orderdate)), max(orderdate), INTERVAL 1 MONTH)) AS month
        FROM sales
    ),
    monthly AS (
        SELECT t.territoryid, month, {_REVENUE}
        FROM (SELECT DISTINCT territoryid, unnest((SELECT list(month) FROM months)) AS month FROM sales) t
        LEFT JOIN sales s ON s.territoryid = t.territoryid AND date_trunc('month', orderdate) = month
        GROUP BY 1, 2
    )
    SELECT m.territoryid, strftime(m.month, '%Y%m')::INT AS order_month, m.revenue,
           sum(m.revenue) OVER (PARTITION BY m.territoryid, year(m.month) ORDER BY m.month) AS year_to_date,
           p.revenue AS prior_year_revenue,
           CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
    FROM monthly m LEFT JOIN monthly p ON p.territoryid = m.territoryid AND p.month = m.month - INTERVAL 1 YEAR
"""

TOP_PRODUCTS_PER_TERRITORY = f"""
    WITH {_SALES_CTE},
    totals AS (SELECT territoryid, calendar_year, productid, {_UNITS}, {_REVENUE} FROM sales GROUP BY 1, 2, 3)
    SELECT territoryid, calendar_year,
           (row_number() OVER (PARTITION BY territoryid, calendar_year ORDER BY revenue DESC, productid))::INT
           AS revenue_rank,
           productid, name AS productname, units, revenue
    FROM totals JOIN src_product USING (productid)
    QUALIFY revenue_rank <= 10
"""

PRICE_REALIZATION = f"""
    WITH {_SALES_CTE}
    SELECT productid, calendar_year, {_UNITS}, {_REVENUE}, (units * listprice)::DECIMAL(38, 6) AS list_value,
           revenue::DOUBLE / nullif(list_value, 0)::DOUBLE AS realization
    FROM sales JOIN src_product USING (productid)
    WHERE orderqty IS NOT NULL AND linetotal IS NOT NULL
    GROUP BY productid, calendar_year, listprice
"""

PRODUCT_REVENUE_PARETO = f"""
    WITH {_SALES_CTE},
    totals AS (SELECT productid, {_REVENUE} FROM src_product LEFT JOIN sales USING (productid) GROUP BY 1)
    SELECT productid, revenue, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS cumulative_revenue,
           cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
    FROM totals
    WINDOW w AS (ORDER BY revenue DESC, productid)
"""

CUSTOMER_LIFETIME_VALUE = f"""
    WITH {_SALES_CTE}
    SELECT customerid, fullname, count(DISTINCT salesorderid) AS order_count, {_REVENUE},
           min(order_day) AS first_order_day, max(order_day) AS last_order_day,
           ((SELECT max(order_day) FROM sales) - max(order_day))::INT AS recency_days
    FROM ({load.CUSTOMER_MEMBERS}) LEFT JOIN sales USING (customerid)
    GROUP BY 1, 2
"""

COHORT_RETENTION = f"""
    WITH {_SALES_CTE},
    cohorts AS (
        SELECT customerid, cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM (SELECT customerid, date_trunc('month', min(orderdate)) AS cohort FROM sales GROUP BY 1)
    )
    SELECT strftime(cohort, '%Y%m')::INT AS cohort_month, datediff('month', cohort, orderdate)::INT AS months_since,
           cohort_size, count(DISTINCT customerid) AS active_customers,
           count(DISTINCT customerid) / cohort_size AS retention, {_REVENUE}
    FROM sales JOIN cohorts USING (customerid)
    GROUP BY 1, 2, 3
"""

HOME_TERRITORY_FLOWS = f"""
    WITH {_SALES_CTE},
    flows AS (
        SELECT coalesce(c.territoryid, 0) AS home_territoryid, s.territoryid AS order_territoryid,
               count(DISTINCT salesorderid) AS order_count, count(DISTINCT customerid) AS customers, {_REVENUE}
        FROM sales s JOIN src_customer c USING (customerid)
        GROUP BY 1, 2
    )
    SELECT *, order_count / sum(order_count) OVER (PARTITION BY home_territoryid) AS order_share FROM flows
"""
