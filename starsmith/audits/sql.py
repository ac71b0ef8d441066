"""DuckDB reference queries over the source tables, used by the tests to verify each audit's output."""

from starsmith.plans import sql as load
from starsmith.schemas import ORDER_SYSTEM_SCHEMAS, TEXT

_LINK_COUNTS = """
    SELECT '{0}.{1}' AS link, count(*) AS row_count, count(*) - count({1}) AS null_rows,
           count({1}) FILTER ({1} NOT IN (SELECT #1 FROM {2})) AS orphan_rows,
           count(DISTINCT {1}) FILTER ({1} NOT IN (SELECT #1 FROM {2})) AS orphan_ids
    FROM {0}
"""

SOURCE_ORPHANS = "UNION ALL".join(
    _LINK_COUNTS.format(*foreign_key)
    for foreign_key in (
        ("src_product", "productsubcategoryid", "src_subcategory"),
        ("src_subcategory", "productcategoryid", "src_category"),
        ("src_customer", "personid", "src_person"),
        ("src_customer", "territoryid", "src_territory"),
        ("src_header", "territoryid", "src_territory"),
        ("src_header", "customerid", "src_customer"),
        ("src_detail", "salesorderid", "src_header"),
        ("src_detail", "productid", "src_product"),
    )
)

_COLUMN_PROFILE = """
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           CASE WHEN {is_text} THEN count(*) FILTER (trim({column}::VARCHAR, ' ') = '') END AS blank_count,
           CASE WHEN {is_text} THEN max(length({column}::VARCHAR))::INT END AS max_length
    FROM {table}
"""

SOURCE_COLUMN_PROFILE = "UNION ALL".join(
    _COLUMN_PROFILE.format(
        table=table, column=column.name, is_text=column.dataType == TEXT
    )
    for table, schema in ORDER_SYSTEM_SCHEMAS.items()
    for column in schema
)

LINETOTAL_MISMATCHES = """
    SELECT salesorderid, salesorderdetailid, linetotal,
           (orderqty * unitprice::DECIMAL(28, 4))::DECIMAL(38, 6) AS computed_total,
           linetotal - computed_total AS difference
    FROM src_detail
    WHERE difference != 0
"""

REPEATED_ORDER_LINES = """
    SELECT salesorderid, min(salesorderdetailid) AS first_detailid, productid, count(*) AS line_count,
           (linetotal * (count(*) - 1))::DECIMAL(38, 6) AS excess_amount
    FROM src_detail
    GROUP BY salesorderid, productid, orderqty, unitprice, linetotal
    HAVING count(*) > 1
"""

BACKDATED_ORDERS = """
    SELECT *, (latest_day_before - order_day)::INT AS days_late
    FROM (
        SELECT salesorderid, orderdate::DATE AS order_day,
               max(orderdate::DATE) OVER (ORDER BY salesorderid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_day_before
        FROM src_header
    )
    WHERE order_day < latest_day_before
"""

REJECTED_SALES = f"""
    SELECT d.salesorderid, salesorderdetailid, h.salesorderid IS NULL AS no_order,
           NOT no_order AND orderdate IS NULL AS no_date,
           productkey IS NULL AS no_product,
           NOT no_order AND customerkey IS NULL AS no_customer,
           NOT no_order AND territorykey IS NULL AS no_territory,
           linetotal
    FROM src_detail d
    LEFT JOIN src_header h ON h.salesorderid = d.salesorderid
    LEFT JOIN ({load.UPDATED_PRODUCTS}) p ON p.productid = d.productid
    LEFT JOIN ({load.UPDATED_CUSTOMERS}) c ON c.customerid = h.customerid
    LEFT JOIN ({load.UPDATED_TERRITORIES}) t ON t.territoryid = h.territoryid
    WHERE no_order OR no_date OR no_product OR no_customer OR no_territory
"""

LOAD_RECONCILIATION = f"""
    SELECT coalesce(strftime(orderdate, '%Y%m')::INT, 0) AS order_month,
           count(*) AS source_lines, count(h.salesorderid) AS staged_lines, count(f.datekey) AS loaded_lines,
           source_lines - loaded_lines AS dropped_lines,
           coalesce(sum(d.linetotal), 0) AS source_amount,
           coalesce(sum(d.linetotal) FILTER (h.salesorderid IS NOT NULL), 0) AS staged_amount,
           coalesce(sum(f.linetotal), 0) AS loaded_amount,
           source_amount - loaded_amount AS dropped_amount
    FROM src_detail d
    LEFT JOIN src_header h ON h.salesorderid = d.salesorderid
    LEFT JOIN ({load.REFRESHED_STAR}) f
           ON f.salesorderid = d.salesorderid AND f.salesorderdetailid = d.salesorderdetailid
    GROUP BY 1
"""

_MEMBERS = {
    "product": load.PRODUCT_MEMBERS,
    "customer": load.CUSTOMER_MEMBERS,
    "territory": load.TERRITORY_MEMBERS,
}
_ATTRIBUTES = {
    "product": ("productname", "productnumber", "listprice"),
    "customer": ("fullname", "territoryid"),
    "territory": ("territoryname", "countryregioncode"),
}

_CHANGE_COUNTS = """(
    WITH staged AS ({members}), stored AS (SELECT * EXCLUDE ({name}key) FROM prior_dim{name})
    SELECT '{name}' AS dimension,
           (SELECT count(*) FROM staged ANTI JOIN stored USING ({name}id)) AS inserted,
           (SELECT count(*) FROM (FROM staged EXCEPT FROM stored) SEMI JOIN stored USING ({name}id)) AS changed,
           (SELECT count(*) FROM (FROM staged INTERSECT FROM stored)) AS unchanged,
           (SELECT count(*) FROM stored ANTI JOIN staged USING ({name}id)) AS retained
)"""

DIMENSION_CHANGE_COUNTS = " UNION ALL ".join(
    _CHANGE_COUNTS.format(name=name, members=members)
    for name, members in _MEMBERS.items()
)

_OVERWRITES = """
    SELECT '{name}' AS dimension, {name}id AS member_id, '{attribute}' AS attribute, {name}key AS member_key,
           stored.{attribute}::VARCHAR AS old_value, staged.{attribute}::VARCHAR AS new_value
    FROM prior_dim{name} stored JOIN ({members}) staged USING ({name}id)
    WHERE stored.{attribute} IS DISTINCT FROM staged.{attribute}
"""

DIMENSION_OVERWRITES = "UNION ALL".join(
    _OVERWRITES.format(name=name, members=members, attribute=attribute)
    for name, members in _MEMBERS.items()
    for attribute in _ATTRIBUTES[name]
)

_RETAINED = f"""
    SELECT '{{name}}' AS dimension, m.{{name}}id AS member_id, {{name}}key AS member_key,
           count(salesorderid) AS line_count, max(orderdate)::DATE AS last_order_day
    FROM prior_dim{{name}} m LEFT JOIN ({load.STAGED_SALES}) s ON s.{{name}}id = m.{{name}}id
    WHERE m.{{name}}id NOT IN (SELECT {{name}}id FROM ({{members}}))
    GROUP BY ALL
"""

RETAINED_MEMBERS = "UNION ALL".join(
    _RETAINED.format(name=name, members=members) for name, members in _MEMBERS.items()
)

TERRITORY_RESTATEMENT = f"""
    SELECT stored.territoryid AS old_territoryid, staged.territoryid AS new_territoryid,
           count(DISTINCT stored.customerid) AS customers, count(salesorderid) AS line_count,
           coalesce(sum(linetotal), 0) AS revenue
    FROM prior_dimcustomer stored
    JOIN ({load.STAGED_CUSTOMERS}) staged ON staged.customerid = stored.customerid
    LEFT JOIN (FROM ({load.STAGED_SALES}) WHERE orderdate < '2025-07-01') s ON s.customerid = stored.customerid
    WHERE stored.territoryid != staged.territoryid
    GROUP BY 1, 2
"""

_TWO_RUNS = """(
    WITH after_load AS ({after}), before_load AS ({before})
    SELECT 1 AS run_number, '{table}' AS table_name,
           (SELECT count(*) FROM before_load) AS rows_before, (SELECT count(*) FROM after_load) AS rows_after,
           (SELECT count(*) FROM (FROM after_load EXCEPT ALL FROM before_load)) AS rows_added,
           (SELECT count(*) FROM (FROM before_load EXCEPT ALL FROM after_load)) AS rows_removed
    UNION ALL
    SELECT 2, '{table}', count(*), count(*), 0, 0 FROM after_load
)"""

CHANGES_OF_TWO_RUNS = " UNION ALL ".join(
    _TWO_RUNS.format(
        table=table,
        after=after,
        before=f"FROM {before}" if before else "FROM after_load WHERE false",
    )
    for table, after, before in (
        ("product_raw", load.STAGED_PRODUCTS, None),
        ("customer_raw", load.STAGED_CUSTOMERS, None),
        ("territory_raw", load.STAGED_TERRITORIES, None),
        ("sales_raw", load.STAGED_SALES, None),
        ("date_raw", load.STAGED_DATES, None),
        ("dimproduct", load.UPDATED_PRODUCTS, "prior_dimproduct"),
        ("dimcustomer", load.UPDATED_CUSTOMERS, "prior_dimcustomer"),
        ("dimsalesterritory", load.UPDATED_TERRITORIES, "prior_dimterritory"),
        ("dimdate", load.ORDER_CALENDAR, None),
        ("factsales", load.REFRESHED_STAR, None),
    )
)

_UNIQUE_CHECK = """
    SELECT '{table}' AS table_name, '{columns}' AS column_names, 'unique' AS rule,
           count(*) AS row_count, count(*) FILTER (copies > 1) AS bad_rows
    FROM (SELECT count(*) OVER (PARTITION BY {columns}) AS copies FROM {table})
"""

_FOREIGN_KEY_CHECK = """
    SELECT 'factsales', '{key}', 'listed', count(*), count(*) FILTER ({key} NOT IN (SELECT {key} FROM {table}))
    FROM factsales
"""

_KEYS = {
    "dimproduct": ("productkey", "productid"),
    "dimcustomer": ("customerkey", "customerid"),
    "dimsalesterritory": ("territorykey", "territoryid"),
    "dimdate": ("datekey", "full_date"),
}

_CONSTRAINTS = [
    *(
        _UNIQUE_CHECK.format(table=table, columns=column)
        for table, columns in _KEYS.items()
        for column in columns
    ),
    _UNIQUE_CHECK.format(table="factsales", columns="salesorderid, salesorderdetailid"),
    *(
        _FOREIGN_KEY_CHECK.format(table=table, key=key)
        for table, (key, _) in _KEYS.items()
    ),
]

CONSTRAINTS_AFTER_LOAD = f"""
    WITH dimproduct AS ({load.UPDATED_PRODUCTS}), dimcustomer AS ({load.UPDATED_CUSTOMERS}),
         dimsalesterritory AS ({load.UPDATED_TERRITORIES}), dimdate AS ({load.ORDER_CALENDAR}),
         factsales AS ({load.REFRESHED_STAR})
    {"UNION ALL".join(_CONSTRAINTS)}
"""

_COMPARED_COLUMNS = (
    "customerid",
    "datekey",
    "linetotal",
    "orderqty",
    "productid",
    "territoryid",
    "unitprice",
)
_PER_LINE = f"""
    SELECT salesorderid, salesorderdetailid, count(*) AS copies, sum(linetotal) AS amount,
           any_value(struct_pack({", ".join(_COMPARED_COLUMNS)})) AS sale
    FROM ({{}}) GROUP BY ALL
"""
_EXPORTED_SALES = """
    SELECT f.*, productid, customerid, t.territoryid
    FROM prior_factsales f
    LEFT JOIN prior_dimproduct USING (productkey)
    LEFT JOIN prior_dimcustomer USING (customerkey)
    LEFT JOIN prior_dimterritory t USING (territorykey)
"""
_DIFFERING_COLUMNS = ", ".join(
    f"IF(o.sale.{name} IS DISTINCT FROM n.sale.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS
)

WAREHOUSE_DIFFERENCES = f"""
    SELECT salesorderid, salesorderdetailid, coalesce(o.copies, 0) AS old_rows, coalesce(n.copies, 0) AS new_rows,
           CASE WHEN new_rows = 0 THEN 'only_old' WHEN old_rows = 0 THEN 'only_new'
                WHEN old_rows > 1 OR new_rows > 1 THEN 'repeated'
                WHEN coalesce({_DIFFERING_COLUMNS}) IS NOT NULL THEN 'changed' END AS difference,
           IF(difference = 'changed', concat_ws(',', {_DIFFERING_COLUMNS}), NULL) AS changed_columns,
           coalesce(n.amount, 0) - coalesce(o.amount, 0) AS amount_change
    FROM ({_PER_LINE.format(_EXPORTED_SALES)}) o
    FULL JOIN ({_PER_LINE.format(load.FIRST_LOAD_STAR)}) n USING (salesorderid, salesorderdetailid)
    WHERE difference IS NOT NULL
"""
