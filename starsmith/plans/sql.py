"""DuckDB reference queries over the source tables. Tests compare each load job's output against them."""

# Staging

STAGED_PRODUCTS = """
    SELECT p.productid, p.name AS productname, p.productnumber,
           coalesce(s.name, 'UNKNOWN') AS subcategoryname, coalesce(c.name, 'UNKNOWN') AS categoryname, p.listprice
    FROM src_product p
    LEFT JOIN src_subcategory s USING (productsubcategoryid)
    LEFT JOIN src_category c USING (productcategoryid)
"""

STAGED_CUSTOMERS_NULLABLE = """
    SELECT customerid, firstname, lastname, territoryid
    FROM src_customer JOIN src_person ON personid = businessentityid
"""

STAGED_CUSTOMERS = f"""
    SELECT customerid, coalesce(firstname, 'UNKNOWN') AS firstname, coalesce(lastname, 'UNKNOWN') AS lastname,
           coalesce(territoryid, 0) AS territoryid
    FROM ({STAGED_CUSTOMERS_NULLABLE})
"""

STAGED_TERRITORIES_NULLABLE = """
    SELECT territoryid, name AS territoryname, countryregioncode AS countrycode FROM src_territory
"""

STAGED_TERRITORIES = """
    SELECT territoryid, coalesce(name, 'UNKNOWN') AS territoryname,
           coalesce(countryregioncode, 'UNKNOWN') AS countrycode
    FROM src_territory
"""

STAGED_SALES = """
    SELECT salesorderid, salesorderdetailid, orderdate, customerid, territoryid, productid,
           orderqty, unitprice, linetotal
    FROM src_detail JOIN src_header USING (salesorderid)
"""

_DATE_PARTS = """
    full_date, day(full_date)::INT AS day_number_of_month, monthname(full_date) AS month_name,
    month(full_date)::INT AS month_number_of_year, year(full_date)::INT AS calendar_year
"""

STAGED_DATES = f"""
    SELECT {_DATE_PARTS}
    FROM (SELECT DISTINCT orderdate::DATE AS full_date FROM src_header WHERE orderdate IS NOT NULL)
    ORDER BY full_date
"""

UNIONED_STAGING_TABLES = f"""
    SELECT 'product_raw' AS table_name, * FROM ({STAGED_PRODUCTS})
    UNION ALL BY NAME SELECT 'customer_raw' AS table_name, * FROM ({STAGED_CUSTOMERS})
    UNION ALL BY NAME SELECT 'territory_raw' AS table_name, * FROM ({STAGED_TERRITORIES})
    UNION ALL BY NAME SELECT 'sales_raw' AS table_name, * FROM ({STAGED_SALES})
    UNION ALL BY NAME SELECT 'date_raw' AS table_name, * FROM ({STAGED_DATES})
"""

# Dimensions

PRODUCT_MEMBERS = (
    "SELECT productid, name AS productname, productnumber, listprice FROM src_product"
)

CUSTOMER_MEMBERS = f"SELECT customerid, firstname || ' ' || lastname AS fullname, territoryid FROM ({STAGED_CUSTOMERS})"

STRICT_CUSTOMER_MEMBERS = f"""
    SELECT customerid, firstname || ' ' || lastname AS fullname, coalesce(territoryid, 0) AS territoryid
    FROM ({STAGED_CUSTOMERS_NULLABLE})
"""

TERRITORY_MEMBERS = f"SELECT territoryid, territoryname, countrycode AS countryregioncode FROM ({STAGED_TERRITORIES})"

# Result of upserting {members} into the exported {name} dimension.
_UPSERT_TEMPLATE = """
    WITH incoming AS ({members})
    SELECT {name}key, incoming.* FROM incoming JOIN prior_dim{name} USING ({name}id)
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max({name}key), 0) FROM prior_dim{name}) + row_number() OVER (ORDER BY {name}id)
           AS {name}key, *
    FROM incoming ANTI JOIN prior_dim{name} USING ({name}id)
    UNION ALL BY NAME
    SELECT * FROM prior_dim{name} ANTI JOIN incoming USING ({name}id)
"""

UPDATED_PRODUCTS = _UPSERT_TEMPLATE.format(name="product", members=PRODUCT_MEMBERS)
UPDATED_PRODUCTS_WITH_HIERARCHY = f"""
    SELECT productkey, productid, productname, productnumber, listprice, subcategoryname, categoryname
    FROM ({_UPSERT_TEMPLATE.format(name="product", members=STAGED_PRODUCTS)})
"""
UPDATED_CUSTOMERS = _UPSERT_TEMPLATE.format(name="customer", members=CUSTOMER_MEMBERS)
UPDATED_CUSTOMERS_STRICT = _UPSERT_TEMPLATE.format(
    name="customer", members=STRICT_CUSTOMER_MEMBERS
)
UPDATED_TERRITORIES = _UPSERT_TEMPLATE.format(
    name="territory", members=TERRITORY_MEMBERS
)
UPDATED_TERRITORIES_NULLABLE = _UPSERT_TEMPLATE.format(
    name="territory",
    members="SELECT territoryid, name AS territoryname, countryregioncode FROM src_territory",
)

CUSTOMER_KEY_MAP = f"""
    SELECT customerid, customerkey, customerid NOT IN (SELECT customerid FROM prior_dimcustomer) AS is_new
    FROM ({_UPSERT_TEMPLATE.format(name="customer", members="SELECT customerid FROM src_customer")})
"""

VERSIONED_CUSTOMERS = f"""
    WITH started AS (
        SELECT (SELECT coalesce(max(customerkey), 0) FROM prior_dimcustomer) + row_number() OVER (ORDER BY customerid)
               AS versionkey, *,
               (SELECT coalesce(max(orderdate)::DATE, current_date) FROM src_header WHERE orderdate::DATE <= today())
               AS valid_from
        FROM ({CUSTOMER_MEMBERS} EXCEPT SELECT customerid, fullname, territoryid FROM prior_dimcustomer)
    )
    SELECT customerkey AS versionkey, p.customerid, p.fullname, p.territoryid,
           NULL::DATE AS valid_from, s.valid_from AS valid_to
    FROM prior_dimcustomer p LEFT JOIN started s USING (customerid)
    UNION ALL BY NAME
    FROM started
"""

ORDER_CALENDAR = (
    f"SELECT strftime(full_date, '%Y%m%d')::INT AS datekey, * FROM ({STAGED_DATES})"
)

DENSE_CALENDAR = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(orderdate)::DATE, max(orderdate)::DATE, INTERVAL 1 DAY))::DATE AS full_date
        FROM src_header
    )
    SELECT strftime(full_date, '%Y%m%d')::INT AS datekey, {_DATE_PARTS}, count(salesorderid) AS order_count
    FROM days LEFT JOIN src_header ON orderdate::DATE = full_date
    GROUP BY full_date
"""

# Facts

# Staged lines with a non-null order date, joined to the {products}, {customers} and {territories} dimensions.
_STAR_JOIN_TEMPLATE = f"""
    SELECT strftime(orderdate, '%Y%m%d')::INT AS datekey, productkey, customerkey, territorykey,
           salesorderid, salesorderdetailid, orderqty, unitprice, linetotal,
           s.productid, productname, s.customerid, fullname, s.territoryid, territoryname
    FROM ({STAGED_SALES}) s
    JOIN ({{products}}) p ON p.productid = s.productid
    JOIN ({{customers}}) c ON c.customerid = s.customerid
    JOIN ({{territories}}) t ON t.territoryid = s.territoryid
    WHERE orderdate IS NOT NULL
"""

_FACT_COLUMNS_WITH_IDS = """
    salesorderid, salesorderdetailid, datekey, productkey, customerkey, territorykey,
    productid, customerid, territoryid, orderqty, unitprice, linetotal
"""

STORED_STAR = _STAR_JOIN_TEMPLATE.format(
    products="FROM prior_dimproduct",
    customers="FROM prior_dimcustomer",
    territories="FROM prior_dimterritory",
)

REFRESHED_STAR = _STAR_JOIN_TEMPLATE.format(
    products=UPDATED_PRODUCTS,
    customers=UPDATED_CUSTOMERS,
    territories=UPDATED_TERRITORIES,
)

REFRESHED_STAR_NULLABLE = _STAR_JOIN_TEMPLATE.format(
    products=UPDATED_PRODUCTS,
    customers=UPDATED_CUSTOMERS_STRICT,
    territories=UPDATED_TERRITORIES_NULLABLE,
)

FACT_ON_STORED_DIMENSIONS = f"""
    SELECT datekey, productkey, customerkey, territorykey, salesorderid, salesorderdetailid,
           orderqty, unitprice, linetotal
    FROM ({STORED_STAR})
"""

LINES_WITH_STORED_KEYS = f"SELECT {_FACT_COLUMNS_WITH_IDS} FROM ({STORED_STAR})"

LINES_WITH_UPDATED_KEYS = f"SELECT {_FACT_COLUMNS_WITH_IDS} FROM ({REFRESHED_STAR})"

LINES_ADDED_TO_EMPTY_FACT = f"""
    SELECT *, CASE WHEN datekey < 20250701 THEN 'recovered' ELSE 'new' END AS origin FROM ({LINES_WITH_UPDATED_KEYS})
"""

MONTHS_ADDED_TO_EMPTY_FACT = f"""
    SELECT datekey // 100 AS order_month, 0::BIGINT AS lines_before, count(*) AS lines_after, true AS rebuilt
    FROM ({REFRESHED_STAR})
    GROUP BY 1
"""

FIRST_LOAD_SALES = f"""
    SELECT *, orderdate::DATE AS order_day, year(orderdate)::INT AS calendar_year
    FROM ({STAGED_SALES})
    WHERE orderdate IS NOT NULL
      AND productid IN (SELECT productid FROM src_product)
      AND customerid IN (SELECT customerid FROM ({STAGED_CUSTOMERS}))
      AND territoryid IN (SELECT territoryid FROM src_territory)
"""

FIRST_LOAD_STAR = f"""
    SELECT salesorderid, salesorderdetailid, strftime(order_day, '%Y%m%d')::INT AS datekey, order_day AS full_date,
           monthname(order_day) AS month_name, calendar_year, p.*, c.customerid, fullname,
           c.territoryid AS home_territoryid, t.*, orderqty, unitprice, linetotal
    FROM ({FIRST_LOAD_SALES}) s
    JOIN ({PRODUCT_MEMBERS}) p ON p.productid = s.productid
    JOIN ({CUSTOMER_MEMBERS}) c ON c.customerid = s.customerid
    JOIN ({TERRITORY_MEMBERS}) t ON t.territoryid = s.territoryid
"""

ORDER_FACT = f"""
    SELECT salesorderid, strftime(order_day, '%Y%m%d')::INT AS datekey, customerid, territoryid,
           count(*) AS line_count, count(DISTINCT productid) AS product_count,
           coalesce(sum(orderqty), 0)::BIGINT AS units, coalesce(sum(linetotal), 0) AS revenue
    FROM ({FIRST_LOAD_SALES})
    GROUP BY ALL
"""

_INFERRED_MEMBERS_TEMPLATE = f"""
    SELECT {{name}}id, {{name}}key, {{name}}id NOT IN (SELECT {{name}}id FROM prior_dim{{name}}) AS inferred
    FROM ({_UPSERT_TEMPLATE.replace("{members}", "SELECT DISTINCT {name}id FROM sales WHERE {name}id IS NOT NULL")})
"""

FACT_WITH_INFERRED_MEMBERS = f"""
    WITH sales AS (SELECT *, strftime(orderdate, '%Y%m%d')::INT AS datekey FROM ({STAGED_SALES}))
    SELECT {_FACT_COLUMNS_WITH_IDS},
           (p.inferred IS TRUE)::INT + (c.inferred IS TRUE)::INT + (t.inferred IS TRUE)::INT AS inferred_members
    FROM sales
    LEFT JOIN ({_INFERRED_MEMBERS_TEMPLATE.format(name="product")}) p USING (productid)
    LEFT JOIN ({_INFERRED_MEMBERS_TEMPLATE.format(name="customer")}) c USING (customerid)
    LEFT JOIN ({_INFERRED_MEMBERS_TEMPLATE.format(name="territory")}) t USING (territoryid)
"""

# Customer extracts

# Exact for numeric strings with up to 18 decimal places; the id functions' unit tests cover higher precision.
CLEANED_RECORDS = r"""
    SELECT recordid, batchid, extracted_at, coalesce(customerid, 0) AS customerid, firstname, lastname,
           concat(firstname, ' ', lastname) AS fullname, b.territoryid AS territory_text,
           CASE WHEN text IS NULL OR lower(text) = 'nan' THEN 0
                WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(round(try_cast(text AS DECIMAL(38, 18))) AS BIGINT)
           END AS territoryid
    FROM (SELECT *, trim(territoryid, e' \t\n\f\r' || chr(11)) AS text FROM customer_batches) b
"""

CLEANED_IDS = f"""
    SELECT DISTINCT recordid, customerid, territory_text, territoryid, territoryid IS NULL AS malformed
    FROM ({CLEANED_RECORDS})
"""

DUPLICATE_BATCH_KEYS = """
    SELECT batchid, coalesce(b.customerid, 0) AS customerid, count(*) AS row_count,
           count(DISTINCT recordid) AS distinct_records, count(*) - count(b.customerid) AS null_ids
    FROM customer_batches b
    GROUP BY 1, 2
    HAVING count(*) > 1
"""

_LAST_ACCEPTED_RECORDS = f"""
    WITH records AS ({CLEANED_RECORDS}),
    accepted AS (
        SELECT batchid FROM records GROUP BY batchid
        HAVING count(territoryid) = count(*) AND count(DISTINCT customerid) = count(*)
    )
    SELECT customerid, fullname, territoryid, batchid AS last_batchid
    FROM records SEMI JOIN accepted USING (batchid)
    QUALIFY batchid = max(batchid) OVER (PARTITION BY customerid)
"""

REPLAYED_CUSTOMERS = _UPSERT_TEMPLATE.format(
    name="customer", members=_LAST_ACCEPTED_RECORDS
)

RECORD_OUTCOMES = f"""
    WITH judged AS (
        SELECT *, CASE WHEN territoryid IS NULL THEN 'malformed_id'
                       WHEN count(territoryid) OVER (PARTITION BY batchid, customerid) > 1 THEN 'repeated_id'
                  END AS reason
        FROM (SELECT DISTINCT * FROM ({CLEANED_RECORDS}))
    )
    SELECT recordid, batchid, customerid,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN batchid < max(batchid) FILTER (reason IS NULL) OVER (PARTITION BY customerid) THEN 'superseded'
                WHEN customerid IN (SELECT customerid FROM prior_dimcustomer) THEN 'updated'
                ELSE 'inserted'
           END AS outcome
    FROM judged
"""

CUSTOMER_VERSIONS = f"""
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * FROM ({CLEANED_RECORDS}) WHERE territoryid IS NOT NULL)
        WINDOW w AS (PARTITION BY customerid ORDER BY batchid, recordid)
        QUALIFY lag(territoryid) OVER w IS DISTINCT FROM territoryid
             OR lag(firstname) OVER w IS DISTINCT FROM firstname
             OR lag(lastname) OVER w IS DISTINCT FROM lastname
    )
    SELECT customerid, (row_number() OVER w)::INT AS version, firstname, lastname, territoryid,
           extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
    FROM starts
    WINDOW w AS (PARTITION BY customerid ORDER BY batchid, recordid)
"""

ORDERS_WITH_CUSTOMER_VERSION = f"""
    SELECT salesorderid, orderdate, h.customerid, version, firstname, lastname, v.territoryid AS home_territoryid
    FROM src_header h LEFT JOIN ({CUSTOMER_VERSIONS}) v ON v.customerid = h.customerid AND valid_from <= orderdate
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY valid_from DESC, version DESC) = 1
"""

CUSTOMER_REGISTER = f"""
    SELECT customerid, fullname, NULL::BIGINT AS recordid FROM prior_dimcustomer
    UNION ALL
    SELECT customerid, fullname, recordid
    FROM ({CLEANED_RECORDS}) ANTI JOIN prior_dimcustomer USING (customerid)
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY batchid, recordid) = 1
"""

# Prices

PRICE_LIST = """
    SELECT listprice, productid, name AS productname, productnumber,
           'UNKNOWN' AS categoryname, NULL::VARCHAR AS subcategoryname
    FROM src_product
    UNION ALL
    SELECT NULL, productid, productname, NULL, 'UNKNOWN', NULL
    FROM prior_dimproduct ANTI JOIN src_product USING (productid)
"""

LAST_PRICES_PAID = f"""
    SELECT customerid, productid, min(orderdate) OVER (PARTITION BY customerid, productid) AS first_orderdate,
           orderdate AS last_orderdate, unitprice AS last_unitprice,
           count(*) OVER (PARTITION BY customerid, productid, orderdate < '2025-07-01') AS batch_lines
    FROM ({STAGED_SALES})
    WHERE orderdate IS NOT NULL AND customerid IS NOT NULL AND productid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, productid ORDER BY orderdate DESC, salesorderid DESC, salesorderdetailid DESC
    ) = 1
"""

# Previews

STORED_CUSTOMERS = "SELECT * FROM prior_dimcustomer"

DATED_ORDERS = (
    "SELECT *, orderdate::DATE AS order_day FROM src_header WHERE orderdate IS NOT NULL"
)

PRODUCT_HIERARCHY = """
    SELECT productid, p.productsubcategoryid, s.name AS subcategoryname, s.productcategoryid, c.name AS categoryname
    FROM src_product p
    LEFT JOIN src_subcategory s USING (productsubcategoryid)
    LEFT JOIN src_category c USING (productcategoryid)
"""

ORDERS_WITH_CALENDAR = f"""
    SELECT salesorderid, orderdate, d.* FROM src_header JOIN ({ORDER_CALENDAR}) d ON orderdate::DATE = full_date
"""

DEFAULTED_NAMES = "SELECT businessentityid, lastname, coalesce(lastname, 'UNKNOWN') AS staged FROM src_person"

DEFAULTED_TERRITORIES = "SELECT customerid, territoryid, coalesce(territoryid, 0) AS staged FROM src_customer"

TERRITORIES_WITHOUT_NAN = """
    SELECT recordid, territoryid, CASE WHEN lower(trim(territoryid)) != 'nan' THEN territoryid END AS cleared
    FROM customer_batches
"""

PRICES_AS_AMOUNTS = """
    SELECT salesorderid, salesorderdetailid, unitprice, unitprice::DECIMAL(38, 6) AS amount FROM src_detail
"""

ROUNDED_AMOUNTS = "SELECT salesorderid, salesorderdetailid, linetotal, round(linetotal)::BIGINT AS whole FROM src_detail"

FULL_NAMES = """
    SELECT businessentityid, concat(firstname, ' ', lastname) AS fullname_lenient,
           firstname || ' ' || lastname AS fullname_strict
    FROM src_person
"""
LENIENT_FULL_NAMES = f"SELECT businessentityid, fullname_lenient FROM ({FULL_NAMES})"
STRICT_FULL_NAMES = f"SELECT businessentityid, fullname_strict FROM ({FULL_NAMES})"

ORDER_DATES = (
    "SELECT salesorderid, orderdate, orderdate::DATE AS full_date FROM src_header"
)
ORDER_DAYS_OF_MONTH = "SELECT salesorderid, orderdate, day(orderdate)::INT AS day_number_of_month FROM src_header"
ORDER_MONTH_NAMES = (
    "SELECT salesorderid, orderdate, monthname(orderdate) AS month_name FROM src_header"
)
ORDER_MONTH_NUMBERS = "SELECT salesorderid, orderdate, month(orderdate)::INT AS month_number_of_year FROM src_header"
ORDER_YEARS = "SELECT salesorderid, orderdate, year(orderdate)::INT AS calendar_year FROM src_header"
ORDER_DATE_KEYS = "SELECT salesorderid, orderdate, strftime(orderdate, '%Y%m%d')::INT AS datekey FROM src_header"
