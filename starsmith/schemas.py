"""Schema definitions for the order system and the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(19, 4)
AMOUNT = DecimalType(38, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_SYSTEM_SCHEMAS = {
    "src_product": build_schema(
        productid=ID,
        name=TEXT,
        productnumber=TEXT,
        productsubcategoryid=ID,
        listprice=PRICE,
    ),
    "src_subcategory": build_schema(
        productsubcategoryid=ID, name=TEXT, productcategoryid=ID
    ),
    "src_category": build_schema(productcategoryid=ID, name=TEXT),
    "src_customer": build_schema(customerid=ID, personid=ID, territoryid=ID),
    "src_person": build_schema(businessentityid=ID, firstname=TEXT, lastname=TEXT),
    "src_territory": build_schema(territoryid=ID, name=TEXT, countryregioncode=TEXT),
    "src_header": build_schema(
        salesorderid=ID, orderdate=TIMESTAMP_NTZ, customerid=ID, territoryid=ID
    ),
    "src_detail": build_schema(
        salesorderid=ID,
        salesorderdetailid=ID,
        productid=ID,
        orderqty=INT,
        unitprice=PRICE,
        linetotal=AMOUNT,
    ),
}

ORDER_TABLES = ("src_header", "src_detail")

CUSTOMER_BATCHES_SCHEMA = build_schema(
    recordid=ID,
    batchid=ID,
    extracted_at=TIMESTAMP_NTZ,
    customerid=ID,
    firstname=TEXT,
    lastname=TEXT,
    territoryid=TEXT,
)

CALENDAR_SCHEMA = build_schema(
    datekey=INT,
    full_date=DAY,
    day_number_of_month=INT,
    month_name=TEXT,
    month_number_of_year=INT,
    calendar_year=INT,
)

# Date of the load that produced the exported dimensions, and the default cutoff between historical and new orders.
LAST_LOAD_DAY = date(2025, 7, 1)

SALES_STAGING = "sales_raw"
DATE_STAGING = "date_raw"
CALENDAR_TABLE = "dimdate"
FACT_TABLE = "factsales"

# Order line tables are partitioned by this ID to avoid skew: one order or one day may hold a large share of the rows.
LINE_ID = "salesorderdetailid"
LINE_IDS = ("salesorderid", LINE_ID)
FACT_KEYS = ("datekey", "productkey", "customerkey", "territorykey")
MEASURES = ("orderqty", "unitprice", "linetotal")

FACT_SCHEMA = build_schema(
    datekey=INT,
    productkey=ID,
    customerkey=ID,
    territorykey=ID,
    salesorderid=ID,
    salesorderdetailid=ID,
    orderqty=INT,
    unitprice=PRICE,
    linetotal=AMOUNT,
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 1 dimension, whose attributes are overwritten on change.

    ``schema`` lists the surrogate key, then the natural key, then the attributes. ``source_tables`` are the inputs to
    its staging table. ``export`` names the table in the source directory that holds a snapshot of the dimension from
    a previous load.
    """

    name: str
    table: str
    staging_table: str
    source_tables: tuple[str, ...]
    export: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def natural_id(self) -> str:
        return self.schema.names[1]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[2:]

    @property
    def label(self) -> str:
        """The attribute column that holds a member's display name."""
        return self.attributes[0]


PRODUCT = Dimension(
    name="product",
    table="dimproduct",
    staging_table="product_raw",
    source_tables=("src_product", "src_subcategory", "src_category"),
    export="prior_dimproduct",
    schema=build_schema(
        productkey=ID,
        productid=ID,
        productname=TEXT,
        productnumber=TEXT,
        listprice=PRICE,
    ),
)
CUSTOMER = Dimension(
    name="customer",
    table="dimcustomer",
    staging_table="customer_raw",
    source_tables=("src_customer", "src_person"),
    export="prior_dimcustomer",
    schema=build_schema(customerkey=ID, customerid=ID, fullname=TEXT, territoryid=ID),
)
TERRITORY = Dimension(
    name="territory",
    table="dimsalesterritory",
    staging_table="territory_raw",
    source_tables=("src_territory",),
    export="prior_dimterritory",
    schema=build_schema(
        territorykey=ID, territoryid=ID, territoryname=TEXT, countryregioncode=TEXT
    ),
)
DIMENSIONS = (PRODUCT, CUSTOMER, TERRITORY)
EXPORT_SCHEMAS = {dimension.export: dimension.schema for dimension in DIMENSIONS}
FACT_EXPORT = "prior_factsales"

SOURCE_SCHEMAS = {
    **ORDER_SYSTEM_SCHEMAS,
    **EXPORT_SCHEMAS,
    FACT_EXPORT: StructType([StructField("datekey", ID), *FACT_SCHEMA.fields[1:]]),
    "customer_batches": CUSTOMER_BATCHES_SCHEMA,
}

STAGING_SCHEMAS = {
    PRODUCT.staging_table: build_schema(
        productid=ID,
        productname=TEXT,
        productnumber=TEXT,
        subcategoryname=TEXT,
        categoryname=TEXT,
        listprice=PRICE,
    ),
    CUSTOMER.staging_table: build_schema(
        customerid=ID, firstname=TEXT, lastname=TEXT, territoryid=ID
    ),
    TERRITORY.staging_table: build_schema(
        territoryid=ID, territoryname=TEXT, countrycode=TEXT
    ),
    SALES_STAGING: StructType(
        [
            *ORDER_SYSTEM_SCHEMAS["src_detail"][:2],
            *ORDER_SYSTEM_SCHEMAS["src_header"][1:],
            *ORDER_SYSTEM_SCHEMAS["src_detail"][2:],
        ]
    ),
    DATE_STAGING: CALENDAR_SCHEMA[1:],
}
