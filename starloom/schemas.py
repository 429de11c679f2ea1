"""Declared schemas of the landed source tables and of the warehouse tables.

Every table has one fixed, declared schema; nothing is inferred. Source tables
are change logs (one row per captured version of a source row); the warehouse
is a star schema of six dimensions and one order-line fact plus a load-state
table with one high-water mark per load process.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

MONEY = "decimal(19,4)"
RATE = "decimal(5,4)"
WEIGHT = "decimal(10,4)"
TS = "timestamp_ntz"

# Seed value of every high-water mark and run time before the first load.
EPOCH = datetime(1900, 1, 1)

# Landed source tables: (column, declared type) in declared order.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "order_header": [
        ("salesorderid", "bigint"), ("orderdate", TS), ("customerid", "bigint"),
        ("salespersonid", "bigint"), ("territoryid", "bigint"), ("subtotal", MONEY),
        ("taxamt", MONEY), ("freight", MONEY), ("modifieddate", TS),
    ],
    "order_detail": [
        ("salesorderid", "bigint"), ("salesorderdetailid", "bigint"), ("orderqty", "int"),
        ("productid", "bigint"), ("specialofferid", "bigint"), ("unitprice", MONEY),
        ("unitpricediscount", RATE), ("modifieddate", TS),
    ],
    "product": [
        ("productid", "bigint"), ("name", "string"), ("productnumber", "string"),
        ("color", "string"), ("size", "string"), ("weight", WEIGHT), ("listprice", MONEY),
        ("standardcost", MONEY), ("class", "string"), ("productline", "string"),
        ("sellstartdate", TS), ("sellenddate", TS), ("productsubcategoryid", "bigint"),
        ("modifieddate", TS),
    ],
    "product_subcategory": [
        ("productsubcategoryid", "bigint"), ("productcategoryid", "bigint"),
        ("name", "string"), ("category_name", "string"),
    ],
    "customer_account": [
        ("customerid", "bigint"), ("personid", "bigint"), ("storeid", "bigint"),
        ("territoryid", "bigint"), ("modifieddate", TS),
    ],
    "person": [
        ("businessentityid", "bigint"), ("firstname", "string"), ("lastname", "string"),
        ("modifieddate", TS),
    ],
    "retail_store": [("businessentityid", "bigint"), ("name", "string"), ("modifieddate", TS)],
    "contact_point": [
        ("businessentityid", "bigint"), ("emailaddress", "string"), ("phonenumber", "string"),
    ],
    "sales_territory": [
        ("territoryid", "bigint"), ("name", "string"), ("countryregioncode", "string"),
        ("grupo", "string"), ("modifieddate", TS),
    ],
    "entity_address": [
        ("businessentityid", "bigint"), ("addressid", "bigint"), ("city", "string"),
        ("postalcode", "string"), ("stateprovinceid", "bigint"), ("stateprovince", "string"),
    ],
    "sales_person": [
        ("businessentityid", "bigint"), ("territoryid", "bigint"), ("salesquota", MONEY),
        ("bonus", MONEY), ("commissionpct", RATE), ("jobtitle", "string"), ("modifieddate", TS),
    ],
    "special_offer": [
        ("specialofferid", "bigint"), ("description", "string"), ("discountpct", RATE),
        ("type", "string"), ("category", "string"), ("startdate", TS), ("enddate", TS),
        ("minqty", "int"), ("maxqty", "int"), ("modifieddate", TS),
    ],
}

SOURCE_TABLES = list(SOURCE_COLUMNS)

# The key that identifies one source row across its captured versions.
SOURCE_KEYS: dict[str, str] = {
    "order_header": "salesorderid",
    "order_detail": "salesorderdetailid",
    "product": "productid",
    "product_subcategory": "productsubcategoryid",
    "customer_account": "customerid",
    "person": "businessentityid",
    "retail_store": "businessentityid",
    "contact_point": "businessentityid",
    "sales_territory": "territoryid",
    "entity_address": "addressid",
    "sales_person": "businessentityid",
    "special_offer": "specialofferid",
}

CHANGE_COLUMN = "modifieddate"


def has_change_time(table: str) -> bool:
    return any(c == CHANGE_COLUMN for c, _ in SOURCE_COLUMNS[table])


# Load processes with their own high-water mark, in load order.  The names are
# the process labels users see in the load-state table.
PROCESS_DATE = "dim_tempo"
PROCESS_TERRITORY = "dim_territorio"
PROCESS_PROMOTION = "dim_promocao"
PROCESS_PRODUCT = "dim_produto"
PROCESS_CUSTOMER = "dim_cliente"
PROCESS_SALESPERSON = "dim_vendedor"
PROCESS_FACT = "fato_vendas"
PROCESSES = [
    PROCESS_DATE, PROCESS_TERRITORY, PROCESS_PROMOTION, PROCESS_PRODUCT,
    PROCESS_CUSTOMER, PROCESS_SALESPERSON, PROCESS_FACT,
]

SCD2_COLUMNS = [
    ("valid_from", "date"), ("valid_to", "date"), ("is_current", "boolean"),
    ("source_modified_at", TS),
]

# Warehouse tables: (column, type).  The first column is the surrogate key.
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_date": [
        ("date_key", "bigint"), ("full_date", "date"), ("year", "int"), ("quarter", "int"),
        ("month", "int"), ("month_name", "string"), ("iso_week", "int"), ("day", "int"),
        ("day_name", "string"), ("is_weekend", "boolean"),
    ],
    "dim_territory": [
        ("territory_key", "bigint"), ("territory_id", "bigint"), ("territory_name", "string"),
        ("country", "string"), ("region", "string"),
    ],
    "dim_promotion": [
        ("promotion_key", "bigint"), ("promotion_id", "bigint"), ("description", "string"),
        ("discount_type", "string"), ("category", "string"), ("discount_rate", RATE),
        ("min_quantity", "int"), ("max_quantity", "int"), ("starts_at", TS), ("ends_at", TS),
    ],
    "dim_product": [
        ("product_key", "bigint"), ("product_id", "bigint"), ("product_name", "string"),
        ("product_number", "string"), ("color", "string"), ("size", "string"),
        ("weight", WEIGHT), ("list_price", MONEY), ("standard_cost", MONEY),
        ("subcategory", "string"), ("category", "string"), ("product_class", "string"),
        ("product_line", "string"),
    ] + SCD2_COLUMNS,
    "dim_customer": [
        ("customer_key", "bigint"), ("customer_id", "bigint"), ("full_name", "string"),
        ("customer_type", "string"), ("store_name", "string"), ("email", "string"),
        ("phone", "string"), ("territory", "string"), ("region", "string"),
        ("country", "string"), ("state", "string"), ("city", "string"),
        ("postal_code", "string"),
    ] + SCD2_COLUMNS,
    "dim_salesperson": [
        ("salesperson_key", "bigint"), ("salesperson_id", "bigint"), ("full_name", "string"),
        ("job_title", "string"), ("territory", "string"), ("region", "string"),
        ("country", "string"), ("annual_quota", MONEY), ("bonus", MONEY),
        ("commission_rate", RATE),
    ] + SCD2_COLUMNS,
    "fact_sales": [
        ("sale_key", "bigint"), ("order_id", "bigint"), ("line_id", "bigint"),
        ("date_key", "bigint"), ("product_key", "bigint"), ("customer_key", "bigint"),
        ("salesperson_key", "bigint"), ("territory_key", "bigint"), ("promotion_key", "bigint"),
        ("quantity", "int"), ("unit_price", MONEY), ("discount_rate", MONEY),
        ("standard_cost", MONEY), ("gross_revenue", MONEY), ("net_revenue", MONEY),
        ("total_cost", MONEY), ("gross_profit", MONEY), ("margin", WEIGHT),
        ("freight", MONEY), ("tax", MONEY), ("loaded_at", TS), ("updated_at", TS),
        ("order_month", "int"),
    ],
    "load_state": [
        ("process", "string"), ("last_run_at", TS), ("watermark", TS),
        ("rows_inserted", "bigint"), ("rows_updated", "bigint"), ("status", "string"),
        ("message", "string"),
    ],
}

# Columns an update of an existing fact row rewrites; links, discount rate,
# unit cost and allocated freight and tax keep their first loaded values.
FACT_UPDATE_COLUMNS = ["quantity", "unit_price", "gross_revenue", "net_revenue", "total_cost",
                       "gross_profit", "margin", "updated_at"]

DIMENSIONS = ["dim_date", "dim_territory", "dim_promotion", "dim_product",
              "dim_customer", "dim_salesperson"]
SCD2_DIMENSIONS = ["dim_product", "dim_customer", "dim_salesperson"]
# Dimensions that grow with the business, kept in parts by this key.
PARTED_DIMENSIONS = {"dim_customer": "customer_id"}

# Surrogate key and natural key of each dimension.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_date": ("date_key", "full_date"),
    "dim_territory": ("territory_key", "territory_id"),
    "dim_promotion": ("promotion_key", "promotion_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_salesperson": ("salesperson_key", "salesperson_id"),
}


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
    TS: T.TimestampNTZType(),
}


def data_type(name: str) -> T.DataType:
    """Spark type for a declared type name such as ``decimal(19,4)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(c, data_type(t), True) for c, t in columns])


def warehouse_schema(table: str) -> T.StructType:
    return struct_type(WAREHOUSE_COLUMNS[table])
