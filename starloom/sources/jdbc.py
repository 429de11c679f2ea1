"""Reading the landed tables straight from the operational database over JDBC.

Each landed table is one query over the order-entry database's own schemas
(sales, production, person, humanresources).  Reads are split into
``num_partitions`` ranges of the table's key, so executors fetch in parallel
instead of one connection pulling the whole table; the result is cast to the
declared schema exactly like the Parquet reader's.  This reader has not been run
against a live database yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.conform import conform
from starloom.schemas import SOURCE_COLUMNS, SOURCE_KEYS, struct_type

# The query that yields each landed table from the operational schemas.
SOURCE_QUERIES = {
    "order_header": """SELECT salesorderid, orderdate, customerid, salespersonid, territoryid,
        subtotal, taxamt, freight, modifieddate FROM sales.salesorderheader""",
    "order_detail": """SELECT salesorderid, salesorderdetailid, orderqty, productid, specialofferid,
        unitprice, unitpricediscount, modifieddate FROM sales.salesorderdetail""",
    "product": """SELECT productid, name, productnumber, color, size, weight, listprice, standardcost,
        class, productline, sellstartdate, sellenddate, productsubcategoryid, modifieddate
        FROM production.product""",
    "product_subcategory": """SELECT s.productsubcategoryid, s.productcategoryid, s.name,
        c.name AS category_name FROM production.productsubcategory s
        LEFT JOIN production.productcategory c ON c.productcategoryid = s.productcategoryid""",
    "customer_account": """SELECT customerid, personid, storeid, territoryid, modifieddate
        FROM sales.customer""",
    "person": """SELECT businessentityid, firstname, lastname, modifieddate FROM person.person""",
    "retail_store": """SELECT businessentityid, name, modifieddate FROM sales.store""",
    "contact_point": """SELECT businessentityid, emailaddress, CAST(NULL AS varchar) AS phonenumber
        FROM person.emailaddress UNION ALL
        SELECT businessentityid, CAST(NULL AS varchar), phonenumber FROM person.personphone""",
    "sales_territory": """SELECT territoryid, name, countryregioncode, "group" AS grupo, modifieddate
        FROM sales.salesterritory""",
    "entity_address": """SELECT b.businessentityid, a.addressid, a.city, a.postalcode,
        a.stateprovinceid, s.name AS stateprovince FROM person.businessentityaddress b
        JOIN person.address a ON a.addressid = b.addressid
        LEFT JOIN person.stateprovince s ON s.stateprovinceid = a.stateprovinceid""",
    "sales_person": """SELECT p.businessentityid, p.territoryid, p.salesquota, p.bonus, p.commissionpct,
        e.jobtitle, p.modifieddate FROM sales.salesperson p
        LEFT JOIN humanresources.employee e ON e.businessentityid = p.businessentityid""",
    "special_offer": """SELECT specialofferid, description, discountpct, type, category, startdate,
        enddate, minqty, maxqty, modifieddate FROM sales.specialoffer""",
}


def read_source_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                     num_partitions: int) -> DataFrame:
    """One landed table read from the operational database, split over its key's range."""
    query = f"({SOURCE_QUERIES[name]}) AS landed_{name}"
    key = SOURCE_KEYS[name]
    if num_partitions > 1:
        bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {query}) AS b",
                                 properties=properties).first()
        if bounds["lo"] is not None:
            df = spark.read.jdbc(url, query, column=key, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                 properties=properties)
            return conform(df, struct_type(SOURCE_COLUMNS[name]))
    return conform(spark.read.jdbc(url, query, properties=properties), struct_type(SOURCE_COLUMNS[name]))
