"""A five-line order book loaded end to end, with every measure and report checked by hand.

The rows are invented for this test.  Product 1 is a bike (Bikes / Road, cost
60) and product 2 a cap without subcategory (cost 30); salesperson 7 has a
quota of 450; offers 1, 2 and 3 give 0%, 10% and 100%.  Odd rows ride along:
a redelivered copy of a line, an older late version of another, and a line
whose order has no header; none may change a result.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.plans import kpis
from starloom.plans.refresh import refresh_warehouse
from starloom.schemas import SOURCE_COLUMNS
from starloom.sources.warehouse import FACT, Warehouse

MOD = datetime(2021, 1, 31)
RUN1 = datetime(2021, 2, 1)
RUN2 = datetime(2021, 3, 1)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("decimal("):
        p, s = name[8:-1].split(",")
        return pa.decimal128(int(p), int(s))
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
            "timestamp_ntz": pa.timestamp("us")}[name]


def _write(folder: str, table: str, rows: list[dict]) -> None:
    schema = pa.schema([(c, _arrow_type(t)) for c, t in SOURCE_COLUMNS[table]])
    full = [{c: r.get(c) for c, _ in SOURCE_COLUMNS[table]} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=schema), os.path.join(folder, f"{table}.parquet"))


def _header(oid, day, cust, rep, terr, sub, freight, tax, mod=MOD):
    return dict(salesorderid=oid, orderdate=day, customerid=cust, salespersonid=rep, territoryid=terr,
                subtotal=D(sub), taxamt=D(tax), freight=D(freight), modifieddate=mod)


def _line(lid, oid, pid, offer, qty, price, disc, mod=MOD):
    return dict(salesorderid=oid, salesorderdetailid=lid, orderqty=qty, productid=pid,
                specialofferid=offer, unitprice=D(price), unitpricediscount=D(disc), modifieddate=mod)


def _product(pid, name, sub, cost, price, mod=MOD):
    return dict(productid=pid, name=name, productnumber=f"P-{pid}", listprice=D(price),
                standardcost=D(cost), sellstartdate=datetime(2019, 1, 1),
                productsubcategoryid=sub, modifieddate=mod)


def _landing(lines_extra=(), products_extra=()) -> str:
    folder = tempfile.mkdtemp(prefix="worked-")
    _write(folder, "product", [_product(1, "Bike", 1, "60", "100"), _product(2, "Cap", None, "30", "50"),
                               *products_extra])
    _write(folder, "product_subcategory",
           [dict(productsubcategoryid=1, productcategoryid=1, name="Road", category_name="Bikes")])
    _write(folder, "sales_territory", [dict(territoryid=1, name="Sul", countryregioncode="BR",
                                            grupo="Brasil", modifieddate=MOD)])
    _write(folder, "special_offer", [
        dict(specialofferid=i, description=f"Offer {i}", discountpct=D(r), type="Volume",
             category="Customer", startdate=datetime(2019, 1, 1), minqty=0, modifieddate=MOD)
        for i, r in ((1, "0"), (2, "0.10"), (3, "1.00"))])
    _write(folder, "person", [dict(businessentityid=i, firstname=f, lastname=l, modifieddate=MOD)
                              for i, f, l in ((101, "Ana", "Lima"), (102, "Rui", "Sá"), (7, "Eva", "Reis"))])
    _write(folder, "customer_account", [
        dict(customerid=1, personid=101, territoryid=1, modifieddate=MOD),
        dict(customerid=2, personid=102, territoryid=1, modifieddate=MOD)])
    _write(folder, "retail_store", [])
    _write(folder, "contact_point", [])
    _write(folder, "entity_address", [])
    _write(folder, "sales_person", [dict(businessentityid=7, territoryid=1, salesquota=D("450"),
                                         bonus=D("0"), commissionpct=D("0.01"), jobtitle="Rep",
                                         modifieddate=MOD)])
    _write(folder, "order_header", [
        _header(1, datetime(2020, 1, 15), 1, 7, 1, "380", "19", "38"),
        _header(2, datetime(2020, 4, 10), 2, None, None, "100", "10", "8"),
        _header(3, datetime(2020, 4, 11), 2, None, 1, "0", "5", "0"),
        _header(4, datetime(2021, 1, 20), 1, 7, 1, "600", "15", "48")])
    _write(folder, "order_detail", [
        _line(11, 1, 1, 1, 2, "100", "0"),
        _line(11, 1, 1, 1, 2, "100", "0"),                              # redelivered copy
        _line(12, 1, 2, 2, 4, "50", "0.10"),
        _line(12, 1, 2, 2, 99, "50", "0.10", datetime(2021, 1, 30)),    # older version arriving late
        _line(21, 2, 1, 1, 1, "100", "0"),
        _line(31, 3, 2, 3, 1, "50", "1.00"),
        _line(41, 4, 1, 1, 6, "100", "0"),
        _line(91, 9, 1, 1, 1, "100", "0"),                              # its order has no header
        *lines_extra])
    return folder


@pytest.fixture(scope="module")
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="worked-wh-")
    refresh_warehouse(spark, _landing(), root, RUN1)
    return Warehouse(spark, root)


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_line_measures(warehouse):
    fact = warehouse.read(FACT).orderBy("line_id")
    got = _rows(fact, "line_id", "gross_revenue", "net_revenue", "total_cost", "gross_profit",
                "margin", "freight", "tax")
    assert got == [
        (11, D("200.0000"), D("200.0000"), D("120.0000"), D("80.0000"), D("0.4000"), D("10.0000"), D("20.0000")),
        (12, D("200.0000"), D("180.0000"), D("120.0000"), D("60.0000"), D("0.3333"), D("9.0000"), D("18.0000")),
        (21, D("100.0000"), D("100.0000"), D("60.0000"), D("40.0000"), D("0.4000"), D("10.0000"), D("8.0000")),
        (31, D("50.0000"), D("0.0000"), D("30.0000"), D("-30.0000"), D("0.0000"), None, None),
        (41, D("600.0000"), D("600.0000"), D("360.0000"), D("240.0000"), D("0.4000"), D("15.0000"), D("48.0000")),
    ]


def test_calendar_span(warehouse):
    dates = warehouse.read("dim_date")
    assert dates.count() == 386
    first = dates.orderBy("full_date").first()
    assert first["full_date"] == date(2020, 1, 1) and first["day_name"] == "Quarta"


def test_reports(warehouse):
    fact, dates = warehouse.read(FACT), warehouse.read("dim_date")
    assert _rows(kpis.monthly_revenue(fact, dates), "year", "month", "revenue", "change", "change_pct") == [
        (2020, 1, D("380"), None, None), (2020, 4, D("100"), D("-280"), D("-73.68")),
        (2021, 1, D("600"), D("500"), D("500.00"))]
    assert _rows(kpis.average_order_value(fact, dates), "orders", "revenue", "avg_order_value") == [
        (1, D("380"), D("380.00")), (2, D("100"), D("50.00")), (1, D("600"), D("600.00"))]
    assert _rows(kpis.category_margin(fact, warehouse.read("dim_product")),
                 "category", "subcategory", "revenue", "cost", "profit", "margin_pct") == [
        ("Bikes", "Road", D("900"), D("540"), D("360"), D("40.00")),
        ("Sem Categoria", "Sem Subcategoria", D("180"), D("150"), D("30"), D("16.67"))]
    assert _rows(kpis.top_products(fact, warehouse.read("dim_product")),
                 "rank", "product_name", "quantity", "revenue", "profit") == [
        (1, "Bike", 9, D("900"), D("360")), (2, "Cap", 5, D("180"), D("30"))]
    assert _rows(kpis.quota_attainment(fact, warehouse.read("dim_salesperson"), dates),
                 "year", "revenue", "quota", "attainment_pct", "status") == [
        (2020, D("380"), D("450"), D("84.44"), "Próximo"),
        (2021, D("600"), D("450"), D("133.33"), "Atingiu")]
    assert _rows(kpis.territory_revenue(fact, warehouse.read("dim_territory"), dates),
                 "year", "orders", "quantity", "revenue", "share_pct") == [
        (2020, 2, 7, D("380"), D("100.00")), (2021, 1, 6, D("600"), D("100.00"))]
    assert _rows(kpis.discount_impact(fact, warehouse.read("dim_promotion")),
                 "description", "avg_rate_pct", "orders", "quantity", "gross", "net", "discount_given") == [
        ("Offer 3", D("100.00"), 1, 1, D("50"), D("0"), D("50")),
        ("Offer 2", D("10.00"), 1, 4, D("200"), D("180"), D("20")),
        ("Offer 1", D("0.00"), 3, 9, D("900"), D("900"), D("0"))]
    assert _rows(kpis.yearly_growth(fact, dates), "year", "revenue", "prev_revenue", "change", "growth_pct") == [
        (2020, D("480"), None, None, None), (2021, D("600"), D("480"), D("120"), D("25.00"))]
    assert _rows(kpis.customer_rfm(fact, warehouse.read("dim_customer"), dates, RUN1.date()),
                 "customer_id", "last_purchase", "recency_days", "orders", "value", "value_per_order",
                 "segment") == [
        (1, date(2021, 1, 20), 12, 2, D("980.00"), D("490.00"), "Recorrente"),
        (2, date(2020, 4, 11), 296, 2, D("100.00"), D("50.00"), "Recorrente")]
    assert _rows(kpis.quarterly_seasonality(fact, dates), "period", "orders", "quantity", "revenue",
                 "avg_line_revenue", "share_pct", "seasonality_index") == [
        ("Q1/2020", 1, 6, D("380"), D("190.00"), D("79.17"), D("77.55")),
        ("Q2/2020", 2, 2, D("100"), D("50.00"), D("20.83"), D("100.00")),
        ("Q1/2021", 1, 6, D("600"), D("600.00"), D("100.00"), D("122.45"))]


def test_second_batch_updates_only_measures(spark):
    """Bike's cost becomes 70 and line 21 becomes 2 units at 10% off, both on 2021-02-15."""
    later = datetime(2021, 2, 15)
    folder = _landing(lines_extra=[_line(21, 2, 1, 1, 2, "100", "0.10", later)],
                      products_extra=[_product(1, "Bike", 1, "70", "100", later)])
    root = tempfile.mkdtemp(prefix="worked-wh2-")
    refresh_warehouse(spark, folder, root, RUN1)
    first_keys = {r["line_id"]: r["product_key"] for r in Warehouse(spark, root).read(FACT).collect()}
    refresh_warehouse(spark, folder, root, RUN2)
    wh = Warehouse(spark, root)
    line = wh.read(FACT).filter("line_id = 21").first()
    assert (line["quantity"], line["gross_revenue"], line["net_revenue"], line["total_cost"],
            line["gross_profit"], line["margin"]) == (2, D("200.0000"), D("180.0000"), D("140.0000"),
                                                      D("40.0000"), D("0.2222"))
    assert (line["discount_rate"], line["standard_cost"], line["freight"], line["tax"]) == (
        D("0.0000"), D("60.0000"), D("10.0000"), D("8.0000"))
    assert line["product_key"] == first_keys[21]
    assert line["loaded_at"] == RUN1 and line["updated_at"] == RUN2
    bike = wh.read("dim_product").filter("product_id = 1").orderBy("valid_to")
    assert _rows(bike, "is_current", "valid_to", "standard_cost") == [
        (True, None, D("70.0000")), (False, date(2021, 3, 1), D("60.0000"))]
    names = _rows(kpis.top_products(wh.read(FACT), wh.read("dim_product")), "product_name")
    assert names == [("Cap",)]
