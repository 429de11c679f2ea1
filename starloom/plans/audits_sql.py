"""Plain-SQL (DuckDB) statements of the source audit reports, for testing the Spark jobs.

Each runs over the landed tables registered as views under their own names.
"""

from __future__ import annotations

from starloom.plans.sqltext import dec4, hdiv, state
from starloom.schemas import (CHANGE_COLUMN, SOURCE_COLUMNS, SOURCE_KEYS, SOURCE_TABLES,
                              has_change_time)

_LINES = f"""
WITH d AS ({state('order_detail', 'salesorderdetailid')}),
h AS ({state('order_header', 'salesorderid')}),
l AS (SELECT d.salesorderdetailid AS line_id, d.salesorderid AS order_id, d.productid,
             d.modifieddate AS line_modified, h.modifieddate AS header_modified,
             greatest(d.modifieddate, h.modifieddate) AS change_time, h.orderdate,
             CAST(d.orderqty AS HUGEINT) * CAST(d.unitprice * 10000 AS HUGEINT)
               * (10000 - CAST(d.unitpricediscount * 10000 AS HUGEINT)) AS n8,
             CAST(d.orderqty AS HUGEINT) * CAST(d.unitprice * 10000 AS HUGEINT) AS g4,
             d.orderqty, h.subtotal, h.freight, h.taxamt,
             CAST(h.freight * 10000 AS HUGEINT) AS fr4, CAST(h.taxamt * 10000 AS HUGEINT) AS tx4,
             CAST(h.subtotal * 10000 AS HUGEINT) AS st4
      FROM d JOIN h ON d.salesorderid = h.salesorderid)
"""

_NET = f"CAST({dec4(hdiv('n8', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4))"
_FREIGHT = f"CAST({dec4(hdiv('fr4 * n8', 'st4 * 10000'))} AS DECIMAL(19,4))"
_TAX = f"CAST({dec4(hdiv('tx4 * n8', 'st4 * 10000'))} AS DECIMAL(19,4))"

SOURCE_STATE_AS_OF_SQL = state("order_detail", "salesorderdetailid",
                               "TIMESTAMP '2024-01-01 00:00:00'")

CHANGED_ORDER_LINES_SINCE_SQL = _LINES + """
SELECT line_id, order_id, line_modified, header_modified, change_time FROM l
WHERE change_time > TIMESTAMP '2025-01-01 00:00:00'
"""

ORDER_LINE_MEASURES_SQL = _LINES + f""",
p AS ({state('product', 'productid')}),
m AS (SELECT l.*, CAST(l.orderqty AS HUGEINT) * CAST(p.standardcost * 10000 AS HUGEINT) AS c4
      FROM l JOIN p ON l.productid = p.productid)
SELECT line_id,
       CAST({dec4('g4')} AS DECIMAL(19,4)) AS gross_revenue,
       CAST({dec4(hdiv('n8', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4)) AS net_revenue,
       CAST({dec4('c4')} AS DECIMAL(19,4)) AS total_cost,
       CAST({dec4(hdiv('n8 - c4 * 10000', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4)) AS gross_profit,
       CAST(CASE WHEN n8 > 0 THEN {dec4(hdiv('(n8 - c4 * 10000) * 10000', 'n8'))} ELSE 0 END
            AS DECIMAL(10,4)) AS margin,
       {_FREIGHT} AS freight, {_TAX} AS tax
FROM m
"""

FREIGHT_TAX_ALLOCATION_SQL = _LINES + f"""
, a AS (SELECT order_id, subtotal, freight, taxamt, {_NET} AS net, {_FREIGHT} AS fa, {_TAX} AS ta FROM l)
SELECT order_id, any_value(subtotal) AS subtotal, any_value(freight) AS freight,
       any_value(taxamt) AS taxamt, CAST(sum(net) AS DECIMAL(19,4)) AS line_net,
       CAST(sum(fa) AS DECIMAL(19,4)) AS freight_allocated,
       CAST(sum(ta) AS DECIMAL(19,4)) AS tax_allocated,
       CAST(any_value(freight) - sum(fa) AS DECIMAL(19,4)) AS freight_gap,
       CAST(any_value(taxamt) - sum(ta) AS DECIMAL(19,4)) AS tax_gap
FROM a GROUP BY order_id
"""

SUBTOTAL_DRIFT_REPORT_SQL = f"""
WITH d AS ({state('order_detail', 'salesorderdetailid')}),
h AS ({state('order_header', 'salesorderid')}),
n AS (SELECT salesorderid,
             sum(CAST({dec4(hdiv('CAST(orderqty AS HUGEINT) * CAST(unitprice * 10000 AS HUGEINT) * (10000 - CAST(unitpricediscount * 10000 AS HUGEINT))', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4))) AS net
      FROM d GROUP BY salesorderid),
j AS (SELECT h.salesorderid AS order_id, h.orderdate, h.subtotal,
             CAST(coalesce(n.net, 0) AS DECIMAL(19,4)) AS line_net
      FROM h LEFT JOIN n ON h.salesorderid = n.salesorderid)
SELECT order_id, orderdate, subtotal, line_net, CAST(subtotal - line_net AS DECIMAL(19,4)) AS drift
FROM j WHERE subtotal <> line_net
"""

LATE_CHANGE_MONTH_IMPACT_SQL = _LINES + """
SELECT CAST(year(orderdate) AS INT) AS year, CAST(month(orderdate) AS INT) AS month,
       CAST(count(*) FILTER (WHERE change_time > TIMESTAMP '2025-07-01 00:00:00') AS BIGINT) AS changed_lines,
       CAST(count(*) AS BIGINT) AS month_lines,
       CAST(count(DISTINCT order_id) FILTER (WHERE change_time > TIMESTAMP '2025-07-01 00:00:00') AS BIGINT)
         AS changed_orders
FROM l GROUP BY 1, 2
HAVING count(*) FILTER (WHERE change_time > TIMESTAMP '2025-07-01 00:00:00') > 0
"""

ORPHAN_LINE_QUARANTINE_SQL = f"""
WITH d AS ({state('order_detail', 'salesorderdetailid')}),
h AS ({state('order_header', 'salesorderid')}),
p AS (SELECT DISTINCT productid FROM product WHERE modifieddate <= TIMESTAMP '2026-01-01 00:00:00'),
c AS (SELECT DISTINCT customerid FROM customer_account WHERE modifieddate <= TIMESTAMP '2026-01-01 00:00:00'),
j AS (SELECT d.salesorderdetailid AS line_id, d.salesorderid AS order_id, d.productid AS product_id,
             h.customerid AS customer_id,
             CASE WHEN h.salesorderid IS NULL THEN 'no_header'
                  WHEN p.productid IS NULL THEN 'unknown_product'
                  WHEN c.customerid IS NULL THEN 'unknown_customer' END AS reason
      FROM d LEFT JOIN h ON d.salesorderid = h.salesorderid
      LEFT JOIN p ON d.productid = p.productid
      LEFT JOIN c ON h.customerid = c.customerid)
SELECT * FROM j WHERE reason IS NOT NULL
"""


def _duplicates(table: str) -> str:
    key = SOURCE_KEYS[table]
    versions = (f"count(DISTINCT ({key}, {CHANGE_COLUMN}))" if has_change_time(table)
                else "NULL")
    return (f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS extra_copies, "
            f"CAST(count(DISTINCT {key}) AS BIGINT) AS keys, CAST({versions} AS BIGINT) AS versions "
            f"FROM {table}")


DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(_duplicates(t) for t in SOURCE_TABLES)

AUDIT_SQL = {
    "source_state_as_of": SOURCE_STATE_AS_OF_SQL,
    "changed_order_lines_since": CHANGED_ORDER_LINES_SINCE_SQL,
    "order_line_measures": ORDER_LINE_MEASURES_SQL,
    "freight_tax_allocation": FREIGHT_TAX_ALLOCATION_SQL,
    "subtotal_drift_report": SUBTOTAL_DRIFT_REPORT_SQL,
    "late_change_month_impact": LATE_CHANGE_MONTH_IMPACT_SQL,
    "orphan_line_quarantine": ORPHAN_LINE_QUARANTINE_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
}


def _profile(table: str) -> str:
    parts = []
    for order, (column, type_name) in enumerate(SOURCE_COLUMNS[table]):
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{type_name}' AS data_type, "
                     f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({column}) AS BIGINT) AS nulls "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


SOURCE_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in SOURCE_TABLES)


# Each process's change times over the source states named st, so, p, ca, pe,
# rs, sp, d and h (as the full-refresh statements define them).
PROCESS_CHANGE_TIMES = """ev AS (
  SELECT 'dim_territorio' AS process, modifieddate AS t FROM st
  UNION ALL SELECT 'dim_promocao', modifieddate FROM so
  UNION ALL SELECT 'dim_produto', modifieddate FROM p
  UNION ALL SELECT 'dim_cliente', greatest(ca.modifieddate, pe.modifieddate, rs.modifieddate)
    FROM ca LEFT JOIN pe ON ca.personid = pe.businessentityid
    LEFT JOIN rs ON ca.storeid = rs.businessentityid
  UNION ALL SELECT 'dim_vendedor', greatest(sp.modifieddate, pe.modifieddate)
    FROM sp JOIN pe ON sp.businessentityid = pe.businessentityid
  UNION ALL SELECT 'fato_vendas', greatest(d.modifieddate, h.modifieddate)
    FROM d JOIN h ON d.salesorderid = h.salesorderid)"""


def process_change_times_sql(as_of: str) -> str:
    """CTEs ending in ``ev(process, t)``: each process's change times over the states at ``as_of``."""
    return f"""
WITH st AS ({state('sales_territory', 'territoryid', as_of)}),
so AS ({state('special_offer', 'specialofferid', as_of)}),
p AS ({state('product', 'productid', as_of)}),
ca AS ({state('customer_account', 'customerid', as_of)}),
pe AS ({state('person', 'businessentityid', as_of)}),
rs AS ({state('retail_store', 'businessentityid', as_of)}),
sp AS ({state('sales_person', 'businessentityid', as_of)}),
d AS ({state('order_detail', 'salesorderdetailid', as_of)}),
h AS ({state('order_header', 'salesorderid', as_of)}),
{PROCESS_CHANGE_TIMES}
"""


_M = "TIMESTAMP '2025-06-01 00:00:00'"

LOAD_STATE_ADVANCE_SQL = process_change_times_sql("TIMESTAMP '2026-01-01 00:00:00'") + f"""
SELECT process, greatest(coalesce(max(t) FILTER (WHERE t > {_M}), {_M}), {_M}) AS watermark,
       TIMESTAMP '2026-01-01 00:00:00' AS last_run_at,
       CAST(count(*) FILTER (WHERE t > {_M}) AS BIGINT) AS extracted
FROM ev GROUP BY process
"""

AUDIT_SQL["source_schema_profile"] = SOURCE_SCHEMA_PROFILE_SQL
AUDIT_SQL["load_state_advance"] = LOAD_STATE_ADVANCE_SQL
