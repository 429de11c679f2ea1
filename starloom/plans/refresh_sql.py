"""Plain-SQL (DuckDB) statements of the load state a full refresh at 2026-01-01 leaves, for tests."""

from __future__ import annotations

from starloom.plans.audits_sql import PROCESS_CHANGE_TIMES
from starloom.plans.kpis_sql import SALES_FACT_CTES
from starloom.plans.sqltext import dec4, hdiv, state


def _load_state(last_run_at: str, inserted: bool) -> str:
    rows = "CAST(c.n AS INT)" if inserted else "0"
    return SALES_FACT_CTES + f""",
{PROCESS_CHANGE_TIMES},
marks AS (SELECT process, max(t) AS w FROM ev GROUP BY process),
counts AS (
  SELECT 'dim_territorio' AS process, count(*) AS n FROM st
  UNION ALL SELECT 'dim_promocao', count(*) FROM so
  UNION ALL SELECT 'dim_produto', count(*) FROM p
  UNION ALL SELECT 'dim_cliente', count(*) FROM ca
  UNION ALL SELECT 'dim_vendedor', count(*) FROM dim_salesperson
  UNION ALL SELECT 'fato_vendas', count(*) FROM f
  UNION ALL SELECT 'dim_tempo',
    (SELECT date_diff('day', CAST(date_trunc('year', min(orderdate)) AS DATE), CAST(max(orderdate) AS DATE)) + 1
     FROM order_header WHERE modifieddate <= TIMESTAMP '2026-01-01 00:00:00'))
SELECT c.process, {last_run_at} AS last_run_at,
       coalesce(m.w, TIMESTAMP '1900-01-01 00:00:00') AS watermark,
       {rows} AS rows_inserted, 0 AS rows_updated, 'OK' AS status
FROM counts c LEFT JOIN marks m USING (process)
"""


# One full refresh at 2026-01-01 on an empty warehouse.
FULL_WAREHOUSE_REFRESH_SQL = _load_state("TIMESTAMP '2026-01-01 00:00:00'", inserted=True)

# The same refresh run again the next day over unchanged sources.
REFRESH_REPLAY_NO_CHANGE_SQL = _load_state("TIMESTAMP '2026-01-02 00:00:00'", inserted=False)

# A correct build breaks no rule, so the violation report is empty.
CONSTRAINT_VIOLATION_REPORT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS rule, CAST(NULL AS BIGINT) AS violations WHERE false
"""

# Correct Type 2 history after the two refreshes shows no problem.
SCD2_INTEGRITY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS natural_id,
       CAST(NULL AS VARCHAR) AS problem WHERE false
"""


def _versions(first: str, second: str) -> str:
    """Version counts of the Type 2 dimensions after refreshes at ``first`` and ``second``."""
    def states(at: str, n: str) -> str:
        return f"""
  p_{n} AS ({state('product', 'productid', at)}),
  ca_{n} AS ({state('customer_account', 'customerid', at)}),
  pe_{n} AS ({state('person', 'businessentityid', at)}),
  rs_{n} AS ({state('retail_store', 'businessentityid', at)}),
  sp_{n} AS ({state('sales_person', 'businessentityid', at)}),
  cust_{n} AS (SELECT ca.customerid AS id,
                          greatest(ca.modifieddate, pe.modifieddate, rs.modifieddate) AS t
                   FROM ca_{n} ca LEFT JOIN pe_{n} pe ON ca.personid = pe.businessentityid
                   LEFT JOIN rs_{n} rs ON ca.storeid = rs.businessentityid),
  rep_{n} AS (SELECT sp.businessentityid AS id, greatest(sp.modifieddate, pe.modifieddate) AS t,
                         sp.jobtitle FROM sp_{n} sp JOIN pe_{n} pe
                         ON sp.businessentityid = pe.businessentityid)"""
    return f"""
WITH {states(first, "1")},
{states(second, "2")},
marks AS (SELECT (SELECT max(modifieddate) FROM p_1) AS prod,
                 (SELECT max(t) FROM cust_1) AS cust,
                 (SELECT max(t) FROM rep_1) AS rep)
SELECT 'dim_product' AS dimension, p2.productid AS natural_id,
       CAST(CASE WHEN p1.productid IS NOT NULL AND p2.modifieddate > (SELECT prod FROM marks)
                 THEN 2 ELSE 1 END AS BIGINT) AS versions, CAST(1 AS BIGINT) AS current_versions
FROM p_2 p2 LEFT JOIN p_1 p1 ON p1.productid = p2.productid
UNION ALL
SELECT 'dim_customer', c2.id,
       CAST(CASE WHEN c1.id IS NOT NULL AND c2.t > (SELECT cust FROM marks) THEN 2 ELSE 1 END AS BIGINT),
       CAST(1 AS BIGINT)
FROM cust_2 c2 LEFT JOIN cust_1 c1 ON c1.id = c2.id
UNION ALL
SELECT 'dim_salesperson', r2.id,
       CAST(CASE WHEN r1.id IS NOT NULL AND r2.t > (SELECT rep FROM marks) AND r2.jobtitle IS NOT NULL
                 THEN 2 ELSE 1 END AS BIGINT),
       CAST(1 AS BIGINT)
FROM rep_2 r2 LEFT JOIN rep_1 r1 ON r1.id = r2.id AND r1.jobtitle IS NOT NULL
WHERE r1.id IS NOT NULL OR r2.jobtitle IS NOT NULL
"""


# A second refresh at 2026-01-01 after one at 2024-01-01, stopped and restarted.
REFRESH_RESTART_AFTER_STOP_SQL = _versions("TIMESTAMP '2024-01-01 00:00:00'",
                                           "TIMESTAMP '2026-01-01 00:00:00'")


def _measures(line: str, head: str, cost: str) -> str:
    """Exact measures of a line state with its header and product cost (HUGEINT arithmetic)."""
    q = f"CAST({line}.orderqty AS HUGEINT)"
    g4 = f"({q} * CAST({line}.unitprice * 10000 AS HUGEINT))"
    n8 = f"({g4} * (10000 - CAST({line}.unitpricediscount * 10000 AS HUGEINT)))"
    c4 = f"({q} * CAST({cost} * 10000 AS HUGEINT))"
    fr = f"CAST({head}.freight * 10000 AS HUGEINT)"
    tx = f"CAST({head}.taxamt * 10000 AS HUGEINT)"
    st = f"CAST({head}.subtotal * 10000 AS HUGEINT)"
    ten = "CAST(10000 AS HUGEINT)"
    return f"""{line}.orderqty AS quantity, {line}.unitprice AS unit_price,
       CAST({dec4(g4)} AS DECIMAL(19,4)) AS gross_revenue,
       CAST({dec4(hdiv(n8, ten))} AS DECIMAL(19,4)) AS net_revenue,
       CAST({dec4(c4)} AS DECIMAL(19,4)) AS total_cost,
       CAST({dec4(hdiv(f'{n8} - {c4} * 10000', ten))} AS DECIMAL(19,4)) AS gross_profit,
       CAST(CASE WHEN {n8} > 0 THEN {dec4(hdiv(f'({n8} - {c4} * 10000) * 10000', n8))} ELSE 0 END
            AS DECIMAL(10,4)) AS margin,
       CAST({dec4(hdiv(f'{fr} * {n8}', f'{st} * 10000'))} AS DECIMAL(19,4)) AS freight,
       CAST({dec4(hdiv(f'{tx} * {n8}', f'{st} * 10000'))} AS DECIMAL(19,4)) AS tax"""


def _run_tables(at: str, n: str) -> str:
    return ",\n".join([
        f"d{n} AS ({state('order_detail', 'salesorderdetailid', at)})",
        f"h{n} AS ({state('order_header', 'salesorderid', at)})",
        f"p{n} AS ({state('product', 'productid', at)})",
        f"ca{n} AS ({state('customer_account', 'customerid', at)})",
        f"pe{n} AS ({state('person', 'businessentityid', at)})",
        f"sp{n} AS ({state('sales_person', 'businessentityid', at)})",
        f"st{n} AS ({state('sales_territory', 'territoryid', at)})",
        f"so{n} AS ({state('special_offer', 'specialofferid', at)})",
        f"rep{n} AS (SELECT sp.businessentityid AS id, greatest(sp.modifieddate, pe.modifieddate) AS t, "
        f"sp.jobtitle FROM sp{n} sp JOIN pe{n} pe ON sp.businessentityid = pe.businessentityid)",
        f"lines{n} AS (SELECT d.*, h.orderdate, h.customerid, h.salespersonid, h.territoryid, h.subtotal, "
        f"h.taxamt, h.freight, greatest(d.modifieddate, h.modifieddate) AS change_time "
        f"FROM d{n} d JOIN h{n} h ON d.salesorderid = h.salesorderid)",
    ])


def _insert_rows(n: str, lines: str, reps: str, run_at: str) -> str:
    """Whole fact rows inserted by run ``n`` for the given line states."""
    return f"""
  SELECT l.salesorderdetailid AS line_id, l.salesorderid AS order_id, CAST(l.orderdate AS DATE) AS order_date,
         l.productid AS product_id, l.customerid AS customer_id, r.id AS salesperson_id,
         t.territoryid AS territory_id, o.specialofferid AS promotion_id,
         {_measures('l', 'l', 'p.standardcost')},
         CAST(l.unitpricediscount AS DECIMAL(19,4)) AS discount_rate, p.standardcost AS standard_cost,
         {run_at} AS loaded_at, {run_at} AS updated_at
  FROM {lines} l JOIN p{n} p ON l.productid = p.productid JOIN ca{n} c ON l.customerid = c.customerid
  LEFT JOIN {reps} r ON l.salespersonid = r.id
  LEFT JOIN st{n} t ON l.territoryid = t.territoryid
  LEFT JOIN so{n} o ON l.specialofferid = o.specialofferid"""


_R1 = "TIMESTAMP '2024-01-01 00:00:00'"
_R2 = "TIMESTAMP '2026-01-01 00:00:00'"

# A refresh at 2024-01-01 on rows seen by then, then one at 2026-01-01 loading changes since its mark.
INCREMENTAL_WAREHOUSE_REFRESH_SQL = f"""
WITH {_run_tables(_R1, '1')},
{_run_tables(_R2, '2')},
mark AS (SELECT max(change_time) AS m FROM lines1),
rep_mark AS (SELECT max(t) AS m FROM rep1),
dimrep1 AS (SELECT id FROM rep1 WHERE jobtitle IS NOT NULL),
dimrep2 AS (SELECT id FROM dimrep1
            UNION SELECT id FROM rep2 WHERE jobtitle IS NOT NULL AND t > (SELECT m FROM rep_mark)),
run1 AS ({_insert_rows('1', 'lines1', 'dimrep1', _R1)}),
changed AS (SELECT * FROM lines2 WHERE change_time > (SELECT m FROM mark)),
updated AS (
  SELECT r.line_id, r.order_id, r.order_date, r.product_id, r.customer_id, r.salesperson_id,
         r.territory_id, r.promotion_id,
         {_measures('c', 'c', 'p.standardcost')},
         r.discount_rate, r.standard_cost, r.loaded_at, {_R2} AS updated_at,
         r.freight AS kept_freight, r.tax AS kept_tax
  FROM run1 r JOIN changed c ON c.salesorderdetailid = r.line_id
  JOIN p2 p ON c.productid = p.productid JOIN ca2 a ON c.customerid = a.customerid),
fresh AS ({_insert_rows('2', 'changed', 'dimrep2', _R2)}
  WHERE l.salesorderdetailid NOT IN (SELECT line_id FROM run1)),
merged AS (
  SELECT * EXCLUDE (freight, tax, kept_freight, kept_tax), kept_freight AS freight, kept_tax AS tax
  FROM updated
  UNION ALL
  SELECT r.* EXCLUDE (freight, tax), r.freight, r.tax FROM run1 r
  WHERE r.line_id NOT IN (SELECT line_id FROM updated)
  UNION ALL
  SELECT * EXCLUDE (freight, tax), freight, tax FROM fresh)
SELECT line_id, order_id, order_date, product_id, customer_id, salesperson_id, territory_id,
       promotion_id, quantity, unit_price, discount_rate, standard_cost, gross_revenue, net_revenue,
       total_cost, gross_profit, margin, freight, tax, loaded_at, updated_at
FROM merged
"""
