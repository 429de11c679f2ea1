"""Plain-SQL statements of the cube, basket and customer reports, for DuckDB."""

from __future__ import annotations

from starloom.plans.kpis_sql import SALES_FACT_CTES
from starloom.plans.sqltext import R as _R
from starloom.plans.sqltext import dec2 as _dec2
from starloom.plans.sqltext import dec4 as _dec4
from starloom.plans.sqltext import hdiv as _hdiv
from starloom.plans.sqltext import pct as _pct

SALES_CUBE_SQL = SALES_FACT_CTES + """
, c AS (SELECT year(order_date) AS year, quarter(order_date) AS quarter, month(order_date) AS month,
               dp.category, dp.subcategory, st.grupo AS region, st.countryregioncode AS country, st.name AS territory_name,
               order_id, quantity, net_revenue, gross_profit
        FROM f JOIN dim_product dp USING (product_id) LEFT JOIN st ON f.territory_id = st.territoryid)
SELECT ['month', 'quarter', NULL, 'year', NULL, NULL, NULL, 'all'][1 + grouping(year, quarter, month)] AS time_level,
       ['subcategory', 'category', NULL, 'all'][1 + grouping(category, subcategory)] AS product_level,
       ['territory', 'country', NULL, 'region', NULL, NULL, NULL, 'all'][1 + grouping(region, country, territory_name)]
         AS territory_level,
       CAST(year AS INT) AS year, CAST(quarter AS INT) AS quarter, CAST(month AS INT) AS month, category, subcategory,
       region, country, territory_name, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,4)) AS profit
FROM c GROUP BY ROLLUP (year, quarter, month), ROLLUP (category, subcategory), ROLLUP (region, country, territory_name)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_FACT_CTES + """
, b AS (SELECT DISTINCT order_id, product_id FROM f),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both,
       any_value(nx.orders) AS orders_a, any_value(ny.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (CAST(any_value(nx.orders) AS DOUBLE) * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = SALES_FACT_CTES + f"""
, mo AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_revenue) AS revenue
        FROM f GROUP BY 1, 2),
c AS (SELECT customer_id, min(month) AS cohort FROM mo GROUP BY 1),
s AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT cohort, customers, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
        (SELECT CAST(max(month) AS TIMESTAMP) FROM mo), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
a AS (SELECT cohort, month, count(*) AS active, sum(revenue) AS revenue FROM mo JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_after, customers, coalesce(active, 0) AS active,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue,
       {_pct('CAST(coalesce(active, 0) AS DECIMAL(18,4))', 'CAST(customers AS DECIMAL(18,4))')} AS retention_pct
FROM g LEFT JOIN a USING (cohort, month)
"""

TERRITORY_RESTATEMENT_SQL = SALES_FACT_CTES + f"""
, v AS (SELECT DISTINCT customerid, territoryid, modifieddate FROM customer_account WHERE modifieddate <= {_R}),
k AS (SELECT DISTINCT customer_id, order_date FROM f),
t AS (SELECT k.*, arg_max(struct_pack(id := territoryid), modifieddate) FILTER (modifieddate <= CAST(order_date AS TIMESTAMP)) AS held,
             arg_min(struct_pack(id := territoryid), modifieddate) AS earliest,
             arg_max(struct_pack(id := territoryid), modifieddate) AS latest
      FROM k JOIN v ON k.customer_id = v.customerid GROUP BY ALL)
SELECT CAST(year(order_date) AS INT) AS year, coalesce(held, earliest).id AS territory_then, latest.id AS territory_now,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS revenue
FROM f JOIN t USING (customer_id, order_date) GROUP BY 1, 2, 3
"""



def _in_force(keys: str, log: str, log_key: str) -> str:
    """Per row (id, order_date) of ``keys``, the version of ``log`` at that midnight, or else the first one."""
    return f"""
SELECT id, order_date, coalesce(arg_max(v, v.modifieddate) FILTER (v.modifieddate <= CAST(order_date AS TIMESTAMP)),
                                arg_min(v, v.modifieddate)) AS v
FROM (SELECT DISTINCT {keys}) k JOIN (SELECT * FROM {log} WHERE modifieddate <= {_R}) v ON k.id = v.{log_key} GROUP BY ALL
"""


SALES_AS_SOLD_SQL = SALES_FACT_CTES + f"""
, vp AS ({_in_force('product_id AS id, order_date FROM f', 'product', 'productid')}),
vc AS ({_in_force('customer_id AS id, order_date FROM f', 'customer_account', 'customerid')}),
vs AS ({_in_force('salesperson_id AS id, order_date FROM f', 'sales_person', 'businessentityid')}),
x AS (SELECT m.*, vp.v.listprice AS list_price, vp.v.standardcost AS cost_then,
             m.quantity * CAST(vp.v.standardcost * 10000 AS HUGEINT) AS k4, vc.v.territoryid AS customer_territory_id,
             vs.v.territoryid AS rep_territory_id, vs.v.salesquota AS annual_quota, vs.v.commissionpct AS commission_rate
      FROM m LEFT JOIN vp ON vp.id = m.product_id AND vp.order_date = m.order_date
      LEFT JOIN vc ON vc.id = m.customer_id AND vc.order_date = m.order_date
      LEFT JOIN vs ON vs.id = m.salesperson_id AND vs.order_date = m.order_date)
SELECT line_id, order_date, list_price, cost_then AS standard_cost, CAST({_dec4('k4')} AS DECIMAL(19,4)) AS total_cost,
       CAST({_dec4(_hdiv('n8 - k4 * 10000', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4)) AS gross_profit,
       CAST(CASE WHEN n8 > 0 THEN {_dec4(_hdiv('(n8 - k4 * 10000) * 10000', 'n8'))} ELSE 0 END AS DECIMAL(10,4)) AS margin,
       customer_territory_id, rep_territory_id, annual_quota, commission_rate
FROM x
"""

DISCOUNT_RULE_AUDIT_SQL = SALES_FACT_CTES + f"""
, l AS (SELECT f.*, d.specialofferid AS offer_id FROM f JOIN d ON f.line_id = d.salesorderdetailid WHERE discount_rate > 0),
vo AS ({_in_force('offer_id AS id, order_date FROM l', 'special_offer', 'specialofferid')}),
x AS (SELECT line_id, offer_id, gross_revenue - net_revenue AS discount_given, CASE WHEN vo.id IS NULL THEN 'unknown_offer' ELSE
        concat_ws(',', CASE WHEN CAST(l.order_date AS TIMESTAMP) < vo.v.startdate OR CAST(l.order_date AS TIMESTAMP) > vo.v.enddate
                            THEN 'period' END,
                       CASE WHEN quantity < vo.v.minqty OR quantity > vo.v.maxqty THEN 'quantity' END,
                       CASE WHEN discount_rate <> vo.v.discountpct THEN 'rate' END) END AS broken
      FROM l LEFT JOIN vo ON vo.id = l.offer_id AND vo.order_date = l.order_date)
SELECT line_id, offer_id, broken, CAST(discount_given AS DECIMAL(19,4)) AS discount_given FROM x WHERE broken <> ''
"""

REVENUE_GROWTH_DRIVERS_SQL = SALES_FACT_CTES + f"""
, s AS (SELECT year(order_date) AS year, product_id, sum(CAST(net_revenue * 10000 AS HUGEINT))::HUGEINT AS n,
              sum(CAST(gross_revenue * 10000 AS HUGEINT))::HUGEINT AS g, sum(quantity)::HUGEINT AS q FROM f GROUP BY 1, 2),
y AS (SELECT year, lag(year) OVER (ORDER BY year) AS previous FROM (SELECT DISTINCT year FROM s)),
k AS (SELECT DISTINCT y.year, y.previous, s.product_id FROM y JOIN s ON s.year IN (y.year, y.previous) WHERE y.previous IS NOT NULL),
x AS (SELECT k.year, k.product_id, coalesce(a.n, 0) AS n, coalesce(a.g, 0) AS g, coalesce(a.q, 0) AS q,
             coalesce(b.n, 0) AS n0, coalesce(b.g, 0) AS g0, coalesce(b.q, 0) AS q0
      FROM k LEFT JOIN s a ON a.year = k.year AND a.product_id = k.product_id
      LEFT JOIN s b ON b.year = k.previous AND b.product_id = k.product_id),
z AS (SELECT *, least(g, q, g0, q0) > 0 AS stayed FROM x)
SELECT CAST(year AS INT) AS year, product_id, CAST({_dec4('(n - n0)')} AS DECIMAL(38,4)) AS change,
       CAST(CASE WHEN stayed THEN {_dec2(_hdiv('((q - q0) * n0)', '(q0 * 100)'))} ELSE 0 END AS DECIMAL(38,2)) AS volume_effect,
       CAST(CASE WHEN stayed THEN {_dec2(_hdiv('((g * q0 - g0 * q) * n0)', '(q0 * g0 * 100)'))} ELSE 0 END AS DECIMAL(38,2)) AS price_effect,
       CAST(CASE WHEN stayed THEN {_dec2(_hdiv('(n * g0 - g * n0)', '(g0 * 100)'))} ELSE 0 END AS DECIMAL(38,2)) AS discount_effect,
       CAST(CASE WHEN stayed THEN 0 ELSE {_dec2(_hdiv('(n - n0)', 'CAST(100 AS HUGEINT)'))} END AS DECIMAL(38,2)) AS range_effect
FROM z
"""

INSIGHTS_SQL = {
    "sales_as_sold": SALES_AS_SOLD_SQL,
    "discount_rule_audit": DISCOUNT_RULE_AUDIT_SQL,
    "revenue_growth_drivers": REVENUE_GROWTH_DRIVERS_SQL,
    "sales_cube_build": SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "territory_restatement": TERRITORY_RESTATEMENT_SQL,
}
