"""Plain-SQL statements of the sales fact and the KPI reports, for DuckDB.

They state, over the landed tables registered as views under their own
names, what a full refresh at 2026-01-01 00:00 loads and what each report
returns, independently of the Spark plans.  Tests run them in DuckDB and
compare with the Spark jobs.  Exact rounding uses scaled HUGEINT values and
``sign(a)·sign(b)·((2|a| + |b|) // 2|b|)`` for half-away-from-zero division.
"""

from __future__ import annotations

from starloom.plans.sqltext import R as _R
from starloom.plans.sqltext import avg2 as _avg2
from starloom.plans.sqltext import dec2 as _dec2
from starloom.plans.sqltext import dec4 as _dec4
from starloom.plans.sqltext import hdiv as _hdiv
from starloom.plans.sqltext import pct as _pct
from starloom.plans.sqltext import state as _state

_MONTHS = ("['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', "
           "'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro']")

# Source states at the report time, the dimensions the reports use, and the fact.
SALES_FACT_CTES = f"""
WITH d AS ({_state('order_detail', 'salesorderdetailid')}),
h AS ({_state('order_header', 'salesorderid')}),
p AS ({_state('product', 'productid')}),
ps AS (SELECT DISTINCT ON (productsubcategoryid) * FROM product_subcategory),
ca AS ({_state('customer_account', 'customerid')}),
pe AS ({_state('person', 'businessentityid')}),
rs AS ({_state('retail_store', 'businessentityid')}),
sp AS ({_state('sales_person', 'businessentityid')}),
st AS ({_state('sales_territory', 'territoryid')}),
so AS ({_state('special_offer', 'specialofferid')}),
dim_product AS (
  SELECT p.productid AS product_id, p.name AS product_name,
         coalesce(ps.name, 'Sem Subcategoria') AS subcategory,
         coalesce(ps.category_name, 'Sem Categoria') AS category
  FROM p LEFT JOIN ps ON p.productsubcategoryid = ps.productsubcategoryid),
dim_salesperson AS (
  SELECT sp.businessentityid AS salesperson_id, pe.firstname || ' ' || pe.lastname AS full_name,
         st.name AS territory, sp.salesquota AS annual_quota
  FROM sp JOIN pe ON sp.businessentityid = pe.businessentityid
  LEFT JOIN st ON sp.territoryid = st.territoryid
  WHERE sp.jobtitle IS NOT NULL),
dim_customer AS (
  SELECT ca.customerid AS customer_id,
         coalesce(pe.firstname || ' ' || pe.lastname, rs.name, 'Desconhecido') AS full_name,
         CASE WHEN ca.personid IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
         st.countryregioncode AS country
  FROM ca LEFT JOIN pe ON ca.personid = pe.businessentityid
  LEFT JOIN rs ON ca.storeid = rs.businessentityid
  LEFT JOIN st ON ca.territoryid = st.territoryid),
m AS (
  SELECT d.salesorderdetailid AS line_id, d.salesorderid AS order_id,
         CAST(h.orderdate AS DATE) AS order_date, d.productid AS product_id,
         h.customerid AS customer_id, dsp.salesperson_id, st.territoryid AS territory_id,
         so.specialofferid AS promotion_id, d.orderqty AS quantity, d.unitprice AS unit_price,
         CAST(d.unitpricediscount AS DECIMAL(19,4)) AS discount_rate, p.standardcost AS standard_cost,
         CAST(d.orderqty AS HUGEINT) * CAST(d.unitprice * 10000 AS HUGEINT) AS g4,
         CAST(d.orderqty AS HUGEINT) * CAST(d.unitprice * 10000 AS HUGEINT)
           * (10000 - CAST(d.unitpricediscount * 10000 AS HUGEINT)) AS n8,
         CAST(d.orderqty AS HUGEINT) * CAST(p.standardcost * 10000 AS HUGEINT) AS c4,
         CAST(h.freight * 10000 AS HUGEINT) AS fr4, CAST(h.taxamt * 10000 AS HUGEINT) AS tx4,
         CAST(h.subtotal * 10000 AS HUGEINT) AS st4
  FROM d JOIN h ON d.salesorderid = h.salesorderid
  JOIN p ON d.productid = p.productid
  JOIN ca ON h.customerid = ca.customerid
  LEFT JOIN dim_salesperson dsp ON h.salespersonid = dsp.salesperson_id
  LEFT JOIN st ON h.territoryid = st.territoryid
  LEFT JOIN so ON d.specialofferid = so.specialofferid),
f AS (
  SELECT line_id, order_id, order_date, product_id, customer_id, salesperson_id, territory_id,
         promotion_id, quantity, unit_price, discount_rate, standard_cost,
         CAST({_dec4('g4')} AS DECIMAL(19,4)) AS gross_revenue,
         CAST({_dec4(_hdiv('n8', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4)) AS net_revenue,
         CAST({_dec4('c4')} AS DECIMAL(19,4)) AS total_cost,
         CAST({_dec4(_hdiv('n8 - c4 * 10000', 'CAST(10000 AS HUGEINT)'))} AS DECIMAL(19,4)) AS gross_profit,
         CAST(CASE WHEN n8 > 0 THEN {_dec4(_hdiv('(n8 - c4 * 10000) * 10000', 'n8'))} ELSE 0 END
              AS DECIMAL(10,4)) AS margin,
         CAST({_dec4(_hdiv('fr4 * n8', 'st4 * 10000'))} AS DECIMAL(19,4)) AS freight,
         CAST({_dec4(_hdiv('tx4 * n8', 'st4 * 10000'))} AS DECIMAL(19,4)) AS tax
  FROM m)
"""

SALES_FACT_LOAD_SQL = SALES_FACT_CTES + "SELECT * FROM f"

KPI_MONTHLY_REVENUE_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT year(order_date) AS y, month(order_date) AS mo, sum(net_revenue) AS revenue
        FROM f GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (ORDER BY y, mo) AS prev FROM g)
SELECT CAST(y AS INT) AS year, CAST(mo AS INT) AS month, list_extract({_MONTHS}, mo) AS month_name,
       CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue - prev AS DECIMAL(38,4)) AS change,
       {_pct('revenue - prev', 'prev')} AS change_pct
FROM l ORDER BY y, mo
"""

KPI_AVERAGE_ORDER_VALUE_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT year(order_date) AS y, month(order_date) AS mo, count(DISTINCT order_id) AS orders,
               sum(net_revenue) AS revenue FROM f GROUP BY 1, 2)
SELECT CAST(y AS INT) AS year, CAST(mo AS INT) AS month, list_extract({_MONTHS}, mo) AS month_name,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       {_avg2('revenue', 'orders')} AS avg_order_value
FROM g ORDER BY y, mo
"""

KPI_CATEGORY_MARGIN_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT dp.category, dp.subcategory, sum(net_revenue) AS revenue, sum(total_cost) AS cost,
               sum(gross_profit) AS profit
        FROM f JOIN dim_product dp USING (product_id) GROUP BY 1, 2)
SELECT category, subcategory, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(cost AS DECIMAL(38,4)) AS cost, CAST(profit AS DECIMAL(38,4)) AS profit,
       {_pct('profit', 'revenue')} AS margin_pct
FROM g
"""

KPI_TOP_PRODUCTS_SQL = SALES_FACT_CTES + """
, g AS (SELECT dp.product_name, dp.category, dp.subcategory, sum(quantity) AS quantity,
               sum(net_revenue) AS revenue, sum(gross_profit) AS profit
        FROM f JOIN dim_product dp USING (product_id) GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (ORDER BY revenue DESC) AS rk FROM g)
SELECT CAST(rk AS INT) AS rank, product_name, category, subcategory,
       CAST(quantity AS BIGINT) AS quantity, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(profit AS DECIMAL(38,4)) AS profit
FROM r ORDER BY revenue DESC, product_name, category, subcategory LIMIT 10
"""

KPI_QUOTA_ATTAINMENT_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT s.full_name, s.territory, year(order_date) AS y, sum(net_revenue) AS revenue,
               max(s.annual_quota) AS quota
        FROM f JOIN dim_salesperson s USING (salesperson_id) GROUP BY 1, 2, 3)
SELECT full_name AS salesperson, territory, CAST(y AS INT) AS year,
       CAST(revenue AS DECIMAL(38,4)) AS revenue, CAST(quota AS DECIMAL(19,4)) AS quota,
       {_pct('revenue', 'quota')} AS attainment_pct,
       CASE WHEN revenue >= quota THEN 'Atingiu' WHEN revenue >= quota * 0.8 THEN 'Próximo'
            ELSE 'Abaixo' END AS status
FROM g
"""

KPI_TERRITORY_REVENUE_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT st.grupo AS region, st.countryregioncode AS country, st.name AS territory_name,
               year(order_date) AS y, count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
               sum(net_revenue) AS revenue
        FROM f JOIN st ON f.territory_id = st.territoryid GROUP BY 1, 2, 3, 4),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY y) AS total FROM g)
SELECT region, country, territory_name, CAST(y AS INT) AS year, CAST(orders AS BIGINT) AS orders,
       CAST(quantity AS BIGINT) AS quantity, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       {_pct('revenue', 'total')} AS share_pct
FROM w
"""

KPI_DISCOUNT_IMPACT_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT so.description, so.type AS discount_type, so.category,
               sum(so.discountpct) AS rate_sum, count(so.discountpct) AS rate_n,
               count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
               sum(gross_revenue) AS gross, sum(net_revenue) AS net,
               sum(gross_revenue - net_revenue) AS discount_given
        FROM f JOIN so ON f.promotion_id = so.specialofferid GROUP BY 1, 2, 3)
SELECT description, discount_type, category,
       CAST({_dec2(_hdiv('CAST(rate_sum * 10000 AS HUGEINT)', 'CAST(rate_n AS HUGEINT)'))}
            AS DECIMAL(38,2)) AS avg_rate_pct,
       CAST(orders AS BIGINT) AS orders, CAST(quantity AS BIGINT) AS quantity,
       CAST(gross AS DECIMAL(38,4)) AS gross, CAST(net AS DECIMAL(38,4)) AS net,
       CAST(discount_given AS DECIMAL(38,4)) AS discount_given
FROM g
"""

KPI_YEARLY_GROWTH_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT year(order_date) AS y, sum(net_revenue) AS revenue FROM f GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY y) AS prev FROM g)
SELECT CAST(y AS INT) AS year, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(prev AS DECIMAL(38,4)) AS prev_revenue, CAST(revenue - prev AS DECIMAL(38,4)) AS change,
       {_pct('revenue - prev', 'prev')} AS growth_pct
FROM l ORDER BY y
"""

KPI_CUSTOMER_RFM_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT customer_id, max(order_date) AS last_purchase, count(DISTINCT order_id) AS orders,
               sum(net_revenue) AS revenue FROM f GROUP BY 1),
s AS (SELECT g.*, CAST(DATE '2025-07-01' - last_purchase AS INT) AS recency_days FROM g)
SELECT s.customer_id, c.full_name, c.customer_type, c.country, s.last_purchase, s.recency_days,
       CAST(s.orders AS BIGINT) AS orders,
       CAST({_dec2(_hdiv('CAST(s.revenue * 10000 AS HUGEINT)', 'CAST(100 AS HUGEINT)'))} AS DECIMAL(38,2)) AS value,
       {_avg2('s.revenue', 's.orders')} AS value_per_order,
       CASE WHEN s.recency_days <= 365 AND s.orders >= 5 AND s.revenue >= 10000 THEN 'Premium'
            WHEN s.recency_days <= 730 AND s.orders >= 2 THEN 'Recorrente'
            ELSE 'Ocasional' END AS segment
FROM s JOIN dim_customer c USING (customer_id)
"""

KPI_QUARTERLY_SEASONALITY_SQL = SALES_FACT_CTES + f"""
, g AS (SELECT year(order_date) AS y, quarter(order_date) AS q, count(DISTINCT order_id) AS orders,
               sum(quantity) AS quantity, sum(net_revenue) AS revenue, count(*) AS lines
        FROM f GROUP BY 1, 2),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY y) AS year_total,
             sum(revenue) OVER (PARTITION BY q) AS q_total, count(*) OVER (PARTITION BY q) AS q_years
      FROM g)
SELECT CAST(y AS INT) AS year, CAST(q AS INT) AS quarter, 'Q' || q || '/' || y AS period,
       CAST(orders AS BIGINT) AS orders, CAST(quantity AS BIGINT) AS quantity,
       CAST(revenue AS DECIMAL(38,4)) AS revenue, {_avg2('revenue', 'lines')} AS avg_line_revenue,
       {_pct('revenue', 'year_total')} AS share_pct,
       {_pct('revenue * q_years', 'q_total')} AS seasonality_index
FROM w ORDER BY y, q
"""

KPI_SQL = {
    "kpi_monthly_revenue": KPI_MONTHLY_REVENUE_SQL,
    "kpi_average_order_value": KPI_AVERAGE_ORDER_VALUE_SQL,
    "kpi_category_margin": KPI_CATEGORY_MARGIN_SQL,
    "kpi_top_products": KPI_TOP_PRODUCTS_SQL,
    "kpi_quota_attainment": KPI_QUOTA_ATTAINMENT_SQL,
    "kpi_territory_revenue": KPI_TERRITORY_REVENUE_SQL,
    "kpi_discount_impact": KPI_DISCOUNT_IMPACT_SQL,
    "kpi_yearly_growth": KPI_YEARLY_GROWTH_SQL,
    "kpi_customer_rfm": KPI_CUSTOMER_RFM_SQL,
    "kpi_quarterly_seasonality": KPI_QUARTERLY_SEASONALITY_SQL,
}
