"""Plain-SQL (DuckDB) statements of what the streaming jobs end with once every row has arrived."""

from __future__ import annotations

from starloom.plans.kpis_sql import SALES_FACT_CTES
from starloom.plans.sqltext import state

# The ingested fact equals one full load's fact.
ORDER_LINE_INGEST_SQL = SALES_FACT_CTES + "SELECT * FROM f"

# Monthly revenue and line count of that fact.
MONTHLY_REVENUE_SQL = SALES_FACT_CTES + """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM f GROUP BY 1, 2
"""

# Current customer rows built from the newest account, person and store versions.
CUSTOMER_CHANGES_SQL = f"""
WITH ca AS ({state('customer_account', 'customerid')}),
pe AS ({state('person', 'businessentityid')}),
rs AS ({state('retail_store', 'businessentityid')}),
st AS ({state('sales_territory', 'territoryid')}),
cp AS (SELECT businessentityid, min(emailaddress) AS email, min(phonenumber) AS phone
       FROM contact_point GROUP BY businessentityid),
ad AS (SELECT DISTINCT ON (businessentityid) businessentityid, city, postalcode, stateprovince
       FROM (SELECT DISTINCT * FROM entity_address) ORDER BY businessentityid, addressid)
SELECT ca.customerid AS customer_id,
       coalesce(pe.firstname || ' ' || pe.lastname, rs.name, 'Desconhecido') AS full_name,
       CASE WHEN ca.personid IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
       coalesce(rs.name, '') AS store_name, cp.email, cp.phone,
       st.name AS territory, st.grupo AS region, st.countryregioncode AS country,
       ad.stateprovince AS state, ad.city, ad.postalcode AS postal_code
FROM ca LEFT JOIN pe ON ca.personid = pe.businessentityid
LEFT JOIN rs ON ca.storeid = rs.businessentityid
LEFT JOIN cp ON ca.personid = cp.businessentityid
LEFT JOIN st ON ca.territoryid = st.territoryid
LEFT JOIN ad ON ca.customerid = ad.businessentityid
"""
