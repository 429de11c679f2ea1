"""Plain-SQL (DuckDB) statement of the product history under one load per day, for tests."""

from __future__ import annotations

# Each row is first seen by the run at the next midnight (or the first run,
# 2021-01-01); a product gets one version per run day that saw a row of it.
PRODUCT_HISTORY_REPLAY_SQL = """
WITH seen AS (
  SELECT *, greatest(CASE WHEN modifieddate = CAST(CAST(modifieddate AS DATE) AS TIMESTAMP)
                          THEN CAST(modifieddate AS DATE)
                          ELSE CAST(CAST(modifieddate AS DATE) + 1 AS DATE) END,
                     DATE '2021-01-01') AS run_day
  FROM product),
v AS (SELECT * FROM seen WHERE run_day <= DATE '2026-01-01'
      QUALIFY row_number() OVER (PARTITION BY productid, run_day ORDER BY modifieddate DESC) = 1),
ps AS (SELECT DISTINCT ON (productsubcategoryid) * FROM product_subcategory)
SELECT v.productid AS product_id,
       CAST(row_number() OVER (PARTITION BY v.productid ORDER BY run_day) AS INT) AS version,
       CAST(v.sellstartdate AS DATE) AS valid_from,
       lead(run_day) OVER (PARTITION BY v.productid ORDER BY run_day) AS valid_to,
       lead(run_day) OVER (PARTITION BY v.productid ORDER BY run_day) IS NULL AS is_current,
       v.name AS product_name, v.listprice AS list_price, v.standardcost AS standard_cost,
       coalesce(ps.name, 'Sem Subcategoria') AS subcategory,
       coalesce(ps.category_name, 'Sem Categoria') AS category
FROM v LEFT JOIN ps ON v.productsubcategoryid = ps.productsubcategoryid
"""


def _run_days(table: str, key: str) -> str:
    """Newest row per (key, first run day that sees it) of a change log, with the next such day."""
    return f"""(SELECT *, lead(run_day) OVER (PARTITION BY {key} ORDER BY run_day) AS next_day FROM (
      SELECT * FROM (
        SELECT *, greatest(CASE WHEN modifieddate = CAST(CAST(modifieddate AS DATE) AS TIMESTAMP)
                                THEN CAST(modifieddate AS DATE)
                                ELSE CAST(CAST(modifieddate AS DATE) + 1 AS DATE) END,
                           DATE '2021-01-01') AS run_day
        FROM {table}) WHERE run_day <= DATE '2026-01-01'
      QUALIFY row_number() OVER (PARTITION BY {key}, run_day ORDER BY modifieddate DESC) = 1))"""


SALESPERSON_HISTORY_REPLAY_SQL = f"""
WITH r AS {_run_days('sales_person', 'businessentityid')},
pe AS {_run_days('person', 'businessentityid')},
t AS {_run_days('sales_territory', 'territoryid')},
days AS (SELECT businessentityid AS id, run_day AS day FROM r
         UNION SELECT businessentityid, run_day FROM pe
         WHERE businessentityid IN (SELECT businessentityid FROM sales_person)),
v AS (SELECT days.id, days.day, r.territoryid, r.jobtitle, r.salesquota, r.bonus,
             pe.firstname, pe.lastname
      FROM days
      JOIN r ON r.businessentityid = days.id AND r.run_day <= days.day
                AND (r.next_day IS NULL OR days.day < r.next_day)
      JOIN pe ON pe.businessentityid = days.id AND pe.run_day <= days.day
                AND (pe.next_day IS NULL OR days.day < pe.next_day)
      WHERE r.jobtitle IS NOT NULL),
named AS (SELECT v.*, t.name AS territory FROM v
          LEFT JOIN t ON t.territoryid = v.territoryid AND t.run_day <= v.day
                     AND (t.next_day IS NULL OR v.day < t.next_day))
SELECT id AS salesperson_id, day AS valid_from,
       lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY id ORDER BY day) IS NULL AS is_current,
       firstname || ' ' || lastname AS full_name, jobtitle AS job_title, territory,
       salesquota AS annual_quota, bonus
FROM named
"""

CUSTOMER_HISTORY_REPLAY_SQL = f"""
WITH a AS {_run_days('customer_account', 'customerid')},
pe AS {_run_days('person', 'businessentityid')},
s AS {_run_days('retail_store', 'businessentityid')},
t AS {_run_days('sales_territory', 'territoryid')},
days AS (
  SELECT customerid AS id, run_day AS day FROM a
  UNION SELECT a.customerid, pe.run_day FROM pe JOIN a ON a.personid = pe.businessentityid
    AND a.run_day <= pe.run_day AND (a.next_day IS NULL OR pe.run_day < a.next_day)
  UNION SELECT a.customerid, s.run_day FROM s JOIN a ON a.storeid = s.businessentityid
    AND a.run_day <= s.run_day AND (a.next_day IS NULL OR s.run_day < a.next_day)),
v AS (
  SELECT days.id, days.day, a.personid, a.storeid, a.territoryid
  FROM days JOIN a ON a.customerid = days.id AND a.run_day <= days.day
                  AND (a.next_day IS NULL OR days.day < a.next_day)),
w AS (
  SELECT v.*, pe.firstname, pe.lastname, s.name AS store, t.name AS territory, t.grupo AS region,
         t.countryregioncode AS country
  FROM v
  LEFT JOIN pe ON pe.businessentityid = v.personid AND pe.run_day <= v.day
             AND (pe.next_day IS NULL OR v.day < pe.next_day)
  LEFT JOIN s ON s.businessentityid = v.storeid AND s.run_day <= v.day
             AND (s.next_day IS NULL OR v.day < s.next_day)
  LEFT JOIN t ON t.territoryid = v.territoryid AND t.run_day <= v.day
             AND (t.next_day IS NULL OR v.day < t.next_day))
SELECT id AS customer_id, day AS valid_from,
       lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY id ORDER BY day) IS NULL AS is_current,
       coalesce(firstname || ' ' || lastname, store, 'Desconhecido') AS full_name,
       CASE WHEN personid IS NOT NULL THEN 'Individual' ELSE 'Loja' END AS customer_type,
       coalesce(store, '') AS store_name, territory, region, country
FROM w
"""
