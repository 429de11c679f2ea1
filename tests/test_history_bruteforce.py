"""The daily-replay histories equal a literal day-by-day simulation of the loads.

The simulation runs one load per day with pandas on the smallest tables,
exactly as a scheduler would, and is compared with the Spark jobs that derive
the same history from the change logs in a few joins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest

from starloom import jobs
from tests.helpers import data_dir

FIRST = datetime(2021, 1, 1)
LAST = datetime(2026, 1, 1)


def _days():
    d = FIRST
    while d <= LAST:
        yield d
        d += timedelta(days=1)


def _read(name):
    return pd.read_parquet(f"{data_dir('sf0.001')}/{name}.parquet")


def _state(df, key, day):
    vis = df[df["modifieddate"] <= day]
    return vis.sort_values("modifieddate").groupby(key, sort=False).tail(1).set_index(key)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or pd.isna(v) else v


def _close(history):
    rows = []
    for key, versions in history.items():
        for i, v in enumerate(versions):
            nxt = versions[i + 1]["valid_from_run"] if i + 1 < len(versions) else None
            rows.append(dict(v, key=key, valid_to=nxt, is_current=nxt is None))
    return rows


def _spark_rows(df, columns):
    return sorted(tuple(_none(r[c]) for c in columns) for r in df.collect())


def test_product_history_matches_daily_loads(spark):
    product, sub = _read("product"), _read("product_subcategory").set_index("productsubcategoryid")
    mark = datetime(1900, 1, 1)
    history: dict[int, list] = {}
    for day in _days():
        st = _state(product, "productid", day)
        for pid, row in st[st["modifieddate"] > mark].iterrows():
            sid = _none(row["productsubcategoryid"])
            s = sub.loc[sid] if sid is not None and sid in sub.index else None
            history.setdefault(pid, []).append({
                "valid_from_run": day.date(), "valid_from": row["sellstartdate"].date(),
                "name": row["name"], "list_price": row["listprice"], "cost": _none(row["standardcost"]),
                "subcategory": s["name"] if s is not None else "Sem Subcategoria",
                "category": (_none(s["category_name"]) if s is not None else None) or "Sem Categoria",
            })
        if len(st):
            mark = max(mark, st["modifieddate"].max())
    want = []
    for key, versions in history.items():
        for i, v in enumerate(versions):
            nxt = versions[i + 1]["valid_from_run"] if i + 1 < len(versions) else None
            want.append((key, i + 1, v["valid_from"], nxt, nxt is None, v["name"], v["list_price"],
                         v["cost"], v["subcategory"], v["category"]))
    got = _spark_rows(jobs.product_history_replay(spark, data_dir("sf0.001")),
                      ["product_id", "version", "valid_from", "valid_to", "is_current", "product_name",
                       "list_price", "standard_cost", "subcategory", "category"])
    assert got == sorted(want)


def _full_name(first, last):
    first, last = _none(first), _none(last)
    return None if first is None or last is None else f"{first} {last}"


def test_customer_history_matches_daily_loads(spark):
    acct, person, store, terr = (_read("customer_account"), _read("person"), _read("retail_store"),
                                 _read("sales_territory"))
    mark = datetime(1900, 1, 1)
    history: dict[int, list] = {}
    for day in _days():
        a = _state(acct, "customerid", day)
        if a.empty:
            continue
        p, s, t = (_state(person, "businessentityid", day), _state(store, "businessentityid", day),
                   _state(terr, "territoryid", day))
        pm = a["personid"].map(p["modifieddate"])
        sm = a["storeid"].map(s["modifieddate"])
        change = pd.concat([a["modifieddate"], pm, sm], axis=1).max(axis=1)
        for cid in change[change > mark].index:
            row = a.loc[cid]
            pid, sid, tid = _none(row["personid"]), _none(row["storeid"]), _none(row["territoryid"])
            pr = p.loc[pid] if pid is not None and pid in p.index else None
            sr = s.loc[sid] if sid is not None and sid in s.index else None
            tr = t.loc[tid] if tid is not None and tid in t.index else None
            store_name = _none(sr["name"]) if sr is not None else None
            name = _full_name(pr["firstname"], pr["lastname"]) if pr is not None else None
            history.setdefault(cid, []).append({
                "valid_from_run": day.date(),
                "full_name": name or store_name or "Desconhecido",
                "customer_type": "Individual" if pid is not None else "Loja",
                "store_name": store_name or "",
                "territory": _none(tr["name"]) if tr is not None else None,
                "region": _none(tr["grupo"]) if tr is not None else None,
                "country": _none(tr["countryregioncode"]) if tr is not None else None,
            })
        mark = max(mark, change.max())
    want = sorted((r["key"], r["valid_from_run"], r["valid_to"], r["is_current"], r["full_name"],
                   r["customer_type"], r["store_name"], r["territory"], r["region"], r["country"])
                  for r in _close(history))
    got = _spark_rows(jobs.customer_history_replay(spark, data_dir("sf0.001")),
                      ["customer_id", "valid_from", "valid_to", "is_current", "full_name",
                       "customer_type", "store_name", "territory", "region", "country"])
    assert got == want


def test_salesperson_history_matches_daily_loads(spark):
    reps, person, terr = _read("sales_person"), _read("person"), _read("sales_territory")
    mark = datetime(1900, 1, 1)
    history: dict[int, list] = {}
    for day in _days():
        r = _state(reps, "businessentityid", day)
        p = _state(person, "businessentityid", day)
        r = r[r.index.isin(p.index)]
        if r.empty:
            continue
        t = _state(terr, "territoryid", day)
        change = pd.concat([r["modifieddate"], r.index.to_series().map(p["modifieddate"])],
                           axis=1).max(axis=1)
        for rid in change[change > mark].index:
            row = r.loc[rid]
            if _none(row["jobtitle"]) is None:
                continue
            tid = _none(row["territoryid"])
            tr = t.loc[tid] if tid is not None and tid in t.index else None
            history.setdefault(rid, []).append({
                "valid_from_run": day.date(),
                "full_name": _full_name(p.loc[rid]["firstname"], p.loc[rid]["lastname"]),
                "job_title": row["jobtitle"],
                "territory": _none(tr["name"]) if tr is not None else None,
                "quota": _none(row["salesquota"]), "bonus": row["bonus"],
            })
        mark = max(mark, change.max())
    want = sorted((r["key"], r["valid_from_run"], r["valid_to"], r["is_current"], r["full_name"],
                   r["job_title"], r["territory"], r["quota"], r["bonus"]) for r in _close(history))
    got = _spark_rows(jobs.salesperson_history_replay(spark, data_dir("sf0.001")),
                      ["salesperson_id", "valid_from", "valid_to", "is_current", "full_name",
                       "job_title", "territory", "annual_quota", "bonus"])
    assert got == want


@pytest.fixture(autouse=True)
def _quiet_pandas():
    with pd.option_context("mode.chained_assignment", None):
        yield


def test_fact_history_of_a_single_run_equals_the_full_load(spark):
    """With one run day the replayed fact is exactly the fact of one full refresh at that time."""
    from starloom.plans.history import fact_history
    from starloom.sources.landed import read_sources

    location = data_dir("sf0.01")
    single = fact_history(read_sources(spark, location), LAST.date(), LAST.date()).drop(
        "loaded_at", "updated_at")
    full = jobs.sales_fact_load(spark, location)
    assert single.count() == full.count()
    assert single.exceptAll(full).count() == 0


def test_fact_history_of_two_runs_equals_the_incremental_refresh(spark):
    """Derived from change days, two runs give the fact that two real incremental refreshes store."""
    from starloom.plans.history import fact_history
    from starloom.sources.landed import read_sources

    location = data_dir("sf0.01")
    runs = [jobs.FIRST_RUN_TIME.date(), jobs.REPORT_TIME.date()]
    derived = fact_history(read_sources(spark, location), runs[0], runs[1], runs=runs)
    stored = jobs.incremental_warehouse_refresh(spark, location)
    assert derived.count() == stored.count()
    assert derived.exceptAll(stored.select(*derived.columns)).count() == 0


def test_fact_history_reads_the_order_logs_once(spark):
    """Both order logs grow with every sale, so years of runs must not read and shuffle them again and again."""
    from starloom.plans.history import fact_history
    from starloom.sources.landed import read_sources

    replayed = fact_history(read_sources(spark, data_dir("sf0.001")), FIRST.date(), LAST.date())
    scans = [line for line in replayed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line]
    assert sum("salesorderdetailid#" in line for line in scans) == 1
    assert sum("subtotal#" in line for line in scans) == 1
