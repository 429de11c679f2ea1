"""Versions in force on a day, broken discount rules and growth effects on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from pyspark.sql import functions as F

from starloom.operators.versions import with_version_in_force
from starloom.plans.growth import revenue_growth_drivers
from starloom.plans.sale_terms import broken_discount_rules


def test_the_version_of_the_midnight_counts_or_else_the_first(spark):
    log = [(1, datetime(2024, 3, 1), "a"), (1, datetime(2024, 3, 1, 8), "b"), (1, datetime(2024, 3, 1, 9), None),
           (1, datetime(2024, 3, 5), "d"), (1, datetime(2024, 3, 5), "d"), (2, datetime(2024, 3, 1, 7), "first"),
           (2, datetime(2024, 3, 1, 9), "second"), (None, datetime(2020, 1, 1), "no key")]
    asked = {(1, date(2024, 2, 1)): "a", (1, date(2024, 3, 1)): "a", (1, date(2024, 3, 2)): None, (1, date(2024, 3, 5)): "d",
             (1, date(2025, 1, 1)): "d", (2, date(2024, 3, 1)): "first", (2, date(2024, 3, 2)): "second"}
    rows = [(i, key, day) for i, (key, day) in enumerate([*asked, *asked, (3, date(2024, 3, 1)), (None, date(2024, 3, 1))])]
    got = with_version_in_force(spark.createDataFrame(rows, "line int, id int, day date"), "day", "id", spark.createDataFrame(
        log, "id int, modifieddate timestamp_ntz, v string"), "id", ["v"], "version").collect()
    assert len(got) == len(rows)
    for row in got:
        known = (row["id"], row["day"]) in asked
        assert (row["version"] is not None) == known and (not known or row["version"]["v"] == asked[row["id"], row["day"]]), row


def test_every_broken_rule_of_an_offer_is_named(spark):
    offers = [(1, datetime(2024, 1, 1), datetime(2024, 1, 31), 2, 10, Decimal("0.1"), datetime(2023, 1, 1)),
              (2, datetime(2024, 1, 1), None, 0, None, Decimal("0.2"), datetime(2023, 1, 1))]
    sales = [(1, date(2024, 1, 1), 1, 2, "0.1", None), (2, date(2024, 1, 31), 1, 10, "0.1", None), (3, date(2024, 2, 1), 1, 11, "0.3",
             "period,quantity,rate"), (4, date(2023, 12, 31), 1, 1, "0.1", "period,quantity"), (5, date(2030, 1, 1), 2, 999, "0.2", None),
             (6, date(2024, 1, 1), None, 5, "0.1", "unknown_offer"), (7, date(2024, 1, 1), 1, 99, "0", None)]
    fact = spark.createDataFrame([(i, day, offer, n, Decimal(rate), Decimal(10), Decimal(9)) for i, day, offer, n, rate, _ in sales],
                                 "line_id long, order_date date, promotion_id long, quantity int, discount_rate decimal(19,4), "
                                 "gross_revenue decimal(19,4), net_revenue decimal(19,4)")
    lines = spark.createDataFrame([(i, offer or 77, datetime(2024, 1, 1)) for i, _, offer, *_ in sales],
                                  "salesorderdetailid long, specialofferid long, modifieddate timestamp_ntz")
    log = spark.createDataFrame(offers, "specialofferid long, startdate timestamp_ntz, enddate timestamp_ntz, minqty int, maxqty int, "
                                        "discountpct decimal(5,4), modifieddate timestamp_ntz")
    got = {r["line_id"]: (r["offer_id"], r["broken"], r["discount_given"]) for r in broken_discount_rules(fact, lines, log).collect()}
    assert got == {i: (offer or 77, broken, Decimal(1)) for i, _, offer, _, _, broken in sales if broken}


def _cents(value: Fraction) -> Decimal:
    with localcontext() as exact:
        exact.prec = 60
        return (Decimal(abs(value).numerator) / abs(value).denominator).quantize(Decimal("0.01"), ROUND_HALF_UP).copy_sign(
            Decimal(value.numerator))


def test_growth_effects_are_rounded_once_and_add_up_at_any_size(spark):
    # Year, product, net, gross, quantity; 2022 has no sales at all.  Product 4 has the revenue of a very large company.
    sales = [(2021, 1, "90", "100", 3), (2023, 1, "100", "130", 7), (2021, 2, "5", "5", 1), (2023, 3, "7.005", "8", 2),
             (2021, 4, "812345678901.2345", "923456789012.3456", 2_000_000_011), (2023, 4, "799999999999.9999", "812345678901.1111", 1_900_000_007),
             (2021, 5, "1", "1", 2), (2023, 5, "0.99", "1.01", 2), (2024, 1, "0", "50", 4), (2024, 3, "3", "8", 1)]
    lines = [(p, y, Decimal(n), Decimal(g), q) for y, p, n, g, q in sales]
    fact = spark.createDataFrame(lines, "product_key long, date_key long, net_revenue decimal(19,4), gross_revenue decimal(19,4), quantity int")
    products = spark.range(1, 6).select(F.col("id").alias("product_key"), F.col("id").alias("product_id"))
    dates = spark.range(2021, 2025).select(F.col("id").alias("date_key"), F.col("id").cast("int").alias("year"))
    got = {(r["year"], r["product_id"]): r for r in revenue_growth_drivers(fact, products, dates).collect()}
    figures = {(y, p): (Fraction(n), Fraction(g), Fraction(q)) for y, p, n, g, q in sales}
    expected = {(year, p) for year, previous in ((2023, 2021), (2024, 2023)) for y, p in figures if y in (year, previous)}
    assert got.keys() == expected
    for (year, product), row in got.items():
        n, g, q = figures.get((year, product), (Fraction(0),) * 3)
        n0, g0, q0 = figures.get((2021 if year == 2023 else 2023, product), (Fraction(0),) * 3)
        effects = ((q / q0 - 1) * n0, (g - g0 * q / q0) * n0 / g0, n - g * n0 / g0, Fraction(0)) if min(g, q, g0, q0) > 0 else (
            Fraction(0), Fraction(0), Fraction(0), n - n0)
        assert sum(effects) == n - n0 == Fraction(row["change"])
        assert tuple(row)[3:] == tuple(map(_cents, effects)), row
