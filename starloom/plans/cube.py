"""Sales figures precomputed for every combination of calendar, product and territory levels."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.schemas import struct_type
from starloom.sources.files import written

# The columns of each hierarchy, coarsest first, with the names of their levels.
TIME_LEVELS = {"year": "year", "quarter": "quarter", "month": "month"}
PRODUCT_LEVELS = {"category": "category", "subcategory": "subcategory"}
TERRITORY_LEVELS = {"region": "region", "country": "country", "territory_name": "territory"}

CUBE = "sales_cube"
CUBE_COLUMNS = [
    ("time_level", "string"), ("product_level", "string"), ("territory_level", "string"),
    ("year", "int"), ("quarter", "int"), ("month", "int"), ("category", "string"), ("subcategory", "string"),
    ("region", "string"), ("country", "string"), ("territory_name", "string"),
    ("orders", "bigint"), ("quantity", "bigint"), ("revenue", "decimal(38,4)"), ("profit", "decimal(38,4)"),
]
CUBE_SCHEMA = struct_type(CUBE_COLUMNS)


def _numbered(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """A dimension's keys and level columns, with the number of each level's group from 1 as ``<column>_no``.

    One more row without a key or names, whose groups all have number 1, stands for facts without a link.
    """
    rows = rows.select(key, *columns)
    names = list(columns)
    numbers = {f"{c}_no": F.dense_rank().over(Window.orderBy(*names[:depth])) for depth, c in enumerate(names, 1)}
    unlinked = rows.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    return written(rows.unionByName(unlinked).withColumns(numbers), "levels")


def sales_cube(fact: DataFrame, dates: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """Orders, quantity, revenue and profit for all 48 combinations of levels.

    Sums of a coarse level add up from the finest groups, of which there are few.
    Distinct orders do not, so each order is brought together once, as the numbers
    of its finest groups.  From these follow the numbers of all groups that it
    belongs to, each of which is then counted once.  Facts without a territory
    count in groups with null names.
    """
    hierarchies = [("date_key", TIME_LEVELS, dates), ("product_key", PRODUCT_LEVELS, products),
                   ("territory_key", TERRITORY_LEVELS, territories)]
    numbered = [_numbered(rows, key, columns) for key, columns, rows in hierarchies]
    sizes = [rows.count() + 1 for rows in numbered]
    finest = [f"{list(columns)[-1]}_no" for _, columns, _ in hierarchies]
    cells = fact
    for (key, _, _), rows, leaf in zip(hierarchies, numbered, finest):
        cells = cells.join(rows.where(F.col(key).isNotNull()).select(key, leaf), key, "left" if key == "territory_key" else "inner")
    cells = cells.fillna(1, finest[2:])

    # A combination of levels has one number for each of its groups: the sum of a share from each hierarchy.
    shares, place = {}, 1
    for (_, columns, _), size in zip(hierarchies, sizes):
        for depth, c in enumerate(columns, 1):
            shares[c] = ((F.col(f"{c}_no").cast("bigint") * (len(columns) + 1) + depth) * F.lit(place)).alias(f"{c}_share")
        place *= size * (len(columns) + 1)

    def with_levels(rows: DataFrame, names: bool) -> DataFrame:
        for (_, columns, _), groups, leaf in zip(hierarchies, numbered, finest):
            rows = rows.join(groups.select(*(columns if names else []), leaf, *[shares[c] for c in columns]).distinct(), leaf)
        return rows

    def group_number(depths: tuple[int, ...], share: Callable[[str], Column]) -> Column:
        return sum((share(f"{list(columns)[depth - 1]}_share") for depth, (_, columns, _) in zip(depths, hierarchies) if depth),
                   F.lit(0).cast("bigint"))

    combinations = list(product(*[range(len(columns) + 1) for _, columns, _ in hierarchies]))
    of_orders = with_levels(cells.select("order_id", *finest).repartition("order_id").distinct(), names=False)
    orders = (of_orders.groupBy("order_id").agg(F.collect_list(F.struct(*[f"{c}_share" for c in shares])).alias("cells"))
              .select(F.explode(F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.array(
                  *[group_number(depths, lambda name: cell[name]) for depths in combinations]))))).alias("number"))
              .groupBy("number").agg(F.count(F.lit(1)).alias("orders")))

    def group(depths: tuple[int, ...]) -> Column:
        """The number, level names and columns of a group, null below its levels."""
        types = dict(CUBE_COLUMNS)
        names = [F.lit(["all", *columns.values()][depth]).alias(level)
                 for depth, (_, columns, _), level in zip(depths, hierarchies, ("time_level", "product_level", "territory_level"))]
        values = [(F.col(c) if k < depth else F.lit(None)).cast(types[c]).alias(c)
                  for depth, (_, columns, _) in zip(depths, hierarchies) for k, c in enumerate(columns)]
        return F.struct(group_number(depths, F.col).alias("number"), *names, *values)

    sums = cells.groupBy(*finest).agg(F.sum("quantity").alias("quantity"), F.sum("net_revenue").alias("revenue"),
                                      F.sum("gross_profit").alias("profit"))
    spread = (with_levels(sums, names=True)
              .select("quantity", "revenue", "profit", F.explode(F.array(*map(group, combinations))).alias("group"))
              .select("group.*", "quantity", "revenue", "profit")
              .groupBy("number", *[c for c, _ in CUBE_COLUMNS[:11]]).agg(*[F.sum(c).alias(c) for c in ("quantity", "revenue", "profit")]))
    return spread.join(orders, "number").select(*[F.col(c).cast(t).alias(c) for c, t in CUBE_COLUMNS])
