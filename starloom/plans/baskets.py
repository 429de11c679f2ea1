"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of a basket whose pairs are formed together; larger baskets are dealt to several tasks.
BLOCK = 128


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance.

    Equal baskets are counted first, so the many orders with the same few products
    form their pairs once.  A basket is cut into blocks, and every two blocks are
    paired apart, so a very large order does not hold up one task.
    """
    bought = fact.join(products.select("product_key", "product_id"), "product_key")
    baskets = (bought.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("basket") - 1) / BLOCK).cast("int")),
                         lambda k: F.slice("basket", k * BLOCK + 1, BLOCK))
    first = baskets.select("orders", blocks.alias("blocks")).select("orders", "blocks", F.posexplode("blocks").alias("at", "left"))
    both = (first.select("orders", "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
            .repartition("left", "right"))
    pairs = (both.select("orders", F.explode("left").alias("product_a"), "right")
             .select("orders", "product_a", F.explode("right").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_both")))
    single = (baskets.select("orders", F.explode("basket").alias("product_id"))
              .groupBy("product_id").agg(F.sum("orders").alias("orders")))
    total = baskets.agg(F.sum("orders").alias("total"))
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))
