"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that a task pairs with all others of that order.
BLOCK = 200


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Per pair of products that share an order: the orders with both and with either, and lift.

    ``lift`` is how many times more often the two meet than if orders picked products
    independently. Orders without number are left out, and repeated lines count once.

    An order with n products has n * (n - 1) / 2 pairs. Those of a large order are spread
    over tasks: its products are dealt into blocks, and each block meets a copy of the order.
    """
    items = clean.filter("order_id is not null").select("order_id", "product").distinct()
    orders = items.select("order_id").distinct().count()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    sized = items.join(sizes, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    one = sized.select("order_id", F.pmod(F.xxhash64("product"), "blocks").cast("int").alias("block"),
                       F.col("product").alias("product_a"))
    other = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("product").alias("product_b"))
    pairs = (one.join(other, ["order_id", "block"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counts = items.groupBy("product").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
