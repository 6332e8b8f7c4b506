"""Products bought together in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import valid_sales

BLOCK = 500  # products of one order that a task pairs with as many others


def product_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """``order_id``, ``product_a`` and ``product_b`` (the greater) for every pair of products in
    an order; ``lines`` holds each product of an order once.

    The products of a large order are dealt into blocks, and each pair of blocks is a join key
    of its own, so the pairs of one huge order spread over many tasks. An order of up to
    ``block`` products has one block, and none of its rows is copied.
    """
    sizes = lines.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (lines.join(sizes, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), others.alias("block_b"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("own").alias("block_b"), others.alias("block_a"))
    return a.join(b, ["order_id", "block_a", "block_b"]).where("product_a < product_b").select("order_id", "product_a", "product_b")


def products_bought_together(fact: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products sold in the same valid order: orders with both, orders with each,
    and lift, how many times more often they meet than if orders held them by chance."""
    lines = valid_sales(fact).where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct().checkpoint()
    orders = lines.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda x: per_product.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
    pairs = product_pairs(lines, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    lift = F.col("orders_together") * F.col("n").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(F.broadcast(orders))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
