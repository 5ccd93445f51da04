"""Products that customers order together, for bundles and cross-selling through partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.sources.tables import Inputs


def product_baskets(lines: DataFrame) -> DataFrame:
    """(products, orders): every set of products that corporate orders hold, sorted, and
    the number of orders that hold exactly this set."""
    sold = lines.filter((F.col("corporate_flag") == "Y") & (F.col("quantity") > 0) & F.col("product_number").isNotNull())
    return (sold.groupBy("order_number").agg(F.array_sort(F.collect_set("product_number")).alias("products"))
            .groupBy("products").agg(F.count(F.lit(1)).alias("orders")))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products with the orders that hold both, and their lift: how many times more
    often they meet than if each were ordered regardless of the other.

    Orders with the same products are paired off once and counted by weight, so the
    pairs grow with the variety of orders, not with their number."""
    baskets = product_baskets(lines)
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(
        F.sum("orders").alias("orders"))
    total = baskets.agg(F.sum("orders").alias("all_orders"))
    first = baskets.filter(F.size("products") > 1).select(
        F.posexplode("products").alias("position", "product_a"), "products", "orders")
    pairs = (first.select("product_a", F.explode(F.slice("products", F.col("position") + 2, F.size("products")))
                          .alias("product_b"), "orders")
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a")
            .join(single.toDF("product_b", "orders_b"), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("all_orders")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products over the whole booking history."""
    return bought_together(Inputs(spark, data_dir).booking_lines)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_number, product_number AS product FROM booking_lines
              WHERE corporate_flag = 'Y' AND quantity > 0 AND product_number IS NOT NULL),
single AS (SELECT product, count(*) AS orders FROM held GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_number = b.order_number AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN single a ON product_a = a.product JOIN single b ON product_b = b.product"""
