"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import _materialized, assign_keys
from ledgerline.operators.similarity_index import build_index, search_index
from ledgerline.session import job_folder

#: Products of one buyer up to which all pairs of them are counted.
MANY = 200


def live_purchases(orders: DataFrame, items: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``(product_id, buyer)`` of every item in an order that was not canceled, once each."""
    live = orders.where(~F.col("order_status").eqNullSafe("canceled")).select("order_id", "customer_id")
    buyers = shoppers.select("customer_id", F.col("customer_unique_id").alias("buyer"))
    return items.select("order_id", "product_id").join(live, "order_id").join(buyers, "customer_id") \
        .select("product_id", "buyer").where(F.col("product_id").isNotNull() & F.col("buyer").isNotNull()).distinct()


def also_bought(purchases: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products whose buyers overlap most with those of each product.

    The score is the cosine of the two sets of buyers; equal scores go by ascending product_id, and products
    without a common buyer are left out.  Pairs of products are counted buyer by buyer.  Products of somebody who
    bought more than ``MANY`` of them are looked up in an index by buyer instead, those with few purchases first,
    so such a buyer does not make a pair of all products.
    """
    purchases = _materialized(purchases, "purchases")
    many = purchases.groupBy("buyer").count().where(F.col("count") > MANY)
    looked_up = _materialized(purchases.join(many, "buyer", "left_semi").select("product_id").distinct(), "looked_up")
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    others = purchases.withColumnRenamed("product_id", "also_bought_id")
    shared = purchases.join(looked_up, "product_id", "left_anti").join(others, "buyer") \
        .where(F.col("product_id") != F.col("also_bought_id")) \
        .groupBy("product_id", "also_bought_id").agg(F.count(F.lit(1)).alias("shared_buyers"))
    # One division of whole numbers orders a product's matches as the score does and keeps equal scores equal
    weight = F.col("shared_buyers") * F.col("shared_buyers") / F.col("other_n")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("weight"), "also_bought_id"))
    best = shared.join(buyers.select(F.col("product_id").alias("also_bought_id"), F.col("n").alias("other_n")),
                       "also_bought_id").withColumn("weight", weight).withColumn("rank", place) \
        .where(F.col("rank") <= n).join(buyers, "product_id") \
        .select("product_id", "rank", "also_bought_id", "shared_buyers",
                (F.col("shared_buyers") / F.sqrt(F.col("n") * F.col("other_n"))).alias("score"))
    return best if looked_up.isEmpty() else best.unionByName(_looked_up(purchases, looked_up, n))


def _looked_up(purchases: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """``also_bought`` for the ``chosen`` products, by searches in an index."""
    folder = job_folder(purchases.sparkSession, "also_bought")
    products = _materialized(assign_keys(purchases.select("product_id").distinct(), "doc_id", ["product_id"])
                             .select("doc_id", "product_id"), "products")
    buyers = purchases.join(products, "product_id").select("product_id", "doc_id", F.array("buyer").alias("tokens"))
    queries = buyers.join(chosen, "product_id", "left_semi")
    # A product is among its own best matches, unless n + 1 others have exactly its buyers
    found = search_index(build_index(buyers, f"{folder}/index"), queries, n + 1) \
        .where((F.col("query_id") != F.col("doc_id")) & (F.col("shared") > 0))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
    best = found.withColumn("rank", place).where(F.col("rank") <= n)
    return best.join(products.select(F.col("doc_id").alias("query_id"), "product_id"), "query_id") \
        .join(products.select("doc_id", F.col("product_id").alias("also_bought_id")), "doc_id") \
        .select("product_id", "rank", "also_bought_id", F.col("shared").alias("shared_buyers"), "score")
