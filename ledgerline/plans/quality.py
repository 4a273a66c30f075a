"""Data-quality counts of the order warehouse's sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import warehouse as W


def count_checks(df: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``(check_name, checked, failed)`` for checks of one table, counted together in a single pass.

    Each check is a pair of conditions: which rows it looks at, and which of these fail.
    """
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint")
    totals = df.agg(*[F.struct(F.lit(name).alias("check_name"), count(looks).alias("checked"),
                               count(looks & F.coalesce(fails, F.lit(False))).alias("failed")).alias(name)
                      for name, (looks, fails) in checks.items()])
    return totals.select(F.inline(F.array(*checks)))


def audit_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """How many source rows break each rule of the order warehouse, one row per rule.

    ``purchase_date``, ``no_payment``, ``no_items``, ``no_review`` and ``value_mismatch`` (paid and ordered
    values differ by more than half a cent) look at order facts; ``status`` and ``delivery_date`` (of orders
    marked as delivered) at orders; ``payment_type`` at payments; ``orphan_item``, ``unknown_product`` and
    ``unknown_seller`` at items; ``category`` (no English name) at products.
    """
    s, every = sources, F.lit(True)
    facts = W.fact_orders(s["shop_orders"], s["order_payments"], s["order_items"], s["order_reviews"], None)
    value = lambda c: F.coalesce(c, F.lit(0.0))
    items = s["order_items"].select("order_id", "product_id", "seller_id")
    for key, table in (("order_id", "shop_orders"), ("product_id", "products"), ("seller_id", "sellers")):
        items = items.join(s[table].select(key).distinct().withColumn(f"has_{key}", F.lit(True)), key, "left")
    none = lambda c: F.col(c).isNull()
    named = W.product_rows(s["products"], s["category_names"])
    return reduce(DataFrame.unionByName, [
        count_checks(facts, {
            "purchase_date": (every, F.col("purchase_date_sk") == -1),
            "no_payment": (every, F.col("num_payment_methods") == 0),
            "no_items": (every, F.col("num_items") == 0),
            "no_review": (every, F.col("has_review") == 0),
            "value_mismatch": (every, F.abs(value("total_payment_value") - value("total_order_value")) > 0.005)}),
        count_checks(s["shop_orders"], {
            "status": (every, ~F.coalesce(F.col("order_status").isin(*W.STATUS_KEY), F.lit(False))),
            "delivery_date": (F.col("order_status") == "delivered", W.date_key("order_delivered_customer_date") == -1)}),
        count_checks(s["order_payments"], {
            "payment_type": (every, ~F.coalesce(F.col("payment_type").isin(*W.PAYMENT_KEY), F.lit(False)))}),
        count_checks(items, {"orphan_item": (every, none("has_order_id")), "unknown_product": (every, none("has_product_id")),
                             "unknown_seller": (every, none("has_seller_id"))}),
        count_checks(named, {"category": (every, none("product_category_name_english"))})])


def run_warehouse_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_sources(W.load_sources(spark, root))
