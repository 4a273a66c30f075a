"""Warehouse jobs over a folder of source tables (``<root>/<table>.parquet``).

Each ``run_*`` function takes a session and the source folder and returns a
DataFrame.  Report jobs assemble the facts they need as one lazy plan, so
Catalyst prunes every column the report does not read; the customer
dimension is only joined in when a report groups by customer attributes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.baskets import also_bought, live_purchases
from ledgerline.plans import reports as R
from ledgerline.plans import warehouse as W
from ledgerline.session import checkpoint_root, job_folder


def lazy_warehouse(spark: SparkSession, root: str, customers: bool = True, items: bool = True) -> dict:
    """Facts and dimension attributes for reports, as one lazy plan.

    Reports never output surrogate keys, so here facts keep their natural
    keys and join dimension attributes on them: the same rows as joining
    the stored dimensions on surrogate keys, without computing the keys.
    """
    s = W.load_sources(spark, root)
    wh = {"fact_orders": W.fact_orders(s["shop_orders"], s["order_payments"], s["order_items"],
                                       s["order_reviews"], None, natural_keys=True)}
    if customers:
        wh["dim_customer"] = s["shoppers"]
    if items:
        names = s["category_names"].groupBy("product_category_name").agg(
            F.min("product_category_name_english").alias("product_category_name_english"))
        wh["dim_product"] = s["products"].join(names, "product_category_name", "left")
        wh["dim_seller"] = s["sellers"]
        wh["fact_order_items"] = W.fact_order_items(s["order_items"], s["shop_orders"], None, None, None,
                                                    natural_keys=True)
    return wh


def run_dim_date(spark, root) -> DataFrame:
    s = W.load_sources(spark, root)
    return W.dim_date(s["shop_orders"], s["order_reviews"], s["order_items"])


def run_warehouse_date_bounds(spark, root) -> DataFrame:
    s = W.load_sources(spark, root)
    return W.date_bounds(s["shop_orders"], s["order_reviews"], s["order_items"])


def run_dim_customer(spark, root) -> DataFrame:
    return W.dim_customer(W.load_sources(spark, root)["shoppers"])


def run_dim_product(spark, root) -> DataFrame:
    s = W.load_sources(spark, root)
    return W.dim_product(s["products"], s["category_names"])


def run_dim_seller(spark, root) -> DataFrame:
    return W.dim_seller(W.load_sources(spark, root)["sellers"])


def run_fact_orders(spark, root) -> DataFrame:
    s = W.load_sources(spark, root)
    return W.fact_orders(s["shop_orders"], s["order_payments"], s["order_items"], s["order_reviews"],
                         W.dim_customer(s["shoppers"]))


def run_fact_order_items(spark, root) -> DataFrame:
    s = W.load_sources(spark, root)
    return W.fact_order_items(s["order_items"], s["shop_orders"], W.dim_customer(s["shoppers"]),
                              W.dim_product(s["products"], s["category_names"]), W.dim_seller(s["sellers"]))


def run_order_payment_rollup(spark, root) -> DataFrame:
    return W.payment_rollup(W.load_sources(spark, root)["order_payments"])


def run_order_item_rollup(spark, root) -> DataFrame:
    return W.item_rollup(W.load_sources(spark, root)["order_items"])


def run_primary_payment_type(spark, root) -> DataFrame:
    return W.primary_payment(W.load_sources(spark, root)["order_payments"])


def run_latest_review_per_order(spark, root) -> DataFrame:
    return W.latest_review(W.load_sources(spark, root)["order_reviews"])


def warehouse_root(spark) -> str:
    """The folder that holds all versions of the warehouse."""
    return f"{checkpoint_root(spark)}/order_warehouse"


def run_build_warehouse(spark, root) -> DataFrame:
    """Full refresh of the warehouse below the session's checkpoint root.

    Every run publishes a new version that replaces the earlier one for readers
    (``current_warehouse(spark, warehouse_root(spark))``).
    """
    return W.build_warehouse(spark, W.load_sources(spark, root), warehouse_root(spark), uuid.uuid4().hex)


def run_warehouse_csv_export(spark, root) -> DataFrame:
    """Build the warehouse, then export every report from the stored tables as CSV."""
    target = job_folder(spark, "warehouse")
    W.build_warehouse(spark, W.load_sources(spark, root), target, "v1")
    wh = W.current_warehouse(spark, target)
    return R.export_reports_csv(wh, f"{target}/reports_csv")


def run_monthly_sales(spark, root):
    return R.monthly_sales(lazy_warehouse(spark, root, customers=False, items=False))


def run_quarterly_growth(spark, root):
    return R.quarterly_growth(lazy_warehouse(spark, root, customers=False, items=False))


def run_weekend_sales(spark, root):
    return R.weekend_sales(lazy_warehouse(spark, root, customers=False, items=False))


def run_top_customers(spark, root):
    return R.top_customers(lazy_warehouse(spark, root, items=False))


def run_customer_tiers(spark, root):
    return R.customer_tiers(lazy_warehouse(spark, root, items=False))


def run_revenue_by_state(spark, root):
    return R.revenue_by_state(lazy_warehouse(spark, root, items=False))


def run_late_delivery_by_state(spark, root):
    return R.late_delivery_by_state(lazy_warehouse(spark, root, items=False))


def run_lateness_vs_reviews(spark, root):
    return R.lateness_vs_reviews(lazy_warehouse(spark, root, customers=False, items=False))


def run_delivery_by_seller_state(spark, root):
    return R.delivery_by_seller_state(lazy_warehouse(spark, root, customers=False))


def run_top_categories(spark, root):
    return R.top_categories(lazy_warehouse(spark, root, customers=False))


def run_top_sellers(spark, root):
    return R.top_sellers(lazy_warehouse(spark, root, customers=False))


def run_worst_reviewed_categories(spark, root):
    return R.worst_reviewed_categories(lazy_warehouse(spark, root, customers=False))


def run_payment_mix(spark, root):
    return R.payment_mix(lazy_warehouse(spark, root, customers=False, items=False))


def run_seller_delivery_trend(spark, root):
    return R.seller_delivery_trend(lazy_warehouse(spark, root, customers=False))


def run_customer_retention(spark, root) -> DataFrame:
    return R.customer_retention(lazy_warehouse(spark, root, items=False))


def run_products_also_bought(spark, root, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others whose buyers overlap most with its own."""
    s = W.load_sources(spark, root)
    return also_bought(live_purchases(s["shop_orders"], s["order_items"], s["shoppers"]), n)


def _built_table(spark, root, name: str) -> DataFrame:
    """A table as a full warehouse build writes it."""
    target = job_folder(spark, "warehouse")
    W.build_warehouse(spark, W.load_sources(spark, root), target, "v1")
    return W.current_warehouse(spark, target)[name]


def run_dim_payment_type(spark, root) -> DataFrame:
    return _built_table(spark, root, "dim_payment_type")


def run_dim_order_status(spark, root) -> DataFrame:
    return _built_table(spark, root, "dim_order_status")
