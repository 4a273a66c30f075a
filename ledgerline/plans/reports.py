"""Analytical reports over the order star schema.

Each report takes the warehouse tables as a dict (``fact_orders``,
``fact_order_items`` and the dimensions it needs) and returns a DataFrame.
"Live" means the mapped status is not canceled; "completed" means it is
delivered.  Calendar attributes come straight from the date keys
(``calendar_of_key``), which is what a join to ``dim_date`` on its key would
return, without the join.  Thresholds and limits are parameters.

Every report aggregates first and sorts only the aggregated rows; top-k
reports use ``orderBy().limit()``, planned as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_of_key
from ledgerline.functions.values import band, round_half_up
from ledgerline.operators.relational import period_growth, top_k
from ledgerline.plans.warehouse import CANCELED_SK, DELIVERED_SK, PAYMENT_TYPES, PAYMENT_KEY


# Money is summed and averaged as decimals, so totals do not depend on the
# order in which partial sums are combined and rounding of exact halves is
# exact; results are returned as doubles.
MONEY = "decimal(28,8)"


def _m(c: str) -> F.Column:
    return F.col(c).cast(MONEY)


def _live(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_status_sk") != CANCELED_SK)


def _completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_status_sk") == DELIVERED_SK)


def _join_dim(facts: DataFrame, dim: DataFrame, sk: str, natural: str, cols: list[str]) -> DataFrame:
    """Inner join of a fact to a dimension: on the natural key when both carry it, else on the surrogate key."""
    key = natural if natural in facts.columns and natural in dim.columns else sk
    return facts.join(dim.select(key, *[c for c in cols if c != key]), key, "inner")


def _with_customer(facts: DataFrame, dim_customer: DataFrame, cols: list[str]) -> DataFrame:
    return _join_dim(facts, dim_customer, "customer_sk", "customer_id", cols)


def monthly_sales(wh: dict) -> DataFrame:
    cal = calendar_of_key("purchase_date_sk")
    f = _live(wh["fact_orders"]).select(
        cal["year"].alias("year"), cal["month"].alias("month"), cal["month_name"].alias("month_name"),
        "total_payment_value", "num_items")
    return (f.groupBy("year", "month", "month_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(_m("total_payment_value")).cast("double").alias("total_revenue"),
                 round_half_up(F.avg(_m("total_payment_value")), 2).alias("avg_order_value"),
                 F.sum("num_items").cast("bigint").alias("total_items_sold"))
            .orderBy("year", "month"))


def quarterly_growth(wh: dict) -> DataFrame:
    cal = calendar_of_key("purchase_date_sk")
    f = _live(wh["fact_orders"]).select(cal["year"].alias("year"), cal["quarter"].alias("quarter"),
                                        "total_payment_value")
    agg = f.groupBy("year", "quarter").agg(F.sum(_m("total_payment_value")).alias("_rev"))
    grown = period_growth(agg, ["year", "quarter"], "_rev", 1)
    return grown.select("year", "quarter", round_half_up("_rev", 2).alias("revenue"), "growth_pct") \
        .orderBy("year", "quarter")


def weekend_sales(wh: dict) -> DataFrame:
    cal = calendar_of_key("purchase_date_sk")
    f = _live(wh["fact_orders"]).select(
        F.when(cal["is_weekend"] == 1, "Weekend").otherwise("Weekday").alias("day_type"),
        "total_payment_value")
    return (f.groupBy("day_type")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 round_half_up(F.sum(_m("total_payment_value")), 2).alias("total_revenue"),
                 round_half_up(F.avg(_m("total_payment_value")), 2).alias("avg_order_value"))
            .orderBy("day_type"))


def top_customers(wh: dict, k: int = 20) -> DataFrame:
    keys = ["customer_unique_id", "customer_city", "customer_state"]
    f = _with_customer(_live(wh["fact_orders"]), wh["dim_customer"], keys)
    agg = f.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum(_m("total_payment_value")).alias("_spent"),
        round_half_up(F.avg("review_score"), 1).alias("avg_review_score"))
    best = top_k(agg, [F.desc_nulls_last("_spent")] + [F.asc(c) for c in keys], k)
    return best.select(*keys, "num_orders", round_half_up("_spent", 2).alias("total_spent"),
                       "avg_review_score").orderBy(F.desc_nulls_last("total_spent"), *keys)


def customer_retention(wh: dict) -> DataFrame:
    """Who orders again: per month of a person's first order and months since, persons, orders and revenue."""
    f = _with_customer(_live(wh["fact_orders"]), wh["dim_customer"], ["customer_unique_id"])
    day = F.try_to_date(F.col("purchase_date_sk").cast("string"), "yyyyMMdd")
    months = (f.withColumn("month", F.trunc(day, "month")).where(F.col("month").isNotNull())
              .groupBy("customer_unique_id", "month")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(_m("total_payment_value")).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohorts = (months.withColumn("cohort_month", first)
               .withColumn("months_later", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "months_later")
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("total_orders"),
                    round_half_up(F.coalesce(F.sum("revenue"), F.lit(0)), 2).alias("total_revenue")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    share = (100 * F.col("active_customers")).cast("decimal(24,0)") / F.col("cohort_size").cast("decimal(20,0)")
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers", "total_orders", "total_revenue",
        round_half_up(share, 1).alias("retention_pct"))


def customer_tiers(wh: dict, high: float = 1000.0, medium: float = 300.0) -> DataFrame:
    f = _with_customer(_live(wh["fact_orders"]), wh["dim_customer"], ["customer_unique_id"])
    spend = f.groupBy("customer_unique_id").agg(F.sum(_m("total_payment_value")).alias("spend"))
    tier = F.coalesce(band("spend", [high, medium], ["High Value", "Medium Value"], "Low Value"),
                      F.lit("Low Value"))
    return (spend.select(tier.alias("customer_tier"), "spend")
            .groupBy("customer_tier")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 round_half_up(F.avg("spend"), 2).alias("avg_spending"),
                 round_half_up(F.sum("spend"), 2).alias("tier_total_revenue"))
            .orderBy(F.desc_nulls_last("avg_spending")))


def revenue_by_state(wh: dict) -> DataFrame:
    f = _with_customer(_live(wh["fact_orders"]), wh["dim_customer"], ["customer_state"])
    return (f.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(_m("total_payment_value")).alias("_rev"),
                 round_half_up(F.avg(_m("total_payment_value")), 2).alias("avg_order_value"))
            .orderBy(F.desc_nulls_last("_rev"), "customer_state")
            .select("customer_state", "total_orders", round_half_up("_rev", 2).alias("total_revenue"),
                    "avg_order_value"))


def late_delivery_by_state(wh: dict, min_orders: int = 50) -> DataFrame:
    f = _with_customer(_completed(wh["fact_orders"]), wh["dim_customer"], ["customer_state"])
    agg = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("is_late_delivery").cast("bigint").alias("late_deliveries"),
        round_half_up(F.avg("shipping_days"), 1).alias("avg_shipping_days"),
        round_half_up(F.avg("review_score"), 2).alias("avg_review_score"))
    return (agg.where(F.col("total_orders") >= min_orders)
            .select("customer_state", "total_orders", "late_deliveries",
                    round_half_up(F.col("late_deliveries") * 100.0 / F.col("total_orders"), 1).alias("late_pct"),
                    "avg_shipping_days", "avg_review_score")
            .orderBy(F.desc("late_pct"), "customer_state"))


def lateness_vs_reviews(wh: dict) -> DataFrame:
    f = _completed(wh["fact_orders"]).where(F.col("has_review") == 1)
    return (f.select(F.when(F.col("is_late_delivery") == 1, "Late").otherwise("On Time").alias("delivery_status"),
                     "review_score", "shipping_days")
            .groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 round_half_up(F.avg("review_score"), 2).alias("avg_review_score"),
                 round_half_up(F.avg("shipping_days"), 1).alias("avg_shipping_days"))
            .orderBy("delivery_status"))


def delivery_by_seller_state(wh: dict) -> DataFrame:
    items = _join_dim(wh["fact_order_items"], wh["dim_seller"], "seller_sk", "seller_id", ["seller_state"]) \
        .select("order_id", "seller_state")
    orders = _completed(wh["fact_orders"]).select("order_id", "shipping_days", "review_score")
    f = items.join(orders, "order_id", "inner")
    return (f.groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("total_items"),
                 F.avg("shipping_days").alias("_days"),
                 round_half_up(F.avg("review_score"), 2).alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("_days"), "seller_state")
            .select("seller_state", "total_items", round_half_up("_days", 1).alias("avg_shipping_days"),
                    "avg_review_score"))


def _live_items_with_category(wh: dict) -> DataFrame:
    items = _live(wh["fact_order_items"])
    cats = wh["dim_product"].where(F.col("product_category_name_english").isNotNull())
    return _join_dim(items, cats, "product_sk", "product_id", ["product_category_name_english"])


def top_categories(wh: dict, k: int = 15) -> DataFrame:
    agg = _live_items_with_category(wh).groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum(_m("price")).alias("_rev"),
        round_half_up(F.avg(_m("price")), 2).alias("avg_price"),
        round_half_up(F.sum(_m("freight_value")), 2).alias("total_freight"))
    best = top_k(agg, [F.desc_nulls_last("_rev"), F.asc("product_category_name_english")], k)
    return best.select("product_category_name_english", "items_sold",
                       round_half_up("_rev", 2).alias("total_revenue"), "avg_price", "total_freight") \
        .orderBy(F.desc("total_revenue"), "product_category_name_english")


def top_sellers(wh: dict, k: int = 10) -> DataFrame:
    items = _join_dim(_live(wh["fact_order_items"]), wh["dim_seller"], "seller_sk", "seller_id",
                      ["seller_id", "seller_city", "seller_state"])
    keys = ["seller_id", "seller_city", "seller_state"]
    agg = items.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum(_m("price")).alias("_rev"),
        round_half_up(F.avg(_m("price")), 2).alias("avg_item_price"))
    best = top_k(agg, [F.desc_nulls_last("_rev"), F.asc("seller_id")], k)
    return best.select(*keys, "items_sold", round_half_up("_rev", 2).alias("total_revenue"), "avg_item_price") \
        .orderBy(F.desc("total_revenue"), "seller_id")


def worst_reviewed_categories(wh: dict, min_items: int = 100, k: int = 15) -> DataFrame:
    items = _live_items_with_category(wh).select("order_id", "product_category_name_english", "price")
    reviewed = wh["fact_orders"].where(F.col("has_review") == 1).select("order_id", "review_score", "shipping_days")
    f = items.join(reviewed, "order_id", "inner")
    agg = f.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items_sold"),
        round_half_up(F.sum(_m("price")), 2).alias("total_revenue"),
        F.avg("review_score").alias("_score"),
        round_half_up(F.avg("shipping_days"), 1).alias("avg_shipping_days"))
    worst = top_k(agg.where(F.col("items_sold") >= min_items),
                  [F.asc_nulls_last("_score"), F.asc("product_category_name_english")], k)
    return worst.select("product_category_name_english", "items_sold", "total_revenue",
                        round_half_up("_score", 2).alias("avg_review_score"), "avg_shipping_days") \
        .orderBy("avg_review_score", "product_category_name_english")


def payment_mix(wh: dict) -> DataFrame:
    pairs = []
    for name, desc in PAYMENT_TYPES:
        pairs += [F.lit(PAYMENT_KEY[name]), F.lit(desc)]
    description = F.try_element_at(F.create_map(*pairs), F.col("primary_payment_type_sk"))
    f = _live(wh["fact_orders"]).select(description.alias("payment_type_description"),
                                        "total_payment_value", "max_installments")
    return (f.groupBy("payment_type_description")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(_m("total_payment_value")).alias("_rev"),
                 round_half_up(F.avg(_m("total_payment_value")), 2).alias("avg_order_value"),
                 round_half_up(F.avg("max_installments"), 1).alias("avg_max_installments"))
            .orderBy(F.desc_nulls_last("_rev"), "payment_type_description")
            .select("payment_type_description", "total_orders", round_half_up("_rev", 2).alias("total_revenue"),
                    "avg_order_value", "avg_max_installments"))


def seller_delivery_trend(wh: dict) -> DataFrame:
    """Per seller state and purchase month: delivered items, late items and the late share.

    Items of completed orders with a known seller, as in
    ``delivery_by_seller_state``, split by the order's purchase year and
    month (an invalid purchase date forms year 0, month 0).  late_pct is
    late_items * 100 / total_items, rounded half away from zero to 1 place.
    """
    items = _join_dim(wh["fact_order_items"], wh["dim_seller"], "seller_sk", "seller_id", ["seller_state"]) \
        .select("order_id", "seller_state")
    cal = calendar_of_key("purchase_date_sk")
    orders = _completed(wh["fact_orders"]).select("order_id", "is_late_delivery", cal["year"].alias("year"),
                                                  cal["month"].alias("month"))
    agg = items.join(orders, "order_id", "inner").groupBy("seller_state", "year", "month").agg(
        F.count(F.lit(1)).alias("total_items"), F.sum("is_late_delivery").cast("bigint").alias("late_items"))
    return agg.select("seller_state", "year", "month", "total_items", "late_items",
                      round_half_up(F.col("late_items") * 100.0 / F.col("total_items"), 1).alias("late_pct")) \
        .orderBy("seller_state", "year", "month")


REPORTS = {
    "monthly_sales": monthly_sales,
    "quarterly_growth": quarterly_growth,
    "weekend_sales": weekend_sales,
    "top_customers": top_customers,
    "customer_tiers": customer_tiers,
    "revenue_by_state": revenue_by_state,
    "late_delivery_by_state": late_delivery_by_state,
    "lateness_vs_reviews": lateness_vs_reviews,
    "delivery_by_seller_state": delivery_by_seller_state,
    "top_categories": top_categories,
    "top_sellers": top_sellers,
    "worst_reviewed_categories": worst_reviewed_categories,
    "payment_mix": payment_mix,
    "seller_delivery_trend": seller_delivery_trend,
}


def export_reports_csv(wh: dict, out_root: str) -> DataFrame:
    """Write every report as CSV with a header under ``out_root/<report>``.

    Returns one row per report with its folder and row count (counted from
    the written files).
    """
    spark = wh["fact_orders"].sparkSession
    rows = []
    for name, fn in REPORTS.items():
        path = f"{out_root.rstrip('/')}/{name}"
        fn(wh).coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
        rows.append(spark.read.option("header", True).csv(path)
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("report_name"), F.lit(path).alias("path"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
