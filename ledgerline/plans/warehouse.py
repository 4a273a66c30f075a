"""Order star schema: six dimensions, two facts and a full-refresh build.

Grain and keys:

* ``fact_orders``: one row per order, with payment, item and review rollups
  pre-aggregated per ``order_id`` before joining, so nothing is double counted.
* ``fact_order_items``: one row per item row, orphan items kept.
* Dimensions get dense surrogate keys (``assign_keys``); the two fixed
  dimensions (payment types, order statuses) are literal rows and are
  resolved in the facts with literal maps, so they never need a join.

Scale notes: the three rollups and the keyed orders are all hash-partitioned
on ``order_id``, so the left joins that assemble ``fact_orders`` run without
further exchanges.  Customer, product and seller dimensions grow with the
data and are joined by sort-merge; adaptive execution turns a join into a
broadcast only when the materialised side is measured to be small, and splits
skewed partitions (a hot seller or product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_parts, date_key, days_between, is_late, month_bounds, valid_date
from ledgerline.operators.keys import assign_keys
from ledgerline.operators.relational import table_row_counts
from ledgerline.sources.tables import read_table

# Order statuses in key order (keys 1..8) with their descriptions.
ORDER_STATUSES = [
    ("delivered", "Order delivered to customer"),
    ("shipped", "Order shipped, in transit"),
    ("canceled", "Order was canceled"),
    ("unavailable", "Product unavailable"),
    ("invoiced", "Invoice generated"),
    ("processing", "Order is being processed"),
    ("created", "Order created"),
    ("approved", "Payment approved"),
]
# Payment types in key order (keys 1..5) with their descriptions.
PAYMENT_TYPES = [
    ("credit_card", "Credit Card"),
    ("boleto", "Boleto Bancario"),
    ("voucher", "Voucher"),
    ("debit_card", "Debit Card"),
    ("not_defined", "Not Defined"),
]

STATUS_KEY = {name: i + 1 for i, (name, _) in enumerate(ORDER_STATUSES)}
PAYMENT_KEY = {name: i + 1 for i, (name, _) in enumerate(PAYMENT_TYPES)}
DELIVERED_SK = STATUS_KEY["delivered"]
CANCELED_SK = STATUS_KEY["canceled"]
PROCESSING_SK = STATUS_KEY["processing"]
NOT_DEFINED_SK = PAYMENT_KEY["not_defined"]

ORDER_DATE_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

SOURCE_TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews",
                 "shoppers", "products", "sellers", "category_names"]


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight marketplace source tables, read with declared schemas."""
    return {name: read_table(spark, root, name) for name in SOURCE_TABLES}


def _literal_map(mapping: dict[str, int]):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def status_key(status_col) -> F.Column:
    """Order status key by exact text; unknown or missing statuses take processing's key."""
    return F.coalesce(F.try_element_at(_literal_map(STATUS_KEY), status_col), F.lit(PROCESSING_SK)).cast("int")


def payment_type_key(type_col) -> F.Column:
    """Payment type key by exact text; unknown or absent types take not_defined's key."""
    return F.coalesce(F.try_element_at(_literal_map(PAYMENT_KEY), type_col), F.lit(NOT_DEFINED_SK)).cast("int")


# ---------------------------------------------------------------- dimensions

def dim_payment_type(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name, desc) for i, (name, desc) in enumerate(PAYMENT_TYPES)]
    return spark.createDataFrame(rows, "payment_type_sk int, payment_type string, payment_type_description string")


def dim_order_status(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name, desc, int(name == "delivered"), int(name == "canceled"))
            for i, (name, desc) in enumerate(ORDER_STATUSES)]
    return spark.createDataFrame(
        rows, "order_status_sk int, order_status string, status_description string, "
              "is_completed int, is_canceled int")


def valid_dates(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct valid dates (column ``d``) over the eight warehouse date columns.

    Each table is reduced to distinct dates before the union, so the final
    distinct sees at most a few thousand rows per table.
    """
    parts = [
        orders.select(F.explode(F.array(*[valid_date(c) for c in ORDER_DATE_COLUMNS])).alias("d")),
        reviews.select(F.explode(F.array(valid_date("review_creation_date"),
                                         valid_date("review_answer_timestamp"))).alias("d")),
        items.select(valid_date("shipping_limit_date").alias("d")),
    ]
    out = None
    for p in parts:
        p = p.where(F.col("d").isNotNull()).distinct()
        out = p if out is None else out.unionByName(p)
    return out


def date_bounds(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """One row: min_date, max_date and the calendar range they imply."""
    agg = valid_dates(orders, reviews, items).agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"))
    start, end = month_bounds("min_date", "max_date")
    return agg.select("min_date", "max_date", start.alias("calendar_start"), end.alias("calendar_end"))


def dim_date(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Gap-free calendar from calendar_start to calendar_end inclusive, plus key -1.

    The calendar is generated from the one-row bounds with ``sequence``; its
    size is the number of days in the range, independent of the row count.
    """
    bounds = date_bounds(orders, reviews, items)
    days = bounds.select(F.explode(F.sequence("calendar_start", "calendar_end")).alias("d"))
    parts = calendar_parts("d")
    cal = days.select(F.date_format("d", "yyyyMMdd").cast("int").alias("date_sk"),
                      *[expr.alias(name) for name, expr in parts.items()])
    spark = orders.sparkSession
    unknown = spark.createDataFrame(
        [(-1, "N/A", 0, "N/A", 0, 0, 0, "N/A", 0, 0, 0)],
        "date_sk int, full_date string, day_of_week int, day_name string, day_of_month int, "
        "week_of_year int, month int, month_name string, quarter int, year int, is_weekend int")
    return cal.unionByName(unknown)


def customer_rows(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", "customer_unique_id", "customer_city",
                           "customer_state", "customer_zip_code_prefix")


def dim_customer(shoppers: DataFrame) -> DataFrame:
    return assign_keys(customer_rows(shoppers), "customer_sk", ["customer_id"])


def _positive_int_or_null(c: str) -> F.Column:
    return F.when(F.col(c) != 0, F.col(c).cast("int"))


def product_rows(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with the English category and cleaned size columns.

    The translation table is made unique on its key before the join so that
    a repeated category can never multiply product rows.
    """
    names = category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    return products.join(names, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english",
        _positive_int_or_null("product_name_lenght").alias("product_name_length"),
        _positive_int_or_null("product_description_lenght").alias("product_description_length"),
        _positive_int_or_null("product_photos_qty").alias("product_photos_qty"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    return assign_keys(product_rows(products, category_names), "product_sk", ["product_id"])


def seller_rows(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def dim_seller(sellers: DataFrame) -> DataFrame:
    return assign_keys(seller_rows(sellers), "seller_sk", ["seller_id"])


# ------------------------------------------------------------------ rollups

def payment_summary(payments: DataFrame) -> DataFrame:
    """One aggregation per order giving the payment rollup and the primary type.

    The primary type is the type of the largest single non-NULL payment,
    ties to the lowest ``payment_sequential`` (``max_by`` over a struct).
    """
    ordering = F.when(F.col("payment_value").isNotNull(),
                      F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("s")))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("num_payment_methods"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.max_by("payment_type", ordering).alias("primary_payment_type"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("num_payment_methods"),
        F.max("payment_installments").cast("int").alias("max_installments"))


def primary_payment(payments: DataFrame) -> DataFrame:
    """Per order, the payment type of its largest single payment."""
    valued = payments.where(F.col("payment_value").isNotNull())
    ordering = F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("s"))
    return valued.groupBy("order_id").agg(F.max_by("payment_type", ordering).alias("payment_type"))


def item_rollup(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.sum("price").alias("total_items_price"),
        F.sum("freight_value").alias("total_freight_value"),
        F.count(F.lit(1)).alias("num_items"),
        F.count_distinct("seller_id").alias("num_distinct_sellers"))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Score of the latest answered review per order; ties to the highest score."""
    ordering = F.struct(F.col("review_answer_timestamp"), F.col("review_score"))
    return reviews.groupBy("order_id").agg(F.max_by("review_score", ordering).cast("int").alias("review_score"))


# -------------------------------------------------------------------- facts

def order_columns(orders: DataFrame) -> DataFrame:
    """The orders' own share of their facts: ids, and numbers in place of texts and dates.

    Computed before any join, so that the joins move short rows.
    """
    return orders.select(
        "order_id", "customer_id", status_key(F.col("order_status")).alias("order_status_sk"),
        date_key("order_purchase_timestamp").alias("purchase_date_sk"),
        date_key("order_approved_at").alias("approved_date_sk"),
        date_key("order_delivered_carrier_date").alias("delivered_carrier_date_sk"),
        date_key("order_delivered_customer_date").alias("delivered_customer_date_sk"),
        date_key("order_estimated_delivery_date").alias("estimated_delivery_date_sk"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").cast("int").alias("shipping_days"),
        is_late("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late_delivery"))


def item_columns(items: DataFrame) -> DataFrame:
    """The items' own share of their facts, with a number in place of the date."""
    return items.select("order_id", F.col("order_item_id").cast("int"), "product_id", "seller_id",
                        date_key("shipping_limit_date").alias("shipping_limit_date_sk"), "price", "freight_value")


def fact_orders(orders: DataFrame, payments: DataFrame, items: DataFrame, reviews: DataFrame,
                customers: DataFrame | None, natural_keys: bool = False) -> DataFrame:
    """Order-grain fact.  ``customers`` is ``dim_customer`` (None skips the key).

    With ``natural_keys`` the fact also carries ``customer_id``, so a report
    plan can join customer attributes directly instead of computing
    surrogate keys only to join them back.
    """
    return join_order_facts(order_columns(orders), payments, items, reviews, customers, natural_keys)


def join_order_facts(orders: DataFrame, payments: DataFrame, items: DataFrame, reviews: DataFrame,
                     customers: DataFrame | None, natural_keys: bool = False) -> DataFrame:
    """``fact_orders`` from the ``order_columns`` of the orders."""
    pay = payment_summary(payments).withColumn("_has_pay", F.lit(True))
    itm = item_rollup(items).withColumn("_has_items", F.lit(True))
    rev = latest_review(reviews).withColumn("_has_review", F.lit(True))
    # The customer's key first: the joins on order_id then do without the longer customer_id.
    keyed = _with_key(orders, customers, "customer_id", "customer_sk")
    joined = keyed.join(pay, "order_id", "left").join(itm, "order_id", "left").join(rev, "order_id", "left")
    has_pay, has_items = F.col("_has_pay").isNotNull(), F.col("_has_items").isNotNull()
    price = F.when(has_items, F.col("total_items_price")).otherwise(F.lit(0.0))
    freight = F.when(has_items, F.col("total_freight_value")).otherwise(F.lit(0.0))
    return joined.select(
        "order_id", "customer_sk", "order_status_sk",
        payment_type_key(F.col("primary_payment_type")).alias("primary_payment_type_sk"),
        "purchase_date_sk", "approved_date_sk", "delivered_carrier_date_sk", "delivered_customer_date_sk",
        "estimated_delivery_date_sk",
        F.when(has_pay, F.col("total_payment_value")).otherwise(F.lit(0.0)).cast("double").alias("total_payment_value"),
        F.when(has_pay, F.col("num_payment_methods")).otherwise(F.lit(0)).cast("bigint").alias("num_payment_methods"),
        F.when(has_pay, F.col("max_installments")).otherwise(F.lit(0)).cast("int").alias("max_installments"),
        price.cast("double").alias("total_items_price"),
        freight.cast("double").alias("total_freight_value"),
        (F.coalesce(price, F.lit(0.0)) + F.coalesce(freight, F.lit(0.0))).cast("double").alias("total_order_value"),
        F.when(has_items, F.col("num_items")).otherwise(F.lit(0)).cast("bigint").alias("num_items"),
        F.when(has_items, F.col("num_distinct_sellers")).otherwise(F.lit(0)).cast("bigint").alias("num_distinct_sellers"),
        "shipping_days", "is_late_delivery",
        F.col("review_score").cast("int").alias("review_score"),
        F.when(F.col("_has_review").isNotNull(), 1).otherwise(0).cast("int").alias("has_review"),
        F.lit(1).cast("int").alias("order_count"),
        *([F.col("customer_id")] if natural_keys else []),
    )


def _with_key(rows: DataFrame, dimension: DataFrame | None, natural: str, key: str) -> DataFrame:
    """``rows`` with the surrogate key of their ``natural`` id; NULL without a dimension."""
    if dimension is None:
        return rows.withColumn(key, F.lit(None).cast("bigint"))
    return rows.join(dimension.select(natural, F.col(key).cast("bigint")), natural, "left")


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame | None,
                     products: DataFrame | None, sellers: DataFrame | None, natural_keys: bool = False) -> DataFrame:
    """Item-grain fact; orphan items (no order) are kept with processing's status.

    With ``natural_keys`` it also carries ``product_id`` and ``seller_id``.
    """
    keyed = _with_key(order_columns(orders), customers, "customer_id", "customer_sk")
    return join_item_facts(item_columns(items), keyed, products, sellers, natural_keys)


def join_item_facts(items: DataFrame, orders: DataFrame, products: DataFrame | None, sellers: DataFrame | None,
                    natural_keys: bool = False) -> DataFrame:
    """``fact_order_items`` from the ``item_columns`` of the items and the facts of their orders.

    Each join replaces an id with its key, so every next one moves shorter rows.
    """
    keyed = _with_key(_with_key(items, products, "product_id", "product_sk"), sellers, "seller_id", "seller_sk")
    joined = keyed.join(orders.select("order_id", "customer_sk", "order_status_sk", "purchase_date_sk"), "order_id", "left")
    return joined.select(
        "order_id", "order_item_id", "customer_sk", "product_sk", "seller_sk",
        F.coalesce("order_status_sk", F.lit(PROCESSING_SK)).alias("order_status_sk"),
        F.coalesce("purchase_date_sk", F.lit(-1)).alias("purchase_date_sk"),
        "shipping_limit_date_sk", "price", "freight_value",
        (F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("freight_value"), F.lit(0.0)))
        .alias("total_item_value"),
        F.lit(1).cast("int").alias("item_count"),
        *([F.col("product_id"), F.col("seller_id")] if natural_keys else []),
    )


# ------------------------------------------------------------------- build

WAREHOUSE_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller", "dim_payment_type",
                    "dim_order_status", "fact_orders", "fact_order_items"]


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], target_root: str,
                    version: str) -> DataFrame:
    """Full refresh of all eight tables under ``target_root``.

    Every table is first written to ``<target_root>/_staging/<version>/<table>``.
    Facts read back the dimension files written in the same run, so their
    surrogate keys match by construction.  Only when all eight tables are
    complete is a pointer record for the new version appended to
    ``<target_root>/CURRENT`` (a small JSON file); readers take the latest
    pointer, so they never see a half-built warehouse and nothing earlier is
    deleted.  Returns ``(table_name, row_count)`` for the written tables.
    """
    stage = f"{target_root.rstrip('/')}/_staging/{version}"
    s = sources

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    written = {
        "dim_date": write(dim_date(s["shop_orders"], s["order_reviews"], s["order_items"]), "dim_date"),
        "dim_customer": write(dim_customer(s["shoppers"]), "dim_customer"),
        "dim_product": write(dim_product(s["products"], s["category_names"]), "dim_product"),
        "dim_seller": write(dim_seller(s["sellers"]), "dim_seller"),
        "dim_payment_type": write(dim_payment_type(spark), "dim_payment_type"),
        "dim_order_status": write(dim_order_status(spark), "dim_order_status"),
    }
    written["fact_orders"] = write(
        fact_orders(s["shop_orders"], s["order_payments"], s["order_items"], s["order_reviews"],
                    written["dim_customer"]), "fact_orders")
    written["fact_order_items"] = write(
        join_item_facts(item_columns(s["order_items"]), written["fact_orders"],
                        written["dim_product"], written["dim_seller"]), "fact_order_items")
    counts = table_row_counts({name: written[name] for name in WAREHOUSE_TABLES})
    # Count the written files, then publish the version by appending a pointer record.
    rows = counts.collect()
    import time
    spark.createDataFrame([(version, stage, int(time.time() * 1000))],
                          "version string, path string, published_ms bigint") \
        .coalesce(1).write.mode("append").json(f"{target_root.rstrip('/')}/CURRENT")
    return spark.createDataFrame([(r.table_name, r.row_count) for r in rows],
                                 "table_name string, row_count bigint")


def current_warehouse(spark: SparkSession, target_root: str) -> dict[str, DataFrame]:
    """The tables of the latest version published under ``CURRENT``."""
    path = spark.read.schema("version string, path string, published_ms bigint") \
        .json(f"{target_root.rstrip('/')}/CURRENT").orderBy(F.desc("published_ms")).first()["path"]
    return {name: spark.read.parquet(f"{path}/{name}") for name in WAREHOUSE_TABLES}
