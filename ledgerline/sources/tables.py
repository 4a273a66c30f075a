"""Declared schemas of the source tables and a pruned, typed reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "member_history": _schema(
        ("CustomerID", S), ("Name", S), ("Email", S), ("Phone_Number", S), ("Address", S),
        ("JOIN_Date", S), ("Start_Date", S), ("End_Date", S), ("Is_Current", S)),
    "member_updates": _schema(
        ("CustomerID", S), ("Name", S), ("Email", S), ("Phone_Number", S), ("Address", S),
        ("JOIN_Date", S)),
    "sales_records": _schema(
        ("id", L), ("customer_name", S), ("city", S), ("product", S), ("quantity", I),
        ("price", T.DecimalType(10, 2)), ("order_status", S), ("created_at", T.TimestampNTZType())),
    "landing_files": _schema(
        ("file_name", S), ("feed", S), ("arrived_at", T.TimestampNTZType()), ("body", S)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Passing ``columns`` keeps the read schema narrow; Catalyst prunes further
    and pushes filters into the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
