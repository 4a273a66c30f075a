"""Keep an order warehouse up to date without rebuilding it.

The warehouse is a folder of table parts and a list of versions.  A version names the parts of every table;
facts have parts for each month of purchase.  An update finds the orders whose source rows differ from
those last loaded, computes the facts of these orders alone, and rewrites only the months they fall in.  All
other months, and all surrogate keys already given, stay as they are.  The version is added to the list when
every table is complete, so readers never see a half-finished update.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keys import assign_keys
from ledgerline.plans import warehouse as W
from ledgerline.streaming.batch_output import exists

VERSIONS = "version string, published_ms bigint, parts array<struct<table:string,month:int,path:string>>"
ORDER_TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews"]
FACTS = ["fact_orders", "fact_order_items"]
MARKS = "order_key_marks"


def _versions(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _latest(spark: SparkSession, root: str) -> list:
    """Parts of the version published last; none if there is no warehouse yet."""
    if not exists(spark, _versions(root)):
        return []
    last = spark.read.schema(VERSIONS).json(_versions(root)).orderBy(F.desc("published_ms"), F.desc("version")).first()
    return last["parts"] if last else []


def _table(spark: SparkSession, parts: list, name: str, months: set | None = None) -> DataFrame | None:
    paths = [p["path"] for p in parts if p["table"] == name and (months is None or p["month"] in months)]
    return spark.read.parquet(*paths) if paths else None


def stored_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the latest version."""
    parts = _latest(spark, root)
    return {name: _table(spark, parts, name) for name in W.WAREHOUSE_TABLES}


def _checksums(*columns: str) -> list[Column]:
    """Two sums over the hashes of rows, equal for equal rows in any sequence.

    Sums, unlike exclusive or, also tell a row from three copies of it.  The hash skips NULLs, so it also takes
    where they are.  Its halves are summed apart, as whole hashes would overflow.
    """
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return [F.sum(F.shiftright(row, 32)).alias("high"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]


def order_marks(sources: dict[str, DataFrame]) -> DataFrame:
    """``(order_key, mark)``: a checksum of all source rows of each order, whatever their sequence.

    The key is a hash of the order's id, a quarter of its size.  Orders that share a key also share a mark, so
    they are computed anew together.
    """
    marks = None
    for name in ORDER_TABLES:
        columns = sorted(sources[name].columns)
        row = sources[name].select(_order_key(), F.xxhash64(
            F.lit(name), *columns, *[F.col(c).isNull() for c in columns]).alias("row"))
        marks = row if marks is None else marks.unionByName(row)
    return marks.groupBy("order_key").agg(F.xxhash64(*_checksums("row")).alias("mark"))


def _order_key() -> Column:
    return F.xxhash64("order_id").alias("order_key")


def _of_orders(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """The ``rows`` whose order is (``left_semi``) or is not (``left_anti``) among the keys in ``orders``."""
    return rows.join(orders, F.xxhash64(rows["order_id"]) == orders["order_key"], how)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows, by their number and checksums; no row is moved."""
    first, second = (df.agg(F.count(F.lit(1)), *_checksums(*one.columns)).first() for df in (one, other))
    return first == second


def extended_dimension(old: DataFrame | None, rows: DataFrame, key: str, natural: str) -> DataFrame:
    """Today's rows with the keys they already had; new ones get the next keys, and rows that left stay."""
    if old is None:
        return assign_keys(rows, key, [natural])
    new = assign_keys(rows.join(old.select(natural), natural, "left_anti").select(rows.columns), key, [natural])
    top = old.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    was, now = (df.select(natural, *extra, F.struct(*rows.columns).alias(name))
                for df, extra, name in ((old, [key], "was"), (rows, [], "now")))
    known = was.join(now, natural, "left").select(key, F.coalesce("now", "was").alias("row")).select(key, "row.*")
    return known.unionByName(new.withColumn(key, F.col(key) + top))


def _month(fact: DataFrame) -> DataFrame:
    """``fact`` with the month of purchase as ``yyyyMM``; -1 for unknown dates."""
    return fact.withColumn("month", F.when(F.col("purchase_date_sk") > 0, F.floor(F.col("purchase_date_sk") / 100))
                           .otherwise(-1).cast("int"))


def update_warehouse(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> list[int]:
    """Bring the warehouse below ``root`` in line with ``sources`` and return the months that were rewritten.

    The first call loads everything.  An order is computed anew if any of its rows in the order, item,
    payment or review table was added, changed or removed since the last update, or if it lacked a customer,
    product or seller that may have arrived.  The result equals a full load, but for surrogate keys: these
    stay with their rows forever.  A dimension whose rows are all as before keeps its stored part.
    """
    s, old, version = sources, _latest(spark, root), uuid.uuid4().hex
    folder, parts = f"{root.rstrip('/')}/parts/{version}", []

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def write(df: DataFrame, name: str) -> DataFrame:
        parts.append((name, None, f"{folder}/{name}"))
        return store(df, name)

    def dimension(name: str, rows: DataFrame, key: str, natural: str) -> DataFrame:
        stored = _table(spark, old, name)
        if stored is None or not same_rows(rows, stored):
            return write(extended_dimension(stored, rows, key, natural), name)
        parts.extend((name, None, p["path"]) for p in old if p["table"] == name)
        return stored

    def write_months(fact: DataFrame, name: str, path: str) -> tuple[DataFrame, set]:
        """Write a part for each month, straight from the tasks that compute the rows."""
        fact = _month(fact)
        fact.write.option("compression", "zstd").partitionBy("month").parquet(path)
        stored = spark.read.schema(fact.schema).parquet(path)
        months = {row["month"] for row in stored.select("month").distinct().collect()}
        parts.extend((name, month, f"{path}/month={month}") for month in sorted(months))
        return stored, months

    customers = dimension("dim_customer", W.customer_rows(s["shoppers"]), "customer_sk", "customer_id")
    products = dimension("dim_product", W.product_rows(s["products"], s["category_names"]), "product_sk", "product_id")
    sellers = dimension("dim_seller", W.seller_rows(s["sellers"]), "seller_sk", "seller_id")
    write(W.dim_date(s["shop_orders"], s["order_reviews"], s["order_items"]), "dim_date")
    write(W.dim_payment_type(spark), "dim_payment_type")
    write(W.dim_order_status(spark), "dim_order_status")

    marks, before, changed = write(order_marks(s), MARKS), _table(spark, old, MARKS), None
    orders, items, payments, reviews = (
        W.order_columns(s["shop_orders"]), W.item_columns(s["order_items"]), s["order_payments"], s["order_reviews"])
    if before is not None:
        differ = marks.join(before.withColumnRenamed("mark", "old_mark"), "order_key", "full").filter(
            ~F.col("mark").eqNullSafe(F.col("old_mark")))
        waiting = _table(spark, old, "fact_order_items").filter(
            "product_sk is null or seller_sk is null or customer_sk is null").select(_order_key()).unionByName(
            _table(spark, old, "fact_orders").filter("customer_sk is null").select(_order_key()))
        changed = store(differ.select("order_key").unionByName(waiting).distinct(), "changed_orders")
        orders, payments, reviews = (_of_orders(rows, changed, "left_semi") for rows in (orders, payments, reviews))
        items = store(_of_orders(items, changed, "left_semi"), "changed_items")  # both facts read them
    rewritten, order_facts = set(), None
    for name in FACTS:
        fresh = (W.join_order_facts(orders, payments, items, reviews, customers) if name == "fact_orders"
                 else W.join_item_facts(items, order_facts, products, sellers))
        stored, months = write_months(fresh, name, f"{folder}/{name}")
        order_facts = stored if name == "fact_orders" else order_facts
        if changed is not None:  # also the months that changed orders leave
            left = _month(_table(spark, old, name)).select(_order_key(), "month").join(changed, "order_key", "left_semi")
            months |= {row["month"] for row in left.select("month").distinct().collect()}
            kept = _table(spark, old, name, months)
            if kept is not None:
                write_months(_of_orders(kept, changed, "left_anti"), name, f"{folder}/kept_{name}")
            parts += [(name, p["month"], p["path"]) for p in old if p["table"] == name and p["month"] not in months]
        rewritten |= months
    spark.createDataFrame([(version, int(time.time() * 1000), parts)], VERSIONS).coalesce(1).write.mode("append").json(
        _versions(root))
    return sorted(rewritten)


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order facts after an update, each ``added``, ``updated`` or ``unchanged`` since the earlier facts.

    An order counts as updated if its status, customer delivery date or review score differs.
    """
    watched = ["order_status_sk", "delivered_customer_date_sk", "review_score"]
    old = before.select("order_id", F.struct(*watched).alias("old"))
    same = F.lit(True)
    for column in watched:
        same = same & F.col(column).eqNullSafe(F.col(f"old.{column}"))
    status = F.get(F.array(*[F.lit(name) for name, _ in W.ORDER_STATUSES]), F.col("order_status_sk") - 1)
    return after.join(old, "order_id", "left").select(
        "order_id", status.alias("order_status"), "purchase_date_sk", "delivered_customer_date_sk", "total_payment_value",
        "total_order_value", "num_items", "shipping_days", "is_late_delivery", "review_score",
        F.when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("updated").alias("change"))
