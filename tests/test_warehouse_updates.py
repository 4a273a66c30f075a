"""An updated warehouse against a full load, with keys and untouched months kept."""

from pyspark.sql import functions as F

from ledgerline.plans import warehouse as W
from ledgerline.plans import warehouse_updates as U
from ledgerline.sources.tables import SCHEMAS


def rows(df, without=()):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


def test_update_equals_full_load(spark, sf0001, tmp_out):
    today = W.load_sources(spark, sf0001)
    ids = today["shop_orders"].filter("order_purchase_timestamp like '2018-0%'").orderBy("order_id").limit(3)
    gone, moved, paid = [r.order_id for r in ids.collect()]
    seller = today["order_items"].groupBy("seller_id").count().orderBy("count", "seller_id").first().seller_id
    # Made up for the test: an order that disappears later, one that moves to another month, one whose only
    # payment is still missing, and a seller who is not known yet.
    extra = today["shop_orders"].filter(F.col("order_id") == gone).withColumn("order_id", F.lit("no longer there"))
    date = F.when(F.col("order_id") == moved, "2017-03-04 05:06:07").otherwise(F.col("order_purchase_timestamp"))
    earlier = today | {
        "shop_orders": today["shop_orders"].withColumn("order_purchase_timestamp", date).unionByName(extra),
        "order_payments": today["order_payments"].filter(F.col("order_id") != paid),
        "sellers": today["sellers"].filter(F.col("seller_id") != seller)}
    U.update_warehouse(spark, earlier, tmp_out)
    before = U.stored_warehouse(spark, tmp_out)
    old_keys = {name: rows(before[name].select(key, natural)) for name, key, natural in (
        ("dim_customer", "customer_sk", "customer_id"), ("dim_seller", "seller_sk", "seller_id"))}
    months = U.update_warehouse(spark, today, tmp_out)
    after = U.stored_warehouse(spark, tmp_out)
    assert 0 < len(months) < after["fact_orders"].select(F.expr("purchase_date_sk div 100")).distinct().count()
    full_root = f"{tmp_out}/full"
    U.update_warehouse(spark, today, full_root)
    full = U.stored_warehouse(spark, full_root)
    for name in W.WAREHOUSE_TABLES:
        keys = ["customer_sk", "product_sk", "seller_sk"]
        assert rows(after[name], keys) == rows(full[name], keys), name
    assert set(old_keys["dim_seller"]) < set(rows(after["dim_seller"].select("seller_sk", "seller_id")))
    assert old_keys["dim_customer"] == rows(after["dim_customer"].select("customer_sk", "customer_id"))
    named = lambda w: rows(w["fact_order_items"].join(w["dim_seller"], "seller_sk").select("order_id", "order_item_id", "seller_id"))
    assert named(after) == named(full)
    U.update_warehouse(spark, today, tmp_out)  # a second update changes nothing
    again = U.stored_warehouse(spark, tmp_out)
    assert all(rows(again[name]) == rows(after[name]) for name in W.WAREHOUSE_TABLES)


def small_sources(spark, city="Rio", carrier=None, customer_date="2018-01-05"):
    """One order with its rows, made up for the test."""
    made_up = {
        "shop_orders": [("o1", "c1", "shipped", "2018-01-02", None, carrier, customer_date, "2018-01-09")],
        "order_items": [("o1", 1, "p1", "s1", "2018-01-04", 10.0, 2.0)],
        "order_payments": [("o1", 1, "boleto", 1, 12.0)],
        "order_reviews": [("r1", "o1", 5, None, None, "2018-01-06", "2018-01-07")],
        "shoppers": [("c1", "u1", 1000, city, "RJ"), ("c2", "u2", 2000, "Recife", "PE")],
        "products": [("p1", "toys", 5.0, None, 1.0, 100.0, 1.0, 2.0, 3.0)],
        "sellers": [("s1", 3000, "Natal", "RN")],
        "category_names": [("toys", "toys")]}
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made_up.items()}


def test_update_writes_only_dimensions_that_changed(spark, tmp_out):
    U.update_warehouse(spark, small_sources(spark), tmp_out)
    before = U.stored_warehouse(spark, tmp_out)
    U.update_warehouse(spark, small_sources(spark, city="Niteroi"), tmp_out)
    after = U.stored_warehouse(spark, tmp_out)
    for name in ("dim_product", "dim_seller"):
        assert after[name].inputFiles() == before[name].inputFiles()
    found = after["dim_customer"].select("customer_sk", "customer_id", "customer_city")
    assert rows(found) == [(1, "c1", "Niteroi"), (2, "c2", "Recife")]


def test_date_that_moves_to_the_next_column_is_a_change(spark, tmp_out):
    U.update_warehouse(spark, small_sources(spark, None, "2018-01-05", None), tmp_out)
    assert U.update_warehouse(spark, small_sources(spark, None, None, "2018-01-05"), tmp_out) == [201801]
    fact = U.stored_warehouse(spark, tmp_out)["fact_orders"].first()
    assert (fact.delivered_carrier_date_sk, fact.delivered_customer_date_sk) == (-1, 20180105)


def test_item_facts_join_without_texts_of_the_order(spark):
    s = small_sources(spark)
    dims = W.dim_customer(s["shoppers"]), W.dim_product(s["products"], s["category_names"]), W.dim_seller(s["sellers"])
    plan = W.fact_order_items(s["order_items"], s["shop_orders"], *dims)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join" in line]
    assert len(joins) >= 4 and "order_id" in joins[0]  # orders come last, when the items' ids are keys
