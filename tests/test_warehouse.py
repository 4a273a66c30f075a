import pytest

from ledgerline.plans import warehouse_jobs as J
from ledgerline.plans.warehouse_sql import WAREHOUSE_ORACLES
from oracle import assert_frame_matches, duck

ORDERED = {"monthly_sales", "quarterly_growth", "seller_delivery_trend"}


@pytest.mark.parametrize("name", sorted(WAREHOUSE_ORACLES))
def test_matches_independent_sql(spark, sf001, name):
    actual = getattr(J, f"run_{name}")(spark, sf001)
    expected = duck(sf001, WAREHOUSE_ORACLES[name])
    assert_frame_matches(actual, expected, ordered=name in ORDERED)


def test_fact_keys_match_written_dimensions(spark, sf0001, tmp_out):
    from pyspark.sql import functions as F
    from ledgerline.plans import warehouse as W
    counts = W.build_warehouse(spark, W.load_sources(spark, sf0001), tmp_out, "v1")
    assert {r.table_name for r in counts.collect()} == set(W.WAREHOUSE_TABLES)
    wh = W.current_warehouse(spark, tmp_out)
    orphans = wh["fact_order_items"].where(F.col("seller_sk").isNotNull()) \
        .join(wh["dim_seller"], "seller_sk", "left_anti").count()
    assert orphans == 0
    keys = wh["dim_customer"].agg(F.min("customer_sk"), F.max("customer_sk"), F.count_distinct("customer_sk")).first()
    assert keys[0] == 1 and keys[1] == keys[2] == wh["dim_customer"].count()


def test_rollup_zero_rules(spark):
    from ledgerline.plans import warehouse as W
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2018-01-02 10:00:00", None, None, "2018-01-05 00:00:00", "2018-01-05 00:00:00"),
         ("o2", "c2", "Delivered", "0000-00-00 00:00:00", None, None, None, ""),
         ("o3", "c3", "canceled", "2018-02-30 10:00:00", None, None, "2018-03-10 09:00:00", "2018-03-09 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 10.0), ("o1", 2, "credit_card", 3, 10.0), ("o3", 1, "pix", 1, None)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    items = spark.createDataFrame([("o1", 1, "p", "s", "2018-01-03 00:00:00", 5.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "shipping_limit_date string, price double, freight_value double")
    reviews = spark.createDataFrame(
        [("r1", "o1", 2, None, None, "2018-01-06 00:00:00", "2018-01-07 10:00:00"),
         ("r2", "o1", 5, None, None, "2018-01-06 00:00:00", "2018-01-07 10:00:00"),
         ("r3", "o1", 1, None, None, "2018-01-06 00:00:00", "2018-01-06 10:00:00")],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    rows = {r.order_id: r for r in W.fact_orders(orders, payments, items, reviews, None).collect()}
    assert rows["o1"].primary_payment_type_sk == 3  # tie -> lowest sequential (voucher)
    assert rows["o1"].review_score == 5 and rows["o1"].has_review == 1
    assert rows["o1"].is_late_delivery == 0 and rows["o1"].shipping_days == 3
    assert rows["o2"].order_status_sk == 6 and rows["o2"].purchase_date_sk == -1
    assert (rows["o2"].total_payment_value, rows["o2"].num_payment_methods, rows["o2"].max_installments) == (0.0, 0, 0)
    assert rows["o2"].primary_payment_type_sk == 5 and rows["o2"].num_items == 0
    assert rows["o3"].total_payment_value is None and rows["o3"].num_payment_methods == 1
    assert rows["o3"].primary_payment_type_sk == 5 and rows["o3"].purchase_date_sk == -1
    assert rows["o3"].is_late_delivery == 1 and rows["o3"].shipping_days is None


def test_fact_grain_and_partition_independence(spark, sf0001):
    from ledgerline.plans import warehouse as W
    s = W.load_sources(spark, sf0001)
    facts = W.fact_orders(s["shop_orders"], s["order_payments"], s["order_items"], s["order_reviews"],
                          W.dim_customer(s["shoppers"]))
    assert facts.count() == s["shop_orders"].count()
    assert W.fact_order_items(s["order_items"], s["shop_orders"], None, None, None).count() == s["order_items"].count()
    from pyspark.sql import functions as F
    cols = ["order_id", F.round("total_payment_value", 6), "review_score"]
    before = sorted(map(tuple, facts.select(*cols).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, W.fact_orders(s["shop_orders"].repartition(5), s["order_payments"], s["order_items"],
                                                s["order_reviews"], None)
                           .select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
