"""Products bought by the same people, against a comparison of all pairs."""

import math
import random
from fractions import Fraction

from ledgerline.operators import baskets
from ledgerline.operators.baskets import also_bought, live_purchases


def plain_also_bought(purchases, n):
    buyers = {}
    for product, buyer in purchases:
        buyers.setdefault(product, set()).add(buyer)
    rows = []
    for product, own in buyers.items():
        near = [(-Fraction(len(own & theirs) ** 2, len(own) * len(theirs)), other, len(own & theirs), len(theirs))
                for other, theirs in buyers.items() if other != product and own & theirs]
        rows += [(product, rank, other, shared, round(shared / math.sqrt(len(own) * size), 12))
                 for rank, (_, other, shared, size) in enumerate(sorted(near)[:n], 1)]
    return sorted(rows)


def test_also_bought_equals_all_pairs(spark):
    # One buyer takes every product; "twin" products have exactly the same buyers.
    draw = random.Random(3)
    purchases = {(f"p{draw.randrange(40):02}", f"b{draw.randrange(25)}") for _ in range(160)}
    purchases |= {(f"p{i:02}", "all") for i in range(40)} | {(f"twin{i}", "t") for i in range(6)} | {("alone", "z")}
    got = also_bought(spark.createDataFrame(sorted(purchases), "product_id string, buyer string"), 3).collect()
    assert sorted((*r[:4], round(r["score"], 12)) for r in got) == plain_also_bought(purchases, 3)
    none = spark.createDataFrame([], "product_id string, buyer string")
    assert also_bought(none).count() == 0


def test_canceled_orders_and_unknown_customers_do_not_count(spark):
    orders = spark.createDataFrame([("1", "c1", "canceled"), ("2", "c1", "Canceled"), ("3", "c2", None), ("4", "c9", "x")],
                                   "order_id string, customer_id string, order_status string")
    items = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b"), ("3", "b"), ("4", "d"), ("7", "e"), ("2", None)],
                                  "order_id string, product_id string")
    shoppers = spark.createDataFrame([("c1", "u"), ("c2", "u")], "customer_id string, customer_unique_id string")
    assert [tuple(r) for r in live_purchases(orders, items, shoppers).collect()] == [("b", "u")]


def test_products_are_looked_up_only_for_buyers_of_many(spark, monkeypatch):
    draw = random.Random(4)
    purchases = {(f"p{draw.randrange(30):02}", f"b{draw.randrange(40)}") for _ in range(90)}
    purchases |= {("popular", f"b{i}") for i in range(40)} | {(f"p{i:02}", "many") for i in range(12)}
    frame = spark.createDataFrame(sorted(purchases), "product_id string, buyer string")
    searched = []
    search = baskets.search_index
    monkeypatch.setattr(baskets, "search_index", lambda index, queries, n: searched.append(
        queries.select("product_id").distinct().count()) or search(index, queries, n))
    for many, products in ((200, []), (11, [12])):
        monkeypatch.setattr(baskets, "MANY", many)
        searched.clear()
        assert sorted((*r[:4], round(r["score"], 12)) for r in also_bought(frame, 3).collect()) == plain_also_bought(purchases, 3)
        assert searched == products
