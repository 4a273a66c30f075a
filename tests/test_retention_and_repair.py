"""Retention, daily revenue and history repair against plain computations over the same tables."""

from collections import defaultdict
from decimal import Decimal

from ledgerline.operators import scd
from ledgerline.plans import member_jobs, warehouse_jobs


def test_retention_equals_a_plain_count(spark, sf0001):
    wh = warehouse_jobs.lazy_warehouse(spark, sf0001, items=False)
    persons = {r["customer_id"]: r["customer_unique_id"] for r in wh["dim_customer"].collect()}
    months, spent = defaultdict(lambda: defaultdict(int)), defaultdict(Decimal)
    for r in wh["fact_orders"].where("order_status_sk != 3 and purchase_date_sk > 0").collect():
        if r["customer_id"] in persons:
            month = r["purchase_date_sk"] // 10000 * 12 + r["purchase_date_sk"] // 100 % 100 - 1
            months[persons[r["customer_id"]]][month] += 1
            spent[persons[r["customer_id"]], month] += Decimal(str(r["total_payment_value"] or 0))
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for person, own in months.items():
        for month, n in own.items():
            row = want[min(own), month - min(own)]
            row[0], row[1], row[2] = row[0] + 1, row[1] + n, row[2] + spent[person, month]
    got = {(r["cohort_month"].year * 12 + r["cohort_month"].month - 1, r["months_later"]):
           (r["cohort_size"], r["active_customers"], r["total_orders"], round(r["total_revenue"], 2))
           for r in warehouse_jobs.run_customer_retention(spark, sf0001).collect()}
    assert got == {k: (want[k[0], 0][0], v[0], v[1], float(round(v[2], 2))) for k, v in want.items()}


def test_fixed_dimensions_as_built(spark, sf0001):
    assert warehouse_jobs.run_dim_payment_type(spark, sf0001).count() == 5
    assert {r["order_status"] for r in warehouse_jobs.run_dim_order_status(spark, sf0001)
            .where("is_completed = 1 or is_canceled = 1").collect()} == {"delivered", "canceled"}


def test_repair_leaves_one_current_version(spark, sf0001):
    # Made-up versions of one customer.
    rows = [("1", "a", "e", "p", "x", "j", s, "", "1") for s in ("4/1/2025", "2025-03-01", "bad")] + [
        ("1", "a", "e", "p", "x", "j", "1/1/2020", "2021-01-01", "0")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in member_jobs.HISTORY_COLUMNS))
    fixed = scd.scd2_repair(table)
    assert {r["Start_Date"]: (r["End_Date"], r["Is_Current"]) for r in fixed.collect()} == {
        "4/1/2025": (None, "1"), "2025-03-01": ("2025-04-01", "0"), "bad": ("2025-03-01", "0"),
        "1/1/2020": ("2021-01-01", "0")}
    assert scd.scd2_repair(fixed).exceptAll(fixed).count() == 0
    stored = member_jobs.run_member_history_repair(spark, sf0001)
    assert scd.scd2_duplicate_current(stored, "CustomerID").count() == 0
    assert stored.count() == spark.read.parquet(f"{sf0001}/member_history.parquet").count()
