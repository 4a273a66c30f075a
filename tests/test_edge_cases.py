"""Edge cases worked out by hand: large ids, restarts, odd files and exact rounding.  All rows are made up."""

import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes as C
from ledgerline.operators.relational import period_growth
from ledgerline.plans import  warehouse_jobs
from ledgerline.plans.member_jobs import run_member_version_history
from ledgerline.plans.warehouse import current_warehouse
from ledgerline.sources.files import csv_fields, csv_records


def test_growth_is_rounded_once(spark):
    rows = spark.createDataFrame([(1, Decimal("100000.00")), (2, Decimal("112349.96"))], "q int, revenue decimal(18,2)")
    assert [r["growth_pct"] for r in period_growth(rows, ["q"], "revenue").orderBy("q").collect()] == [None, 12.3]


def test_history_keeps_stored_values(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/member_history.parquet")
    got = run_member_version_history(spark, sf0001).toDF(*stored.columns, "start").drop("start")
    assert got.exceptAll(stored).count() == 0 and got.count() == stored.count()
    assert stored.filter("End_Date = ''").count() > 0


def test_lone_quotes_and_repeated_headers(spark):
    lines = spark.createDataFrame([('1,5" pipe,"a, b",x',), (',,',), ('"open,2',), ('"a ""b""",',)], "line string")
    assert [r[0] for r in lines.select(csv_fields(F.col("line"))).collect()] == [
        ["1", '5" pipe', "a, b", "x"], ["", "", ""], ['"open', "2"], ['a "b"', ""]]
    files = spark.createDataFrame([("f.csv", "id,name,id\n1,Ann,2\n")], "file_name string, body string")
    assert csv_records(files).first()["record"] == {"id": "1", "name": "Ann", "id_3": "2"}


def test_first_of_equal_names_is_accepted(spark):
    rows = spark.createDataFrame([("cy", "cy@x.org", 1), ("cy", "cy2@x.org", 2), ("bo", "no mail", 1), ("bo", "bo@x.org", 2)],
                                 "username string, email string, n int")
    got = {(r["username"], r["n"]): r["reason"]
           for r in C.check_constraints(rows, C.USERS, {}, order_by=["n"]).collect()}
    assert got == {("cy", 1): None, ("cy", 2): "duplicate_username", ("bo", 1): "invalid_email", ("bo", 2): None}


def test_patches_respect_foreign_keys(spark):
    tasks = spark.createDataFrame([(1, "a", None, "pending", 1, 1)], "id long, title string, description string, "
                                  "status string, project_id long, assigned_to long")
    patches = spark.createDataFrame([(1, 999, ["assigned_to"])], "id long, assigned_to long, set_fields array<string>")
    users = spark.createDataFrame([(1,)], "id long")
    table, rejected = C.patch_rows(tasks, patches, C.TASKS, {"users": users})
    assert table.first()["assigned_to"] == 1 and rejected.count() == 1


def test_second_build_becomes_current(spark, sf0001):
    root = warehouse_jobs.warehouse_root(spark)
    warehouse_jobs.run_build_warehouse(spark, sf0001)
    first = current_warehouse(spark, root)["fact_orders"]
    warehouse_jobs.run_build_warehouse(spark, sf0001)
    second = current_warehouse(spark, root)["fact_orders"]
    assert first.inputFiles() != second.inputFiles() and first.count() == second.count() > 0
