"""CSV values with line breaks, read in pieces of a few hundred bytes."""

import random

import pytest

from ledgerline.plans.member_jobs import UPDATE_COLUMNS, reload_updates
from ledgerline.sources import catalog
from ledgerline.sources.quoted_records import read_quoted_records, write_quoted_csv

# The rows below are made up for the tests.


def made_up_rows(n):
    rand = random.Random(n)
    parts = ['"', '""', ",", "\n", "\n\n", "\r\n", "\r", " ", "\t", "é", "a", "word", "\\", "x" * 300, "'"]
    value = lambda: rand.choice([None, "plain", "".join(rand.choices(parts, k=rand.randint(1, 8)))])
    return [(str(i), *[value() for _ in range(5)]) for i in range(n)]


@pytest.fixture
def small_pieces(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
    spark.conf.set("spark.sql.files.openCostInBytes", old[1])


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_values_come_back_unchanged(spark, tmp_out, small_pieces):
    rows = made_up_rows(300)
    schema = ", ".join(f"`{c}` string" for c in UPDATE_COLUMNS)
    write_quoted_csv(spark.createDataFrame(rows, schema).coalesce(2), f"{tmp_out}/csv")
    assert in_order(read_quoted_records(spark, f"{tmp_out}/csv", UPDATE_COLUMNS).collect()) == in_order(rows)


def test_unquoted_and_short_records(spark, tmp_out):
    with open(f"{tmp_out}/a.csv", "w", newline="") as file:
        file.write('id,"na\nme"\n1, a b \n\n2\n"3","x"\n4,""\n5,say "hi"\n')
    found = in_order(read_quoted_records(spark, f"{tmp_out}/a.csv", ["id", "name"]).collect())
    assert found == [("1", " a b "), ("2", None), ("3", "x"), ("4", None), ("5", 'say "hi"')]


def test_reload_replaces_everything(spark, tmp_out):
    schema = ", ".join(f"`{c}` string" for c in UPDATE_COLUMNS)
    for n in (40, 7):
        write_quoted_csv(spark.createDataFrame(made_up_rows(n), schema), f"{tmp_out}/{n}")
    reload_updates(spark, f"{tmp_out}/40")
    for _ in range(2):  # the second time changes nothing
        table = reload_updates(spark, f"{tmp_out}/7")
        assert table.columns == UPDATE_COLUMNS and in_order(table.collect()) == in_order(made_up_rows(7))


def test_failed_exchange_keeps_the_old_table(spark, monkeypatch, tmp_out):
    db = catalog.ensure_database(spark, "exchange_test", f"{tmp_out}/db")
    catalog.replace_managed_table(spark, f"{db}.t", spark.range(3))
    run = type(spark).sql

    def failing(self, query, *args, **kwargs):
        if "__new_" in query and query.endswith("TO `exchange_test`.`t`"):
            raise RuntimeError("made up for the test")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", failing)
    with pytest.raises(RuntimeError):
        catalog.replace_managed_table(spark, f"{db}.t", spark.range(9))
    monkeypatch.undo()
    assert spark.table(f"{db}.t").count() == 3
