import pytest

from ledgerline.plans import member_jobs as J
from ledgerline.plans.member_sql import MEMBER_ORACLES
from oracle import assert_frame_matches, duck


@pytest.mark.parametrize("name", sorted(MEMBER_ORACLES))
def test_matches_independent_sql(spark, sf001, name):
    actual = getattr(J, f"run_{name}")(spark, sf001)
    assert_frame_matches(actual, duck(sf001, MEMBER_ORACLES[name]))


def test_merge_closes_only_updated_current_rows(spark):
    # Customers, e-mails and addresses below are made up for the test.
    from ledgerline.operators.scd import scd2_duplicate_current, scd2_merge
    cols = "CustomerID string, Name string, Email string, Phone_Number string, Address string, " \
           "JOIN_Date string, Start_Date string, End_Date string, Is_Current string"
    history = spark.createDataFrame([
        ("1", "A", "a@x", "1", "1 Road, Town", "1/2/2020", "4/1/2025", "", "1"),
        ("2", "B", "b@x", "2", "2 Road, Town", "1/2/2020", "2024-01-01", "2025-04-01", "0"),
        ("2", "B", "b2@x", "2", "2 Road, Town", "1/2/2020", "4/1/2025", None, "1"),
        ("3", "C", "c@x", "3", "3 Road", "1/2/2020", "4/1/2025", " ", "1")], cols)
    updates = spark.createDataFrame([("2", "B", "b3@x", "2", "2 Road, Town", "1/2/2020"),
                                     ("4", "D", "d@x", "4", "4 Road", "5/5/2025")],
                                    "CustomerID string, Name string, Email string, Phone_Number string, "
                                    "Address string, JOIN_Date string")
    merged = scd2_merge(history, updates, "CustomerID", "2025-05-24")
    rows = sorted((r.CustomerID, r.Email, r.End_Date, r.Is_Current) for r in merged.collect())
    assert rows == [("1", "a@x", None, "1"), ("2", "b2@x", "2025-05-24", "0"), ("2", "b3@x", None, "1"),
                    ("2", "b@x", "2025-04-01", "0"), ("3", "c@x", None, "1"), ("4", "d@x", None, "1")]
    assert scd2_duplicate_current(merged, "CustomerID").count() == 0


def test_seed_then_merge_swaps_table_versions(spark, sf0001):
    seeded = J.run_member_seed_load(spark, sf0001).count()
    merged = J.run_scd2_member_merge(spark, sf0001)
    updates = spark.read.parquet(f"{sf0001}/member_updates.parquet").count()
    assert merged.count() == seeded + updates
    assert spark.catalog.tableExists(J.HISTORY_TABLE)


def test_as_of_uses_half_open_intervals(spark):
    from ledgerline.operators.scd import scd2_as_of
    # Customer rows below are made up for the test.
    cols = "CustomerID string, Start_Date string, End_Date string"
    history = spark.createDataFrame([("1", "4/1/2025", "2025-05-24"), ("1", "2025-05-24", None),
                                     ("2", "4/1/2025", ""), ("3", "2025-06-01", None)], cols)
    got = sorted((r.CustomerID, r.Start_Date) for r in scd2_as_of(history, "2025-05-24").collect())
    assert got == [("1", "2025-05-24"), ("2", "4/1/2025")]
