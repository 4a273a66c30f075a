"""Customer history (SCD Type 2) jobs over ``member_history`` and ``member_updates``.

The history is kept as a managed ORC table in a catalog database below the
session's checkpoint root.  Every rewrite goes through
``replace_managed_table``: the new version is complete before it replaces the
old one, and the old one is kept until the swap succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import scd
from ledgerline.operators.dated_history import dated_versions
from ledgerline.session import checkpoint_root
from ledgerline.sources.catalog import ensure_database, replace_managed_table
from ledgerline.sources.quoted_records import read_quoted_records
from ledgerline.sources.tables import SCHEMAS, read_table

DATABASE = "ledgerline_members"
HISTORY_TABLE = f"{DATABASE}.member_history"
DEFAULT_AS_OF = "2025-05-24"
UPDATES_TABLE = f"{DATABASE}.member_updates"
HISTORY_COLUMNS = [f.name for f in SCHEMAS["member_history"].fields]
UPDATE_COLUMNS = [f.name for f in SCHEMAS["member_updates"].fields]


def members_database(spark: SparkSession) -> str:
    import uuid
    return ensure_database(spark, DATABASE, f"{checkpoint_root(spark)}/catalog/{DATABASE}-{uuid.uuid4().hex}.db")


def normalize_history(history: DataFrame) -> DataFrame:
    """All nine columns as stored, except an empty or blank End_Date becomes NULL."""
    return history.select(*[scd.blank_to_null(c).alias(c) if c == "End_Date" else F.col(c)
                            for c in HISTORY_COLUMNS])


def seed_history(spark: SparkSession, history: DataFrame, table: str = HISTORY_TABLE) -> DataFrame:
    """Load the stored dimension into the managed ORC history table."""
    members_database(spark)
    return replace_managed_table(spark, table, normalize_history(history), "orc")


def merge_updates(spark: SparkSession, updates: DataFrame, as_of: str, table: str = HISTORY_TABLE) -> DataFrame:
    """Merge a staged batch into the history table and swap in the new version."""
    merged = scd.scd2_merge(spark.table(table), updates, "CustomerID", as_of)
    return replace_managed_table(spark, table, merged, "orc")


def reload_updates(spark: SparkSession, path: str, table: str = UPDATES_TABLE) -> DataFrame:
    """Replace the contents of the staged updates table with those of the CSV files at ``path``.

    The table keeps its name and columns; readers see its old contents until the new ones are complete.
    """
    members_database(spark)
    return replace_managed_table(spark, table, read_quoted_records(spark, path, UPDATE_COLUMNS), "orc")


def take_in_batches(spark: SparkSession, batches: DataFrame, table: str, rejects: str) -> DataFrame:
    """Fit customer records into the dated history ``table``, whatever order they arrive in.

    ``batches`` holds the update columns and ``Start_Date`` as text, for any number of dates.  The new history
    is complete before it replaces the old one; the table is created if there is none.  Records without a
    valid date go to the table ``rejects``, each once, however often it arrives.
    """
    members_database(spark)
    start = scd.parse_start_date("Start_Date")
    records = batches.where(start.isNotNull()).select(*UPDATE_COLUMNS, start.alias("Start_Date"))
    refused = batches.where(start.isNull()).select(*UPDATE_COLUMNS, "Start_Date")
    if spark.catalog.tableExists(rejects):
        refused = refused.unionByName(spark.table(rejects))
    if spark.catalog.tableExists(table):
        records = records.unionByName(spark.table(table).select(*UPDATE_COLUMNS, "Start_Date"))
    replace_managed_table(spark, rejects, refused.distinct(), "orc")
    return replace_managed_table(spark, table, dated_versions(records), "orc")


def run_member_seed_load(spark, root) -> DataFrame:
    return seed_history(spark, read_table(spark, root, "member_history"))


def run_scd2_member_merge(spark, root, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    seed_history(spark, read_table(spark, root, "member_history"))
    return merge_updates(spark, read_table(spark, root, "member_updates"), as_of)


def run_member_version_history(spark, root, keys=None) -> DataFrame:
    """Versions of the customers ``keys`` (all when None) in start order, their stored values unchanged."""
    return scd.scd2_history(read_table(spark, root, "member_history"), "CustomerID", keys)


def run_scd2_status_counts(spark, root) -> DataFrame:
    return scd.scd2_status_counts(read_table(spark, root, "member_history"))


def run_scd2_duplicate_current(spark, root) -> DataFrame:
    return scd.scd2_duplicate_current(read_table(spark, root, "member_history"), "CustomerID")


def run_member_history_as_of(spark, root, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer versions that were current on ``as_of``."""
    return scd.scd2_as_of(normalize_history(read_table(spark, root, "member_history")), as_of)


def run_member_history_repair(spark, root) -> DataFrame:
    """Repair the stored history table so that no customer has two current versions, and swap it in."""
    members_database(spark)
    table = f"{DATABASE}.member_history_repaired"
    replace_managed_table(spark, table, read_table(spark, root, "member_history"), "orc")
    return replace_managed_table(spark, table, scd.scd2_repair(spark.table(table)), "orc")
