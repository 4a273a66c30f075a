"""Catalog tables: external and managed tables, loads, appends and staged swaps.

External tables are declared over files that the caller owns: dropping the
table keeps them.  Managed tables live in the database folder: dropping one
deletes its files.  ``replace_managed_table`` writes a complete new version
before it becomes visible, so a reader never sees a half-written table and
the previous version stays until the swap has succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` (at ``location`` if given) unless it exists."""
    if not spark.catalog.databaseExists(name):
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    return name


def create_external_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                          fmt: str = "csv", options: dict | None = None) -> None:
    """Declare a table over existing files at ``location``; dropping it keeps the files."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE {_quote(name)} ({schema_ddl}) USING {fmt} "
              f"{'OPTIONS (' + opts + ')' if opts else ''} LOCATION '{location}'")


def create_managed_table(spark: SparkSession, name: str, schema_ddl: str, fmt: str = "orc") -> None:
    """Create an empty managed table; its files live in the database folder."""
    spark.sql(f"CREATE TABLE {_quote(name)} ({schema_ddl}) USING {fmt}")


def load_into(table: str, df: DataFrame) -> None:
    """Replace a table's contents with ``df`` (positional, like ``LOAD DATA ... OVERWRITE``)."""
    df.write.insertInto(table, overwrite=True)


def append_into(table: str, df: DataFrame) -> None:
    """Append ``df`` to a table by position (``INSERT INTO ... SELECT``)."""
    df.write.insertInto(table, overwrite=False)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def replace_managed_table(spark: SparkSession, name: str, df: DataFrame, fmt: str = "orc") -> DataFrame:
    """Write ``df`` as a complete new managed table, then swap it in for ``name``.

    The new version is written under a staging name first.  Only after that
    write has succeeded is the old table renamed aside (``<name>__old_<tag>``)
    and the staging table renamed to ``name``.  ``df`` may read ``name``
    itself: its rows are fully written before the swap.  If the new table cannot take
    the name, the old one gets it back.  Earlier versions
    are kept for rollback; pruning them is left to the table's owner.
    """
    db, _, short = name.rpartition(".")
    prefix = f"{db}." if db else ""
    tag = uuid.uuid4().hex[:12]
    staging, previous = f"{prefix}{short}__new_{tag}", f"{prefix}{short}__old_{tag}"
    df.write.format(fmt).saveAsTable(staging)
    existed = spark.catalog.tableExists(name)
    if existed:
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(previous)}")
    try:
        spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    except Exception:
        if existed:
            spark.sql(f"ALTER TABLE {_quote(previous)} RENAME TO {_quote(name)}")
        raise
    return spark.table(name)
