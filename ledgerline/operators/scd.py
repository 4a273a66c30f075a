"""Slowly changing dimension, Type 2: merge, history lookups and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blank_to_null(c: str | Column) -> Column:
    """Empty or whitespace-only text becomes NULL."""
    from ledgerline.functions.values import is_blank
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(c), c)


def scd2_merge(history: DataFrame, updates: DataFrame, key: str, as_of: str,
               start_col: str = "Start_Date", end_col: str = "End_Date",
               current_col: str = "Is_Current") -> DataFrame:
    """Type 2 merge of an update batch into a versioned dimension.

    * Keys absent from ``updates`` keep all their rows unchanged.
    * For updated keys, current rows (flag ``'1'``) are closed: end = ``as_of``,
      flag ``'0'``; older rows are kept unchanged.
    * Every update row (repeats included) becomes a new current version
      starting ``as_of`` with a NULL end.  There is no change detection.

    One left join of the history against the *distinct* update keys; the
    history is scanned once and the key list is the only thing shuffled
    against it (broadcast by adaptive execution when it is small).
    """
    cols = history.columns
    upd_keys = updates.select(key).distinct().withColumn("_updated", F.lit(True))
    h = history.withColumn(end_col, blank_to_null(end_col))
    joined = h.join(upd_keys, key, "left")
    closing = F.col("_updated").isNotNull() & (F.col(current_col) == "1")
    kept = joined.select(*[
        F.when(closing, F.lit(as_of)).otherwise(F.col(end_col)).alias(c) if c == end_col else
        F.when(closing, F.lit("0")).otherwise(F.col(current_col)).alias(c) if c == current_col else
        F.col(c) for c in cols])
    added = updates.select(*[
        F.lit(as_of).alias(c) if c == start_col else
        F.lit(None).cast("string").alias(c) if c == end_col else
        F.lit("1").alias(c) if c == current_col else
        F.col(c) for c in cols])
    return kept.unionByName(added)


def parse_start_date(c: str | Column) -> Column:
    """Start date from either ``M/d/yyyy`` or ``yyyy-MM-dd`` text (NULL if neither)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_to_date(c, "M/d/yyyy"), F.try_to_date(c, "yyyy-MM-dd"))


def scd2_history(history: DataFrame, key: str, keys: list[str] | DataFrame | None = None,
                 start_col: str = "Start_Date") -> DataFrame:
    """All versions of the chosen keys (all keys when ``keys`` is None) in start-date order."""
    h = history
    if isinstance(keys, DataFrame):
        h = h.join(keys.select(key).distinct(), key, "left_semi")
    elif keys is not None:
        h = h.where(F.col(key).isin(list(keys)))
    # Spark resolves names case-insensitively, so the parsed column is added
    # by position next to the text column it is parsed from.
    return h.orderBy(F.col(key), parse_start_date(start_col)) \
        .select(*[F.col(c) for c in h.columns], parse_start_date(start_col).alias("start_date"))


def scd2_status_counts(history: DataFrame, current_col: str = "Is_Current") -> DataFrame:
    return history.groupBy(current_col).agg(F.count(F.lit(1)).alias("record_count"))


def scd2_duplicate_current(history: DataFrame, key: str, current_col: str = "Is_Current") -> DataFrame:
    return (history.where(F.col(current_col) == "1").groupBy(key)
            .agg(F.count(F.lit(1)).alias("current_count"))
            .where(F.col("current_count") > 1))


def scd2_as_of(history: DataFrame, as_of: str, start_col: str = "Start_Date", end_col: str = "End_Date") -> DataFrame:
    """Versions valid on ``as_of`` (``yyyy-MM-dd``): start <= as_of < end, an empty end is open.

    Validity intervals are half-open, so on a merge date the new version is
    current and the closed one is not.  Start and end dates may be written
    ``M/d/yyyy`` or ``yyyy-MM-dd``; rows whose start cannot be read are left out.
    A filter on each row, no shuffle.
    """
    day = F.to_date(F.lit(as_of))
    start = parse_start_date(start_col)
    end = parse_start_date(blank_to_null(end_col))
    return history.where((start <= day) & (end.isNull() | (end > day)))


def scd2_repair(history: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Leave each key at most one current version: the latest by start date.

    Every other current version ends on the day its successor starts.  Start
    texts that are no date come first; equal dates are ordered by the other
    columns as text.  All other rows keep their values, except that an empty
    ``End_Date`` becomes NULL.
    """
    current = F.coalesce(F.col("Is_Current") == "1", F.lit(False))
    start = parse_start_date("Start_Date")
    order = Window.partitionBy(key, current).orderBy(
        start.asc_nulls_first(), "Name", "Email", "Phone_Number", "Address", "JOIN_Date", "Start_Date")
    marked = history.withColumns({"_current": current, "_left": F.lead(F.lit(1)).over(order),
                                  "_next": F.lead(start).over(order)})
    replaced = F.col("_current") & F.col("_left").isNotNull()
    end = (F.when(replaced, F.date_format("_next", "yyyy-MM-dd"))
           .when(~F.col("_current"), F.when(F.col("End_Date") != "", F.col("End_Date"))))
    return marked.withColumns({"End_Date": end, "Is_Current": F.when(replaced, "0").otherwise(F.col("Is_Current"))}) \
        .select(*history.columns)
