"""A versioned dimension built from records that are each valid from their own date.

A key's versions follow from its dated records alone, so batches may arrive in any order, late or twice:
taking one in means adding its records and working out where each version of the key now ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated_versions(records: DataFrame, key: str = "CustomerID", start: str = "Start_Date") -> DataFrame:
    """One version per ``key`` and ``start`` date, ended by the key's next one.

    Of several records with the same key and date the greatest counts, compared column by column with
    NULL smallest.  That choice does not depend on order, and choosing again among earlier choices changes
    nothing, so stored versions can be passed in again as records.  Repeats are dropped before the shuffle;
    a key then has at most one row a day.
    """
    values = [c for c in records.columns if c not in (key, start)]
    last = records.groupBy(key, start).agg(F.max(F.struct(*values)).alias("_record"))
    end = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    return last.select(key, *[F.col("_record")[c].alias(c) for c in values], start, end.alias("End_Date")) \
        .withColumn("Is_Current", F.when(F.col("End_Date").isNull(), "1").otherwise("0"))
