"""Small relational building blocks: projection, lookup, top-k, growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def lookup(table: DataFrame, key: str, ids: DataFrame, id_col: str = "id",
           columns: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` for many requested ids at once.

    One row per requested id with ``found`` and the requested columns (NULL
    when not found).  A left join on the key; the table is not collected.
    """
    cols = columns or [c for c in table.columns if c != key]
    right = table.select(F.col(key).alias("_lk"), F.lit(True).alias("_found"), *cols)
    joined = ids.join(right, ids[id_col] == right["_lk"], "left")
    return joined.select(F.col(id_col), F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *cols)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a per-partition top-k then merge)."""
    return df.orderBy(*order).limit(k)


def period_growth(df: DataFrame, order_cols: list[str], value: str, scale: int = 1,
                  out: str = "growth_pct") -> DataFrame:
    """Percent change of ``value`` from the previous row in ``order_cols`` order.

    Meant for already-aggregated series (one row per period), so the
    unpartitioned window sees a bounded number of rows.  NULL on the first row
    and when the previous value is 0 or NULL.
    """
    prev = F.lag(F.col(value)).over(Window.orderBy(*order_cols))
    # In decimals with 12 places in the quotient, so the only rounding that counts is the last one.
    change = ((F.col(value) - prev) * 100).cast("decimal(26,8)")
    growth = F.try_divide(change, F.when(prev != 0, prev).cast("decimal(24,8)"))
    return df.withColumn(out, F.round(growth, scale).cast("double"))


def profile(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Row count and, per column, its Spark type and NULL count, in one aggregation pass.

    ``names`` maps output names (e.g. the original file header) to columns;
    by default every column is profiled under its own name.
    """
    names = names or {c: c for c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names.values())]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join("'{}', '{}', _n{}".format(label.replace("'", "''"), types[col], i)
                      for i, (label, col) in enumerate(names.items()))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) AS (column_name, spark_type, null_count)",
                                    "_rows AS row_count") \
        .select("column_name", "spark_type", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named DataFrame, in the given order."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        out = c if out is None else out.unionByName(c)
    return out
