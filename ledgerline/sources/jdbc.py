"""Relational tables over JDBC: pruned scans and incremental reads above a stored id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    columns: list[str] | None = None, id_col: str | None = None,
                    last: int | None = None, num_partitions: int | None = None,
                    lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Scan a database table; with ``id_col`` and ``last`` only rows with a larger id.

    The column list and the ``id_col > last`` predicate are pushed into the
    database query by Spark's JDBC source.  With ``num_partitions`` and id
    bounds the read is split into parallel range queries on ``id_col``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if num_partitions and id_col and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", id_col).option("numPartitions", num_partitions)
                  .option("lowerBound", lower).option("upperBound", upper))
    df = reader.load()
    if id_col and last is not None:
        df = df.where(F.col(id_col) > F.lit(last))
    return df.select(*columns) if columns else df
