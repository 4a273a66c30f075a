"""Dense surrogate keys without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back.

    Partition ids and in-partition positions are physical properties of one
    evaluation; two evaluations (one for the partition sizes, one for the
    rows) need not agree.  Writing the tagged rows once fixes them as data,
    and it also cuts the lineage, so a lost executor recomputes nothing
    upstream of the written table.
    """
    from ledgerline.session import job_folder
    path = f"{job_folder(df.sparkSession, name)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def assign_keys(df: DataFrame, key_name: str, order_by: list[str], start: int = 1) -> DataFrame:
    """Add ``key_name``: dense integers ``start, start+1, ...`` in ``order_by`` order.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on ``order_by`` and sorted inside each
    partition; each row's index inside its partition plus the number of rows
    in all earlier partitions gives its key.  Only one row per partition (the
    partition's size) is aggregated and broadcast back, so the broadcast is
    bounded by the partition count, not by the data.  The tagged rows are
    written once (``_materialized``) so the sizes and the rows come from the
    same evaluation.  ``order_by`` should be a total order (unique keys) so
    that the keys follow it exactly.
    """
    ordered = df.repartitionByRange(_partitions(df), *order_by).sortWithinPartitions(*order_by)
    mid = F.monotonically_increasing_id()
    tagged = _materialized(ordered.withColumn("_kpid", F.shiftright(mid, 33)).withColumn(
        "_kidx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))), "keys")
    sizes = tagged.groupBy("_kpid").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kpid", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    keyed = tagged.join(F.broadcast(offsets), "_kpid")
    return keyed.select(
        (F.col("_koff") + F.col("_kidx") + F.lit(start)).cast("bigint").alias(key_name),
        *[F.col(c) for c in df.columns])


def rank_within(df: DataFrame, group_cols: list[str], order: list, name: str) -> DataFrame:
    """Add ``name``: 1..n inside each group in ``order`` order, without one task per group.

    ``Window.partitionBy(group)`` sends a whole group to one task, which a
    group holding a large share of the rows turns into a straggler.  Here
    the rows are range-partitioned on (group, order), so a large group spans
    several partitions.  For every (partition, group) pair the row count and
    first in-partition index are aggregated (at most partitions + groups
    rows); a small window over those pairs gives each pair the number of
    rows of its group in earlier partitions.  A row's rank is that offset
    plus its index inside the pair.  ``order`` must be a total order inside
    each group.
    """
    sort_keys = [F.col(c) for c in group_cols] + list(order)
    ordered = df.repartitionByRange(_partitions(df), *sort_keys).sortWithinPartitions(*sort_keys)
    mid = F.monotonically_increasing_id()
    tagged = _materialized(ordered.withColumn("_rpid", F.shiftright(mid, 33)).withColumn(
        "_ridx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))), "ranks")
    pairs = tagged.groupBy("_rpid", *group_cols).agg(F.count(F.lit(1)).alias("_rn"), F.min("_ridx").alias("_rmin"))
    earlier = Window.partitionBy(*group_cols).orderBy("_rpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pairs.select(F.col("_rpid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols],
                           "_rmin", F.coalesce(F.sum("_rn").over(earlier), F.lit(0)).alias("_roff"))
    cond = F.col("_rpid") == F.col("_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    keyed = tagged.join(offsets, cond)
    return keyed.select(*[F.col(c) for c in df.columns],
                        (F.col("_roff") + F.col("_ridx") - F.col("_rmin") + 1).cast("bigint").alias(name))
