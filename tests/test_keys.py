from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import assign_keys, rank_within


def test_assign_keys_dense_in_order_regardless_of_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).cast("string").alias("k")).repartition(13)
    keyed = assign_keys(df, "sk", ["k"], start=1).collect()
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.sk for r in by_key] == list(range(1, 501))


def test_rank_within_equals_window_row_number(spark):
    rows = [("big" if i % 3 else f"g{i % 7}", i % 11, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, seq int").repartition(5)
    got = rank_within(df, ["g"], [F.desc("v"), F.asc("seq")], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "seq")))
    assert sorted(map(tuple, got.select("g", "seq", "pos").collect())) == \
        sorted(map(tuple, want.select("g", "seq", "pos").collect()))


def test_rank_within_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g string, v int")
    got = sorted((r.g or "", r.v, r.pos) for r in rank_within(df, ["g"], [F.asc("v")], "pos").collect())
    assert got == [("", 1, 1), ("", 3, 2), ("a", 2, 1)]


def test_profile_and_row_counts(spark):
    from ledgerline.operators.relational import profile, table_row_counts
    df = spark.createDataFrame([(1, None), (None, "x"), (3, None)], "a int, b string")
    got = {r.column_name: (r.spark_type, r.null_count, r.row_count) for r in profile(df).collect()}
    assert got == {"a": ("int", 1, 3), "b": ("string", 2, 3)}
    counts = [tuple(r) for r in table_row_counts({"t1": df, "t2": df.limit(1)}).collect()]
    assert counts == [("t1", 3), ("t2", 1)]
