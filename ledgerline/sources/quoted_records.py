"""CSV files whose quoted values may hold line breaks, read in parallel.

A reader that meets a line break cannot tell by itself whether a record ends there, so such files are usually
read by one task each.  Here each piece of a file is split into lines on its own.  A line break ends a record
if an even number of quotes stands before it in the file, and that takes no more than the number of quotes in
each earlier piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import _materialized

#: A comma and the field after it, in quotes (doubled inside) or without.
FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header, every value in quotes and unchanged; null is written as empty text."""
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def quoted_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(record)``: the text of each record below ``path``, line breaks included; headers and blank lines are left out.

    A quote that is never closed takes the rest of its file into one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"), F.col("value"),
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    lines = _materialized(lines, "csv_lines")
    own = Window.partitionBy("file", "piece").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.sum("quotes").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    total = F.sum("quotes").over(own) + F.col("before")
    lines = lines.join(pieces, ["file", "piece"]).withColumns(
        {"starts": (total - F.col("quotes")) % 2 == 0, "ends": total % 2 == 0,
         "first": (F.col("piece") == 0) & (F.min("line").over(own) == F.col("line"))})
    whole = lines.filter("starts and ends").select("first", F.col("value").alias("record"))
    # Only records over several lines are put together; those that span pieces continue the last one begun before
    lines = lines.filter("not (starts and ends)").withColumn("start", F.last(F.when(F.col("starts"), F.col("line")), True).over(own))
    begun = lines.groupBy("file", "piece").agg(F.max_by("start", "line").alias("last"))
    begun = begun.withColumn("open", F.last("last", True).over(earlier)).drop("last")
    parts = lines.join(begun, ["file", "piece"]).groupBy(F.coalesce("start", "open")).agg(
        F.max("first").alias("first"), F.array_sort(F.collect_list(F.struct("piece", "line", "value"))).alias("parts"))
    joined = parts.select("first", F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("record"))
    return whole.unionByName(joined).filter((F.col("record") != "") & ~(F.col("first") & F.lit(header))).select("record")


def _value(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def read_quoted_records(spark: SparkSession, path: str, columns: list[str], header: bool = True) -> DataFrame:
    """Every value as text, unchanged, by position; empty text and missing fields become null."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD), F.lit(1))
    return quoted_records(spark, path, header).select(fields.alias("f")).select(
        *[_value(F.get("f", F.lit(i))).alias(name) for i, name in enumerate(columns)])
