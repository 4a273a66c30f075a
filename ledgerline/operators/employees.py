"""Employee text lines: filtering, validation and department aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.values import is_blank
from ledgerline.sources.files import explode_lines

# Whole numbers and decimal numbers, surrounding spaces allowed.
LOOSE_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
LOOSE_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def employee_lines(files: DataFrame) -> DataFrame:
    """Kept lines of each file with their position and validity.

    Blank lines and every line equal to the file's first line (the header)
    are dropped.  A line is valid with exactly 9 comma-separated fields,
    fields 1 and 9 integers and fields 5 and 8 decimal numbers.
    """
    exploded = explode_lines(files, ["file_name"], "_first").withColumnRenamed("_line", "line")
    kept = exploded.where(~is_blank(F.col("line")) & (F.col("line") != F.col("_first")))
    f = F.split("line", ",", -1)
    valid = ((F.size(f) == 9) & F.get(f, 0).rlike(LOOSE_INTEGER) & F.get(f, 8).rlike(LOOSE_INTEGER)
             & F.get(f, 4).rlike(LOOSE_DECIMAL) & F.get(f, 7).rlike(LOOSE_DECIMAL))
    return kept.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line",
                       F.coalesce(valid, F.lit(False)).alias("valid"))


def name_counts(lines: DataFrame) -> DataFrame:
    name = F.get(F.split("line", ",", -1), 1)
    return lines.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("line_count"))


def avg_salary_by_department(lines: DataFrame) -> DataFrame:
    f = F.split("line", ",", -1)
    return (lines.where("valid")
            .select(F.get(f, 2).alias("department"), F.trim(F.get(f, 4)).cast("double").alias("salary"))
            .groupBy("department").agg(F.avg("salary").alias("avg_salary")))


def headcount_by_department(lines: DataFrame) -> DataFrame:
    f = F.split("line", ",", -1)
    return lines.where("valid").groupBy(F.get(f, 2).alias("department")) \
        .agg(F.count(F.lit(1)).alias("headcount"))
