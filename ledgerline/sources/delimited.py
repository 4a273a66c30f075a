"""Delimited text readers with and without quote handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _string_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str], header: bool = False) -> DataFrame:
    """CSV where a double-quoted field may hold commas; every column is a string."""
    return (spark.read.schema(_string_schema(columns)).option("header", header)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Plain delimited text without quote handling: every ``sep`` splits.

    An embedded separator shifts the later fields one column to the right;
    fields beyond ``columns`` are dropped, as a fixed text table would.
    """
    return (spark.read.schema(_string_schema(columns)).option("header", header).option("sep", sep)
            .option("quote", "").option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """CSV with an optional header; array columns are written as their text form."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType
    cols = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode(mode).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             multi_line: bool = False) -> DataFrame:
    """CSV with a header: the given schema, or every column as a string.

    ``multi_line`` lets quoted fields span lines (long article text).
    """
    reader = spark.read.option("header", header).option("multiLine", multi_line).option("escape", '"')
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated text lines without quoting, one row per kept line.

    Blank lines and every line equal to the file's first line are dropped;
    ``fields`` splits on every comma.  See ``operators.employees`` for the
    validation that follows.
    """
    from pyspark.sql import functions as F
    from ledgerline.operators.employees import employee_lines
    from ledgerline.sources.files import read_landed_files
    lines = employee_lines(read_landed_files(spark, path))
    return lines.withColumn("fields", F.split("line", ",", -1))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per record with NULL fields written out."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
