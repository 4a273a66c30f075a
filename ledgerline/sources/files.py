"""Landed files as rows: splitting bodies into lines, fields and records.

A landed file is a row ``(file_name, body)``: either a row of a table of
arrived files or one file read with ``spark.read.text(..., wholetext=True)``
(see ``read_landed_files``).  Everything here is a column expression or an
``explode``, so files are parsed in parallel, one task per input split, and
the same code serves batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma and the field after it.  Double quotes matter only when they enclose the whole field.
CSV_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'


def read_landed_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Read every file under ``folder`` as one row ``(file_name, body)``."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"),
                                      F.col("value").alias("body"))


def body_lines(body: Column) -> Column:
    """Lines of a file body; a final newline does not start another line."""
    return F.split(F.regexp_replace(body, r"\n\z", ""), "\n", -1)


def explode_lines(files: DataFrame, keep: list[str], first_as: str | None = None,
                  first_parser=None, line_parser=None, spread: int | None = None) -> DataFrame:
    """One row per line: ``keep`` columns, ``_pos`` (0-based), ``_line`` and,
    with ``line_parser``, ``_parsed``.

    The body is split once per file.  ``first_as`` names a column holding the
    file's first line (passed through ``first_parser`` if given), computed
    once per file *before* the explode, so it is not recomputed per line.
    ``line_parser`` runs inside the generator, once per line: its result is a
    generator output, which later filters cannot re-inline (a parse placed
    in a projection would be substituted into every pushed-down predicate
    that uses it).

    A file's lines are produced by the task that reads the file.  With
    ``spread`` the raw lines are first hash-partitioned over ``spread``
    partitions and parsed there (behind a one-element generator, which
    keeps the same protection), so a single very large file is parsed by
    many tasks instead of one.
    """
    lines = body_lines(F.col("body"))
    extra = []
    if first_as:
        first = F.element_at(F.col("_lines"), 1)
        extra = [(first_parser(first) if first_parser else first).alias(first_as)]
    per_file = files.select(*keep, lines.alias("_lines")).select(*keep, "_lines", *extra)
    carried = keep + ([first_as] if first_as else [])
    if line_parser is None or spread:
        raw = per_file.select(*carried, F.posexplode("_lines").alias("_pos", "_line"))
        if line_parser is None:
            return raw
        raw = raw.repartition(spread, *[F.col(c) for c in keep], F.col("_pos"))
        one = F.array(F.struct(F.col("_pos"), F.col("_line"), line_parser(F.col("_line")).alias("_parsed")))
        return raw.select(*carried, F.inline(one))
    parsed = F.transform("_lines", lambda line, i: F.struct(
        i.alias("_pos"), line.alias("_line"), line_parser(line).alias("_parsed")))
    return per_file.select(*carried, F.inline(parsed))


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: commas inside a quoted field do not split, a lone quote is plain text."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1)), unquote)


def csv_header(line: Column) -> Column:
    """Field names of a header line; a repeated name gets its position as a suffix."""
    names = csv_fields(line)
    return F.transform(names, lambda name, i: F.when(
        F.array_position(names, name) == i + 1, name).otherwise(F.concat(name, F.lit("_"), (i + 1).cast("string"))))


def plain_fields(line: Column, sep: str = ",") -> Column:
    """Fields split on every ``sep``; no quote handling."""
    return F.split(line, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)


def csv_records(files: DataFrame, keep: list[str] | None = None, spread: int | None = None) -> DataFrame:
    """Records of CSV files with a header line, keyed by header name.

    One row per non-empty line after the first: ``keep`` columns,
    ``line_no`` (position in the file, header is 1), ``seq`` (1-based record
    position), ``raw`` and ``record``, a map from header name to field text.
    The header travels with its own file's lines, so no join is needed.
    ``spread`` parses the lines over that many partitions (see ``explode_lines``).
    """
    keep = keep or ["file_name"]
    staged = explode_lines(files, keep, "_header", csv_header, csv_fields, spread)
    records = staged.where((F.col("_pos") > 0) & (F.col("_line") != ""))
    parsed = records.select(*keep, "_header", "_pos", F.col("_line").alias("raw"),
                            F.col("_parsed").alias("_fields"))
    n = F.least(F.size("_header"), F.size("_fields"))
    return parsed.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "raw",
        F.map_from_arrays(F.slice("_header", 1, n), F.slice("_fields", 1, n)).alias("record"))
