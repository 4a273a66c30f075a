"""Shared pieces of the corpus operators: words, seeded hashes and tables written once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import job_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return.  ``bytes.split()`` cuts at exactly these six bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts whose results a Python worker holds at a time: so many, or fewer if they have more bytes.
PART = 1000
PART_BYTES = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def held_out(key: Column) -> Column:
    """True for the third of the rows that no classifier may learn from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no column called that."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_udf(make: Callable[[], Callable], schema: str, together: bool = False) -> Callable:
    """A pandas UDF from a text (as UTF-8 bytes, empty for null) to a struct of ``schema``.

    ``make`` runs once per task and returns the function for one text, so it can prepare tables; if ``together``,
    that function takes a list of texts and returns a list of results.
    The UDF is marked nondeterministic so that selecting several fields of its result, or
    filtering on one, never evaluates it again.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = make()
        for batch in batches:
            rows, size = [], 0
            for data in batch:
                rows.append(data or b"" if together else function(data or b""))
                size += len(data or b"")
                if len(rows) == PART or size > PART_BYTES:  # results can be larger than the texts
                    yield pd.DataFrame(function(rows) if together else rows, columns=names)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(function(rows) if together else rows, columns=names)

    udf = F.pandas_udf(run, schema).asNondeterministic()
    return lambda text: udf(text.cast("binary"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files that every executor can reach, so losing an
    executor never repeats the work before this point, and costly columns are computed once.
    """
    path = f"{job_folder(df.sparkSession, name)}/data"
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "1").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, row: str = "_row") -> DataFrame:
    """``df`` written once with a number of its own for every row, so that null and repeated keys do not
    mix up rows.  The numbers are part of the written table and stay the same however often it is read."""
    return written(df.withColumn(row, F.monotonically_increasing_id()), "rows")
