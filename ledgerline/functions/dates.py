"""Date parsing, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(text) -> Column:
    """The date in the first 10 characters of ``text`` read as ``yyyy-M-d``.

    Impossible dates (2017-02-30), blanks and NULL give NULL; any time part
    after the first 10 characters is ignored.
    """
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-M-d")


def date_key(text) -> Column:
    """``yyyyMMdd`` of a valid date as an integer, else -1."""
    d = valid_date(text)
    return F.coalesce(F.date_format(d, "yyyyMMdd").cast("int"), F.lit(-1))


def days_between(start_text, end_text) -> Column:
    """Calendar days from ``start_text`` to ``end_text``; NULL if either is invalid."""
    return F.datediff(valid_date(end_text), valid_date(start_text))


def is_late(delivered_text, estimated_text) -> Column:
    """1 when the delivery falls on a later day than the estimate, else 0."""
    return F.when(F.datediff(valid_date(delivered_text), valid_date(estimated_text)) > 0, 1) \
        .otherwise(0).cast("int")


def month_bounds(lo, hi) -> tuple[Column, Column]:
    """First day of ``lo``'s month and first day of the month after ``hi``."""
    return F.trunc(_col(lo), "month"), F.date_add(F.last_day(_col(hi)), 1)


def calendar_parts(d) -> dict[str, Column]:
    """Calendar attributes of a date: ISO weekday and week, English names."""
    d = _col(d)
    dow = (F.weekday(d) + 1).cast("int")
    return {
        "full_date": F.date_format(d, "yyyy-MM-dd"),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": F.when(dow >= 6, 1).otherwise(0).cast("int"),
    }


def calendar_of_key(key) -> dict[str, Column]:
    """Calendar attributes derived from a ``yyyyMMdd`` date key.

    Equivalent to joining the date dimension on its key, without the join:
    key -1 (unknown date) gives 'N/A' names and zeros.
    """
    key = _col(key)
    d = F.try_to_date(key.cast("string"), "yyyyMMdd")
    parts = calendar_parts(d)
    unknown = {"full_date": F.lit("N/A"), "day_name": F.lit("N/A"), "month_name": F.lit("N/A")}
    return {name: F.when(key == -1, unknown.get(name, F.lit(0))).otherwise(expr).cast(
        "string" if name in unknown else "int") for name, expr in parts.items()}


def season(d) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, otherwise Fall."""
    m = F.month(_col(d))
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isNotNull(), "Fall"))
