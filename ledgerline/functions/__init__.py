"""Column expressions shared by the jobs.  All are native Spark expressions,
so they stay inside whole-stage code generation."""

from ledgerline.functions.dates import (
    calendar_of_key, date_key, days_between, is_late, month_bounds, season, valid_date,
)
from ledgerline.functions.values import (
    band, capitalize_words, is_decimal_text, is_integer_text, null_markers, round_half_up,
)
