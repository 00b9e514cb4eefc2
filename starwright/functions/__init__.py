"""Column expressions: calendar keys, UTC dates, amounts, ZIP and name matching."""

from . import columns
from .columns import calendar_date, calendar_key, day_end, name_key, prefix_match, utc_date

__all__ = ["columns", "calendar_date", "calendar_key", "day_end", "name_key", "prefix_match",
           "utc_date"]
