"""Column expressions shared by the operators (text, numbers, dates, sizing, statistics)."""

from grainlens.functions.text import fold_key, title_runs, trim_ws, blank_to_null
from grainlens.functions.numbers import parse_number, first_number, round_even, nan_to_null
from grainlens.functions.dates import parse_market_date, parse_export_date, parse_iso_date

__all__ = [
    "fold_key", "title_runs", "trim_ws", "blank_to_null",
    "parse_number", "first_number", "round_even", "nan_to_null",
    "parse_market_date", "parse_export_date", "parse_iso_date",
]
