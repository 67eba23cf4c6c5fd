"""Date parsing with explicit formats; unparseable text gives null."""

from pyspark.sql import Column, functions as F

from grainlens.functions.text import trim_ws


def _try(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


def parse_iso_date(c: Column) -> Column:
    """Strict ``yyyy-MM-dd``."""
    return _try(trim_ws(c), "yyyy-MM-dd")


def parse_market_date(c: Column) -> Column:
    """Market record dates: ISO, or day-first ``d/M/yyyy`` where there is a slash.

    Each text is tried in one format only, as a failed try costs far more than a good one.
    """
    t = trim_ws(c)
    return F.when(F.contains(t, F.lit("/")), _try(t, "d/M/yyyy")).otherwise(_try(t, "yyyy-MM-dd"))


def parse_export_date(c: Column) -> Column:
    """Price export dates: ``d-M-yyyy``, then ``d/M/yyyy`` (a trailing time is ignored), then ISO."""
    t = trim_ws(c)
    day_part = F.regexp_extract(t, r"^(\S+)", 1)
    return F.coalesce(_try(day_part, "d-M-yyyy"), _try(day_part, "d/M/yyyy"), _try(day_part, "yyyy-MM-dd"))
