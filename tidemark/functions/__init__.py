"""Column-level helpers: finite checks, safe ratios, UTC calendar parts,
offset-aware time parsing and the text forms bars are stored and shown in."""

from tidemark.functions.values import finite, finite_or_null, parse_number, ratio, ratio_minus_one
from tidemark.functions.times import (
    parse_instant,
    utc_wall,
    utc_date,
    utc_weekday,
    utc_month,
    utc_text,
    berlin_offset_hours,
    berlin_text,
    micros,
)

__all__ = [
    "finite", "finite_or_null", "ratio", "ratio_minus_one", "parse_number",
    "parse_instant", "utc_wall", "utc_date", "utc_weekday", "utc_month", "utc_text",
    "berlin_offset_hours", "berlin_text", "micros",
]
