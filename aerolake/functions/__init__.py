"""Column expressions used across the jobs; all are native Spark expressions."""

from aerolake.functions.clocks import (
    clock_diff,
    format_clock,
    hhmm_to_minutes,
    rollover_diff,
)
from aerolake.functions.dates import date_from_parts, parse_feed_date, year_range
from aerolake.functions.numeric import percent_half_up, round_half_up_int, rounded_mean
from aerolake.functions.text import city_state, clean_station_name, text_before, title_case

__all__ = [
    "clock_diff",
    "format_clock",
    "hhmm_to_minutes",
    "rollover_diff",
    "date_from_parts",
    "parse_feed_date",
    "year_range",
    "percent_half_up",
    "round_half_up_int",
    "rounded_mean",
    "city_state",
    "clean_station_name",
    "text_before",
    "title_case",
]
