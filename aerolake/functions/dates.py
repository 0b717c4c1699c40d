"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date spellings the weather feeds use: ISO in one yearly file, US month/day/year in the other.
FEED_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def parse_feed_date(text: Column | str, formats=FEED_DATE_FORMATS) -> Column:
    """Parse a date written in any of ``formats``; anything else fails the job."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])
    return F.when(t.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable date: "), t)).cast("date"))
    )


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Build a date from its parts; an impossible day fails the job."""
    return F.make_date(
        F.col(year) if isinstance(year, str) else year,
        F.col(month) if isinstance(month, str) else month,
        F.col(day) if isinstance(day, str) else day,
    )


def year_range(column: Column | str, year: int) -> Column:
    """``column`` lies in calendar ``year``, written as a range so it reaches the scan."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))
