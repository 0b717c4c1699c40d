"""Clock readings: feed HHMM numbers to minutes since midnight, and back to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_to_minutes(value: Column | str, keep_midnight_hour: bool = False) -> Column:
    """Convert an HHMM clock number to minutes since midnight.

    2400 means midnight and becomes 0. By default values below 100 (00:01 to
    00:59 written without an hour) become null, as the published model has
    always done; ``keep_midnight_hour=True`` keeps them as minutes 1 to 59.
    A value above 2400 or with more than 59 minutes fails the job.
    """
    v = F.col(value) if isinstance(value, str) else value
    hours = F.floor(v / 100)
    minutes = v - hours * 100
    invalid = (v > 2400) | (minutes > 59)
    if not keep_midnight_hour:
        invalid = (v >= 100) & invalid
    converted = (
        F.when(v.isNull(), F.lit(None))
        .when(invalid, F.raise_error(F.concat(F.lit("invalid HHMM clock value: "), v.cast("string"))))
        .when(v == 2400, F.lit(0))
    )
    if not keep_midnight_hour:
        converted = converted.when(v < 100, F.lit(None))
    return converted.otherwise(hours * 60 + minutes).cast("int")


def clock_diff(actual: Column | str, scheduled: Column | str) -> Column:
    """Signed difference of two clocks in minutes, without dates."""
    a = F.col(actual) if isinstance(actual, str) else actual
    s = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    return (a - s).cast("int")


def rollover_diff(actual: Column | str, scheduled: Column | str) -> Column:
    """Difference of two clocks taken across midnight, in -720..719 minutes.

    Right only for true differences under twelve hours; null if either is null.
    """
    return (F.pmod(clock_diff(actual, scheduled) + 720, F.lit(1440)) - 720).cast("int")


def format_clock(minutes: Column | str) -> Column:
    """Print minutes as ``HH:MM:SS`` text (95 gives 01:35:00); null stays null.

    Negative durations get a leading minus sign, as a SQL TIME difference prints.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    mag = F.abs(m)
    text = F.format_string("%02d:%02d:00", F.floor(mag / 60).cast("int"), (mag % 60).cast("int"))
    return F.when(m.isNull(), F.lit(None).cast("string")).when(m < 0, F.concat(F.lit("-"), text)).otherwise(text)


def parse_clock_text(text: Column | str) -> Column:
    """Read ``HH:MM:SS`` text back to minutes since midnight; empty or null gives null."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, ":")
    return F.when(t.isNull() | (F.length(t) == 0), F.lit(None)).otherwise(
        (parts.getItem(0).cast("int") * 60 + parts.getItem(1).cast("int"))
    ).cast("int")
