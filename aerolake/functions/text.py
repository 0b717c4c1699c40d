"""Text cleaning for names and places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that ends the airport part of a weather station name.
AIRPORT_MARKER = " AIRPORT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_before(value: Column | str, marker: str) -> Column:
    """Text before the first ``marker``, or the whole value if it is absent."""
    return F.substring_index(_col(value), marker, 1)


def title_case(value: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    ``O'NEIL-WEST`` gives ``O'Neil-West`` and ``2ND`` gives ``2Nd``. The lower-cased
    text is cut after each non-letter, so every piece starts where a capital belongs,
    and the first character of each piece is upper-cased.
    """
    pieces = F.split(F.lower(_col(value)), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), "")


def clean_station_name(value: Column | str) -> Column:
    """Station name reduced to its airport part and title-cased, for linking to airports."""
    return title_case(text_before(value, AIRPORT_MARKER))


def city_state(value: Column | str) -> tuple[Column, Column]:
    """Split ``City, ST`` at commas without trimming: (text before the first comma, the next part).

    The state keeps its leading space, is null without a comma, and parts after a
    second comma are ignored.
    """
    parts = F.split(_col(value), ",")
    return F.get(parts, 0), F.get(parts, 1)
