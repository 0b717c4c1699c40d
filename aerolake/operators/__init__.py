"""Reusable table operators built from DataFrame calls."""

from aerolake.operators.grouping import dedupe_keep_first, first_non_null, first_row_by
from aerolake.operators.numbering import first_position_id, first_seen_id, sequence_id

__all__ = [
    "dedupe_keep_first",
    "first_non_null",
    "first_row_by",
    "first_position_id",
    "first_seen_id",
    "sequence_id",
]
