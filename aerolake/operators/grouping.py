"""Order-aware grouping: first values and first rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the first non-null value of each column separately, by ``order``.

    One output row can mix input rows; a column null on every row stays null.
    Uses ``min_by`` on a struct of the order, which aggregates map-side.
    """
    pos = F.struct(*order)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def first_row_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the values of ``columns`` on the first row by ``order``."""
    pos = F.struct(*order)
    first = F.min_by(F.struct(*columns), pos).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("__first")[c].alias(c) for c in columns])


def dedupe_keep_first(df: DataFrame, subset: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of rows equal on ``subset`` (nulls equal), keep the first by ``order``."""
    rest = [c for c in df.columns if c not in subset]
    kept = first_row_by(df, subset, order, rest)
    return kept.select(*df.columns)
