"""Gap-free row numbering that scales and does not depend on partitioning.

A window ``row_number()`` over the whole table runs in one task, and one over a
leading key puts a hot key in one task. Instead the table is range-partitioned
on the full ordering (whose last keys are unique, so a hot leading value is
split across many partitions), sorted within partitions, and tagged with its
partition and the position inside it. The tagged rows are written once as a
Parquet table in the shared checkpoint folder, so the per-partition counts
(which read only the partition column) and the final numbering see the same
rows, and the files come out clustered by the ordering. A running total over
the per-partition counts (one number per partition, so bounded by the
partition count, never by the data) gives each partition its offset; the
offsets travel to the executors as one literal array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import materialize

_PID = "__seq_pid"
_MID = "__seq_mid"
RANGE_BYTES = 64 << 20
LARGE_RANGE_BYTES = 1 << 30
SORTED_SIZE = 8  # rows being sorted take at least so many times the bytes of their compressed columns
UNKNOWN_BYTES = 1 << 62  # the planner's size for rows that come from no file is above this


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def ranges_for(size: int) -> int:
    """Ranges for ``size`` bytes: one per ``RANGE_BYTES``, without an upper limit.

    From 10,000 ranges on they grow first, up to ``LARGE_RANGE_BYTES``, as every task keeps a place for each range.
    """
    return -(-size // min(max(RANGE_BYTES, size // 10_000), max(RANGE_BYTES, LARGE_RANGE_BYTES)))


def range_count(df: DataFrame) -> int:
    """Ranges to sort into, by the size that the files ``df`` reads have in memory, so that a task's share stays the same.

    The sizes come from the plan's leaves, so no job runs. Small inputs get one range per core.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    size = sum(s for s in sizes if s < UNKNOWN_BYTES)
    return max(df.sparkSession.sparkContext.defaultParallelism, ranges_for(SORTED_SIZE * size))


def sequence_id(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (string names sort ascending, nulls last).

    ``order`` must be a total order (end it with unique columns) for the numbers
    to depend only on the data. The result is a new column ``id_col`` (bigint).
    """
    ordering = _order_columns(order)
    n = num_partitions or range_count(df)
    tagged = (
        df.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, f"numbered-{id_col.lower()}")
    counts = dict(tagged.groupBy(_PID).count().collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), F.col(_PID) + 1)
    return tagged.withColumn(id_col, (offset + local + F.lit(start)).cast("long")).drop(_PID, _MID)


def first_seen_id(
    df: DataFrame, keys: Sequence[str], position: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """One row per distinct ``keys``, numbered in order of first appearance.

    ``position`` columns give source order; the first position of each key is
    found with a partial (map-side) aggregate, so a hot key never gathers its
    rows in one task. Rows are first reduced to the smallest last column (a number)
    within the others, which needs no sort. Returns ``keys``, the first position as
    ``first_pos`` and ``id_col``.
    """
    *leading, last = position
    # Nulls come first among positions, but ``min`` leaves them out.
    smallest = F.when(F.count(last) == F.count(F.lit(1)), F.min(last)).alias(last)
    reduced = df.groupBy(*keys, *leading).agg(smallest)
    firsts = reduced.groupBy(*keys).agg(F.min(F.struct(*position)).alias("first_pos"))
    return sequence_id(firsts, [F.col("first_pos").asc()], id_col, start=start)


def first_position_id(
    df: DataFrame, keys: Sequence[str], position: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Give each distinct ``keys`` value the position number of its first row, leaving gaps.

    Rows are numbered from ``start`` in ``position`` order; each key then takes the
    smallest number among its rows. Keys compare null-equal (grouping does).
    """
    numbered = sequence_id(df.select(*keys, *position), list(position), "__pos_id", start=start)
    return numbered.groupBy(*keys).agg(F.min("__pos_id").alias(id_col))
