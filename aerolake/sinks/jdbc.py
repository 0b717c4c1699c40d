"""Append the model to existing tables of an external relational database.

Columns bind by name. Before appending, the keys already stored are read and
those rows are skipped, so a restart after a stop appends only what is missing
and never stores a row twice. Each partition is written in its own
transaction. The database must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.schema import LOAD_ORDER, PRIMARY_KEYS, conform


def jdbc_append_model(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    table_names: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append each table to its database table, parents first; returns table_name and rows read back."""
    spark = next(iter(tables.values())).sparkSession
    names = {t: (table_names or {}).get(t, t) for t in LOAD_ORDER}
    counts = []
    for table in LOAD_ORDER:
        target = names[table]
        keys = PRIMARY_KEYS[table]
        rows = conform(tables[table], table)
        stored = spark.read.jdbc(url, f"(SELECT {', '.join(keys)} FROM {target}) stored_keys", properties=properties)
        cond = [rows[k].eqNullSafe(stored[k]) for k in keys]
        missing = rows.join(stored, cond, "left_anti")
        if num_partitions:
            missing = missing.repartition(num_partitions)
        missing.write.jdbc(url, target, mode="append", properties=properties)
        read_back = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {target}) stored_rows", properties=properties)
        counts.append((table, int(read_back.first()[0])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
