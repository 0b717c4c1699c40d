"""Integrity audits of the model: keys, references, required columns and domains.

Parquet tables do not enforce keys or NOT NULL, so the declared rules are
checked by jobs that return their violations. Null and domain counts of a
table come from one aggregate over it (shared by both checks in the audit),
keys from one grouped count, and references from one pass per child table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.plans.model import Model
from aerolake.schema import DOMAINS, FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(keys: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])


def check_primary_key(model: Model) -> DataFrame:
    """Key values held by two or more rows: table_name, key_value ('|'-joined, null as 'null'), rows."""
    tables = model.tables()
    frames = [
        tables[t]
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(t).alias("table_name"), _key_text(keys).alias("key_value"), "rows")
        for t, keys in ((t, PRIMARY_KEYS[t]) for t in LOAD_ORDER)
    ]
    return _union(frames)


def check_foreign_key(model: Model) -> DataFrame:
    """Unmatched non-null references: child_table, child_column, value, rows holding it.

    Each child table is read once: its reference columns are unfolded into
    (column, value) pairs and counted with a partial aggregate, so the anti-joins
    run on distinct values, not on the fact rows.
    """
    tables = model.tables()
    frames = []
    children = sorted({child for child, _, _, _ in FOREIGN_KEYS}, key=LOAD_ORDER.index)
    for child in children:
        refs = [(column, parent, parent_column) for c, column, parent, parent_column in FOREIGN_KEYS if c == child]
        pairs = F.explode(
            F.array(*[F.struct(F.lit(column).alias("column_name"), F.col(column).cast("long").alias("value")) for column, _, _ in refs])
        )
        values = (
            tables[child]
            .select(pairs.alias("p"))
            .select("p.column_name", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        for column, parent, parent_column in refs:
            parents = tables[parent].select(F.col(parent_column).cast("long").alias("value")).distinct()
            frames.append(
                values.where(F.col("column_name") == column)
                .join(parents, "value", "left_anti")
                .select(
                    F.lit(child).alias("child_table"),
                    F.lit(column).alias("child_column"),
                    F.col("value").cast("long").alias("value"),
                    F.col("rows").cast("long").alias("rows"),
                )
            )
    return _union(frames)


def _profile(df: DataFrame, table: str) -> DataFrame:
    """One aggregate per table counting nulls in required columns and values outside their domain."""
    counts = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}") for c in REQUIRED_COLUMNS[table]]
    counts += [
        F.count(F.when(F.coalesce(_domain_failure(c, rule), F.lit(False)), 1)).alias(f"bad__{c}")
        for c, rule in DOMAINS[table].items()
    ]
    return df.agg(*counts)


def _unpivot(profile: DataFrame, table: str, prefix: str, count_name: str) -> DataFrame:
    cols = [c for c in profile.columns if c.startswith(prefix)]
    stacked = profile.select(
        F.explode(
            F.array(*[F.struct(F.lit(c[len(prefix):]).alias("column_name"), F.col(c).cast("long").alias(count_name)) for c in cols])
        ).alias("s")
    ).select(F.lit(table).alias("table_name"), "s.column_name", f"s.{count_name}")
    return stacked.where(F.col(count_name) > 0)


def _profiles(model: Model) -> dict[str, DataFrame]:
    tables = model.tables()
    return {t: _profile(tables[t], t) for t in LOAD_ORDER}


def check_not_null(model: Model, profiles: dict[str, DataFrame] | None = None) -> DataFrame:
    """Nulls in required columns: table_name, column_name, null_rows (only columns with nulls)."""
    profiles = profiles or _profiles(model)
    return _union([_unpivot(profiles[t], t, "null__", "null_rows") for t in LOAD_ORDER])


def _domain_failure(column: str, rule) -> Column:
    c = F.col(column)
    if isinstance(rule, int):
        return F.length(c) > rule
    low, high = rule
    return (c < low) | (c > high)


def check_domain(model: Model, profiles: dict[str, DataFrame] | None = None) -> DataFrame:
    """Values outside declared domains: table_name, column_name, bad_rows. Nulls pass."""
    profiles = profiles or _profiles(model)
    return _union([_unpivot(profiles[t], t, "bad__", "bad_rows") for t in LOAD_ORDER])


def integrity_audit(model: Model) -> DataFrame:
    """Every violated rule: table_name, rule, column_names (declared order, ','-joined), violations."""
    pk = check_primary_key(model).groupBy("table_name").agg(F.sum("rows").cast("long").alias("violations"))
    pk_cols = F.create_map(*[x for t in LOAD_ORDER for x in (F.lit(t), F.lit(",".join(PRIMARY_KEYS[t])))])
    pk = pk.select("table_name", F.lit("primary_key").alias("rule"), pk_cols[F.col("table_name")].alias("column_names"), "violations")
    fk = (
        check_foreign_key(model)
        .groupBy("child_table", "child_column")
        .agg(F.sum("rows").cast("long").alias("violations"))
        .select(
            F.col("child_table").alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.col("child_column").alias("column_names"),
            "violations",
        )
    )
    profiles = _profiles(model)
    nn = check_not_null(model, profiles).select(
        "table_name", F.lit("not_null").alias("rule"), F.col("column_name").alias("column_names"), F.col("null_rows").alias("violations")
    )
    dom = check_domain(model, profiles).select(
        "table_name", F.lit("domain").alias("rule"), F.col("column_name").alias("column_names"), F.col("bad_rows").alias("violations")
    )
    return _union([pk, fk, nn, dom])
