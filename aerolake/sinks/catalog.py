"""Catalog tables of the model: all six switch to a new load at once.

Rows lie in one table per model table, partitioned by load. The model's tables are views that show one load each, and a
single view, ``current_load``, says which. A load first writes its rows, which no view shows yet, and then replaces that
one view. If it stops before, readers keep seeing the last load, and a rerun gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.schema import LOAD_ORDER, PRIMARY_KEYS, column_names, conform, ddl
from aerolake.sinks.versioned import new_version

SWITCH = "current_load"
NO_LOAD = "none"


def _show_loads(spark: SparkSession, database: str, loads: dict[str, str]) -> None:
    shown = ", ".join(f"'{loads[table]}' AS `{table}`" for table in LOAD_ORDER)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{SWITCH}` AS SELECT {shown}")


def catalog_create(spark: SparkSession, database: str, base: str) -> None:
    """Create the database and the six typed tables, empty, where they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"`{database}`.`{SWITCH}`"):
        _show_loads(spark, database, dict.fromkeys(LOAD_ORDER, NO_LOAD))
    for table in LOAD_ORDER:
        rows = f"`{database}`.`{table}_loads`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {rows} ({ddl(table)}, load string) USING parquet PARTITIONED BY (load) "
            f"LOCATION '{base.rstrip('/')}/{table}'"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS SELECT {', '.join(column_names(table))} FROM {rows} "
            f"WHERE load = (SELECT `{table}` FROM `{database}`.`{SWITCH}`)"
        )


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of ``database``."""
    return spark.sql(f"SHOW TABLES IN `{database}`")


def write_load(spark: SparkSession, database: str, table: str, incoming: DataFrame, load: str) -> None:
    """Write a table's next rows: the incoming ones, and stored ones whose primary key is not among them."""
    rows, stored = conform(incoming, table), table_scan(spark, database, table)
    same_key = [stored[key].eqNullSafe(rows[key]) for key in PRIMARY_KEYS[table]]
    kept = stored.join(rows.select(*PRIMARY_KEYS[table]), same_key, "left_anti")
    # A partition named in the statement takes rows as they come; one named by a column would have each task sort its rows.
    insert = f"INSERT INTO `{database}`.`{table}_loads` PARTITION (load = '{load}') SELECT * FROM {{rows}}"
    spark.sql(insert, rows=rows.unionByName(kept))


def publish_catalog(tables: dict[str, DataFrame], database: str, base: str) -> DataFrame:
    """Load tables of the model into the catalog, parents first: same key replaces, new key adds.

    Creates the catalog tables if needed. Tables that are not given stay as they are. Returns each given table's
    number of rows after the load.
    """
    spark, load = next(iter(tables.values())).sparkSession, new_version()
    catalog_create(spark, database, base)
    given = [table for table in LOAD_ORDER if table in tables]
    for table in given:
        write_load(spark, database, table, tables[table], load)
    current = spark.table(f"`{database}`.`{SWITCH}`").first().asDict()
    _show_loads(spark, database, current | dict.fromkeys(given, load))
    counts = [(table, table_scan(spark, database, table).count()) for table in given]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def table_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole stored catalog table."""
    return spark.table(f"`{database}`.`{table}`")
