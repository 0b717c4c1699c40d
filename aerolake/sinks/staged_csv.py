"""Headerless staged CSV files for bulk loaders, and reading them back.

NULL is an empty field and an empty string is a quoted empty field; text keeps
its leading and trailing spaces and inner quotes are doubled. Every row is one line:
a line break in a text is written as backslash n or r, and a backslash is doubled. Clocks are written
as ``HH:MM:SS`` and dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.clocks import format_clock, parse_clock_text
from aerolake.schema import LOAD_ORDER, TABLE_COLUMNS

CLOCK_COLUMNS = {"flight": ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]}

_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# A quoted empty field is read as this marker and turned back into an empty string,
# so that it stays distinct from an unquoted empty field (NULL).
_EMPTY_MARKER = "\u0000"


def _one_line(text: Column) -> Column:
    """Backslashes doubled, then line feeds and carriage returns written as backslash n and r."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _original(text: Column) -> Column:
    """Undo :func:`_one_line`: between doubled backslashes, a single one only stands before n or r."""
    parts = F.transform(
        F.split(text, r"\\\\"),
        lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.array_join(parts, "\\")


def staged_frame(df: DataFrame, table: str) -> DataFrame:
    """A table's columns in declared order, clocks formatted as text."""
    clocks = CLOCK_COLUMNS.get(table, [])

    def staged(name: str, kind: str) -> Column:
        return format_clock(name) if name in clocks else _one_line(F.col(name)) if kind == "string" else F.col(name)

    return df.select(*[staged(c, t).alias(c) for c, t in TABLE_COLUMNS[table]])


def write_staged_table(df: DataFrame, folder: str, table: str) -> int:
    """Write one table as headerless CSV into a new ``folder``; returns the data lines written."""
    staged_frame(df, table).write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(folder)
    return df.sparkSession.read.text(folder).count()


def export_staged_csv(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<table>`` (parents first); returns table_name and lines."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in [t for t in LOAD_ORDER if t in tables]:
        counts.append((name, write_staged_table(tables[name], f"{out_dir.rstrip('/')}/{name}", name)))
    return spark.createDataFrame(counts, "table_name string, lines bigint")


def read_staged_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a staged folder with the table's declared names and types."""
    clocks = CLOCK_COLUMNS.get(table, [])
    schema = ", ".join(f"{c} {'string' if c in clocks else t}" for c, t in TABLE_COLUMNS[table])
    raw = (
        spark.read.schema(schema)
        .options(
            header="false",
            quote='"',
            escape='"',
            nullValue="",
            emptyValue=_EMPTY_MARKER,
            mode="FAILFAST",
            dateFormat="yyyy-MM-dd",
        )
        .csv(folder)
    )
    out = []
    for c, t in TABLE_COLUMNS[table]:
        if c in clocks:
            out.append(parse_clock_text(F.col(c)).alias(c))
        elif t == "string":
            out.append(F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(_original(F.col(c))).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def load_staged_tables(spark: SparkSession, staged_dir: str) -> dict[str, DataFrame]:
    """Read all six staged folders back."""
    return {t: read_staged_table(spark, f"{staged_dir.rstrip('/')}/{t}", t) for t in LOAD_ORDER}
