"""Reading the raw feeds from CSV text with headers.

Real feed files may order or name their columns differently. Every line is
split into its fields, and each column is taken from the place that the header
of the line's own file gives it. Headers are found by the same job that reads
the lines. A quoted field may hold commas and doubled quotes, but no line break.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.numbering import sequence_id

# Java charset names that Spark only accepts with the legacy charset switch on.
_LEGACY_CHARSETS = {"windows-1252", "cp1252"}

# A comma and the field after it, quoted or plain.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def list_files(spark: SparkSession, paths: Sequence[str] | str, name_pattern: str | None = None) -> list[str]:
    """Files under ``paths`` (globs allowed) whose base name matches ``name_pattern`` from its start."""
    found = spark.read.text(list(paths) if not isinstance(paths, str) else paths).inputFiles()
    rx = re.compile(name_pattern) if name_pattern else None
    return sorted(f for f in found if rx is None or rx.match(f.rsplit("/", 1)[-1]))


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower() in _LEGACY_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _fields(line: Column) -> Column:
    """Fields of a line as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _places(header: Column, columns: Sequence[tuple[str, str]]) -> Column:
    """Positions of the columns in a header, from 1. A header that lacks one fails the job."""
    names = F.transform(_fields(F.coalesce(header, F.lit(""))), lambda name: F.lower(_unquoted(name)))
    wanted = F.array(*[F.lit(c.lower()) for c, _ in columns])
    missing = F.array_except(wanted, names)
    error = F.raise_error(F.concat(F.lit("a file lacks required columns: "), F.array_join(missing, ", ")))
    return F.when(F.size(missing) > 0, error).otherwise(F.transform(wanted, lambda name: F.array_position(names, name)))


def _typed(fields: str, places: str, columns: Sequence[tuple[str, str]]) -> list[Column]:
    """The columns of a split line. Empty fields, and those that a short line lacks, are null."""
    typed = []
    for k, (name, dtype) in enumerate(columns):
        value = F.nullif(_unquoted(F.get(fields, F.get(places, F.lit(k)) - 1)), F.lit(""))
        # Numbers may be written as '1.00' or '0945'; go through double so both read as intended.
        typed.append((value.cast("double") if dtype in ("int", "bigint", "smallint") else value).cast(dtype).alias(name))
    return typed


def read_csv_contents(files: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed feed rows from CSV files that are held whole in a table.

    Takes ``file_id``, ``file_name`` and ``content`` (the file's text). Returns ``file_id``, ``file_name``, ``line_no`` (from 1
    in each file, header not counted) and ``columns``, which are (name, type) pairs matched to headers without case.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line != "")
    placed = files.select("file_id", "file_name", lines.alias("lines"))
    placed = placed.withColumn("places", _places(F.get("lines", F.lit(0)), columns))
    # The lines depend on the places, so a header without any line is checked as well.
    checked = F.when(F.col("places").isNotNull(), F.col("lines"))
    split = placed.select("file_id", "file_name", "places", F.posexplode(checked).alias("line_no", "line")).where("line_no > 0")
    split = split.withColumn("fields", _fields(F.col("line")))
    return split.select("file_id", "file_name", F.col("line_no").cast("long"), *_typed("fields", "places", columns))


def read_csv_feed(
    spark: SparkSession,
    paths: Sequence[str] | str,
    columns: Sequence[tuple[str, str]],
    name_pattern: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Typed feed rows from headed CSV files, with ``file_name`` and ``line_no``: :func:`read_csv_lines` without paths."""
    return read_csv_lines(spark, paths, columns, name_pattern, encoding).drop("path")


def read_csv_lines(
    spark: SparkSession,
    paths: Sequence[str] | str,
    columns: Sequence[tuple[str, str]],
    name_pattern: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Typed feed rows from headed CSV files, with ``path``, ``file_name`` and ``line_no``.

    ``columns`` lists the (name, type) pairs to keep; names match headers
    case-insensitively and a file lacking one fails the job. ``line_no`` counts
    data lines from 1 within each file; files of one name in different folders are counted apart.
    """
    files = list_files(spark, paths, name_pattern)
    if not files:
        raise FileNotFoundError(f"no input files under {paths}")
    _allow_charset(spark, encoding)
    line = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        line.alias("line"),
    )
    numbered = sequence_id(lines.where("line <> ''"), ["path", "block", "seq"], "position")
    heads = numbered.groupBy("path").agg(F.min(F.struct("position", "line")).alias("head"))
    heads = heads.select("path", F.col("head.position").alias("first"), _places(F.col("head.line"), columns).alias("places"))
    split = numbered.join(heads, "path").where("position > first").withColumn("fields", _fields(F.col("line")))
    return split.select("path", "file_name", (F.col("position") - F.col("first")).alias("line_no"), *_typed("fields", "places", columns))


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """All columns of a headed CSV table with inferred types (for small reference files)."""
    _allow_charset(spark, encoding)
    options = {"header": "true", "escape": '"', "encoding": encoding, "mode": "FAILFAST", "inferSchema": "true"}
    return spark.read.options(**options).csv(path)


# Types that a CSV column can be read as, narrowest first.
CSV_TYPES = ["bigint", "double", "string"]


def profile_csv_contents(files: DataFrame) -> DataFrame:
    """Columns and types of CSV files that are held whole in a table (``file_id``, ``content``).

    One row per file and header column: ``column_name`` in upper case, ``position`` from 1, ``filled`` (values that are not
    empty), ``data_type``, the narrowest type that fits them all, and ``common_type``, the same over the columns of that
    name in all files. A type is null where there are no values. Values are summed up within tasks before they move.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line != "")
    split = files.select("file_id", F.posexplode(lines).alias("line_no", "line")).withColumn("fields", _fields(F.col("line")))
    fields = split.select("file_id", "line_no", F.posexplode("fields").alias("place", "field"))
    value = F.nullif(_unquoted(F.col("field")), F.lit(""))
    whole = value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull()
    width = F.when(whole, 0).when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), 1).when(value.isNotNull(), 2)
    record = F.col("line_no") > 0
    columns = fields.groupBy("file_id", (F.col("place") + 1).alias("position")).agg(
        F.upper(F.max(F.when(~record, _unquoted(F.col("field"))))).alias("column_name"),
        F.count(F.when(record, value)).alias("filled"),
        F.max(F.when(record, width)).alias("width"),
    ).where("column_name is not null")
    common = columns.groupBy("column_name").agg(F.max("width").alias("common"))
    types = F.array(*map(F.lit, CSV_TYPES))
    return columns.join(common, "column_name").select(
        "file_id", "column_name", "position", "filled", F.get(types, "width").alias("data_type"), F.get(types, "common").alias("common_type")
    )
