"""Line-level validation of the raw feeds; failing lines are set aside with a reason.

Validation is a report: the build jobs still read every line. A line can fail
several rules and then appears once per reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.text import clean_station_name
from aerolake.session import materialize
from aerolake.sources.ontime import ONTIME_COLUMNS, file_year
from aerolake.sources.weather import WEATHER_MEASURES

SOURCE_ORDER = ["file_name", "line_no"]


def repeated_lines(df: DataFrame, content: Sequence[str]) -> DataFrame:
    """``file_name, line_no`` of lines whose ``content`` equals an earlier line's (nulls equal).

    The first copy in source order passes. A 64-bit hash of the content is
    counted first (a one-column partial aggregate), so only lines whose hash
    repeats (the copies, plus rare collisions) go on to the exact comparison.
    They are written once, as finding them moves all lines. Their first position
    per exact content is found with a partial aggregate and joined back, and a
    large group of copies is split by the adaptive skew join instead of landing
    in one task.
    """
    keyed = df.select(*SOURCE_ORDER, F.xxhash64(*content).alias("h"), F.struct(*content).alias("content"))
    repeated_hashes = keyed.groupBy("h").count().where(F.col("count") > 1).select("h")
    candidates = materialize(keyed.join(repeated_hashes, "h", "left_semi"), "repeated")
    firsts = candidates.groupBy("h", "content").agg(F.min(F.struct(*SOURCE_ORDER)).alias("first"))
    return (
        candidates.join(firsts, ["h", "content"])
        .where(F.struct(*SOURCE_ORDER) != F.col("first"))
        .select(*SOURCE_ORDER)
    )


def _reasons(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """One row per line and failed check, from a single pass over ``df``."""
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks])
    return df.select(*SOURCE_ORDER, F.explode(F.filter(failed, lambda r: r.isNotNull())).alias("reason"))


def real_day(year: Column, month: Column, day: Column) -> Column:
    """The date of (year, month, day), or null when no such day exists (checked arithmetically)."""
    first = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    valid = day.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.make_date(year, month, day))


def _bad_clock(c: Column) -> Column:
    return c.isNotNull() & ((c < 1) | (c > 2400) | (c - F.floor(c / 100) * 100 > 59))


def validate_ontime(ontime: DataFrame, carrier_codes: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Failing on-time lines: file_name, line_no, reason.

    Reasons: unknown_carrier, unknown_airport, repeated_line, month_mismatch,
    bad_clock, bad_date (no real day, or DAY_OF_WEEK disagreeing with it).
    """
    codes = carrier_codes.select(F.col("UNIQUE_CARRIER").alias("code")).distinct().withColumn("known_code", F.lit(True))
    ids = airport_list.select(F.col("ORIGIN_AIRPORT_ID").alias("aid")).distinct()
    origin_ids = ids.select(F.col("aid").alias("ORIGIN_AIRPORT_ID"), F.lit(True).alias("known_origin"))
    dest_ids = ids.select(F.col("aid").alias("DEST_AIRPORT_ID"), F.lit(True).alias("known_dest"))
    flagged = (
        ontime.join(codes, ontime["OP_UNIQUE_CARRIER"] == codes["code"], "left")
        .join(origin_ids, "ORIGIN_AIRPORT_ID", "left")
        .join(dest_ids, "DEST_AIRPORT_ID", "left")
    )
    month_in_name = F.regexp_extract("file_name", r"ONTIME_REPORTING_(?:\d{4}_)?(\d{1,2})", 1)
    day = real_day(file_year(F.col("file_name")), F.col("MONTH"), F.col("DAY_OF_MONTH"))
    monday_one = F.weekday(day) + 1
    clocks = ["CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME"]
    checks = [
        (F.col("known_code").isNull(), "unknown_carrier"),
        (
            (F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("known_origin").isNull())
            | (F.col("DEST_AIRPORT_ID").isNotNull() & F.col("known_dest").isNull()),
            "unknown_airport",
        ),
        (
            (month_in_name == "") | F.col("MONTH").isNull() | (F.col("MONTH") != month_in_name.cast("int")),
            "month_mismatch",
        ),
        (reduce(lambda a, b: a | b, [_bad_clock(F.col(c)) for c in clocks]), "bad_clock"),
        (day.isNull() | F.col("DAY_OF_WEEK").isNull() | (F.col("DAY_OF_WEEK") != monday_one), "bad_date"),
    ]
    repeated = repeated_lines(ontime, [c for c, _ in ONTIME_COLUMNS]).withColumn("reason", F.lit("repeated_line"))
    return _reasons(flagged, checks).unionByName(repeated)


def validate_weather(station_weather: DataFrame, airport_names: DataFrame) -> DataFrame:
    """Failing weather lines: file_name, line_no, reason.

    Reasons: bad_date (not a real day in its file's format), year_mismatch,
    null_name, unlinked_station (cleaned name matches no airport name),
    repeated_line, duplicate_station_day (same station and day as an earlier
    line, with some other value different).
    """
    later_file = F.col("file_name").contains("2020")
    day = F.when(later_file, F.try_to_date(F.col("DATE"), "M/d/yyyy")).otherwise(
        F.try_to_date(F.col("DATE"), "yyyy-MM-dd")
    )
    file_year_text = F.regexp_extract("file_name", r"(\d{4})", 1)
    names = airport_names.select(F.col("AIRPORT_NAME").alias("linked_name")).distinct()
    lines = station_weather.withColumn("day", day).withColumn("cleaned", clean_station_name(F.col("NAME")))
    linked = lines.join(names, lines["cleaned"] == names["linked_name"], "left")
    others = ["NAME", *WEATHER_MEASURES]
    content = ["STATION", "NAME", "DATE", *WEATHER_MEASURES]
    checks = [
        (F.col("day").isNull(), "bad_date"),
        (
            F.col("day").isNotNull() & ((file_year_text == "") | (F.year("day") != file_year_text.cast("int"))),
            "year_mismatch",
        ),
        (F.col("NAME").isNull(), "null_name"),
        (F.col("NAME").isNotNull() & F.col("linked_name").isNull(), "unlinked_station"),
    ]
    repeated = repeated_lines(station_weather, content).withColumn("reason", F.lit("repeated_line"))
    conflicts = _station_day_conflicts(lines.where(F.col("day").isNotNull()), others).withColumn(
        "reason", F.lit("duplicate_station_day")
    )
    return _reasons(linked, checks).unionByName(repeated).unionByName(conflicts)


def _station_day_conflicts(lines: DataFrame, others: Sequence[str]) -> DataFrame:
    """Lines whose (STATION, day) matches an earlier line that differs in some other value.

    Lines are reduced to distinct variants (other values) per station-day with
    their first position. Every variant but the earliest conflicts from its first
    line on; lines of the earliest variant conflict once they come after the
    second variant's first line. The per-station-day window runs over variants,
    not lines, so copies never pile up in one partition.
    """
    keyed = lines.select(*SOURCE_ORDER, "STATION", "day", F.struct(*others).alias("variant"))
    variants = keyed.groupBy("STATION", "day", "variant").agg(F.min(F.struct(*SOURCE_ORDER)).alias("vfirst"))
    w = Window.partitionBy("STATION", "day").orderBy("vfirst")
    ranked = variants.withColumn("vrank", F.row_number().over(w)).withColumn(
        "second_first", F.min(F.when(F.col("vrank") == 2, F.col("vfirst"))).over(Window.partitionBy("STATION", "day"))
    )
    joined = keyed.join(ranked, ["STATION", "day", "variant"])
    pos = F.struct(*SOURCE_ORDER)
    conflict = (F.col("vrank") > 1) | (F.col("second_first").isNotNull() & (F.col("second_first") < pos))
    return joined.where(conflict).select(*SOURCE_ORDER)
