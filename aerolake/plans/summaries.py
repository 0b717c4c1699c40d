"""Summaries over the whole model: all reports in one table, load accounting, rotations, dashboard figures, weather effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.clocks import hhmm_to_minutes, parse_clock_text, rollover_diff
from aerolake.functions.dates import date_from_parts
from aerolake.functions.numeric import percent_half_up
from aerolake.operators.numbering import range_count
from aerolake.plans import reports
from aerolake.plans.flights import CLOCKS
from aerolake.plans.model import Model
from aerolake.plans.scope import DEFAULT_AIRLINE_IDS, DEFAULT_YEAR

WEATHER_TYPES = [f"WT{n:02d}" for n in range(1, 11)]


def all_reports(
    model: Model, year: int = 2019, city_more_than: int = 999, fog_more_than: int = 30, snow_above: int = 3, k: int = 5
) -> DataFrame:
    """Rows of the seven reports as ``report``, ``subject``, ``detail`` and ``value``."""
    none = F.lit(None).cast("string")
    parts = {
        "knock_on_delays": (reports.knock_on_delays(model), "DEST_AIRPORT", "AIRLINE", "DELAY_COUNT"),
        "avg_departure_delay": (reports.avg_departure_delay(model), "ORIGIN_AIRPORT", none, "DELAY_AT_ORIGIN"),
        "fog_cancellations": (reports.fog_cancellations(model, year), "ORIGIN_AIRPORT", "MONTH", "PERCENT_CANCELLATIONS"),
        "arrival_delays_by_city": (reports.arrival_delays_by_city(model, city_more_than), "CITY", "STATE", "DELAY_COUNT"),
        "fog_arrival_delay": (
            reports.fog_arrival_delay(model, fog_more_than), "AIRPORT_NAME", "UNIQUE_CARRIER_NAME", "DELAY_IN_MINS"
        ),
        "snow_delays": (reports.snow_delays(model, snow_above), "DEST_AIRPORT", none, "DELAY_COUNT_DUE_TO_SNOW"),
        "most_delayed_flights": (
            reports.most_delayed_flights(model, k), "RANK", "CARRIER", parse_clock_text("DELAY_DURATION")
        ),
    }
    rows = [
        frame.select(
            F.lit(name).alias("report"),
            F.col(subject).cast("string").alias("subject"),
            (F.col(detail) if isinstance(detail, str) else detail).cast("string").alias("detail"),
            (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"),
        )
        for name, (frame, subject, detail, value) in parts.items()
    ]
    found = rows[0]
    for more in rows[1:]:
        found = found.unionByName(more)
    return found


def load_reconciliation(
    ontime: DataFrame, aircraft: DataFrame, airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Lines per file and outcome: unknown_carrier, other_airline, other_year or published, the first that applies.

    Lines are counted per file, year and aircraft before the join, so it handles few rows.
    """
    counted = ontime.groupBy("file_name", "YEAR", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM").agg(F.count("*").alias("lines"))
    joined = counted.join(
        aircraft.select("CODE", "FL_NUM", "UNIQUE_CARRIER", "AIRLINE_ID"),
        counted["OP_UNIQUE_CARRIER"].eqNullSafe(F.col("CODE")) & counted["OP_CARRIER_FL_NUM"].eqNullSafe(F.col("FL_NUM")),
        "left",
    )
    outcome = (
        F.when(F.col("UNIQUE_CARRIER").isNull(), "unknown_carrier")
        .when(~F.coalesce(F.col("AIRLINE_ID").isin(list(airline_ids)), F.lit(False)), "other_airline")
        .when(F.col("YEAR") != year, "other_year")
        .otherwise("published")
    )
    return joined.groupBy("file_name", outcome.alias("outcome")).agg(F.sum("lines").alias("lines"))


def check_published(counted: DataFrame, flights: int) -> None:
    """Fail unless the lines counted as published are as many as the flight table's rows."""
    published = counted.where("outcome = 'published'").agg(F.sum("lines")).first()[0] or 0
    if published != flights:
        raise ValueError(f"{published} lines count as published, but the flight table has {flights} rows")


def airframe_rotations(ontime: DataFrame) -> DataFrame:
    """Legs of each airframe in order, and whether a late departure follows the airframe's late arrival there that day.

    A line that repeats an earlier one of its file counts once. Delays are measured across midnight. Lines are dealt by
    airframe first: they hardly ever repeat, so summing them up before would hold whole input files in memory for nothing.
    A task holds its lines several times, so it gets a quarter of a range.
    """
    content = [c for c in ontime.columns if c != "line_no"]
    flown = ontime.where("TAIL_NUM is not null and DEP_TIME is not null").repartition(4 * range_count(ontime), "TAIL_NUM")
    legs = flown.groupBy(*content).agg(F.min("line_no").alias("line_no"))
    timed = legs.select(
        "file_name",
        "line_no",
        "TAIL_NUM",
        "ORIGIN_AIRPORT_ID",
        "DEST_AIRPORT_ID",
        date_from_parts("YEAR", "MONTH", "DAY_OF_MONTH").alias("DATE"),
        *[hhmm_to_minutes(c, keep_midnight_hour=True).alias(c) for c in CLOCKS],
    )
    order = Window.partitionBy("TAIL_NUM").orderBy("DATE", "DEP_TIME", "file_name", "line_no")
    delayed = timed.withColumns(
        {"DEP_DELAY": rollover_diff("DEP_TIME", "CRS_DEP_TIME"), "ARR_DELAY": rollover_diff("ARR_TIME", "CRS_ARR_TIME")}
    )
    before = F.lag(F.struct("DATE", "DEST_AIRPORT_ID", "ARR_DELAY")).over(order)
    linked = delayed.withColumns({"LEG": F.row_number().over(order).cast("long"), "before": before})
    connected = F.coalesce(
        (F.col("before.DATE") == F.col("DATE")) & (F.col("before.DEST_AIRPORT_ID") == F.col("ORIGIN_AIRPORT_ID")), F.lit(False)
    )
    late = F.coalesce((F.col("before.ARR_DELAY") > 0) & (F.col("DEP_DELAY") > 0), F.lit(False))
    return linked.select(
        "file_name",
        "line_no",
        "TAIL_NUM",
        "LEG",
        "DEP_DELAY",
        F.col("before.ARR_DELAY").alias("PREV_ARR_DELAY"),
        connected.alias("CONNECTED"),
        (connected & late).alias("KNOCK_ON"),
    )


def punctuality_cube(model: Model) -> DataFrame:
    """Counts and delay minutes per airline, origin and month, and all their subtotals (null means all values).

    Flights are summed per aircraft, origin and month first; the cube expands those sums, not the flights.
    """
    late = {"LATE_DEPARTURES": reports.late_departure(), "LATE_ARRIVALS": reports.late_arrival()}
    causes = {f"{cause}_MINUTES": f"{cause}_DELAY" for cause in ("CARRIER", "WEATHER", "NAS", "SECURITY")}
    summed = model.flight.groupBy("AIRCRAFT_ID", "ORIGIN_AIRPORT_ID", F.month("DATE").alias("MONTH")).agg(
        F.count("*").alias("FLIGHTS"),
        F.count_if(F.col("CANCELLED") == 1).alias("CANCELLED"),
        *[F.count_if(condition).alias(name) for name, condition in late.items()],
        *[F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in causes.items()],
    )
    named = summed.join(model.aircraft.select("AIRCRAFT_ID", "AIRLINE_ID"), "AIRCRAFT_ID")
    figures = ["FLIGHTS", "CANCELLED", *late, *causes]
    return named.cube("AIRLINE_ID", "ORIGIN_AIRPORT_ID", "MONTH").agg(*[F.sum(c).alias(c) for c in figures])


def weather_type_effect(model: Model) -> DataFrame:
    """Flights and late arrivals with and without each weather type at the destination on the day.

    A flight counts once if both arrival clocks and some weather row of the day are known.
    """
    arrived = model.flight.where("CRS_ARR_TIME is not null and ARR_TIME is not null")
    per_day = arrived.groupBy(F.col("DEST_AIRPORT_ID").alias("AIRPORT_ID"), "DATE").agg(
        F.count("*").alias("flights"), F.count_if(reports.late_arrival()).alias("late")
    )
    seen = model.weather.groupBy("AIRPORT_ID", "DATE").agg(
        *[F.coalesce(F.max((F.col(w) == 1).cast("int")), F.lit(0)).alias(w) for w in WEATHER_TYPES]
    )
    sums = per_day.join(seen, ["AIRPORT_ID", "DATE"]).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("flights", "late")],
        *[F.coalesce(F.sum(F.col(n) * F.col(w)), F.lit(0)).alias(f"{n}_{w}") for n in ("flights", "late") for w in WEATHER_TYPES],
    )
    kinds = [
        F.struct(
            F.lit(w).alias("WEATHER_TYPE"),
            F.col(f"flights_{w}").alias("FLIGHTS_WITH"),
            F.col(f"late_{w}").alias("LATE_WITH"),
            (F.col("flights") - F.col(f"flights_{w}")).alias("FLIGHTS_WITHOUT"),
            (F.col("late") - F.col(f"late_{w}")).alias("LATE_WITHOUT"),
        )
        for w in WEATHER_TYPES
    ]
    return sums.select(F.inline(F.array(*kinds))).select(
        "WEATHER_TYPE",
        "FLIGHTS_WITH",
        "LATE_WITH",
        percent_half_up("LATE_WITH", "FLIGHTS_WITH").alias("PERCENT_LATE_WITH"),
        "FLIGHTS_WITHOUT",
        "LATE_WITHOUT",
        percent_half_up("LATE_WITHOUT", "FLIGHTS_WITHOUT").alias("PERCENT_LATE_WITHOUT"),
    )


def year_over_year(models: dict[int, Model], months: Sequence[int], **thresholds: int) -> DataFrame:
    """Six reports of two years side by side, over the given months; null for a year without such a row.

    ``models`` maps the earlier and the later year to their models. ``thresholds`` are those of :func:`all_reports`.
    """
    found = []
    for year, model in sorted(models.items()):
        flight = model.flight.where(F.month("DATE").isin(list(months)))
        rows = all_reports(Model(**{**vars(model), "flight": flight}), year, **thresholds)
        found.append(rows.where("report <> 'most_delayed_flights'").withColumn("year", F.lit(year)))
    earlier, later = (F.max(F.when(F.col("year") == year, F.col("value"))) for year in sorted(models))
    # Grouping treats nulls as equal, which a join of the two years would not.
    return found[0].unionByName(found[1]).groupBy("report", "subject", "detail").agg(
        earlier.alias("earlier_value"), later.alias("later_value")
    )


def missed_connections(model: Model, transfer: int = 30, longest: int = 180) -> DataFrame:
    """Connections within one airline at each airport, and how many of them delays broke.

    A flight connects to those that are due to leave its destination for anywhere but its origin, ``transfer`` to
    ``longest`` minutes after it is due. The connection is missed if delays leave less than ``transfer`` minutes.
    Flights that are alike in all this are counted first. Departures meet the arrivals of their own stretch of
    ``longest`` minutes only, so a busy airport is spread over its days and hours.
    """
    flights = model.flight.join(model.aircraft.select("AIRCRAFT_ID", "AIRLINE_ID"), "AIRCRAFT_ID")
    day = F.datediff("DATE", F.lit("1970-01-01").cast("date")) * 1440
    overnight = F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), 1440).otherwise(0)
    key, alike = ["AIRPORT_ID", "AIRLINE_ID"], ["due", "delay", "other"]
    arrivals = flights.where("CRS_DEP_TIME is not null").select(
        F.col("DEST_AIRPORT_ID").alias("AIRPORT_ID"),
        "AIRLINE_ID",
        (day + F.col("CRS_ARR_TIME") + overnight).alias("due"),
        rollover_diff("ARR_TIME", "CRS_ARR_TIME").alias("delay"),
        F.col("ORIGIN_AIRPORT_ID").alias("other"),
    )
    departures = flights.select(
        F.col("ORIGIN_AIRPORT_ID").alias("AIRPORT_ID"),
        "AIRLINE_ID",
        (day + F.col("CRS_DEP_TIME")).alias("due"),
        rollover_diff("DEP_TIME", "CRS_DEP_TIME").alias("delay"),
        F.col("DEST_AIRPORT_ID").alias("other"),
    )
    a, b = (t.where("delay is not null").groupBy(*key, *alike).agg(F.count("*").alias("n")) for t in (arrivals, departures))
    stretch = [F.floor((F.col("due") + minutes) / longest) for minutes in (transfer, longest)]
    a = a.withColumn("stretch", F.explode(F.array_distinct(F.array(*stretch)))).alias("a")
    b = b.withColumn("stretch", F.floor(F.col("due") / longest)).alias("b")
    gap = F.col("b.due") - F.col("a.due")
    pairs = a.join(b, [*key, "stretch"]).where(gap.between(transfer, longest) & (F.col("a.other") != F.col("b.other")))
    count = F.col("a.n") * F.col("b.n")
    missed = gap + F.col("b.delay") - F.col("a.delay") < transfer
    return pairs.groupBy(*key).agg(F.sum(count).alias("CONNECTIONS"), F.sum(F.when(missed, count).otherwise(0)).alias("MISSED"))
