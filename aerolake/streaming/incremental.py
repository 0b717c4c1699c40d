"""Incremental loads: keep published tables equal to a full rebuild over the input seen so far.

On-time files arrive whole and are put into the stored model one by one (:mod:`aerolake.plans.file_loads`).

Weather lines arrive in batches. Each is stored as a new folder and recorded in a log keyed by the batch id; a batch that
comes again after a stop writes a new folder whose record supersedes the old one, so no line is counted twice. The weather
table is then built over all accepted lines. The streams' checkpoints record what was applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans.file_loads import Scope, load_files, load_files_into_reports, report_model, stored_reports
from aerolake.plans.model import build_for
from aerolake.plans.scope import DEFAULT_AIRLINE_IDS, DEFAULT_YEAR
from aerolake.plans.weather import build_weather
from aerolake.sinks import snapshots, versioned
from aerolake.sources.ontime import ONTIME_COLUMNS
from aerolake.sources.weather import WEATHER_MEASURES, weather_ingest
from aerolake.streaming.arrivals import follow_arrivals

ONTIME_FEED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in ONTIME_COLUMNS)
WEATHER_FEED_SCHEMA = "file_name string, line_no bigint, STATION string, NAME string, DATE string, " + ", ".join(
    f"{m} double" for m in WEATHER_MEASURES
)
_LINES = "_lines"
_LINES_LOG = "_lines_log"
_LOG_SCHEMA = "batch_id bigint, path string, version string"


def accepted_lines(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Every line accepted so far: the newest stored folder of each batch id."""
    log = versioned.read_log(spark, f"{base.rstrip('/')}/{_LINES_LOG}", _LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], schema)
    paths = [row["path"] for row in log.groupBy("batch_id").agg(F.max_by("path", "version").alias("path")).collect()]
    # One scan over every accepted folder, so the plan does not grow with the number of batches.
    return spark.read.schema(schema).parquet(*paths)


def _accept_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    spark = batch.sparkSession
    version = versioned.new_version()
    path = f"{base.rstrip('/')}/{_LINES}/{batch_id:012d}-{version}"
    batch.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(batch_id, path, version)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{base.rstrip('/')}/{_LINES_LOG}"
    )


def _run_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    checkpoint_location: str,
    on_batch: Callable[[DataFrame, int], None],
    files_per_batch: int,
) -> None:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ontime_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    feeds_dir: str,
    output_dir: str,
    checkpoint_location: str,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Apply on-time files as they arrive; after each, the published six tables equal a full build over all files seen.

    ``landing_dir`` receives whole files (see :mod:`aerolake.streaming.arrivals`); one that arrives again replaces its
    earlier delivery. The weather, airport and carrier feeds are read from ``feeds_dir``. A file rewrites only the days
    it touches. Returns the published flight table once every arrived file is applied.
    """
    scope = Scope.read(spark, feeds_dir, airline_ids, year)
    follow_arrivals(
        spark, landing_dir, ONTIME_FEED_SCHEMA, checkpoint_location, lambda rows, name: load_files(rows, [name], output_dir, scope)
    )
    return snapshots.read_table(spark, output_dir, "flight")


def incremental_reports(
    spark: SparkSession,
    landing_dir: str,
    feeds_dir: str,
    output_dir: str,
    checkpoint_location: str,
    airline_ids: Sequence[int] = DEFAULT_AIRLINE_IDS,
    year: int = DEFAULT_YEAR,
    **parameters: int,
) -> DataFrame:
    """Keep the seven reports current as on-time files arrive, from sums of each file's flights.

    Takes files in name order. Returns the stored reports, as :func:`aerolake.plans.summaries.all_reports` has them.
    """
    scope = Scope.read(spark, feeds_dir, airline_ids, year)
    model = report_model(scope)

    def apply(rows: DataFrame, name: str) -> None:
        load_files_into_reports(rows, [name], output_dir, scope, model, **parameters)

    follow_arrivals(spark, landing_dir, ONTIME_FEED_SCHEMA, checkpoint_location, apply)
    return stored_reports(spark, output_dir)


def weather_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    feeds_dir: str,
    output_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Apply weather lines as they land; after each batch, publish the weather table rebuilt over all lines.

    Lines link to the scoped airports of the model built from ``feeds_dir``,
    which stay fixed. Returns the published weather table once every landed
    file is applied.
    """
    # The airports alone: numbering all flights would take far longer than linking the weather.
    airports = build_for(spark, feeds_dir).dimensions["airport"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        _accept_batch(batch, batch_id, output_dir)
        lines = accepted_lines(spark, output_dir, WEATHER_FEED_SCHEMA)
        versioned.publish_many({"weather": build_weather(weather_ingest(lines), airports)}, output_dir)

    _run_stream(spark, landing_dir, WEATHER_FEED_SCHEMA, checkpoint_location, apply, files_per_batch)
    return versioned.read_published(spark, output_dir, "weather")
