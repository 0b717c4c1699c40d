"""Readers for the raw feeds and the staged tables."""

from aerolake.sources.feeds import FEED_TABLES, read_feed
from aerolake.sources.ontime import ONTIME_COLUMNS, ontime_ingest
from aerolake.sources.weather import WEATHER_MEASURES, weather_ingest

__all__ = ["FEED_TABLES", "read_feed", "ONTIME_COLUMNS", "ontime_ingest", "WEATHER_MEASURES", "weather_ingest"]
