"""aerolake: flight punctuality and airport weather analytics on Spark.

The package turns raw on-time and weather feeds into a six-table normalized
model (airline, aircraft, location, airport, flight, weather), audits it,
publishes it and runs the delay and weather reports over it. Every job is a
function of DataFrames that Spark plans and executes; nothing is collected to
the driver except bounded metadata.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
