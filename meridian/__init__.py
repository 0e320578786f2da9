"""meridian: operational analytics over a long table of readings, on Spark.

Wide business files are profiled, mapped onto eight fixed business domains and
unpivoted into one long table of readings.  From that table the library computes
per-metric summaries, daily trends, per-entity features, forecasts, anomalies,
risk scores and cross-domain insights, and it chunks, embeds and searches
documents and evaluates every model.  Every operator is a function from
DataFrames to a DataFrame built from the public Spark DataFrame API.
"""

__all__ = ["model", "session"]
