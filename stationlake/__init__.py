"""stationlake: daily weather-station observations as Spark jobs.

The package lands yearly CSV files and the fixed-width station file as
Parquet, loads a year-partitioned measurements table (in full or
incrementally), cleans and converts readings, joins station, country and
continent details into a daily fact table, runs declarative data-quality
checks, and answers dashboard questions about temperature rankings, trends,
extremes and seasons.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters into the Parquet scan,
prune columns and pick the join strategy.
"""

__version__ = "0.1.0"
