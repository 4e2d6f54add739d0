"""Access to the delivered input tables of one data root.

A data root is a directory holding ``daily_obs.parquet`` (landed yearly
observations), ``station_lines.parquet`` (the fixed-width station file, one
row per line) and ``obs_csv_lines.parquet`` (incoming CSV files, one row per
line). Each table is read with its declared schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlake import schemas


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def daily_obs(self) -> DataFrame:
        """Landed raw observations of 2020-2024, eight raw columns."""
        return self.spark.read.schema(schemas.RAW_OBSERVATIONS).parquet(self.path("daily_obs"))

    def station_lines(self) -> DataFrame:
        """The station file: line_no, line."""
        return self.spark.read.schema(schemas.STATION_LINES).parquet(self.path("station_lines"))

    def obs_csv_lines(self) -> DataFrame:
        """Incoming CSV files: line_id, file_name, line_no, line."""
        return self.spark.read.schema(schemas.CSV_LINES).parquet(self.path("obs_csv_lines"))
