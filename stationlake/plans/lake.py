"""Storage layout of one deployment: raw zone, measurements table, models.

Layout under a root folder:

- ``raw/yearly/year=YYYY/``: one unfiltered raw copy per landed year;
- ``raw/stations/``: the parsed station snapshot, ``raw/station_rejects/``
  its quarantined lines;
- ``tables/measurements/measurement_year=YYYY/``: the loaded observations,
  partitioned by year and sorted within files by country, element, date and
  station, so Parquet min/max statistics skip row groups for country and
  element filters (see ``clustered_write``);
- ``tables/daily_fact/``, ``tables/daily_summary/`` (both partitioned by
  year), ``tables/rejected_observations/``, ``tables/check_results/``,
  ``reports/...`` and ``runs/``.

Plain Parquet has no transactions: one writer at a time, and an overwrite
is not atomic for readers. Each raw year is replaced through dynamic
partition overwrite, which stages the new files and moves the year's
directory into place when the job commits, so a failed landing leaves the
previous copy intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schemas
from stationlake.operators.cleaning import daily_fact
from stationlake.operators.joins import tasks_for
from stationlake.session import new_work_dir

# Sort order inside the files of the measurements and fact tables.
CLUSTER_ORDER = ("country_code", "element", "measurement_date", "station_id")
PARTITION_COLUMN = "measurement_year"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def parquet_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path``, read from file metadata only."""
    if not path_exists(spark, path):
        return 0
    sizes = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true").load(path).agg(F.sum("length")).first()[0]
    )
    return int(sizes or 0)


def dealt(df: DataFrame, partition_col: str, order: Sequence[str]) -> DataFrame:
    """Rows spread over tasks by partition and leading sort keys, however many files they come from.

    Adaptive execution splits hot keys and merges small ones, so each partition
    gets few files.
    """
    return df.hint("rebalance", partition_col, *order[:2])


def sorted_write(df: DataFrame, partition_col: str, order: Sequence[str]):
    """Writer for a partitioned table whose files are sorted by ``order``.

    Of rows that are ``dealt``, each file covers few countries and elements,
    which Parquet min/max statistics then skip.
    """
    return df.sortWithinPartitions(partition_col, *order).write.partitionBy(partition_col)


def clustered_write(df: DataFrame, partition_col: str, order: Sequence[str]):
    """Deal the rows, then write them sorted."""
    return sorted_write(dealt(df, partition_col, order), partition_col, order)


@dataclass(frozen=True)
class Lake:
    """One deployment's folders.

    ``layout`` partitions the measurements table by ``"year"`` (default) or
    by ``"day"``. Day partitions suit deployments whose days hold hundreds
    of megabytes; at about 100,000 readings a day they make files too small
    for Parquet, so year partitions are the default.
    """

    spark: SparkSession
    root: str
    layout: str = "year"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake", layout: str = "year") -> Lake:
        """A new, empty deployment in a unique folder of the shared root."""
        return cls(spark, new_work_dir(spark, name), layout)

    def __post_init__(self) -> None:
        if self.layout not in ("year", "day"):
            raise ValueError(f"layout must be 'year' or 'day', not {self.layout!r}")

    # -- paths -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_yearly(self) -> str:
        return self.path("raw", "yearly")

    def raw_year_path(self, year: int) -> str:
        return f"{self.raw_yearly}/year={year}"

    @property
    def stations_path(self) -> str:
        return self.path("raw", "stations")

    @property
    def station_rejects_path(self) -> str:
        return self.path("raw", "station_rejects")

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def staging_path(self, name: str) -> str:
        return self.path("staging", f"{name}-{uuid.uuid4().hex[:12]}")

    # -- raw zone ----------------------------------------------------------------
    def landed_years(self) -> list[int]:
        years = []
        for name in child_names(self.spark, self.raw_yearly):
            if name.startswith("year="):
                years.append(int(name.split("=", 1)[1]))
        return sorted(years)

    def year_landed(self, year: int) -> bool:
        return any(n.endswith(".parquet") for n in child_names(self.spark, self.raw_year_path(year)))

    def land_raw(self, raw: DataFrame, year: int | None = None) -> None:
        """Write raw rows into the raw zone, replacing only the years they hold.

        With ``year`` every row lands in that year (a year's files); without
        it the year is the first four characters of ``date``.
        """
        year_col = F.lit(year) if year is not None else F.substring("date", 1, 4).cast("int")
        rows = raw.select(*schemas.RAW_OBSERVATION_COLUMNS, year_col.alias("year"))
        # Rebalance by year so each year is written by a few tasks of the
        # advisory size instead of every input task writing a small file.
        # Rows of one element are alike, which makes the shuffle smaller.
        (rows.hint("rebalance", "year", "element").write.partitionBy("year").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.raw_yearly))

    def land_empty_year(self, year: int) -> None:
        """Replace a year's raw copy by one without rows."""
        self.spark.createDataFrame([], schemas.RAW_OBSERVATIONS).coalesce(1).write.mode("overwrite").parquet(
            self.raw_year_path(year))

    def raw_zone(self, years: Sequence[int] | None = None) -> DataFrame:
        """Every landed year as one relation, repeats kept; ``year`` last."""
        schema = schemas.RAW_ZONE
        if not self.landed_years():
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.raw_yearly)
        if years is not None:
            df = df.where(F.col("year").isin(list(years)))
        return df

    def raw_year(self, year: int) -> DataFrame:
        """The landed raw copy of one year, eight raw columns."""
        return self.raw_zone([year]).select(*schemas.RAW_OBSERVATION_COLUMNS)

    # -- stations ------------------------------------------------------------------
    def stations_landed(self) -> bool:
        return path_exists(self.spark, f"{self.stations_path}/_SUCCESS")

    def stations(self) -> DataFrame:
        return self.spark.read.schema(schemas.RAW_STATIONS).parquet(self.stations_path)

    # -- measurements table ----------------------------------------------------------
    @property
    def measurements_path(self) -> str:
        return self.table_path("measurements")

    def measurements(self) -> DataFrame:
        """The measurements table with ``measurement_year`` last (for pruning).

        Under either layout a filter on ``measurement_year`` or
        ``measurement_date`` prunes partitions. A missing table reads as
        empty, so the first incremental load works.
        """
        if not path_exists(self.spark, self.measurements_path):
            return self.spark.createDataFrame([], schemas.MEASUREMENTS_STORED)
        if self.layout == "day":
            df = self.spark.read.schema(schemas.MEASUREMENTS).parquet(self.measurements_path)
            return df.select(*schemas.MEASUREMENT_COLUMNS,
                             F.year("measurement_date").alias(PARTITION_COLUMN))
        return self.spark.read.schema(schemas.MEASUREMENTS_STORED).parquet(self.measurements_path)

    def _measurement_writer(self, rows: DataFrame):
        if self.layout == "day":
            order = ("country_code", "element", "station_id")
            return clustered_write(rows, "measurement_date", order)
        with_year = rows.withColumn(PARTITION_COLUMN, F.year("measurement_date"))
        return clustered_write(with_year, PARTITION_COLUMN, CLUSTER_ORDER)

    def replace_measurements(self, rows: DataFrame) -> None:
        """Replace the whole measurements table with ``rows`` (measurements layout)."""
        self._measurement_writer(rows).mode("overwrite").parquet(self.measurements_path)

    def append_measurements(self, rows: DataFrame) -> None:
        """Append rows in the table's partitioned, clustered layout."""
        self._measurement_writer(rows).mode("append").parquet(self.measurements_path)

    def replace_measurement_partitions(self, rows: DataFrame) -> None:
        """Replace the years (or days) that ``rows`` hold; other partitions' files stay untouched.

        ``rows`` must not be read from the table itself; see ``stage``.
        """
        (self._measurement_writer(rows).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.measurements_path))

    # -- lookups by station --------------------------------------------------------
    def write_measurements_by_station(self) -> None:
        """Store a copy of the measurements table in which each file holds few stations.

        Rows are dealt by ranges of station and date, so that a station with very
        many readings fills files of its own, and into as many parts as keep a
        task's memory the same for any table. Sorted row groups are skipped by their
        least and greatest station, and by a Bloom filter where an ID lies between.
        """
        rows = self.measurements().select(*schemas.MEASUREMENT_COLUMNS)
        order = ("station_id", "measurement_date", "element")
        (rows.repartitionByRange(tasks_for(rows), *order).sortWithinPartitions(*order).write.mode("overwrite")
         .option("parquet.bloom.filter.enabled#station_id", "true")
         .option("parquet.block.size", 32 << 20).parquet(self.table_path("measurements_by_station")))

    def measurements_by_station(self) -> DataFrame:
        return self.read_table("measurements_by_station", schemas.MEASUREMENTS)

    # -- model tables --------------------------------------------------------------
    def write_fact(self, clean: DataFrame, stations: DataFrame) -> DataFrame:
        """Overwrite the fact table with the readings joined with their stations; returns it read back.

        The readings are dealt before they get their stations' details, which
        would make up half of what is shuffled.
        """
        fact = daily_fact(dealt(clean, PARTITION_COLUMN, CLUSTER_ORDER), stations)
        sorted_write(fact, PARTITION_COLUMN, CLUSTER_ORDER).mode("overwrite").parquet(self.table_path("daily_fact"))
        return self.read_table("daily_fact", fact.schema)

    def write_table(self, df: DataFrame, name: str, partitioned: bool = False,
                    order: Sequence[str] = ()) -> DataFrame:
        """Overwrite a model table in full and return it read back."""
        path = self.table_path(name)
        if partitioned:
            clustered_write(df, PARTITION_COLUMN, order).mode("overwrite").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return self.read_table(name, df.schema)

    def replace_partitions(self, rows: DataFrame, name: str, order: Sequence[str]) -> None:
        """Replace the years of a model table that ``rows`` hold; the rest stays as it is."""
        (clustered_write(rows, PARTITION_COLUMN, order).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.table_path(name)))

    def read_table(self, name: str, schema) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.table_path(name))
        return df.select(*[f.name for f in schema.fields])

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a fresh staging folder and return the stored copy.

        Cuts the lineage, so later writes to the tables ``df`` was computed
        from cannot change what the returned DataFrame holds.
        """
        path = self.staging_path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
