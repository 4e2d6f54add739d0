"""Continuous key-based refresh: append new readings as CSV lines arrive.

Each micro-batch runs the same insert-only append as the batch refresh:
parse, keep the year's in-scope rows, drop those whose (station, date,
element) is already loaded, append the rest. A key that an earlier batch took
from the same file does not count as loaded, so a file gives the same rows
however it is split into batches. The rows of a batch are first recorded with
their file name under ``stream_batches/batch_id=N``, partitioned by file, so
that a later batch reads only the records of its own files; a commit marker
follows the append. A batch replayed after a failure finds its record and appends what
the table still lacks of it, repeats included. A batch without rows of the
year leaves nothing behind, and is only looked at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stationlake import schemas
from stationlake.operators import loading
from stationlake.plans.lake import Lake, path_exists
from stationlake.sources.csv_lines import parse_csv_lines


def _record_path(lake: Lake, batch_id: int) -> str:
    return lake.path("stream_batches", f"batch_id={batch_id}")


def _file_key() -> Column:
    """The number of a file, by which records are partitioned; names may be too long for folders."""
    return F.xxhash64("file_name").alias("file_key")


def _recorded_before(lake: Lake, batch_id: int, files: list[int] | None = None) -> DataFrame:
    """The rows that earlier batches appended, with the file each came from.

    ``files`` are values of ``file_key``: only the records of these files are read.
    """
    schema = StructType([*schemas.MEASUREMENTS.fields, StructField("file_name", StringType()),
                         StructField("batch_id", LongType()), StructField("file_key", LongType())])
    base = lake.path("stream_batches")
    if not path_exists(lake.spark, base):
        return lake.spark.createDataFrame([], schema)
    recorded = lake.spark.read.schema(schema).parquet(base).where(F.col("batch_id") < batch_id)
    return recorded if files is None else recorded.where(F.col("file_key").isin(files))


def _new_rows(lake: Lake, rows: DataFrame, batch_id: int, year: int) -> DataFrame | None:
    """The batch's rows whose key is not loaded, or was loaded from the same file; None without any of the year."""
    key = list(loading.MEASUREMENT_KEY)
    incoming = loading.incoming_for_year(rows, year, keep=["file_name"])
    # A batch has few files, whose names the stream's source lists on the driver anyway.
    date = F.col("measurement_date")
    first, last, files = incoming.agg(F.min(date), F.max(date), F.collect_set(_file_key())).first()
    if first is None:
        return None
    target = loading.target_year(lake.measurements(), year).where(date.between(F.lit(first), F.lit(last)))
    loaded = target.select(*key).distinct().withColumn("_loaded", F.lit(True))
    same_file = (_recorded_before(lake, batch_id, files).select(*key, "file_name").distinct()
                 .withColumn("_same_file", F.lit(True)))
    return (incoming.join(loaded, key, "left").join(same_file, [*key, "file_name"], "left")
            .where("_loaded is null or _same_file").select(*incoming.columns))


def _write_record(lake: Lake, new: DataFrame, batch_id: int) -> None:
    (new.select("*", _file_key()).write.mode("overwrite").partitionBy("file_key")
     .parquet(_record_path(lake, batch_id)))


def refresh_batch(lake: Lake, rows: DataFrame, batch_id: int, year: int) -> None:
    """Append one micro-batch of raw rows, which carry their ``file_name``, once."""
    spark, record = lake.spark, _record_path(lake, batch_id)
    if path_exists(spark, f"{record}/_COMMITTED"):
        return
    replayed = path_exists(spark, f"{record}/_SUCCESS")
    if not replayed:
        new = _new_rows(lake, rows, batch_id, year)
        if new is None:
            return
        _write_record(lake, new, batch_id)
    new = spark.read.schema(schemas.MEASUREMENTS).parquet(record).select(*schemas.MEASUREMENT_COLUMNS)
    if replayed:
        # What earlier batches do not explain of the table may stem from this one.
        columns = schemas.MEASUREMENT_COLUMNS
        table = loading.target_year(lake.measurements(), year).select(*columns)
        there = table.exceptAll(_recorded_before(lake, batch_id).select(*columns))
        new = lake.stage(new.exceptAll(there), f"stream-{batch_id}")
    lake.append_measurements(new)
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
        f"{record}/_COMMITTED")


def start_refresh(lake: Lake, lines: DataFrame, year: int, checkpoint_dir: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the key-based append over a stream of CSV lines (see ``line_stream``)."""
    rows = parse_csv_lines(lines, keep=("file_name",))
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: refresh_batch(lake, df, batch_id, year)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def appended_rows(lake: Lake) -> DataFrame:
    """Every row the stream has appended so far, in the measurements layout."""
    base = lake.path("stream_batches")
    if not path_exists(lake.spark, base):
        return lake.spark.createDataFrame([], schemas.MEASUREMENTS)
    return (lake.spark.read.schema(schemas.MEASUREMENTS).option("basePath", base)
            .parquet(f"{base}/batch_id=*").select(*schemas.MEASUREMENT_COLUMNS))
