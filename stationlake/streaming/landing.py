"""Land incoming observation files into the raw zone as a restartable stream.

The file source records which files each micro-batch read, and the Parquet
file sink records which output files each batch committed; both logs live
under the checkpoint folder. A restarted query therefore resumes after the
last committed batch and no file lands twice, however the files are split
into batches. Parsing is stateless (header and empty lines are recognised
by their own row), so the stream keeps no state between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake import schemas
from stationlake.sources.csv_lines import parse_csv_lines

LANDED_COLUMNS = ("file_name", *schemas.RAW_OBSERVATION_COLUMNS)


def line_stream(spark: SparkSession, source_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files of CSV lines (Parquet with line_id, file_name, line_no, line)."""
    reader = spark.readStream.schema(schemas.CSV_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def csv_file_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw CSV files: typed raw rows with their file name, header dropped."""
    reader = (spark.readStream.schema(schemas.RAW_OBSERVATIONS_TEXT)
              .option("header", True).option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(source_dir).withColumn("file_name", F.col("_metadata.file_name"))
    cols = [F.col("file_name")]
    for name in schemas.RAW_OBSERVATION_COLUMNS:
        c = F.nullif(F.col(name), F.lit(""))
        cols.append((c.cast("long") if name == "data_value" else c).alias(name))
    return rows.select(*cols)


def landed_rows(lines: DataFrame) -> DataFrame:
    """Raw rows of a stream of CSV lines, each with its file name."""
    return parse_csv_lines(lines, keep=("file_name",))


def start_landing(rows: DataFrame, sink_dir: str, checkpoint_dir: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet raw-zone folder, exactly once.

    ``available_now`` processes what has arrived and stops (a scheduled
    run); otherwise the query triggers every ``processing_time``.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The landed rows; the sink's log makes the read see committed files only."""
    schema = "file_name string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_OBSERVATIONS.fields)
    return spark.read.schema(schema).parquet(sink_dir).select(*LANDED_COLUMNS)
