"""A quality report that follows the arriving files.

The counts per year and element, a few rows however much has arrived, are
stored after every batch beside the stream's record of the files read, and the
whole report is published from them. A batch adds its rows to the counts of the
batch before it, so one that is repeated after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.profile import element_counts, merged_counts, report_of_counts
from stationlake.sources.csv_lines import parse_csv_lines


def _counts_path(checkpoint_dir: str, batch_id: int) -> str:
    return f"{checkpoint_dir.rstrip('/')}/counts/batch_id={batch_id}"


def start_quality_report(lines: DataFrame, report_dir: str, checkpoint_dir: str,
                         processing_time: str | None = None) -> StreamingQuery:
    """Report on a stream of CSV lines (see ``landing.line_stream``) in ``report_dir``.

    Reads what has arrived and stops, or goes on every ``processing_time``.
    """

    def publish(rows: DataFrame, batch_id: int) -> None:
        counts, spark = element_counts(rows), rows.sparkSession
        if batch_id > 0:
            before = spark.read.schema(counts.schema).parquet(_counts_path(checkpoint_dir, batch_id - 1))
            counts = merged_counts(before.unionByName(counts))
        path = _counts_path(checkpoint_dir, batch_id)
        counts.coalesce(1).write.mode("overwrite").parquet(path)
        report = report_of_counts(spark.read.schema(counts.schema).parquet(path))
        report.coalesce(1).write.mode("overwrite").parquet(report_dir)

    writer = (parse_csv_lines(lines).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_quality_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.parquet(report_dir)
