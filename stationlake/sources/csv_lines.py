"""Typed scan of observation CSV text.

The feed's CSV has eight positional fields
``ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME`` and a header line
per file. Fields are read as text first and only ``data_value`` is cast, with
an ANSI cast, so a non-integer value fails the job instead of turning into a
silent NULL, while ``obs_time`` keeps its leading zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schemas

_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}
_TEXT_DDL = ", ".join(f"{name} string" for name in schemas.RAW_OBSERVATION_COLUMNS)


def _typed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    cols = [F.col(c) for c in keep]
    for name in schemas.RAW_OBSERVATION_COLUMNS:
        text = F.nullif(F.col(name), F.lit(""))
        if name == "data_value":
            text = text.cast("long")
        cols.append(text.alias(name))
    return df.select(*cols)


def parse_csv_lines(
    lines: DataFrame, keep: Sequence[str] = (), header_line_no: int | None = 1,
) -> DataFrame:
    """Parse CSV lines (``line_no``, ``line`` and any ``keep`` columns) into raw rows.

    The header is the line whose ``line_no`` equals ``header_line_no`` in each
    file; it and empty lines are dropped. Quoted fields are honoured, empty or
    missing trailing fields become NULL, and extra fields are ignored. The
    result has ``keep`` first, then the eight raw observation columns.
    """
    data = lines.where(F.col("line") != "")
    if header_line_no is not None:
        data = data.where(F.col("line_no") != header_line_no)
    # inline(array(struct)) expands the parsed fields as a generator, so a
    # later filter on them stays above it and each line is parsed once (a
    # filter pushed into a plain projection would copy the parse into every
    # predicate that reads a field).
    parsed = data.select(
        *keep, F.inline(F.array(F.from_csv(F.col("line"), F.lit(_TEXT_DDL), _CSV_OPTIONS))),
    )
    return _typed(parsed, keep)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """One text file as ``line_no, line``, where the first line, whatever it says, has ``line_no`` 1.

    Later numbers are not consecutive, but only the first line's is 1. A file is
    split at line feeds into blocks that are read in parallel.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # The first split of a file is the first in its partition, whichever that is.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    starts = F.col("_metadata.file_block_start") == 0
    return lines.select(F.when(starts & (place == 0), 1).otherwise(place + 2).alias("line_no"), F.col("value").alias("line"))


def read_csv_files(
    spark: SparkSession, paths: str | Sequence[str], header: bool = True,
    with_file_name: bool = False,
) -> DataFrame:
    """Read observation CSV files (splittable, one task per block) into raw rows.

    With ``header`` the first line of every file is dropped. With
    ``with_file_name`` a leading ``file_name`` column holds each row's file.
    """
    reader = (
        spark.read.schema(schemas.RAW_OBSERVATIONS_TEXT)
        .options(**_CSV_OPTIONS).option("header", header)
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    keep: tuple[str, ...] = ()
    if with_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
        keep = ("file_name",)
    return _typed(df, keep)
