"""Intermediate tables in the shared work folder, which cut long plans and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import new_work_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all hosts share, and return the stored copy."""
    path = new_work_dir(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def keeping_last(spark: SparkSession) -> Iterator[None]:
    """Remove the tables stored within this block at its end, except the last one, which holds the result."""
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for made_path in made[:-1]:
            path = spark._jvm.org.apache.hadoop.fs.Path(made_path)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
