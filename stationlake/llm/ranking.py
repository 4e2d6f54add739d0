"""Places of rows in a total order, found without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored



def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``index`` and ``size``: each row's place in its group from 0, and the group's rows.

    Rows are dealt by ranges of the group and ``order``, so a group of any size
    spreads over tasks; only one row per task and group is counted up. Groups
    and values sort ascending with NULL first, text by its UTF-8 bytes. Rows
    that tie in all of ``order`` are numbered in any order. The result is a
    stored table.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    at = F.monotonically_increasing_id()
    placed = stored(ranged.withColumn("_at", at), "ranges").withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(F.col(group).alias("_group"), "_part").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    counted = parts.select(
        "_group", F.col("_part").alias("_in"), "_first", F.sum("_n").over(whole).alias("size"),
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"))
    matched = placed.join(counted, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
    return matched.select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("index"), "size")
