"""Consecutive numbering of rows in a global order, without a one-task window.

``row_number()`` over a window with no partitioning (or partitioned by a month)
sends every row of the group through one task. Here the rows are sorted with a
range-partitioned sort, each partition numbers its own rows, and a small table of
per-partition counts gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_rows(df: DataFrame, order: list[Column | str], groups: list[str] | None = None,
                name: str = "number", start: int = 1, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, … in ``order`` within each group of ``groups``.

    ``order`` should be a total order; rows that tie get consecutive numbers in
    an arbitrary order. ``kind`` is the type of the numbers; one for more than 2^31
    rows must be ``bigint``. The sorted data is checkpointed before it is numbered, so
    a recomputation after a lost executor cannot renumber rows.
    """
    from wattbook.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    groups = list(groups or [])
    sorted_rows = (
        df.orderBy(*groups, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    slices = sorted_rows.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_count"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.withColumn(
        "_offset", F.coalesce(F.sum("_count").over(before), F.lit(0))
    ).drop("_count")
    # One row per group and partition: its size is bounded by the partition count
    # times the number of groups, not by the data.
    numbered = sorted_rows.join(F.broadcast(offsets), [*groups, "_part"])
    value = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(start)
    return numbered.withColumn(name, value.cast(kind)).drop("_part", "_pos", "_first", "_offset")
