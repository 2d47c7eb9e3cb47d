"""Partitions of readings that stay small however large the ledger is."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Sorting and summing this many readings takes some 250 MB of a task's memory.
READINGS_PER_TASK = 500_000


def by_meter(readings: DataFrame, rows: int | None = None) -> DataFrame:
    """``readings`` with all rows of a meter in one partition.

    Adaptive execution merges partitions until there is about one for each core, so a task's
    memory would grow with the ledger. It leaves a given number of partitions alone; one is
    given as soon as ``rows`` (counted if not known) are too many for the cores.
    """
    if rows is None:
        rows = readings.count()
    tasks = -(-rows // READINGS_PER_TASK)
    if tasks <= readings.sparkSession.sparkContext.defaultParallelism:
        return readings.repartition("meter_id")
    return readings.repartition(tasks, "meter_id")
