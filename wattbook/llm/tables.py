"""Small helpers that the operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wattbook.session import new_work_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared work folder and read back.

    Cuts the lineage: later jobs read the files, also after losing executors.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[list[pa.Array]]:
    """The columns of ``batches``, at most ``rows`` rows at a time.

    Texts can be long, and what is made from a batch is held beside it.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows).columns


def text_batches(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[list[pa.Array]]:
    """The columns of ``batches``, with about ``size`` bytes of text at a time.

    The text is the last column. A longer text comes by itself.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at).columns
            at = end
