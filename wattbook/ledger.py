"""The ledger: four DataFrames that the operators read."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.functions.dates import shift_months


class LedgerError(Exception):
    """A ledger that cannot be opened or a month that cannot be closed."""


class MissingReadingsError(LedgerError):
    """The open month still has due series without a reading."""

    def __init__(self, count: int | None = None):
        super().__init__("missing_readings")
        self.count = count


@dataclass(frozen=True)
class Ledger:
    """``places``, ``meters``, ``readings`` and the one-row ``ledger_period``."""

    places: DataFrame
    meters: DataFrame
    readings: DataFrame
    period: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.readings.sparkSession

    def open_month(self) -> dt.date:
        """The open month, read once as a literal so month filters prune statically."""
        rows = self.period.select("open_month").limit(2).collect()
        if len(rows) != 1 or rows[0][0] is None:
            raise LedgerError("ledger_period must hold exactly one open month")
        return rows[0][0]

    def last_closed_month(self) -> dt.date:
        return shift_months(self.open_month(), -1)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def with_open_month(self, month: dt.date) -> "Ledger":
        period = self.spark.createDataFrame([(month,)], "open_month date")
        return replace(self, period=period)

    def readings_in(self, first: dt.date, last: dt.date) -> DataFrame:
        """Readings dated from ``first`` to ``last``, both included (pushed to the scan)."""
        return self.readings.where(F.col("rdate").between(F.lit(first), F.lit(last)))
