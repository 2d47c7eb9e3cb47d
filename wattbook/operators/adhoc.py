"""Ad-hoc SQL over a ledger, every cell returned as text.

The tables ``places``, ``meters``, ``readings`` and ``ledger_period`` and the
report views ``consumption`` and ``pending_readings`` are registered as
temporary views; ``?`` marks a positional parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.registers import energy, stored_diff
from wattbook.ledger import Ledger
from wattbook.operators.consumption import meter_dimension
from wattbook.operators.cycle import pending_readings
from wattbook.schemas import CONSUMPTION_COLUMNS


def consumption_view(ledger: Ledger) -> DataFrame:
    """The report's lines, so that a filter on ``rdate`` limits what is read.

    Each known reading is moved to the dates it is the previous reading of, and joined with
    the readings of those dates. A filter on the view's ``rdate`` then holds for both sides
    before anything is shuffled, and picks the partitions of a stored ledger.
    """
    known = ledger.readings.where(F.col("kwh").isNotNull()).select(
        "meter_id", "zone", F.col("rdate").alias("_day"), F.col("kwh").alias("pre_kwh"))
    later = F.add_months("_day", 1)
    same_day = known.where(F.add_months(later, -1) == F.col("_day")).withColumn("rdate", later)
    # The end of a short month also comes before the last days of a longer one.
    last_days = known.where((F.col("_day") == F.last_day("_day")) & (later < F.last_day(later))).withColumn(
        "rdate", F.explode(F.sequence(F.date_add(later, 1), F.last_day(later))))
    previous = same_day.unionByName(last_days).drop("_day")
    current = ledger.readings.withColumnRenamed("kwh", "cur_kwh")
    diff = stored_diff(F.col("cur_kwh"), F.col("pre_kwh"), F.col("digits"))
    return (
        current.join(previous, ["meter_id", "zone", "rdate"])
        .join(meter_dimension(ledger), "meter_id")
        .withColumn("diff", diff)
        .withColumn("energy", energy(F.col("diff"), F.col("ratio")))
        .select(*CONSUMPTION_COLUMNS)
    )


def register_views(ledger: Ledger) -> None:
    """Register the ledger tables and report views as temporary views."""
    ledger.places.createOrReplaceTempView("places")
    ledger.meters.createOrReplaceTempView("meters")
    ledger.readings.createOrReplaceTempView("readings")
    ledger.period.createOrReplaceTempView("ledger_period")
    consumption_view(ledger).createOrReplaceTempView("consumption")
    pending_readings(ledger).createOrReplaceTempView("pending_readings")


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, NULL shown as empty text."""
    return df.select(
        *[F.coalesce(df[i].cast("string"), F.lit("")).alias(name) for i, name in enumerate(df.columns)]
    )


def query_lines(ledger: Ledger, sql: str, args: Sequence | None = None) -> DataFrame:
    """Run SQL with ``?`` parameters over the ledger; all cells as text."""
    register_views(ledger)
    return as_text(ledger.spark.sql(sql, args=list(args or [])))


def query_line(ledger: Ledger, sql: str, args: Sequence | None = None) -> DataFrame:
    """The first row of :func:`query_lines`; no rows is not an error."""
    return query_lines(ledger, sql, args).limit(1)
