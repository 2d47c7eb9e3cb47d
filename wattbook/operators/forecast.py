"""Forecasts of monthly energy per meter, from the months before.

A meter's level is the median of its monthly energies after the season is taken out, so
single wild values, such as slips counted as rollovers, don't move it. The season of a
calendar month is the median over all meters of their energy in it against their own median.
A short history leans on the fleet's usual level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.dates import as_date, shift_months
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption
from wattbook.session import checkpoint_root

# How many months of its own history the fleet's level counts as.
FLEET_MONTHS = 0.1


def meter_levels(used: DataFrame, by_month: DataFrame) -> DataFrame:
    """Each meter's ``level``, as a logarithm, and the ``months`` behind it.

    ``used`` has a row for each meter and month, ``by_month`` the season of each calendar month.
    """
    # There are at most 12 seasons. Dealt by calendar month, all rows would meet in 12 tasks.
    return (
        used.withColumn("calendar", F.month("rdate")).join(F.broadcast(by_month), "calendar")
        .groupBy("meter_id")
        .agg(F.log(F.median(F.col("energy") / F.col("season"))).alias("level"), F.count("*").alias("months"))
    )


def forecast_energy_by_meter(ledger: Ledger, month, fleet_months: float = FLEET_MONTHS) -> DataFrame:
    """``meter_id`` and ``forecast``, its expected energy in ``month``, for every meter with
    a known energy one month before. Nothing dated ``month`` or later is read.

    Months without use say nothing about the level; a meter without any use is expected to
    have none.
    """
    month = as_date(month)
    past = ledger.with_tables(readings=ledger.readings.where(F.col("rdate") < F.lit(month)))
    checkpoint_root(ledger.spark)
    months = (
        consumption(past).where(F.col("energy").isNotNull())
        .groupBy("meter_id", "rdate").agg(F.sum("energy").cast("double").alias("energy"))
        .checkpoint()
    )
    used = months.where(F.col("energy") > 0)
    own = used.groupBy("meter_id").agg(F.median("energy").alias("usual"))
    # Approximate medians merge in small summaries, where exact ones would gather a whole month.
    by_month = used.join(own, "meter_id").groupBy(F.month("rdate").alias("calendar")).agg(
        F.percentile_approx(F.col("energy") / F.col("usual"), 0.5, 10_000).alias("season")).checkpoint()
    levels = meter_levels(used, by_month).checkpoint()
    fleet = levels.agg(F.percentile_approx("level", 0.5, 10_000)).first()[0]
    season = by_month.where(F.col("calendar") == month.month).first()
    leaning = (F.col("months") * F.col("level") + fleet_months * F.lit(fleet)) / (F.col("months") + fleet_months)
    expected = F.exp(leaning) * F.lit(season.season if season else 1.0)
    return (
        months.where(F.col("rdate") == F.lit(shift_months(month, -1))).select("meter_id")
        .join(levels, "meter_id", "left")
        .select("meter_id", F.coalesce(expected, F.lit(0.0)).alias("forecast"))
    )
