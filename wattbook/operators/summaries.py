"""Summaries that answer many questions from one pass over the readings.

* :func:`energy_with_subtotals`: energy by month, substation and place with every subtotal.
* :func:`meter_sketches`: one small sketch of the reporting meters per month. Stored once,
  sketches give the distinct meters of any range of months without reading a reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.dates import as_date
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption

# 2^15 registers: a standard error of about 0.6 % in some 32 KB a month.
SKETCH_SIZE = 15


def energy_with_subtotals(ledger: Ledger) -> DataFrame:
    """``(period, level, rdate, substation, place_id, energy, lines)``.

    ``period`` is ``month`` or ``all`` months together, ``level`` is ``place``,
    ``substation`` or ``total``. A column that a row sums over is NULL; a place without a
    substation counts to the NULL substation. An empty ledger gives no rows.
    """
    by = ["rdate", "substation", "place_id"]
    # Lines are summed by place first, so that only those sums are repeated per subtotal.
    places = consumption(ledger).groupBy(*by).agg(
        F.sum("energy").alias("energy"), F.count(F.lit(1)).alias("lines"))
    levels = [["substation", "place_id"], ["substation"], []]
    sets = [months + level for months in (["rdate"], []) for level in levels]
    level = (F.when(F.grouping("place_id") == 0, "place")
             .when(F.grouping("substation") == 0, "substation").otherwise("total"))
    return places.groupingSets([[F.col(c) for c in s] for s in sets], *by).agg(
        F.when(F.grouping("rdate") == 0, "month").otherwise("all").alias("period"),
        level.alias("level"),
        F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint").alias("energy"),
        F.sum("lines").alias("lines"),
    ).select("period", "level", *by, "energy", "lines")


def meter_sketches(readings: DataFrame) -> DataFrame:
    """``(rdate, sketch)``: for each month, a mergeable sketch of the meters read in it.

    A month's sketch depends on its own readings alone, so a new month is appended and a
    corrected one replaced.
    """
    return readings.groupBy(F.trunc("rdate", "month").alias("rdate")).agg(
        F.hll_sketch_agg("meter_id", F.lit(SKETCH_SIZE)).alias("sketch"))


def reporting_meters(sketches: DataFrame, start, end) -> DataFrame:
    """About how many different meters were read from ``start`` to ``end``, both included."""
    in_range = F.col("rdate").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return sketches.where(in_range).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("meters"))


def rolling_reporting_meters(sketches: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """``(rdate, months, meters)``: about how many different meters were read in the last
    1, 3 and 12 ``months`` up to each month that has readings."""
    # A month counts to as many later months as the span is long.
    reach = F.explode(F.array(*[F.lit(span) for span in spans]))
    later = F.explode(F.expr("sequence(rdate, add_months(rdate, months - 1), interval 1 month)"))
    parts = sketches.select("rdate", "sketch", reach.alias("months")).select(
        later.alias("rdate"), "months", "sketch")
    return (
        parts.join(sketches.select("rdate"), "rdate", "left_semi")
        .groupBy("rdate", "months")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("meters"))
    )
