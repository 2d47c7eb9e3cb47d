"""Consumption: pairing each reading with the reading one month earlier.

A series is ``(meter_id, zone)``; its readings are cumulative register values,
one per month. A consumption line pairs a reading ``cur`` with a reading ``pre``
of the same series dated exactly one calendar month earlier whose ``kwh`` is
known, and computes ``diff`` and ``energy`` with the stored register rule. A
series' first reading, and any reading after a skipped month, gives no line.
Repeated readings give one line per (cur, pre) pair.

Plan: readings are hash-partitioned once by ``meter_id``, into more partitions the more
readings there are, so that a task needs no more memory on a larger ledger. A window over each
series, ordered by a month key, collects the candidate readings of the previous
month through a range frame; an exact date test keeps the true ones and
``explode`` emits one row per pair. The meter dimension (meters joined to
places) is then joined on ``meter_id``, which reuses the same partitioning, so
the fact table is shuffled once whatever the join strategy, and never by place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import (
    NEXT_MONTH_MAX, NEXT_MONTH_MIN, as_date, month_key, shift_months,
)
from wattbook.functions.partitions import by_meter
from wattbook.functions.registers import energy, stored_diff
from wattbook.ledger import Ledger
from wattbook.schemas import CONSUMPTION_COLUMNS, REPORT_COLUMNS

MonthRange = tuple[dt.date, dt.date]

METER_COLUMNS = ["meter_id", "place_id", "active", "model", "year", "serial", "digits", "ratio"]
PLACE_COLUMNS = ["substation", "eic", "name"]


def meter_dimension(ledger: Ledger) -> DataFrame:
    """One row per meter whose place exists, with the place's columns."""
    return ledger.meters.select(*METER_COLUMNS).join(
        ledger.places.select("place_id", *PLACE_COLUMNS), "place_id"
    )


def _ranges(start, end, months) -> list[MonthRange] | None:
    if months is not None:
        return [(as_date(m), as_date(m)) for m in months]
    if start is None and end is None:
        return None
    if start is None or end is None:
        raise ValueError("give both start and end, or neither")
    return [(as_date(start), as_date(end))]


def _in_ranges(col: Column, ranges: Iterable[MonthRange], widen_back: int = 0) -> Column:
    cond = F.lit(False)
    for first, last in ranges:
        cond = cond | col.between(F.lit(shift_months(first, -widen_back)), F.lit(last))
    return cond


def previous_month_pairs(readings: DataFrame, anchors: Column | None = None,
                         rows: int | None = None) -> DataFrame:
    """``(rdate, meter_id, zone, cur_kwh, pre_kwh, annotation)``, one row per pair.

    ``readings`` must include the months before the anchors. ``anchors``
    restricts which readings act as ``cur`` (applied after the window). ``rows`` is
    about how many readings there are, if known; else they are counted.
    """
    frame = (
        Window.partitionBy("meter_id", "zone")
        .orderBy("_mkey")
        .rangeBetween(-NEXT_MONTH_MAX, -NEXT_MONTH_MIN)
    )
    known = F.when(F.col("kwh").isNotNull(), F.struct(F.col("rdate").alias("d"), F.col("kwh").alias("k")))
    with_prev = (
        by_meter(readings.select("rdate", "meter_id", "zone", "kwh", "annotation"), rows)
        .withColumn("_mkey", month_key(F.col("rdate")))
        .withColumn("_cands", F.collect_list(known).over(frame))
    )
    if anchors is not None:
        with_prev = with_prev.where(anchors)
    target = F.add_months(F.col("rdate"), -1)
    matched = F.filter("_cands", lambda c: c["d"] == target)
    return with_prev.select(
        "rdate", "meter_id", "zone",
        F.col("kwh").alias("cur_kwh"),
        F.explode(matched).alias("_pre"),
        "annotation",
    ).select(
        "rdate", "meter_id", "zone", "cur_kwh",
        F.col("_pre.k").alias("pre_kwh"), "annotation",
    )


def consumption(ledger: Ledger, start=None, end=None, months=None,
                dimension: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """Consumption lines, optionally for a month range or a list of months.

    ``dimension`` replaces the meter dimension, for instance one filtered to
    some places; readings of other meters are then dropped before the window.
    ``rows`` is about how many readings there are, for readings that are slow to count.
    """
    ranges = _ranges(start, end, months)
    readings = ledger.readings
    if ranges:
        readings = readings.where(_in_ranges(F.col("rdate"), ranges, widen_back=1))
    dim = dimension if dimension is not None else meter_dimension(ledger)
    if rows is None:
        rows = readings.count()
    if dimension is not None:
        readings = readings.join(dimension.select("meter_id"), "meter_id", "left_semi")
    anchors = _in_ranges(F.col("rdate"), ranges) if ranges else None
    pairs = previous_month_pairs(readings, anchors, rows)
    lines = pairs.join(dim, "meter_id")
    diff = stored_diff(F.col("cur_kwh"), F.col("pre_kwh"), F.col("digits"))
    return (
        lines.withColumn("diff", diff)
        .withColumn("energy", energy(F.col("diff"), F.col("ratio")))
        .select(*CONSUMPTION_COLUMNS, "place_id", "active")
    )


def consumption_lines(ledger: Ledger) -> DataFrame:
    """All consumption lines with exactly the report columns."""
    return consumption(ledger).select(*CONSUMPTION_COLUMNS)


# --- reports -------------------------------------------------------------

def shown(df: DataFrame) -> DataFrame:
    """Show absent values as the forms do: NULL numbers as 0, NULL text as ''."""
    return (
        df.withColumn("substation", F.coalesce("substation", F.lit(0)))
        .withColumn("year", F.coalesce("year", F.lit(0)))
        .withColumn("eic", F.coalesce("eic", F.lit("")))
        .withColumn("model", F.coalesce("model", F.lit("")))
        .withColumn("annotation", F.coalesce("annotation", F.lit("")))
    )


def monthly_report(ledger: Ledger, month, footer: Observation | None = None) -> DataFrame:
    """One month's report lines, ordered by place name, meter and zone.

    The footer, the month's total energy, is summed while the lines are read: after
    that, ``footer.get["total"]`` has it.
    """
    lines = consumption(ledger, months=[as_date(month)])
    report = shown(lines).orderBy("name", "meter_id", "zone").select(*REPORT_COLUMNS)
    # Above the sort, since sorting may read what lies below it twice.
    return report.observe(footer, _energy_sum().alias("total")) if footer else report


def report_month(ledger: Ledger, months: int = 0, years: int = 0) -> dt.date:
    """The last closed month shifted by ``months`` and ``years``."""
    return shift_months(ledger.open_month(), -1 + months + 12 * years)


def relative_report(ledger: Ledger, months: int = 0, years: int = 0) -> DataFrame:
    """The report of the last closed month, or of a month or year offset from it."""
    return monthly_report(ledger, report_month(ledger, months, years))


# --- totals ----------------------------------------------------------------

def _energy_sum() -> Column:
    return F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint")


def total_energy(ledger: Ledger, start, end) -> DataFrame:
    """Sum of energy over a month range, both ends included; 0 when empty."""
    return consumption(ledger, start, end).agg(_energy_sum().alias("total"))


def place_names_filter(ledger: Ledger, names) -> DataFrame | None:
    """Meter dimension restricted to places with one of ``names`` (exact match).

    ``names`` is a list or a one-column DataFrame of names. Returns None for an
    empty list, which means all places.
    """
    spark = ledger.spark
    if not isinstance(names, DataFrame):
        names = spark.createDataFrame([(n,) for n in names], "name string")
    names = names.select("name").where(F.col("name").isNotNull()).distinct()
    if names.isEmpty():
        return None
    return meter_dimension(ledger).join(names, "name", "left_semi")


def total_energy_for_places(ledger: Ledger, start, end, names) -> DataFrame:
    """Total energy over a month range for the named places only, as one figure."""
    dim = place_names_filter(ledger, names)
    return consumption(ledger, start, end, dimension=dim).agg(_energy_sum().alias("total"))


def monthly_totals(ledger: Ledger) -> DataFrame:
    """The footer total of every month's report."""
    return consumption(ledger).groupBy("rdate").agg(_energy_sum().alias("total"))


def energy_by_place_range(ledger: Ledger, start, end) -> DataFrame:
    """Energy and report lines per place over a month range."""
    return consumption(ledger, start, end).groupBy("place_id", "name").agg(
        _energy_sum().alias("energy"), F.count(F.lit(1)).alias("lines")
    )


def consumption_by_place_month(ledger: Ledger) -> DataFrame:
    """Energy per place and month with the meters and lines behind it."""
    return consumption(ledger).groupBy("rdate", "place_id", "name").agg(
        _energy_sum().alias("energy"),
        F.countDistinct("meter_id").alias("meters"),
        F.count(F.lit(1)).alias("lines"),
    )


def consumption_by_substation_month(ledger: Ledger) -> DataFrame:
    """Energy per substation and month; places without one form the NULL group."""
    per_meter = consumption(ledger).groupBy("rdate", "substation", "place_id", "meter_id").agg(
        F.sum("energy").alias("energy")
    )
    # A meter sits at one place, so each (place, meter) row is one distinct meter.
    return per_meter.groupBy("rdate", "substation").agg(
        _energy_sum().alias("energy"),
        F.countDistinct("place_id").alias("places"),
        F.count(F.lit(1)).alias("meters"),
    )


def energy_by_zone_month(ledger: Ledger) -> DataFrame:
    """Energy per tariff zone and month."""
    return consumption(ledger).groupBy("rdate", "zone").agg(
        _energy_sum().alias("energy"), F.countDistinct("meter_id").alias("meters")
    )


def top_places_by_energy(ledger: Ledger, month, k: int = 10) -> DataFrame:
    """The ``k`` places with the most energy in a month, ties by smaller place_id."""
    per_place = consumption(ledger, months=[as_date(month)]).groupBy("place_id", "name").agg(
        _energy_sum().alias("energy")
    )
    # Each partition keeps its own top k before the merge; only k rows meet.
    top = per_place.orderBy(F.desc("energy"), "place_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("energy"), "place_id"))
    return top.select(rank.cast("int").alias("rank"), "place_id", "name", "energy")


def year_over_year_by_place(ledger: Ledger) -> DataFrame:
    """Each place's energy in the last closed month and the same month a year earlier."""
    last = ledger.last_closed_month()
    year_ago = shift_months(last, -12)
    lines = consumption(ledger, months=[year_ago, last])

    def month_energy(month: dt.date) -> Column:
        in_month = F.col("rdate") == F.lit(month)
        return F.when(
            F.count(F.when(in_month, F.lit(1))) > 0,
            F.coalesce(F.sum(F.when(in_month, F.col("energy"))), F.lit(0)),
        ).cast("bigint")

    return lines.groupBy("place_id", "name").agg(
        month_energy(last).alias("energy"), month_energy(year_ago).alias("energy_year_ago")
    )


def energy_by_meter_range(ledger: Ledger, start, end) -> DataFrame:
    """Energy per meter over a month range, for billing."""
    return consumption(ledger, start, end).groupBy("meter_id", "place_id").agg(
        _energy_sum().alias("energy"), F.countDistinct("rdate").alias("months")
    )


def energy_percentiles_by_month(ledger: Ledger, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line energy per month (rank error ≤ n/accuracy)."""
    quantiles = F.percentile_approx("energy", [0.5, 0.9, 0.99], accuracy)
    return (
        consumption(ledger)
        .where(F.col("energy").isNotNull())
        .groupBy("rdate")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
        .select(
            "rdate", "rows",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_reporting_meters_by_month(ledger: Ledger, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct meters with a reading each month, and exact row counts."""
    return ledger.readings.groupBy("rdate").agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters"),
        F.count(F.lit(1)).alias("rows"),
    )


def gap_filled_consumption(ledger: Ledger) -> DataFrame:
    """Monthly energy per series without gaps: the use between two successive readings
    is spread evenly over the months from one to the other.

    Only known, non-negative readings dated the first of a month count, the largest of
    each month. ``estimated`` marks months whose use was spread.
    """
    months = (
        by_meter(ledger.readings.where((F.dayofmonth("rdate") == 1) & (F.col("kwh") >= 0)))
        .groupBy("meter_id", "zone", "rdate").agg(F.max("kwh").alias("kwh"))
    )
    series = Window.partitionBy("meter_id", "zone").orderBy("rdate")
    steps = months.select(
        "meter_id", "zone", "rdate", "kwh",
        F.lag("rdate").over(series).alias("_from"), F.lag("kwh").over(series).alias("_kwh"),
    ).where(F.col("_from").isNotNull())
    spread = F.months_between("rdate", "_from").cast("int")
    use = energy(stored_diff(F.col("kwh"), F.col("_kwh"), F.col("digits")), F.col("ratio"))
    return (
        steps.join(meter_dimension(ledger), "meter_id")
        .select("meter_id", "zone", "place_id", spread.alias("_n"), (use / spread).alias("energy"),
                F.explode(F.sequence(F.add_months("_from", 1), "rdate", F.expr("interval 1 month")))
                .alias("rdate"))
        .select("rdate", "meter_id", "zone", "place_id", "energy", (F.col("_n") > 1).alias("estimated"))
    )
