"""Subtotals, sketches of reporting meters, and what the ad-hoc report view reads."""

import re

from pyspark.sql import functions as F

from wattbook.functions.dates import shift_months
from wattbook.operators import consumption as C
from wattbook.operators import summaries
from wattbook.operators.adhoc import consumption_view
from wattbook.schemas import READINGS
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore, load_ledger

from .compare import multiset_diff, rows_of_spark
from .conftest import d, data_dir


def test_subtotals_equal_the_separate_reports(parity):
    places = parity.places.withColumn("substation", F.when(F.col("place_id") != 2, F.lit(None)).otherwise(220))
    ledger = parity.with_tables(places=places)
    found = summaries.energy_with_subtotals(ledger).collect()
    part = {(r.period, r.level, r.rdate, r.substation, r.place_id): (r.energy, r.lines) for r in found}
    assert len(part) == len(found)
    assert part["all", "total", None, None, None] == (44789, 18)
    assert part["all", "substation", None, None, None][0] + part["all", "substation", None, 220, None][0] == 44789
    assert part["month", "substation", d("2021-12-01"), None, None] == (9838, 3)
    months = {r.rdate: r.energy for r in found if (r.period, r.level) == ("month", "total")}
    assert months == {r.rdate: r.total for r in C.monthly_totals(ledger).collect()}


def test_sketches_answer_any_range(spark):
    readings = load_ledger(spark, data_dir("sf0.01")).readings
    path = new_work_path(spark, "sketches")
    summaries.meter_sketches(readings).write.parquet(path)
    sketches = spark.read.parquet(path)

    def exact(first, last):
        return readings.where(F.trunc("rdate", "month").between(F.lit(first), F.lit(last))).select(
            "meter_id").distinct().count()

    for first, last in [(d("2024-07-01"), d("2025-12-01")), (d("2025-03-01"), d("2025-03-01"))]:
        meters = exact(first, last)
        assert abs(summaries.reporting_meters(sketches, first, last).first().meters - meters) <= 0.02 * meters
    assert summaries.reporting_meters(sketches, "1990-01", "1990-12").first().meters == 0
    rolling = summaries.rolling_reporting_meters(sketches)
    assert all(path.split("/")[-1] in file for file in rolling.inputFiles())
    june = d("2025-06-01")
    for row in rolling.where(F.col("rdate") == F.lit(june)).collect():
        meters = exact(shift_months(june, 1 - row.months), june)
        assert abs(row.meters - meters) <= 0.02 * meters


def test_the_view_holds_the_report_lines(spark):
    days = ["2024-01-29", "2024-01-31", "2024-02-29", "2024-03-29", "2024-03-31", "2024-04-30", "2024-05-30",
            "2024-05-31", "2024-12-31", "2025-01-31", "2025-02-28", "2025-03-28", "2025-03-30"]
    ledger = load_ledger(spark, data_dir("odd"))
    month_ends = spark.createDataFrame([(d(day), 1, 1, 10 * i, None) for i, day in enumerate(days)], READINGS)
    ledger = ledger.with_tables(readings=ledger.readings.unionByName(month_ends))
    extra, missing = multiset_diff(rows_of_spark(consumption_view(ledger)), rows_of_spark(C.consumption_lines(ledger)))
    assert not extra and not missing


def test_a_month_of_the_view_reads_two_months(spark, parity):
    store = LedgerStore.create(parity, new_work_path(spark, "view"))
    view = consumption_view(store.load()).where(F.col("rdate") == F.lit(d("2022-02-01")))
    assert view.agg(F.sum("energy")).first()[0] == 8115
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = view.where("energy > 0")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = [line.split("PartitionFilters")[1] for line in plan.splitlines() if "FileScan" in line and "kwh" in line]
    assert len(filters) == 3
    assert re.search(r"\(rdate#\d+ = 2022-02-01\)", filters[0])
    assert re.search(r"\(add_months\(rdate#\d+, 1\) = 2022-02-01\)", filters[1])
    assert re.search(r"\(rdate#\d+ = last_day\(rdate#\d+\)\)", filters[2])
