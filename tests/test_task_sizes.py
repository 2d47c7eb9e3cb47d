"""More readings make more tasks, not larger ones, and the same results."""

import datetime as dt
import math
import uuid

import pytest

from wattbook.functions import partitions
from wattbook.operators import consumption as C
from wattbook.operators.forecast import forecast_energy_by_meter, meter_levels
from wattbook.operators.quality import implausible_use
from wattbook.operators.summaries import energy_with_subtotals

from .conftest import make_ledger


@pytest.fixture
def ledger(spark):
    """100 meters at 10 places with 4 months of readings in 2 zones, made up for the tests."""
    places = [(p, 200 + p % 3, None, f"Place {p}") for p in range(10)]
    meters = [(m, m % 10, True, None, None, str(m), 5, 1 + m % 2) for m in range(100)]
    readings = [(dt.date(2025, month, 1), m, zone, month * (m + 10 * zone), None)
                for month in range(1, 5) for m in range(100) for zone in (1, 2)]
    return make_ledger(spark, places, meters, readings, "2025-05-01")


def assert_small_tasks(spark, monkeypatch, query):
    """``query`` deals 800 readings to 200 tasks of about 4, and returns what it did before."""
    expected = sorted(map(str, query().collect()))
    monkeypatch.setattr(partitions, "READINGS_PER_TASK", 4)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "small tasks")
    got = sorted(map(str, query().collect()))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group)
              for stage in tracker.getJobInfo(job).stageIds]
    assert got == expected and len(got) > 0
    assert max(stage.numTasks for stage in stages if stage) >= 150


def test_energy_by_zone_month(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: C.energy_by_zone_month(ledger))


def test_consumption_by_substation_month(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: C.consumption_by_substation_month(ledger))


def test_implausible_use(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: implausible_use(ledger, factor=0))


def test_consumption_by_place_month(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: C.consumption_by_place_month(ledger))


def test_energy_with_subtotals(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: energy_with_subtotals(ledger))


def test_forecast_energy_by_meter(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: forecast_energy_by_meter(ledger, "2025-05-01"))


def test_monthly_totals(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: C.monthly_totals(ledger))


def test_energy_percentiles_by_month(spark, monkeypatch, ledger):
    assert_small_tasks(spark, monkeypatch, lambda: C.energy_percentiles_by_month(ledger))


def test_seasons_do_not_deal_meters_by_calendar_month(spark):
    used = spark.createDataFrame(
        [(m, dt.date(2025, month, 1), 10.0 * month) for m in range(20) for month in (1, 2, 3)],
        "meter_id long, rdate date, energy double")
    seasons = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "calendar int, season double")
    # Of a large ledger Spark can't tell beforehand that its seasons are few.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        levels = meter_levels(used, seasons)
        plan = levels._jdf.queryExecution().executedPlan().toString()
        rows = levels.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(meter_id" in plan and "hashpartitioning(calendar" not in plan
    assert len(rows) == 20 and all(r.months == 3 and abs(r.level - math.log(10)) < 1e-9 for r in rows)
