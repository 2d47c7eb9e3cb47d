"""Figures of the hand-checked example ledger."""

import datetime as dt

from pyspark.sql import functions as F

from wattbook.functions.registers import draft_diff, energy
from wattbook.operators import consumption as C
from wattbook.operators import cycle, registry
from wattbook.operators.adhoc import query_line, query_lines
from wattbook.plans import monthly_cycle
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore

from .conftest import d


def test_consumption_lines(parity):
    assert C.consumption(parity).count() == 18


def test_first_report_row_of_february(parity):
    first = C.monthly_report(parity, "2022-02").first()
    assert (first.meter_id, first.pre_kwh, first.cur_kwh, first.diff, first.energy) == (4, 7455, 7481, 26, 1040)
    assert first.eic == "" and first.annotation == ""


def test_rollover_in_february(parity):
    row = C.consumption(parity, months=[d("2022-02-01")]).where("meter_id = 1").first()
    assert (row.diff, row.energy) == (157, 6280)


def test_totals(parity):
    assert C.total_energy(parity, "2021-12", "2022-02").first().total == 30208
    assert C.total_energy_for_places(parity, "2021-12", "2022-02", ["Бар"]).first().total == 4280
    assert C.total_energy_for_places(parity, "2021-12", "2022-02", []).first().total == 30208
    assert C.total_energy(parity, "2030-01", "2030-02").first().total == 0


def test_monthly_totals(parity):
    totals = {r.rdate.isoformat()[:7]: r.total for r in C.monthly_totals(parity).collect()}
    assert totals == {"2021-11": 10581, "2021-12": 11918, "2022-01": 10175, "2022-02": 8115, "2022-03": 4000}


def test_due_and_missing(parity):
    keys = sorted((r.meter_id, r.zone) for r in cycle.pending_readings(parity).collect())
    assert keys == [(1, 1), (3, 1), (3, 2)]
    assert cycle.missing_readings(parity).count() == 3


def test_projected_total(parity, spark):
    assert cycle.projected_total(parity).first().total == 4000
    draft = spark.createDataFrame([(1, 1000)], "meter_id bigint, energy bigint")
    assert cycle.projected_total(parity, draft).first().total == 5000


def test_draft_rule_wraps_once(spark):
    df = spark.createDataFrame([(9999, 1, 4, 10)], "pre bigint, cur bigint, digits int, ratio int")
    diff = draft_diff(F.col("cur"), F.col("pre"), F.col("digits"))
    row = df.select(diff.alias("diff"), energy(diff, F.col("ratio")).alias("energy")).first()
    assert row.diff == 2
    assert row.energy == 20


def test_active_meters(parity):
    rows = registry.active_meters(parity).collect()
    assert [r.meter_id for r in rows] == [1, 3]
    assert (rows[1].substation, rows[1].model, rows[1].year) == (205, "", 0)


def test_retire(parity, spark):
    requests = spark.createDataFrame([(1, 1), (2, None), (3, 0)], "seq bigint, meter_id bigint")
    meters = registry.retire_meters(parity, requests)
    assert [r.meter_id for r in meters.where("active").collect()] == [3]
    outcomes = {r.meter_id: r.outcome for r in registry.retirement_outcomes(parity, requests).collect()}
    assert outcomes == {1: "retired", None: "missing meter", 0: "missing meter"}


def test_onboarding_opening_values(parity, spark):
    feed = spark.createDataFrame(
        [(1, "0", "", "Бар", "НІК", "2022", "E1", "4", "40", "9999 1111")],
        "seq bigint, substation string, eic string, name string, model string, year string, "
        "serial string, digits string, ratio string, first_kwh string",
    )
    plan = registry.plan_onboarding(parity, registry.normalize_onboarding_feed(feed))
    rows = sorted((r.zone, r.kwh, r.rdate) for r in plan.readings.collect())
    assert rows == [(1, 9999, dt.date(2022, 2, 1)), (2, 1111, dt.date(2022, 2, 1))]
    assert plan.added.first().meter_id == 5 and plan.added.first().place_id == 2
    assert plan.places.count() == 0


def test_submit_and_close_then_next_sheet(parity, spark):
    store = LedgerStore.create(parity, new_work_path(spark, "parity"))
    sheet = cycle.entry_sheet(store.load()).collect()
    subs = spark.createDataFrame(
        [(i, dt.datetime(2022, 3, 5), d("2022-03-01"), r.meter_id, r.zone, r.pre_kwh + 10, None) for i, r in enumerate(sheet)],
        "seq bigint, received_at timestamp, rdate date, meter_id bigint, zone int, cur_kwh bigint, annotation string",
    )
    outcome = monthly_cycle.submit_readings(store, subs)
    assert outcome.closed and outcome.due == 3 and outcome.stored == 3
    ledger = store.load()
    assert ledger.open_month() == d("2022-04-01")
    first = cycle.entry_sheet(ledger).first()
    assert (first.meter_id, first.cur_kwh, first.pre_kwh) == (1, 74, 74)
    # Entering the same batch again changes nothing: its rows are no longer due.
    again = cycle.plan_submission(ledger, subs).month_rows.count()
    assert again == 0


def test_query_lines(parity):
    rows = query_lines(parity, "SELECT place_id, eic FROM places ORDER BY place_id").collect()
    assert [tuple(r) for r in rows] == [("1", "A1B2C3D4E5F6G7H8"), ("2", ""), ("3", "")]
    one = query_line(parity, "SELECT name FROM places WHERE place_id = ?", [2]).collect()
    assert [tuple(r) for r in one] == [("Бар",)]
    assert query_line(parity, "SELECT name FROM places WHERE place_id = ?", [99]).count() == 0
