"""A whole month as one job: its steps, a stop after each of them, and what is kept."""

import pytest

from wattbook.ledger import LedgerError
from wattbook.plans import monthly_cycle
from wattbook.schemas import ONBOARDING_REQUESTS, RETIREMENTS, SUBMISSIONS
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore

from .conftest import d

MONTH = d("2022-03-01")


class Stopped(Exception):
    pass


@pytest.fixture
def base(spark, parity):
    return LedgerStore.create(parity, new_work_path(spark, "base")).location


def inputs(spark, *readings, day=MONTH):
    """One good and one bad request, the given readings, and the retirement of meter 3."""
    requests = [(1, 7, None, "Млин", "М-3", 2020, "77", 5, 2, [100]),
                (2, 7, None, "Млин", "М-3", 2020, "78", 9, 2, [100])]
    rows = [(seq, None, day, meter, zone, kwh, None) for seq, (meter, zone, kwh) in enumerate(readings)]
    return (spark.createDataFrame(requests, ONBOARDING_REQUESTS), spark.createDataFrame(rows, SUBMISSIONS),
            spark.createDataFrame([(1, 3)], RETIREMENTS))


def result(store, run):
    ledger = store.load()
    tables = [sorted(map(repr, t.collect())) for t in (
        ledger.places, ledger.meters, ledger.readings, ledger.period, run.report,
        run.onboarding_rejects, run.rejected_submissions, run.retirement_outcomes, run.missing)]
    return run.closed, tables


# Meter 5 is the new one. Meter 3 is retired: its first zone is read, its second isn't.
READINGS = [(1, 1, 100), (5, 1, 130), (3, 1, 13900), (2, 1, 5)]


def test_a_complete_month_closes(spark, base):
    store = LedgerStore(spark, new_work_path(spark, "month"), base=base)
    run = monthly_cycle.run_month(store, MONTH, *inputs(spark, *READINGS))
    assert run.closed and store.load().open_month() == d("2022-04-01")
    lines = {(r.meter_id, r.zone, r.energy, r.active) for r in run.report.collect()}
    # Meter 4 already had its reading of the month.
    assert lines == {(1, 1, 36 * 40, True), (5, 1, 30 * 2, True), (3, 1, 155, False), (4, 1, 100 * 40, False)}
    assert [tuple(r) for r in run.onboarding_rejects.collect()] == [(2, "digits_not_valid")]
    assert [(r.meter_id, r.rule) for r in run.rejected_submissions.collect()] == [(2, "not_due")]
    assert [tuple(r) for r in run.retirement_outcomes.collect()] == [(3, "retired")]


@pytest.mark.parametrize("readings, missing", [(READINGS[1:], 1), ([*READINGS, (1, 1, -5)], 0)])
def test_a_missing_or_invalid_reading_keeps_the_month_open(spark, base, readings, missing):
    store = LedgerStore(spark, new_work_path(spark, "month"), base=base)
    run = monthly_cycle.run_month(store, MONTH, *inputs(spark, *readings))
    assert not run.closed and store.load().open_month() == MONTH
    assert run.missing.count() == missing


def test_a_run_stopped_before_every_step_gives_the_same(spark, base, monkeypatch):
    through = LedgerStore(spark, new_work_path(spark, "through"), base=base)
    expected = result(through, monthly_cycle.run_month(through, MONTH, *inputs(spark, *READINGS)))

    record, stopped = LedgerStore._record, set()

    def stop_once(self, change, *args, **tables):
        """Stops before each change, and lets it through in the next run."""
        if change not in stopped:
            stopped.add(change)
            raise Stopped
        record(self, change, *args, **tables)

    store = LedgerStore(spark, new_work_path(spark, "stopped"), base=base)
    monkeypatch.setattr(LedgerStore, "_record", stop_once)
    while True:
        try:
            run = monthly_cycle.run_month(store, MONTH, *inputs(spark, *READINGS))
            break
        except Stopped:
            pass
    assert len(stopped) == 4 and result(store, run) == expected
    # A run that had finished gives the same result again, and writes nothing.
    again = monthly_cycle.run_month(store, MONTH, *inputs(spark, *READINGS))
    assert result(store, again) == expected


def test_only_the_open_month_runs(spark, base):
    store = LedgerStore(spark, new_work_path(spark, "month"), base=base)
    with pytest.raises(LedgerError):
        monthly_cycle.run_month(store, d("2022-04-01"), *inputs(spark))


def test_a_round_is_logged_before_its_month_closes(spark, base, monkeypatch):
    store = LedgerStore(spark, new_work_path(spark, "rounds"), base=base)
    submissions = inputs(spark, (1, 1, 100), (3, 1, 13900), (3, 2, 13900))[1]
    with monkeypatch.context() as patch:
        patch.setattr(LedgerStore, "write_open_month", lambda *args: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            monthly_cycle.close_months_iteratively(store, submissions, MONTH)
    assert [tuple(r) for r in monthly_cycle.round_log(store).collect()] == [(MONTH, 3, 3, 0, True)]
    log = monthly_cycle.close_months_iteratively(store, submissions, d("2022-04-01"))
    assert [(r.rdate, r.closed) for r in log.orderBy("rdate").collect()] == [(MONTH, True), (d("2022-04-01"), False)]


def test_the_plan_does_not_grow_with_the_changes(spark, base):
    store = LedgerStore(spark, new_work_path(spark, "long"), base=base)
    rows = store.load().readings.where(f"rdate = '{MONTH}'")
    lengths = []
    for _ in range(5):
        store.replace_month(MONTH, rows)
        plan = store.load().readings._jdf.queryExecution().optimizedPlan().toString()
        lengths.append(len(plan.splitlines()))
    assert len(set(lengths)) == 1
