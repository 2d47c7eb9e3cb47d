"""Write paths of the monthly cycle on a :class:`LedgerStore`.

Every step writes only the open month's readings, and the new open month after them.
A step that stops half way leaves the old period and is simply run again: storing the
same batch twice gives the same month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.dates import shift_months
from wattbook.ledger import Ledger, LedgerError, MissingReadingsError
from wattbook.operators import cycle, registry
from wattbook.operators.consumption import consumption
from wattbook.sources.ledger_io import (
    ONBOARDING_REJECTS, REJECTED_SUBMISSIONS, RETIREMENT_OUTCOMES, LedgerStore, table_path,
)

ROUND_LOG = "cycle_log"


@dataclass
class SubmitOutcome:
    month: dt.date
    due: int
    stored: int
    rejected: int
    closed: bool
    month_rows: DataFrame
    rejects: DataFrame


def _enter(store: LedgerStore, ledger: Ledger, month: dt.date, submissions: DataFrame,
           carry_forward: bool = False, step: str | None = None) -> SubmitOutcome:
    """Store the latest valid submission of each due series; the month stays open."""
    plan = cycle.plan_submission(ledger, submissions, carry_forward, month)
    rows = plan.month_rows.checkpoint()
    rejects = plan.rejects.checkpoint()
    store.replace_month(month, rows, rejects, step)
    read_keys = rows.where(F.col("kwh").isNotNull()).select(*cycle.SERIES).distinct()
    return SubmitOutcome(
        month=month, due=plan.due.count(), stored=plan.due.join(read_keys, cycle.SERIES, "left_semi").count(),
        rejected=rejects.select("seq").distinct().count(),
        closed=False, month_rows=rows, rejects=rejects,
    )


def _is_clean(rejects: DataFrame) -> bool:
    """Whether no submission broke a rule; one for a series that is not due breaks none."""
    return rejects.where(F.col("rule") != "not_due").isEmpty()


def submit_readings(store: LedgerStore, submissions: DataFrame, carry_forward: bool = False,
                    before_close: Callable[[SubmitOutcome], None] | None = None) -> SubmitOutcome:
    """Validate the open month's batch, store the latest valid submission of each
    due series, and close the month if the batch is clean and nothing is missing.

    The new open month is written last, after ``before_close`` had the outcome.
    """
    ledger = store.load()
    month = ledger.open_month()
    outcome = _enter(store, ledger, month, submissions, carry_forward)
    outcome.closed = outcome.stored == outcome.due and _is_clean(outcome.rejects)
    if before_close:
        before_close(outcome)
    if outcome.closed:
        store.write_open_month(shift_months(month, 1))
    return outcome


def close_month(store: LedgerStore) -> dt.date:
    """Move the open month on by one; raises :class:`MissingReadingsError` (and
    writes nothing) while a due series has no reading."""
    ledger = store.load()
    month = ledger.open_month()
    missing = cycle.missing_readings(ledger, month).limit(1).count()
    if missing:
        raise MissingReadingsError()
    following = shift_months(month, 1)
    store.write_open_month(following)
    return following


def _log_round(store: LedgerStore, outcome: SubmitOutcome) -> None:
    row = [(outcome.month, outcome.due, outcome.stored, outcome.rejected, outcome.closed)]
    log = store.spark.createDataFrame(row, "rdate date, due bigint, stored bigint, rejected bigint, closed boolean")
    (log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("rdate").parquet(table_path(store.location, ROUND_LOG)))


def round_log(store: LedgerStore) -> DataFrame:
    schema = "due bigint, stored bigint, rejected bigint, closed boolean, rdate date"
    return store.spark.read.schema(schema).parquet(table_path(store.location, ROUND_LOG)).select(
        "rdate", "due", "stored", "rejected", "closed"
    )


def close_months_iteratively(store: LedgerStore, submissions: DataFrame, last_month: dt.date) -> DataFrame:
    """Run submit-and-close month after month, from the stored open month, until a
    month cannot close or ``last_month`` is done. Each round is logged in the
    store, so a stopped run resumes where it left off; returns the log."""
    while True:
        month = store.load().open_month()
        if month > last_month:
            break
        # Logged before the month closes, as the next run starts from the open month.
        outcome = submit_readings(store, cycle.in_open_month(submissions, month),
                                  before_close=lambda outcome: _log_round(store, outcome))
        if not outcome.closed:
            break
    return round_log(store)


def retire_meters(store: LedgerStore, retirements: DataFrame, step: str | None = None) -> DataFrame:
    """Retire the requested meters; returns what became of each request."""
    ledger = store.load()
    outcomes = registry.retirement_outcomes(ledger, retirements).checkpoint()
    store.replace_meters(registry.retire_meters(ledger, retirements), outcomes, step)
    return outcomes


def onboard_meters(store: LedgerStore, requests: DataFrame, step: str | None = None) -> registry.OnboardingPlan:
    """Add the places, meters and opening readings of all valid requests at once.

    Requests that this store has already dealt with are skipped, so a stopped run can
    be repeated. The plan's ``rejects`` name the refused requests; the store keeps them.
    """
    ledger = store.load()
    month = ledger.open_month()
    new = requests.join(store.notes("requests", "seq bigint"), "seq", "left_anti")
    plan = registry.plan_onboarding(ledger, new, month)
    store.add_onboarded(shift_months(month, -1), plan.places.drop("seq"), plan.meters, plan.readings,
                        new, plan.rejects, step)
    return plan


@dataclass
class MonthRun:
    """The month's outcome. Everything is read from the store, so it is the same whether
    the run went through at once or was stopped and repeated."""

    month: dt.date
    closed: bool
    report: DataFrame                # consumption of the month, with place_id and active
    onboarding_rejects: DataFrame    # seq, rule
    rejected_submissions: DataFrame  # seq, meter_id, zone, rule
    retirement_outcomes: DataFrame   # meter_id, outcome
    missing: DataFrame               # due readings that keep the month open


def run_month(store: LedgerStore, month: dt.date, requests: DataFrame, submissions: DataFrame,
              retirements: DataFrame) -> MonthRun:
    """Run one month from its first request to its close.

    Installs the new meters, enters the readings, retires the replaced meters, so that the
    last reading of each counts but a missing one blocks nothing, and closes the month if no
    reading is missing and no submission was invalid.

    Each step is one change of the store, which also records that the step is done. A
    stopped run is repeated with the same inputs: it goes on after its last finished step.
    A month that could not close stays as it is; to try again, submit the missing readings
    and close it.
    """
    steps = {name: f"{month.isoformat()} {name}" for name in ("install", "enter", "retire", "close")}
    done = store.finished_steps()
    if not done.intersection(steps.values()) and store.load().open_month() != month:
        raise LedgerError(f"{month} is not the open month")

    if steps["install"] not in done:
        onboard_meters(store, requests, steps["install"])
    if steps["enter"] not in done:
        _enter(store, store.load(), month, submissions, step=steps["enter"])
    if steps["retire"] not in done:
        retire_meters(store, retirements, steps["retire"])
    ledger = store.load()
    missing = cycle.missing_readings(ledger, month)
    rejects = store.notes("rejected_submissions", REJECTED_SUBMISSIONS, month)
    if steps["close"] not in done:
        if _is_clean(rejects) and missing.isEmpty():
            store.write_open_month(shift_months(month, 1), steps["close"])
        else:
            store.finish_step(steps["close"])
        ledger = store.load()
    return MonthRun(
        month=month, closed=ledger.open_month() > month,
        report=consumption(ledger, months=[month]),
        onboarding_rejects=store.notes("onboarding_rejects", ONBOARDING_REJECTS),
        rejected_submissions=rejects,
        retirement_outcomes=store.notes("retirement_outcomes", RETIREMENT_OUTCOMES),
        missing=missing,
    )
