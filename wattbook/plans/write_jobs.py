"""Jobs that change a ledger.

The ledger at ``location`` is only read. Changes go to a store in ``work``, a folder that
is new unless the caller names one; with the same folder, a stopped job goes on where it
was. Rejected input is kept with the change that refused it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.ledger import MissingReadingsError
from wattbook.operators import cycle, registry, statement, summaries
from wattbook.plans import monthly_cycle
from wattbook.plans.jobs import STATEMENT_END, STATEMENT_START
from wattbook.session import new_work_path
from wattbook.sources.comparison import compare_ledgers
from wattbook.sources.history import import_history
from wattbook.sources.ledger_io import (
    LedgerStore, ledger_row_counts, load_ledger, read_feed, read_table, table_path,
)


# The last month that the catch-up closes.
LAST_MONTH = dt.date(2026, 12, 1)


def working_store(spark: SparkSession, location: str, work: str | None = None) -> LedgerStore:
    """A store for changes to the ledger at ``location``, which stays as it is."""
    return LedgerStore(spark, work or new_work_path(spark, "ledger"), base=location)


def _month_readings(store: LedgerStore, month) -> DataFrame:
    return store.load().readings.where(F.col("rdate") == F.lit(month))


def save_ledger_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the ledger as a new one at ``target``, which must not exist; count what it holds."""
    saved = LedgerStore.create(load_ledger(spark, location), target or new_work_path(spark, "saved-ledger"))
    return ledger_row_counts(saved.load())


def upsert_readings_job(spark: SparkSession, location: str) -> DataFrame:
    store = working_store(spark, location)
    ledger = store.load()
    month = ledger.open_month()
    rows = cycle.upsert_readings(ledger, read_feed(spark, location, "submissions"), month)
    store.replace_month(month, rows)
    return _month_readings(store, month)


def _submit(spark: SparkSession, location: str, carry_forward: bool) -> DataFrame:
    store = working_store(spark, location)
    month = store.load().open_month()
    monthly_cycle.submit_readings(store, read_feed(spark, location, "submissions"), carry_forward)
    return _month_readings(store, month)


def submit_readings_job(spark: SparkSession, location: str) -> DataFrame:
    return _submit(spark, location, carry_forward=False)


def submit_readings_carry_forward_job(spark: SparkSession, location: str) -> DataFrame:
    return _submit(spark, location, carry_forward=True)


def close_month_job(spark: SparkSession, location: str) -> DataFrame:
    """The new open month, or no rows when the close fails with missing_readings."""
    store = working_store(spark, location)
    try:
        monthly_cycle.close_month(store)
    except MissingReadingsError:
        return spark.createDataFrame([], "open_month date")
    return store.load().period


def close_months_iteratively_job(spark: SparkSession, location: str, work: str | None = None,
                                 last_month: dt.date = LAST_MONTH) -> DataFrame:
    store = working_store(spark, location, work)
    return monthly_cycle.close_months_iteratively(
        store, read_feed(spark, location, "submissions"), last_month)


def retire_meters_job(spark: SparkSession, location: str) -> DataFrame:
    store = working_store(spark, location)
    monthly_cycle.retire_meters(store, read_feed(spark, location, "retirements"))
    return store.load().meters


def onboard_meters_job(spark: SparkSession, location: str) -> DataFrame:
    store = working_store(spark, location)
    requests = registry.normalize_onboarding_feed(read_feed(spark, location, "onboarding_feed"))
    return monthly_cycle.onboard_meters(store, requests).added


def run_month_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Install, enter, retire and close in the open month; its report, and whether it closed.

    The store in ``work`` keeps what was refused.
    """
    run = monthly_cycle.run_month(
        working_store(spark, location, work),
        read_table(spark, location, "ledger_period").first()[0],
        registry.normalize_onboarding_feed(read_feed(spark, location, "onboarding_feed")),
        read_feed(spark, location, "submissions"), read_feed(spark, location, "retirements"))
    return run.report.select(
        "rdate", "meter_id", "place_id", "active", "zone", "cur_kwh", "pre_kwh", "diff", "energy",
        F.lit(run.closed).alias("closed"))


def import_history_job(spark: SparkSession, location: str) -> DataFrame:
    source = load_ledger(spark, location)
    return import_history(
        source.places, source.meters, source.readings, source.open_month(), new_work_path(spark, "imported")
    )


def compare_ledgers_job(spark: SparkSession, location: str) -> DataFrame:
    """What importing the ledger as history and entering the open month's readings changes."""
    source = load_ledger(spark, location)
    month = source.open_month()
    store = LedgerStore(spark, new_work_path(spark, "imported"))
    import_history(source.places, source.meters, source.readings, month, store.location)
    rows = cycle.upsert_readings(store.load(), read_feed(spark, location, "submissions"), month)
    store.replace_month(month, rows)
    return compare_ledgers(source, store.load())


def _side_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = table_path(new_work_path(spark, name), name)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rolling_reporting_meters_job(spark: SparkSession, location: str) -> DataFrame:
    """Store a sketch of each month's meters; all ranges are answered from the sketches."""
    sketches = summaries.meter_sketches(load_ledger(spark, location).readings)
    return summaries.rolling_reporting_meters(_side_table(spark, sketches, "meter_sketches"))


def late_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the submissions for closed months to a quarantine table."""
    month = read_table(spark, location, "ledger_period").first()[0]
    late = cycle.late_submissions(read_feed(spark, location, "submissions"), month)
    return _side_table(spark, late, "late_submissions")


def waiting_submissions_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the submissions for months after the open month to a side table."""
    month = read_table(spark, location, "ledger_period").first()[0]
    waiting = cycle.waiting_submissions(read_feed(spark, location, "submissions"), month)
    return _side_table(spark, waiting, "waiting_submissions")


def render_statements_job(spark: SparkSession, location: str, start=STATEMENT_START,
                          end=STATEMENT_END, formats: dict[str, str] | None = None) -> DataFrame:
    """Render the statement quarter and write one folder of text per month."""
    ledger = load_ledger(spark, location)
    lines = statement.statement_lines(ledger, start, end, read_feed(spark, location, "place_priority"))
    text = statement.render_statements(ledger, lines, formats).checkpoint()
    statement.write_statements(text, new_work_path(spark, "statements"))
    return text
