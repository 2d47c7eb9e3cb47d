"""Streaming jobs over a ledger location, run to the end of the available input.

With a ``work`` folder of an earlier run, a job goes on where that one stopped.
Each job streams ``<location>/submissions.parquet`` with ``availableNow`` and
returns the final result; state and sinks live under the checkpoint folder, and
a restarted query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattbook.plans.write_jobs import working_store
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import load_ledger
from wattbook.streaming import submissions as S


def latest_submissions_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    work = work or new_work_path(spark, "latest-submissions")
    stream = S.read_submission_stream(spark, location)
    S.latest_submissions(stream, f"{work}/latest", f"{work}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return S.read_latest(spark, f"{work}/latest")


def stream_arrivals_by_month_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    work = work or new_work_path(spark, "arrivals")
    stream = S.read_submission_stream(spark, location)
    for writer in S.arrivals_by_month(stream, f"{work}/out", f"{work}/checkpoint"):
        writer.trigger(availableNow=True).start().awaitTermination()
    return S.read_arrivals(spark, f"{work}/out")


def daily_arrivals_job(spark: SparkSession, location: str, work: str | None = None,
                       limit: str = "7 days") -> DataFrame:
    """Distinct submissions per day of arrival; copies are known for ``limit``."""
    work = work or new_work_path(spark, "daily-arrivals")
    S.daily_arrivals(S.read_submission_stream(spark, location), limit, f"{work}/days", f"{work}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return S.read_daily_arrivals(spark, f"{work}/days")


def submission_sessions_job(spark: SparkSession, location: str, work: str | None = None,
                            gap_hours: int = 24) -> DataFrame:
    """Each meter's spells of contact; ``gap_hours`` without a submission end one."""
    work = work or new_work_path(spark, "sessions")
    stream = S.read_submission_stream(spark, location)
    S.contact_slots(stream, gap_hours, f"{work}/slots", f"{work}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return S.read_sessions(spark, f"{work}/slots", gap_hours)


def stream_consumption_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Consumption from the open month on, with all submissions so far; ``<work>/live/totals``
    holds each month's total."""
    work = work or new_work_path(spark, "live-consumption")
    ledger = load_ledger(spark, location)
    S.live_consumption(S.read_submission_stream(spark, location), ledger, f"{work}/live", f"{work}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return S.read_live_consumption(ledger, f"{work}/live").select(
        "rdate", "meter_id", "zone", "place_id", "cur_kwh", "pre_kwh", "diff", "energy")


def stream_readings_job(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    store = working_store(spark, location, work)
    stream = S.read_submission_stream(spark, location)
    S.stream_readings(stream, store, f"{store.location}/_stream_checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return S.stream_status(store)
