"""Streams fed file by file, stopped and resumed, against the batch answer."""

import os
import time

from pyspark.sql import functions as F

from wattbook.schemas import SUBMISSIONS
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import load_ledger
from wattbook.streaming import submissions as S

from .conftest import data_dir


def _split_feed(spark, parts: int) -> str:
    """Write the submission feed as several files, in arrival order."""
    folder = new_work_path(spark, "feed")
    subs = spark.read.schema(SUBMISSIONS).parquet(os.path.join(data_dir("sf0.001"), "submissions.parquet"))
    subs.repartitionByRange(parts, "seq").write.parquet(f"{folder}/submissions.parquet")
    return folder


def test_latest_submissions_survive_a_restart(spark):
    feed = _split_feed(spark, 4)
    work = new_work_path(spark, "latest")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    first = S.latest_submissions(S.read_submission_stream(spark, feed, max_files_per_trigger=1), out, ckpt)
    query = first.trigger(processingTime="1 second").start()
    while query.lastProgress is None:
        time.sleep(0.2)
    query.stop()
    # Resume from the checkpoint and run to the end of the input.
    resumed = S.latest_submissions(S.read_submission_stream(spark, feed, max_files_per_trigger=1), out, ckpt)
    resumed.trigger(availableNow=True).start().awaitTermination()
    got = {tuple(r) for r in S.read_latest(spark, out).collect()}
    subs = spark.read.parquet(f"{feed}/submissions.parquet").where("meter_id is not null and zone is not null")
    expected = {
        tuple(r) for r in subs.groupBy("rdate", "meter_id", "zone")
        .agg(F.max_by(F.struct("seq", "received_at", "cur_kwh", "annotation"), "seq").alias("w"))
        .select("rdate", "meter_id", "zone", "w.*").collect()
    }
    assert got == expected


def test_arrivals_count_each_seq_once(spark):
    feed = _split_feed(spark, 3)
    work = new_work_path(spark, "arrivals")
    for writer in S.arrivals_by_month(S.read_submission_stream(spark, feed, 1), f"{work}/out", f"{work}/ckpt"):
        writer.trigger(availableNow=True).start().awaitTermination()
    got = {r.rdate: r.submissions for r in S.read_arrivals(spark, f"{work}/out").collect()}
    subs = spark.read.parquet(f"{feed}/submissions.parquet")
    expected = {r.rdate: r.n for r in subs.groupBy("rdate").agg(F.countDistinct("seq").alias("n")).collect()}
    assert got == expected


def _stop_after_first_batch(writer):
    query = writer.trigger(processingTime="1 second").start()
    while query.lastProgress is None:
        time.sleep(0.2)
    query.stop()


def test_live_totals_and_sessions_survive_a_restart(spark):
    feed = _split_feed(spark, 3)
    ledger = load_ledger(spark, data_dir("sf0.001"))
    work = new_work_path(spark, "live")

    def writers():
        stream = S.read_submission_stream(spark, feed, max_files_per_trigger=1)
        return [S.live_consumption(stream, ledger, f"{work}/live", f"{work}/c1"),
                S.contact_slots(stream, 24, f"{work}/slots", f"{work}/c2")]

    for first, resumed in zip(writers(), writers()):
        _stop_after_first_batch(first)
        resumed.trigger(availableNow=True).start().awaitTermination()
    recount = S.read_live_consumption(ledger, f"{work}/live").groupBy("rdate").agg(F.sum("energy").alias("total"))
    totals = {tuple(r) for r in S.read_live_totals(spark, f"{work}/live").collect()}
    assert len(totals) > 10 and totals == {tuple(r) for r in recount.collect()}
    sessions = S.read_sessions(spark, f"{work}/slots", 24).agg(F.sum("submissions")).first()[0]
    subs = spark.read.parquet(f"{feed}/submissions.parquet").where("meter_id is not null")
    assert sessions == subs.select("seq").distinct().count()


def test_daily_arrivals_forget_old_submissions(spark):
    folder, work = new_work_path(spark, "feed"), new_work_path(spark, "days")
    subs = spark.read.schema(SUBMISSIONS).parquet(os.path.join(data_dir("sf0.001"), "submissions.parquet"))
    quarters = [(1, 3), (4, 6), (7, 9), (10, 12)]
    for first, last in quarters:
        # One file after the other, as they would arrive.
        subs.where(F.month("received_at").between(first, last) & (F.year("received_at") == 2026)) \
            .coalesce(1).write.mode("append").parquet(f"{folder}/submissions.parquet")

    def run():
        stream = S.read_submission_stream(spark, folder, max_files_per_trigger=1)
        query = S.daily_arrivals(stream, "7 days", f"{work}/out", f"{work}/ckpt").trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    query = run()
    fed = spark.read.parquet(f"{folder}/submissions.parquet")
    expected = {tuple(r) for r in fed.groupBy(F.to_date("received_at")).agg(
        F.countDistinct("seq"), F.min("received_at"), F.max("received_at")).collect()}
    assert {tuple(r) for r in S.read_daily_arrivals(spark, f"{work}/out").collect()} == expected
    assert S.passed_over(query) == 0
    kept = query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    assert kept < fed.select("seq").distinct().count() / 8
    # A copy of the whole first quarter comes too late to be taken for new.
    subs.where((F.month("received_at") <= 3) & (F.year("received_at") == 2026)) \
        .coalesce(1).write.mode("append").parquet(f"{folder}/submissions.parquet")
    assert S.passed_over(run()) > 0
    assert {tuple(r) for r in S.read_daily_arrivals(spark, f"{work}/out").collect()} == expected
