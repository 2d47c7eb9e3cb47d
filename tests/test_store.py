"""Changes to a stored ledger: what they write, and what a stopped one leaves."""

import pytest
from pyspark.sql import functions as F

from wattbook.functions.text import form_number
from wattbook.operators.statement import latex_text
from wattbook.plans import monthly_cycle
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore
from wattbook.streaming.submissions import process_submission_batch

from .conftest import d

SUBMISSIONS = ("seq bigint, received_at timestamp, rdate date, meter_id bigint, zone int, "
               "cur_kwh bigint, annotation string")


@pytest.fixture
def store(spark, parity):
    """A store for changes to a ledger that lies elsewhere."""
    base = LedgerStore.create(parity, new_work_path(spark, "base"))
    return LedgerStore(spark, new_work_path(spark, "changes"), base=base.location)


def readings(spark, *rows):
    return spark.createDataFrame(
        [(seq, None, d("2022-03-01"), meter, zone, kwh, None) for seq, meter, zone, kwh in rows], SUBMISSIONS)


def test_submitting_writes_one_month(spark, store):
    before = store.load().readings.count()
    outcome = monthly_cycle.submit_readings(store, readings(spark, (1, 1, 1, 100), (2, 3, 1, 14000)))
    assert (outcome.stored, outcome.closed) == (2, False)
    written = [c for c in store._changes() if c.change == "month"]
    months = spark.read.parquet(f"{written[0].folder}/readings.parquet").select("rdate").distinct()
    assert len(written) == 1 and [r.rdate for r in months.collect()] == [d("2022-03-01")]
    assert store.load().readings.count() == before + 2


def test_a_stopped_change_leaves_the_ledger(spark, store):
    broken = store.load().meters.withColumn("year", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_meters(broken)
    assert store.load().meters.count() == 4
    assert store.load().open_month() == d("2022-03-01")


def test_a_stream_without_later_rows_stops(spark, store):
    full = readings(spark, (1, 1, 1, 100), (2, 3, 1, 14000), (3, 3, 2, 14000))
    process_submission_batch(store, full, 0)
    assert store.load().open_month() == d("2022-04-01")


def test_text_for_latex_and_numbers(spark):
    row = spark.createDataFrame([("a\\b~c^d_50%", "12\n")], "name string, number string").select(
        latex_text(F.col("name")), form_number(F.col("number"))).first()
    assert tuple(row) == (r"a\textbackslash{}b\textasciitilde{}c\textasciicircum{}d\_50\%", 0)
