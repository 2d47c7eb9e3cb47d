"""Saving ledgers, importing history, and reports with what belongs to them."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from wattbook.ledger import LedgerError
from wattbook.operators import consumption, quality, statement
from wattbook.schemas import LEDGER_TABLES
from wattbook.session import new_work_path
from wattbook.sources.history import import_history
from wattbook.sources.ledger_io import LedgerStore, load_ledger

from .conftest import d


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), LEDGER_TABLES[name])


def test_an_existing_location_is_refused_and_left_alone(spark, parity):
    location = new_work_path(spark, "taken")
    spark.range(3).write.parquet(f"{location}/other")
    with pytest.raises(LedgerError):
        LedgerStore.create(parity, location)
    assert spark.read.parquet(f"{location}/*").count() == 3


def test_the_footer_is_the_total_of_the_month(parity):
    for month in ("2022-02", "1999-01"):
        footer = Observation("footer")
        rows = consumption.monthly_report(parity, month, footer).collect()
        assert footer.get["total"] == sum(r.energy for r in rows)


def test_history_rejects_name_each_fault_once(spark):
    places = table(spark, "places", (1, None, None, "a"), (2, None, None, "b"), (3, None, None, "b"))
    meters = table(spark, "meters", (1, 1, True, None, None, "s", 5, 1), (2, 2, True, None, None, "s", 5, 1),
                   (3, 1, True, None, None, "s", 9, 1))
    day = d("2022-01-01")
    readings = table(
        spark, "readings",
        (day, 1, 1, 10, None), (day, 1, 1, 10, None),        # a repeated row counts once
        (day, 1, 2, 10, None), (day, 1, 2, 10, ""),          # two rows hold one key
        (day, 1, 3, -1, None), (day, 2, 1, 5, None), (day, None, 1, 5, None))
    location = new_work_path(spark, "history")
    rejects = import_history(places, meters, readings, d("2022-02-01"), location)
    assert {tuple(r) for r in rejects.collect()} == {
        ("places", "2", "name_not_unique"), ("places", "3", "name_not_unique"),
        ("meters", "2", "orphan"), ("meters", "3", "digits_not_valid"),
        ("readings", "2022-01-01/1/2", "duplicate_key"), ("readings", "2022-01-01/1/3", "kwh_not_valid"),
        ("readings", "2022-01-01/2/1", "orphan"),
        ("readings", "2022-01-01/NULL/1", "orphan"), ("readings", "2022-01-01/NULL/1", "meter_id_null")}
    stored = load_ledger(spark, location)
    assert [tuple(r) for r in stored.readings.collect()] == [(day, 1, 1, 10, None)]
    assert [r.meter_id for r in stored.meters.collect()] == [1]


def test_violation_counts_name_every_kind(spark, parity):
    day = d("2022-01-01")
    broken = parity.with_tables(readings=table(
        spark, "readings", (day, 999, 1, 1, None), (day, 999, 1, 1, None), (day, 1, 4, -1, None)))
    counts = {(r.table_name, r.rule): r.violations for r in quality.violation_counts(broken).collect()}
    assert counts == {("readings", "orphan"): 1, ("readings", "duplicate_reading_key"): 1,
                      ("readings", "zone_not_valid"): 1, ("readings", "kwh_not_valid"): 1}


def test_nested_statement_counts_the_lines_below(parity):
    rows = statement.nested_statement(parity, "2022-01", "2022-02").collect()
    lines = consumption.consumption(parity, "2022-01-01", "2022-02-01").groupBy("rdate", "place_id").agg(
        F.count("*").alias("n")).collect()
    assert rows and all(len(r.zones) == r.lines for r in rows)
    assert {(r.rdate, r.place_id, r.place_lines) for r in rows} == {tuple(r) for r in lines}


def test_gaps_are_filled_evenly(spark, parity):
    rows = [(d("2022-01-01"), 1, 1, 10, None), (d("2022-04-01"), 1, 1, 40, None)]
    filled = consumption.gap_filled_consumption(parity.with_tables(readings=table(spark, "readings", *rows)))
    ratio = parity.meters.where("meter_id = 1").first().ratio
    assert {(r.rdate, r.energy, r.estimated) for r in filled.collect()} == {
        (d(f"2022-0{month}-01"), 10.0 * ratio, True) for month in (2, 3, 4)}
