"""Reports, checks and writes against rows worked out by hand from the example ledger."""

import pytest
from pyspark.sql import functions as F

from wattbook.operators import consumption as C
from wattbook.operators import corrections, cycle, quality, registry, statement
from wattbook.plans import monthly_cycle
from wattbook.schemas import ONBOARDING_REQUESTS, READINGS, RETIREMENTS, SUBMISSIONS
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore

from .conftest import d, make_ledger

DEC, JAN, FEB, MAR, APR = (d(f"{m}-01") for m in ("2021-12", "2022-01", "2022-02", "2022-03", "2022-04"))


def rows(df, *columns):
    """The rows of ``df`` as sorted tuples; NULL sorts first."""
    found = [tuple(r) for r in df.select(*columns or df.columns).collect()]
    return sorted(found, key=lambda row: [(v is not None, v) for v in row])


def with_readings(ledger, *more):
    """``ledger`` with more readings: (month, meter, zone, kwh)."""
    extra = ledger.spark.createDataFrame([(*row, None) for row in more], READINGS)
    return ledger.with_tables(readings=ledger.readings.unionByName(extra))


def submissions(spark, *sent):
    """Submissions made up for a test: (seq, day, meter, zone, kwh, note)."""
    return spark.createDataFrame([(seq, None, *rest) for seq, *rest in sent], SUBMISSIONS)


# --- energy ----------------------------------------------------------------------------

def test_energy_by_place_over_a_range(parity):
    assert rows(C.energy_by_place_range(parity, DEC, FEB), "place_id", "energy", "lines") == [
        (1, 21560, 3), (2, 4280, 4), (3, 4368, 6)]


def test_energy_by_meter_over_a_range(parity):
    assert rows(C.energy_by_meter_range(parity, DEC, FEB), "meter_id", "place_id", "energy", "months") == [
        (1, 1, 21560, 3), (2, 2, 1040, 1), (3, 3, 4368, 3), (4, 2, 3240, 3)]


def test_energy_by_zone_and_month(parity):
    december = C.energy_by_zone_month(parity).where(F.col("rdate") == DEC)
    assert rows(december, "zone", "energy", "meters") == [(1, 10918, 4), (2, 1000, 1)]


def test_consumption_by_place_and_month(parity):
    december = C.consumption_by_place_month(parity).where(F.col("rdate") == DEC)
    assert rows(december, "place_id", "energy", "meters", "lines") == [
        (1, 7840, 1, 1), (2, 2080, 2, 2), (3, 1998, 1, 2)]


def test_places_without_a_substation_form_one_group(parity):
    places = parity.places.withColumn("substation", F.when(F.col("place_id") == 2, F.col("substation")))
    december = C.consumption_by_substation_month(parity.with_tables(places=places)).where(F.col("rdate") == DEC)
    assert rows(december, "substation", "energy", "places", "meters") == [(None, 9838, 2, 2), (220, 2080, 1, 2)]


def test_top_places_break_ties_by_id(parity):
    assert rows(C.top_places_by_energy(parity, DEC, 2), "rank", "place_id", "energy") == [(1, 1, 7840), (2, 2, 2080)]
    # Meter 3 uses 82 more in its second zone, which lifts place 3 to the energy of place 2.
    raised = parity.readings.withColumn("kwh", F.when(
        (F.col("meter_id") == 3) & (F.col("zone") == 2) & (F.col("rdate") == DEC), F.col("kwh") + 82
    ).otherwise(F.col("kwh")))
    top = C.top_places_by_energy(parity.with_tables(readings=raised), DEC, 3)
    assert rows(top, "rank", "place_id", "energy") == [(1, 1, 7840), (2, 2, 2080), (3, 3, 2080)]


def test_a_year_without_lines_is_null(spark, parity):
    readings = [(d(day), meter, 1, kwh, None) for day, meter, kwh in [
        ("2021-01-01", 1, 100), ("2021-02-01", 1, 130), ("2022-01-01", 1, 500), ("2022-02-01", 1, 560),
        ("2021-01-01", 2, 10), ("2021-02-01", 2, 15), ("2022-01-01", 3, 7), ("2022-02-01", 3, 7)]]
    ledger = parity.with_tables(readings=spark.createDataFrame(readings, READINGS))
    assert rows(C.year_over_year_by_place(ledger), "place_id", "energy", "energy_year_ago") == [
        (1, 2400, 1200), (2, None, 200), (3, 0, None)]


def test_relative_reports_count_from_the_last_closed_month(parity):
    for offset, total in [({}, 8115), ({"months": -1}, 10175), ({"months": 10, "years": -1}, 11918)]:
        report = C.relative_report(parity, **offset).collect()
        assert sum(r.energy for r in report) == total
        assert [r.name for r in report] == sorted(r.name for r in report)


# --- the open month --------------------------------------------------------------------

def test_places_that_hold_up_the_close(parity):
    ledger = with_readings(parity, (MAR, 3, 2, 13800))
    assert rows(cycle.close_blockers_by_place(ledger), "place_id", "missing", "due") == [(1, 1, 1), (3, 1, 2)]


def test_stale_series_and_meters_never_read(spark, parity):
    assert rows(cycle.stale_active_series(parity)) == []
    new = spark.createDataFrame([(5, 1, True, None, None, "5", 4, 1)], parity.meters.schema)
    ledger = parity.with_tables(meters=parity.meters.unionByName(new))
    assert rows(cycle.stale_active_series(ledger, APR)) == [
        (1, 1, 1, FEB), (3, 3, 1, FEB), (3, 3, 2, FEB), (5, 1, None, None)]


def test_edits_are_laid_over_the_sheet(spark, parity):
    edits = submissions(spark, (1, MAR, 1, 1, 70, "first"), (2, MAR, 1, 1, 100, None), (3, MAR, 3, 1, 5, "new"),
                        (4, MAR, 2, 1, 9000, None), (5, FEB, 3, 2, 1, None))
    draft = cycle.apply_draft(parity, edits).select("meter_id", "zone", "cur_kwh", "diff", "energy", "annotation")
    assert [tuple(r) for r in draft.collect()] == [
        (1, 1, 100, 36, 1440, ""), (3, 1, 5, 86260, 86260, "new"), (3, 2, 13700, 0, 0, "")]


def test_the_latest_submission_of_a_due_series_is_stored(spark, parity):
    ledger = with_readings(parity, (MAR, 3, 1, 1))
    sent = submissions(spark, (2, MAR, 1, 1, 80, "late"), (1, MAR, 1, 1, 70, None), (3, MAR, 2, 1, 9, None),
                       (4, MAR, 3, 1, 13800, None), (5, MAR, 3, 1, None, None), (6, APR, 3, 2, 1, None))
    assert rows(cycle.upsert_readings(ledger, sent), "meter_id", "zone", "kwh", "annotation") == [
        (1, 1, 80, "late"), (3, 1, 13800, ""), (4, 1, 7581, None)]


def test_submissions_outside_the_open_month(spark):
    sent = submissions(spark, (1, FEB, 1, 1, 5, None), (1, FEB, 1, 1, 5, None), (2, d("2022-02-28"), 1, 1, 5, None),
                       (3, MAR, 1, 1, 5, None), (4, d("2022-03-31"), 1, 1, 5, None), (5, APR, 1, 1, 5, None),
                       (5, APR, 1, 1, 5, None), (6, None, 1, 1, 5, None))
    assert rows(cycle.late_submissions(sent, MAR), "seq") == [(1,), (2,)]
    assert rows(cycle.waiting_submissions(sent, MAR), "seq") == [(5,)]


def test_months_close_until_one_cannot(spark, parity):
    store = LedgerStore.create(parity, new_work_path(spark, "backlog"))
    due = [(1, 1, 100), (3, 1, 14000), (3, 2, 14000)]
    march = [(i, MAR, *reading, None) for i, reading in enumerate(due)]
    sent = submissions(spark, *march, (9, APR, 1, 1, 150, None), (10, APR, 3, 1, -1, None))
    log = monthly_cycle.close_months_iteratively(store, sent, d("2022-12-01"))
    assert rows(log) == [(MAR, 3, 3, 0, True), (APR, 3, 1, 1, False)]
    assert store.load().open_month() == APR


# --- registry and quality --------------------------------------------------------------

def test_meters_per_place(spark, parity):
    empty = spark.createDataFrame([(4, None, None, "Яр")], parity.places.schema)
    ledger = parity.with_tables(places=parity.places.unionByName(empty))
    assert rows(registry.meters_per_place(ledger), "place_id", "active", "retired") == [
        (1, 1, 0), (2, 0, 2), (3, 1, 0), (4, 0, 0)]


def test_onboarding_is_written(spark, parity):
    store = LedgerStore.create(parity, new_work_path(spark, "onboarded"))
    requests = spark.createDataFrame([(1, 7, None, "Млин", "М-3", 2020, "77", 5, 2, [100, 200])], ONBOARDING_REQUESTS)
    monthly_cycle.onboard_meters(store, requests)
    ledger = store.load()
    assert rows(ledger.places.where("place_id > 3"), "place_id", "substation", "name") == [(4, 7, "Млин")]
    assert rows(ledger.meters.where("meter_id > 4"), "meter_id", "place_id", "active", "serial") == [(5, 4, True, "77")]
    assert rows(ledger.readings.where("meter_id > 4"), "rdate", "zone", "kwh") == [(FEB, 1, 100), (FEB, 2, 200)]


def test_meters_with_readings_are_not_deleted(spark, parity):
    proposed = spark.createDataFrame(list(enumerate([1, 2, 2, 0, None, 99])), RETIREMENTS)
    assert rows(quality.restricted_keys(parity, proposed)) == [(1, 5), (2, 3)]


def test_repeated_keys_and_orphans(spark, parity):
    twin = spark.createDataFrame([(3, None, None, "Бар"), (9, None, None, None), (10, None, None, None)],
                                 parity.places.schema)
    stray = spark.createDataFrame([(4, 77, True, None, None, "", 4, 1)], parity.meters.schema)
    ledger = with_readings(parity, (FEB, 50, 1, 1)).with_tables(
        places=parity.places.unionByName(twin), meters=parity.meters.unionByName(stray))
    assert rows(quality.duplicate_keys(ledger)) == [
        ("meters", "meter_id", "4", 2), ("places", "name", "Бар", 2), ("places", "place_id", "3", 2)]
    assert rows(quality.orphan_rows(ledger)) == [("meters", "4", 77), ("readings", "2022-02-01/50/1", 50)]


def test_readings_too_large_for_the_register(parity):
    ledger = with_readings(parity, (MAR, 1, 1, 9999), (MAR, 1, 2, 10000), (MAR, 3, 1, 10000))
    assert rows(quality.wide_register_readings(ledger)) == [(MAR, 1, 2, 10000, 4)]


def test_only_a_falling_reading_is_a_rollover(parity):
    columns = ["rdate", "meter_id", "zone", "pre_kwh", "cur_kwh", "diff"]
    assert rows(quality.rollover_events(parity), *columns) == [(FEB, 1, 1, 9907, 64, 157)]


@pytest.mark.parametrize("use, found", [(100, []), (101, [(MAR, 101, 10.0)])])
def test_use_far_beyond_the_usual(spark, parity, use, found):
    days = [d("2021-10-01"), d("2021-11-01"), DEC, JAN, FEB]
    readings = [(day, 1, 1, 10 * i, None) for i, day in enumerate(days)] + [(MAR, 1, 1, 40 + use, None)]
    ledger = parity.with_tables(readings=spark.createDataFrame(readings, READINGS))
    assert rows(quality.implausible_use(ledger), "rdate", "diff", "usual") == found


def test_use_since_the_latest_earlier_reading(spark, parity):
    readings = [(DEC, 1, 1, 30, None), (JAN, 1, 1, 40, None), (JAN, 1, 1, 45, "again"), (JAN, 1, 1, 45, None),
                (FEB, 1, 1, None, None), (MAR, 1, 1, 60, None), (JAN, 1, 2, 7, None)]
    ledger = parity.with_tables(readings=spark.createDataFrame(readings, READINGS))
    sent = submissions(
        spark, (1, DEC, 1, 1, 50, None), (2, JAN, 1, 1, 50, None), (3, d("2022-01-02"), 1, 1, 50, None),
        (4, MAR, 1, 1, 50, None), (4, MAR, 1, 1, 50, None), (5, APR, 1, 1, 50, None), (6, APR, 1, 3, 50, None),
        (7, APR, 99, 1, 50, None), (8, None, 1, 1, 50, None), (9, APR, 1, 1, None, None), (10, APR, 1, None, 5, None))
    assert rows(corrections.use_since_last_reading(ledger, sent), "seq", "previous_rdate", "pre_kwh", "days", "diff") == [
        (1, None, None, None, None), (2, DEC, 30, 31, 20), (3, JAN, 45, 1, 5), (4, JAN, 45, 59, 5),
        (5, MAR, 60, 31, 9990), (6, None, None, None, None), (8, None, None, None, None), (9, MAR, 60, 31, None)]


def test_readings_are_dealt_out_once_to_find_the_latest(spark, parity):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        sent = submissions(spark, (1, APR, 1, 1, 50, None))
        plan = corrections.use_since_last_reading(parity, sent)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    # Submissions by number, by meter and by series; meters; readings.
    assert plan.count("Exchange hashpartitioning") == 5


# --- statements ------------------------------------------------------------------------

def spans(lines):
    columns = ["line", "number", "place_first", "place_span", "meter_first", "meter_span", "meter_id", "zone"]
    return sorted(tuple(r) for r in lines.where("not is_total").select(*columns).collect())


def test_spans_stand_at_the_first_line_of_places_and_meters(spark, parity):
    """Repeated readings, lines that are equal, and a meter of two zones at a place of two meters."""
    meters = [(meter, place, True, None, None, None, 4, 1) for meter, place in ((1, 1), (2, 1), (3, 2))]
    readings = [(JAN, m, z, 5, None) for m, z in ((1, 1), (2, 1), (2, 2), (3, 1))] + [
        (FEB, 1, 1, 9, None), (FEB, 2, 2, 7, "x"), (FEB, 2, 1, 8, None), (FEB, 2, 1, 8, None), (FEB, 3, 1, None, None)]
    places = [(1, None, None, "Вежа"), (2, None, None, None)]
    ledger = make_ledger(spark, places, meters, readings, "2022-03-01")
    priority = spark.createDataFrame([], "position int, name string")
    assert spans(statement.statement_lines(ledger, FEB, FEB, priority)) == [
        (1, 1, True, 4, True, 1, 1, 1),
        (2, 1, False, 0, True, 3, 2, 1),
        (3, 1, False, 0, False, 0, 2, 1),
        (4, 1, False, 0, False, 0, 2, 2),
        (5, 2, True, 1, True, 1, 3, 1),
    ]


def test_a_place_under_two_names_starts_at_its_lower_number(spark):
    places = [(1, None, None, "Бар"), (1, None, None, "Вежа")]
    readings = [(day, 1, zone, 5, None) for day in (JAN, FEB) for zone in (1, 2)]
    ledger = make_ledger(spark, places, [(1, 1, True, None, None, "A", 4, 1)], readings, "2022-03-01")
    priority = spark.createDataFrame([], "position int, name string")
    assert spans(statement.statement_lines(ledger, FEB, FEB, priority)) == [
        (1, 1, True, 8, True, 8, 1, 1)] + [
        (line, (line + 3) // 4, False, 0, False, 0, 1, zone) for line, zone in enumerate([1, 2, 2, 1, 1, 2, 2], 2)]


def test_statement_rows_are_not_dealt_out_again_after_they_are_numbered(spark, parity):
    lines = statement.statement_lines(parity, FEB, FEB, spark.createDataFrame([], "position int, name string"))
    plan = lines.where("not is_total")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and "SortMergeJoin" not in plan

def test_statement_text_is_written_in_order(spark, parity):
    priority = spark.createDataFrame([(1, "Гай")], "position int, name string")
    formats = {"heading": "%s %d", "place": "%d %s %s: %s %d %d %d %d %d", "line": "%s %d %d %d %d %d", "total": "%d"}
    lines = statement.statement_lines(parity, FEB, FEB, priority)
    location = new_work_path(spark, "text")
    statement.write_statements(statement.render_statements(parity, lines, formats), location)
    written = spark.read.text(location).select("value", F.input_file_name().alias("file"),
                                               F.monotonically_increasing_id().alias("at")).collect()
    assert [r.value for r in sorted(written, key=lambda r: (r.file, r.at))] == [
        "лютий 2022",
        "1 205 Гай: 004417 13745 13350 395 1 395",
        "004417 13700 13300 400 1 400",
        "2 220 Бар: K90866 7481 7455 26 40 1040",
        "3 208 Вежа: 700213 64 9907 157 40 6280",
        "8115",
    ]
