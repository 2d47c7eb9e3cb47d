"""Edge cases of pairing, the cycle, onboarding and statements on small ledgers."""

import datetime as dt

from wattbook.operators import consumption as C
from wattbook.operators import cycle, quality, registry, statement
from wattbook.plans import monthly_cycle
from wattbook.session import new_work_path
from wattbook.sources.ledger_io import LedgerStore

from .conftest import PARITY_METERS, PARITY_PLACES, PARITY_READINGS, d, make_ledger

SUBS = "seq bigint, received_at timestamp, rdate date, meter_id bigint, zone int, cur_kwh bigint, annotation string"
FEED = ("seq bigint, substation string, eic string, name string, model string, year string, "
        "serial string, digits string, ratio string, first_kwh string")


def small(spark, readings, open_month="2021-06-01", meters=None, places=None):
    return make_ledger(
        spark,
        places or [(1, None, None, "Склад")],
        meters or [(1, 1, True, None, None, "001", 4, 1)],
        readings,
        open_month,
    )


def test_gap_counts_only_adjacent_months(spark):
    ledger = small(spark, [
        (d("2021-01-01"), 1, 1, 100, None),
        (d("2021-02-01"), 1, 1, 150, None),
        (d("2021-04-01"), 1, 1, 300, None),
    ])
    rows = C.consumption(ledger).collect()
    assert [(r.rdate, r.diff) for r in rows] == [(d("2021-02-01"), 50)]
    gaps = sorted((r.rdate, r.previous_rdate) for r in quality.uncounted_gaps(ledger).collect())
    assert gaps == [(d("2021-01-01"), None), (d("2021-04-01"), d("2021-02-01"))]


def test_repeated_readings_give_every_pair(spark):
    ledger = small(spark, [
        (d("2021-01-01"), 1, 1, 100, None),
        (d("2021-01-01"), 1, 1, 110, None),
        (d("2021-02-01"), 1, 1, 150, None),
        (d("2021-02-01"), 1, 1, 150, None),
        (d("2021-02-01"), 1, 1, None, "нема"),
    ])
    rows = sorted((r.cur_kwh or -1, r.pre_kwh, r.diff or -1) for r in C.consumption(ledger).collect())
    assert rows == [(-1, 100, -1), (-1, 110, -1), (150, 100, 50), (150, 100, 50), (150, 110, 40), (150, 110, 40)]


def test_month_end_dates_pair_by_calendar_month(spark):
    ledger = small(spark, [
        (d("2021-02-28"), 1, 1, 100, None),
        (d("2021-03-31"), 1, 1, 130, None),
        (d("2021-03-28"), 1, 1, 120, None),
    ])
    rows = sorted((r.rdate, r.diff) for r in C.consumption(ledger).collect())
    assert rows == [(d("2021-03-28"), 20), (d("2021-03-31"), 30)]


def test_submission_rules_and_not_due(parity, spark):
    subs = spark.createDataFrame([
        (1, dt.datetime(2022, 3, 2), d("2022-03-01"), 1, 1, 70, None),
        (2, dt.datetime(2022, 3, 3), d("2022-03-01"), 1, 1, 80, "пізніше"),
        (3, dt.datetime(2022, 3, 3), d("2022-03-15"), 3, 4, -5, "x" * 33),
        (4, dt.datetime(2022, 3, 4), d("2022-03-01"), 2, 1, 10, None),
        (5, dt.datetime(2022, 3, 4), d("2022-03-01"), None, None, None, None),
    ], SUBS)
    rejects = sorted((r.seq, r.rule) for r in cycle.submission_rejects(parity, subs).collect())
    assert rejects == [
        (3, "annotation_too_long"), (3, "kwh_not_valid"), (3, "wrong_day_in_date"), (3, "zone_not_valid"),
        (4, "not_due"), (5, "kwh_null"), (5, "meter_id_null"), (5, "zone_null"),
    ]
    rows = {(r.meter_id, r.zone): (r.kwh, r.annotation) for r in cycle.plan_submission(parity, subs).month_rows.collect()}
    assert rows[(1, 1)] == (80, "пізніше")
    assert rows[(4, 1)] == (7581, None)


def test_close_month_success_and_failure(parity, spark):
    store = LedgerStore.create(parity, new_work_path(spark, "close"))
    try:
        monthly_cycle.close_month(store)
        raise AssertionError("close should fail")
    except Exception as exc:
        assert str(exc) == "missing_readings"
    assert store.load().open_month() == d("2022-03-01")
    subs = spark.createDataFrame([(1, dt.datetime(2022, 3, 2), d("2022-03-01"), 1, 1, 70, None)], SUBS)
    outcome = monthly_cycle.submit_readings(store, subs, carry_forward=True)
    assert outcome.closed
    assert store.load().open_month() == d("2022-04-01")
    carried = {(r.meter_id, r.zone): r.kwh for r in store.load().readings.where("rdate = '2022-03-01'").collect()}
    assert carried == {(1, 1): 70, (3, 1): 13745, (3, 2): 13700, (4, 1): 7581}


def test_onboarding_rules(parity, spark):
    feed = spark.createDataFrame([
        (1, "0", "", "Нова точка", "", "2022", "S1", "5", "1", "10 20"),
        (2, "7", "SHORT", "Нова точка", "", "2022", "S2", "5", "1", "30"),
        (3, "0", "SHORT", "O'Brady", "", "2022", "S3", "5", "1", "1 2 3 4"),
        (4, "0", "", "Ще одна", "", "20x1", "S4", "5", "1", ""),
        (5, "0", "", "Третя", "", "0", "S5", "9", "-1", " 5  12o4 -3"),
    ], FEED)
    requests = registry.normalize_onboarding_feed(feed)
    firsts = {r.seq: r.first_kwh for r in requests.collect()}
    assert firsts == {1: [10, 20], 2: [30], 3: [1, 2, 3, 4], 4: [], 5: [5, -3]}
    rejects = sorted((r.seq, r.rule) for r in registry.onboarding_rejects(parity, requests).collect())
    assert rejects == [
        (3, "eic_not_valid"), (3, "zone_not_valid"), (4, "no_first_kwh"),
        (5, "digits_not_valid"), (5, "kwh_not_valid"), (5, "ratio_not_valid"),
    ]
    plan = registry.plan_onboarding(parity, requests)
    assert [(r.place_id, r.name, r.seq) for r in plan.places.collect()] == [(4, "Нова точка", 1)]
    added = sorted((r.seq, r.meter_id, r.place_id, r.zones) for r in plan.added.collect())
    assert added == [(1, 5, 4, 2), (2, 6, 4, 1)]


def test_priority_list_longer_than_report(parity, spark):
    priority = spark.createDataFrame(
        [(1, "Немає"), (2, "Гай"), (3, "Бар"), (4, "Гай"), (5, "Інша")], "position int, name string"
    )
    ranks = {
        r.name: r.number
        for r in statement.rank_places(parity, "2022-01", "2022-01", priority).collect()
    }
    assert ranks == {"Бар": 1, "Гай": 2, "Вежа": 3}


def test_names_compare_exactly(parity):
    assert C.total_energy_for_places(parity, "2021-12", "2022-02", ["бар", "Бар "]).first().total == 0


def test_statement_lines_add_up(parity, spark):
    priority = spark.createDataFrame([], "position int, name string")
    lines = statement.statement_lines(parity, "2021-11", "2022-02", priority)
    body = lines.where("not is_total").groupBy("rdate").sum("energy").collect()
    totals = {r.rdate: r.energy for r in lines.where("is_total").collect()}
    assert {r.rdate: r[1] for r in body} == totals
    month = sorted(lines.where("rdate = '2021-12-01'").collect(), key=lambda r: r.line)
    assert [r.line for r in month] == list(range(1, len(month) + 1))
    assert month[0].place_first and month[0].name == "Бар" and month[0].place_span == 2


def test_empty_ledger_totals(spark):
    ledger = small(spark, [])
    assert C.total_energy(ledger, "2021-01", "2021-12").first().total == 0
    assert C.monthly_totals(ledger).count() == 0


def test_meter_swap(spark):
    meters = [(1, 1, False, None, None, "A", 4, 1), (2, 1, True, None, None, "A", 4, 1)]
    ledger = small(spark, [
        (d("2021-01-01"), 1, 1, 10, None), (d("2021-02-01"), 1, 1, 20, None),
        (d("2021-02-01"), 2, 1, 0, None), (d("2021-03-01"), 2, 1, 5, None),
    ], meters=meters)
    assert [tuple(r) for r in registry.meter_swaps(ledger).collect()] == [(1, 1, 2, d("2021-02-01"))]
    assert [tuple(r) for r in registry.shared_serials(ledger).collect()] == [("A", 2, 1, 1)]


def test_parity_fixture_has_no_rule_breaches(spark):
    ledger = make_ledger(spark, PARITY_PLACES, PARITY_METERS, PARITY_READINGS, "2022-03-01")
    assert quality.rule_violations(ledger).count() == 0
    assert quality.orphan_rows(ledger).count() == 0


def test_load_ledger_checks_tables(spark, parity):
    import pytest

    from wattbook.ledger import LedgerError
    from wattbook.sources.ledger_io import ledger_row_counts, load_ledger

    empty = LedgerStore.create_empty(spark, new_work_path(spark, "empty"), d("2024-01-01"))
    counts = {r.table_name: r.rows for r in ledger_row_counts(empty.load()).collect()}
    assert counts == {"places": 0, "meters": 0, "readings": 0, "ledger_period": 1}

    with pytest.raises(LedgerError, match="places"):
        load_ledger(spark, new_work_path(spark, "nothing"))

    location = new_work_path(spark, "wrong")
    store = LedgerStore.create(parity, location)
    spark.createDataFrame([(1, "x")], "place_id int, name string").write.mode("overwrite").parquet(
        f"{store.location}/places.parquet")
    with pytest.raises(LedgerError, match="places"):
        load_ledger(spark, location)
