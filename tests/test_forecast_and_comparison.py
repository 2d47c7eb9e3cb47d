"""Forecasts against what was used, and ledgers compared with plain counts of rows."""

from collections import Counter

import numpy as np

from wattbook.operators.consumption import consumption
from wattbook.operators.forecast import forecast_energy_by_meter
from wattbook.sources.comparison import KEYS, compare_ledgers
from wattbook.sources.ledger_io import load_ledger

from .conftest import d, data_dir, make_ledger


def test_forecasts_beat_the_month_before(spark):
    ledger = load_ledger(spark, data_dir("sf0.01"))
    lines = consumption(ledger, "2025-11-01", "2025-12-01").where("energy is not null")
    used = {(r.meter_id, r.rdate): r.e for r in lines.groupBy("meter_id", "rdate").agg({"energy": "sum"})
            .withColumnRenamed("sum(energy)", "e").collect()}
    got = {r.meter_id: r.forecast for r in forecast_energy_by_meter(ledger, "2025-12").collect()}
    assert set(got) == {meter for meter, day in used if day == d("2025-11-01")}
    both = [m for m in got if (m, d("2025-12-01")) in used]

    def error(predicted):
        pairs = [(predicted(m), used[m, d("2025-12-01")]) for m in both]
        return np.mean([abs(p - a) / (abs(p) + abs(a)) if p or a else 0 for p, a in pairs])

    assert error(got.get) <= 0.85 * error(lambda m: used[m, d("2025-11-01")])


def test_forecasts_read_no_later_month_and_no_wild_value(spark):
    places, meters = [(1, None, None, "a")], [(i, 1, True, None, None, "s", 6, 1) for i in range(1, 6)]
    months = [f"2024-{m:02}-01" for m in range(1, 11)]
    readings = [(d(day), meter, 1, 100 * i * meter, None) for meter in range(1, 5) for i, day in enumerate(months)]
    readings += [(d("2024-08-01"), 5, 1, 7, None), (d("2024-09-01"), 5, 1, 7, None)]      # no use at all
    wild = [(day, m, z, 999_000 if (day, m) == (d("2024-05-01"), 1) else k, a) for day, m, z, k, a in readings]
    later = [row for row in wild if row[0] < d("2024-10-01")]
    results = []
    for rows in (readings, wild, later):
        forecast = forecast_energy_by_meter(make_ledger(spark, places, meters, rows, "2024-11-01"), "2024-10")
        results.append({r.meter_id: r.forecast for r in forecast.collect()})
    assert results[1] == results[2]
    for result in results:
        assert result.pop(5) == 0
        assert all(abs(result[m] / (100 * m) - 1) < 0.05 for m in range(1, 5))


def rows_by_key(ledger):
    tables = {"places": ledger.places, "meters": ledger.meters, "readings": ledger.readings,
              "ledger_period": ledger.period}
    found = {}
    for name, table in tables.items():
        for row in table.collect():
            key = "/".join(str(row[k]) for k in KEYS[name])
            found.setdefault((name, key), Counter())[tuple(row)] += 1
    return found


def test_comparison_counts_rows_by_key(spark):
    reading = (d("2024-01-01"), 1, 1, 5, None)
    before = make_ledger(
        spark, [(1, None, None, "a"), (2, None, None, "b")], [(1, 1, True, None, None, "s", 6, 1)],
        [reading, reading, (d("2024-01-01"), 2, 1, 5, None), (d("2024-02-01"), 1, 1, 6, None)], "2024-03-01")
    after = make_ledger(
        spark, [(1, None, "", "a"), (2, None, None, "b"), (3, None, None, "b")], [(1, 1, True, None, None, "s", 6, 1)],
        [reading, (d("2024-01-01"), 2, 1, 5, ""), (d("2024-03-01"), 1, 1, 6, None)], "2024-04-01")
    for one, other in ((before, after), (after, before), (before, before)):
        first, second = rows_by_key(one), rows_by_key(other)
        expected = {
            (*key, "added" if key not in first else "removed" if key not in second else "changed",
             sum(first.get(key, {}).values()), sum(second.get(key, {}).values()))
            for key in first.keys() | second.keys() if first.get(key) != second.get(key)}
        got = [tuple(r) for r in compare_ledgers(one, other).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
        assert bool(expected) == (one is not other)
