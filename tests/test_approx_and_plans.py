"""Approximate queries against exact answers, and the shape of the main plans."""

import math

from pyspark.sql import functions as F

from wattbook.operators import consumption as C
from wattbook.sources.ledger_io import load_ledger

from .conftest import data_dir


def test_percentiles_within_one_percent_of_rank(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    approx = {r.rdate: r for r in C.energy_percentiles_by_month(ledger).collect()}
    energies = {}
    for r in C.consumption(ledger).where(F.col("energy").isNotNull()).select("rdate", "energy").collect():
        energies.setdefault(r.rdate, []).append(r.energy)
    assert set(approx) == set(energies)
    for month, values in energies.items():
        values.sort()
        n = len(values)
        row = approx[month]
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_meters_within_two_percent(spark):
    ledger = load_ledger(spark, data_dir("odd"))
    exact = {
        r.rdate: (r.m, r.n)
        for r in ledger.readings.groupBy("rdate").agg(
            F.countDistinct("meter_id").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    }
    for r in C.approx_reporting_meters_by_month(ledger).collect():
        meters, rows = exact[r.rdate]
        assert r.rows == rows
        assert abs(r.meters - meters) <= 0.02 * meters


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumption_shuffles_readings_once_and_uses_no_python(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    plan = _plan(C.consumption_lines(ledger))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    readings_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(meter_id" in line]
    assert len(readings_exchanges) == 1


def test_month_filter_reaches_the_scan(spark):
    ledger = load_ledger(spark, data_dir("sf0.001"))
    df = C.monthly_report(ledger, "2025-06")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rdate)" in plan or "GreaterThanOrEqual(rdate" in plan
    assert "2025-05-01" in plan
