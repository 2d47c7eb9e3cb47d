"""Read-only jobs over a ledger location.

Each job takes ``(spark, location)``: ``location`` holds the ledger tables and the
input feeds as ``<table>.parquet``. Reporting windows default to the constants
below and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from wattbook.functions.dates import as_date
from wattbook.operators import consumption as C
from wattbook.operators import corrections, cycle, forecast, quality, registry, statement, summaries
from wattbook.operators.adhoc import query_line, query_lines
from wattbook.sources.ledger_io import ledger_row_counts, load_ledger, read_feed

# Default reporting windows of the monthly run.
YEAR_START, YEAR_END = "2025-01-01", "2025-12-01"   # billing year
REPORT_MONTH = "2025-06-01"                          # month of the sample report
FORECAST_MONTH = "2025-12-01"                        # month of the sample forecast
TOP_MONTH, TOP_K = "2025-12-01", 10                  # month and size of the top list
STATEMENT_START, STATEMENT_END = "2025-10-01", "2025-12-01"  # statement quarter


# --- consumption and totals ----------------------------------------------------------

def consumption_job(spark: SparkSession, location: str) -> DataFrame:
    return C.consumption_lines(load_ledger(spark, location))


def total_energy_job(spark: SparkSession, location: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return C.total_energy(load_ledger(spark, location), start, end)


def total_energy_for_places_job(spark: SparkSession, location: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    names = read_feed(spark, location, "place_priority").select("name")
    return C.total_energy_for_places(load_ledger(spark, location), start, end, names)


def monthly_totals_job(spark: SparkSession, location: str) -> DataFrame:
    return C.monthly_totals(load_ledger(spark, location))


def energy_by_place_range_job(spark: SparkSession, location: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return C.energy_by_place_range(load_ledger(spark, location), start, end)


def consumption_by_place_month_job(spark: SparkSession, location: str) -> DataFrame:
    return C.consumption_by_place_month(load_ledger(spark, location))


def consumption_by_substation_month_job(spark: SparkSession, location: str) -> DataFrame:
    return C.consumption_by_substation_month(load_ledger(spark, location))


def energy_by_zone_month_job(spark: SparkSession, location: str) -> DataFrame:
    return C.energy_by_zone_month(load_ledger(spark, location))


def top_places_by_energy_job(spark: SparkSession, location: str, month=TOP_MONTH, k=TOP_K) -> DataFrame:
    return C.top_places_by_energy(load_ledger(spark, location), month, k)


def year_over_year_by_place_job(spark: SparkSession, location: str) -> DataFrame:
    return C.year_over_year_by_place(load_ledger(spark, location))


def energy_by_meter_range_job(spark: SparkSession, location: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return C.energy_by_meter_range(load_ledger(spark, location), start, end)


def energy_percentiles_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    return C.energy_percentiles_by_month(load_ledger(spark, location))


def approx_reporting_meters_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    return C.approx_reporting_meters_by_month(load_ledger(spark, location))


def monthly_report_job(spark: SparkSession, location: str, month=REPORT_MONTH,
                       footer: Observation | None = None) -> DataFrame:
    """The report of ``month``; ``footer`` holds its ``total`` once the rows were read."""
    return C.monthly_report(load_ledger(spark, location), month, footer or Observation("footer"))


def implausible_use_job(spark: SparkSession, location: str, factor: int = 10) -> DataFrame:
    return quality.implausible_use(load_ledger(spark, location), factor)


def gap_filled_consumption_job(spark: SparkSession, location: str) -> DataFrame:
    return C.gap_filled_consumption(load_ledger(spark, location))


def forecast_energy_by_meter_job(spark: SparkSession, location: str, month=FORECAST_MONTH) -> DataFrame:
    return forecast.forecast_energy_by_meter(load_ledger(spark, location), month)


def use_since_last_reading_job(spark: SparkSession, location: str) -> DataFrame:
    return corrections.use_since_last_reading(
        load_ledger(spark, location), read_feed(spark, location, "submissions"))


def restate_closed_months_job(spark: SparkSession, location: str) -> DataFrame:
    return corrections.restate_closed_months(
        load_ledger(spark, location), read_feed(spark, location, "submissions"))


def meters_in_service_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.meters_in_service(load_ledger(spark, location))


def energy_with_subtotals_job(spark: SparkSession, location: str) -> DataFrame:
    return summaries.energy_with_subtotals(load_ledger(spark, location))


def relative_report_job(spark: SparkSession, location: str, months: int = 0, years: int = 0) -> DataFrame:
    return C.relative_report(load_ledger(spark, location), months, years)


# --- the open month --------------------------------------------------------------------

def pending_readings_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.pending_readings(load_ledger(spark, location))


def entry_sheet_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.entry_sheet(load_ledger(spark, location))


def apply_draft_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.apply_draft(load_ledger(spark, location), read_feed(spark, location, "submissions"))


def projected_total_job(spark: SparkSession, location: str) -> DataFrame:
    ledger = load_ledger(spark, location)
    draft = cycle.draft_lines(ledger, read_feed(spark, location, "submissions"))
    return cycle.projected_total(ledger, draft)


def projected_total_no_draft_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.projected_total(load_ledger(spark, location))


def missing_readings_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.missing_readings(load_ledger(spark, location))


def close_blockers_by_place_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.close_blockers_by_place(load_ledger(spark, location))


def submission_rejects_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.submission_rejects(load_ledger(spark, location), read_feed(spark, location, "submissions"))


def stale_active_series_job(spark: SparkSession, location: str) -> DataFrame:
    return cycle.stale_active_series(load_ledger(spark, location))


# --- registry ---------------------------------------------------------------------------

def active_meters_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.active_meters(load_ledger(spark, location))


def meters_per_place_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.meters_per_place(load_ledger(spark, location))


def shared_serials_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.shared_serials(load_ledger(spark, location))


def meter_swaps_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.meter_swaps(load_ledger(spark, location))


def retirement_outcomes_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.retirement_outcomes(load_ledger(spark, location), read_feed(spark, location, "retirements"))


def normalize_onboarding_feed_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.normalize_onboarding_feed(read_feed(spark, location, "onboarding_feed"))


def _requests(spark: SparkSession, location: str) -> DataFrame:
    return registry.normalize_onboarding_feed(read_feed(spark, location, "onboarding_feed"))


def onboarding_rejects_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.onboarding_rejects(load_ledger(spark, location), _requests(spark, location))


def add_places_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.add_places(load_ledger(spark, location), _requests(spark, location))


def opening_readings_job(spark: SparkSession, location: str) -> DataFrame:
    return registry.opening_readings(load_ledger(spark, location), _requests(spark, location))


# --- data quality ------------------------------------------------------------------------

def rule_violations_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.rule_violations(load_ledger(spark, location))


def duplicate_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_keys(load_ledger(spark, location))


def orphan_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_rows(load_ledger(spark, location))


def restricted_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.restricted_keys(load_ledger(spark, location), read_feed(spark, location, "retirements"))


def violation_counts_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.violation_counts(load_ledger(spark, location))


def wide_register_readings_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.wide_register_readings(load_ledger(spark, location))


def rollover_events_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.rollover_events(load_ledger(spark, location))


def uncounted_gaps_job(spark: SparkSession, location: str) -> DataFrame:
    return quality.uncounted_gaps(load_ledger(spark, location))


def load_ledger_job(spark: SparkSession, location: str) -> DataFrame:
    return ledger_row_counts(load_ledger(spark, location))


# --- statements ----------------------------------------------------------------------------

def rank_places_job(spark: SparkSession, location: str, start=STATEMENT_START, end=STATEMENT_END) -> DataFrame:
    priority = read_feed(spark, location, "place_priority")
    return statement.rank_places(load_ledger(spark, location), start, end, priority)


def statement_lines_job(spark: SparkSession, location: str, start=STATEMENT_START, end=STATEMENT_END) -> DataFrame:
    priority = read_feed(spark, location, "place_priority")
    return statement.statement_lines(load_ledger(spark, location), start, end, priority)


def nested_statement_job(spark: SparkSession, location: str, start=STATEMENT_START, end=STATEMENT_END) -> DataFrame:
    return statement.nested_statement(load_ledger(spark, location), start, end)


# --- ad-hoc SQL ------------------------------------------------------------------------------

# Sample ad-hoc query: energy per place in a month, from the report view.
PLACE_ENERGY_SQL = (
    "SELECT name, count(*) AS lines, sum(energy) AS energy, max(annotation) AS note "
    "FROM consumption WHERE rdate = ? GROUP BY name ORDER BY energy DESC, name"
)


def query_lines_job(spark: SparkSession, location: str, sql: str = PLACE_ENERGY_SQL,
                    args=(as_date(TOP_MONTH),)) -> DataFrame:
    return query_lines(load_ledger(spark, location), sql, args)


def query_line_job(spark: SparkSession, location: str, sql: str = PLACE_ENERGY_SQL,
                   args=(as_date(TOP_MONTH),)) -> DataFrame:
    return query_line(load_ledger(spark, location), sql, args)
