"""Data quality of a ledger: rule breaches, repeated keys, orphans.

Each check is one pass over a table that emits only the offending rows, so the
shuffles that follow (``distinct``, counts) carry findings, not the table.
Keys are written as text: ids in decimal and readings as
``YYYY-MM-DD/meter_id/zone``, a NULL part written ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import id_key, reading_key
from wattbook.functions.partitions import by_meter
from wattbook.functions.registers import at_or_above_register
from wattbook.functions.text import blank
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption

# Named rules of each table; a NULL value passes a named rule.
def place_rules() -> list[tuple[str, Column]]:
    return [
    ("eic_not_valid", F.length("eic") != 16),
    ("name_empty", blank(F.col("name"))),
    ("name_too_long", F.length("name") > 24),
    ("name_null", F.col("name").isNull()),
    ]


def meter_rules() -> list[tuple[str, Column]]:
    return [
    ("model_too_long", F.length("model") > 24),
    ("serial_too_long", F.length("serial") > 24),
    ("year_not_valid", ~F.col("year").between(1000, 9999)),
    ("digits_not_valid", ~F.col("digits").between(1, 8)),
    ("ratio_not_valid", F.col("ratio") <= 0),
    ("place_id_null", F.col("place_id").isNull()),
    ("active_null", F.col("active").isNull()),
    ("serial_null", F.col("serial").isNull()),
    ("digits_null", F.col("digits").isNull()),
    ("ratio_null", F.col("ratio").isNull()),
    ]


def reading_rules() -> list[tuple[str, Column]]:
    return [
    ("wrong_day_in_date", F.dayofmonth("rdate") != 1),
    ("zone_not_valid", ~F.col("zone").between(1, 3)),
    ("kwh_not_valid", F.col("kwh") < 0),
    ("annotation_too_long", F.length("annotation") > 32),
    ("rdate_null", F.col("rdate").isNull()),
    ("meter_id_null", F.col("meter_id").isNull()),
    ("zone_null", F.col("zone").isNull()),
    ("kwh_null", F.col("kwh").isNull()),
    ]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """The names of the rules a row breaks, as an array."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))


def place_key() -> Column:
    return id_key(F.col("place_id"))


def meter_key() -> Column:
    return id_key(F.col("meter_id"))


READING_KEY = ["rdate", "meter_id", "zone"]


def readings_key() -> Column:
    return reading_key(F.col("rdate"), F.col("meter_id"), F.col("zone"))


def _violations(df: DataFrame, table: str, key: Column, rules) -> DataFrame:
    return (
        df.select(key.alias("key"), broken_rules(rules).alias("_rules"))
        .where(F.size("_rules") > 0)
        .select(F.lit(table).alias("table_name"), "key", F.explode("_rules").alias("rule"))
    )


def rule_violations(ledger: Ledger) -> DataFrame:
    """Every breach of a named or NOT NULL rule, one row per (table, key, rule)."""
    return (
        _violations(ledger.places, "places", place_key(), place_rules())
        .unionByName(_violations(ledger.meters, "meters", meter_key(), meter_rules()))
        .unionByName(_violations(ledger.readings, "readings", readings_key(), reading_rules()))
        .distinct()
    )


def _repeated(df: DataFrame, table: str, key_name: str, columns: list[str], key: Column) -> DataFrame:
    """Values of ``columns`` in several rows; only those are written as text."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), key.alias("key"), "rows")
    )


def duplicate_keys(ledger: Ledger) -> DataFrame:
    """Values of unique keys held by two or more rows, with their row counts."""
    return (
        _repeated(ledger.places, "places", "place_id", ["place_id"], place_key())
        .unionByName(_repeated(ledger.places.where(F.col("name").isNotNull()), "places", "name", ["name"], F.col("name")))
        .unionByName(_repeated(ledger.meters, "meters", "meter_id", ["meter_id"], meter_key()))
        .unionByName(_repeated(ledger.readings, "readings", "reading_key", READING_KEY, readings_key()))
    )


def orphan_rows(ledger: Ledger) -> DataFrame:
    """Meters whose place is missing and readings whose meter is missing."""
    meters = (
        ledger.meters.where(F.col("place_id").isNotNull())
        .join(ledger.places.select("place_id"), "place_id", "left_anti")
        .select(F.lit("meters").alias("table_name"), meter_key().alias("key"), F.col("place_id").alias("parent_id"))
    )
    readings = (
        ledger.readings.where(F.col("meter_id").isNotNull())
        .join(ledger.meters.select("meter_id"), "meter_id", "left_anti")
        .select(F.lit("readings").alias("table_name"), readings_key().alias("key"), F.col("meter_id").alias("parent_id"))
    )
    return meters.unionByName(readings).distinct()


def restricted_keys(ledger: Ledger, retirements: DataFrame) -> DataFrame:
    """Of the meters proposed for deletion, those readings still refer to."""
    proposed = (
        retirements.where(F.col("meter_id").isNotNull() & (F.col("meter_id") != 0))
        .select("meter_id")
        .distinct()
    )
    return (
        ledger.readings.join(proposed, "meter_id", "left_semi")
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def violation_counts(ledger: Ledger) -> DataFrame:
    """How many keys break each rule in each table."""
    rules = rule_violations(ledger).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    repeats = (
        duplicate_keys(ledger)
        .groupBy("table_name", F.concat(F.lit("duplicate_"), F.col("key_name")).alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    orphans = orphan_rows(ledger).groupBy("table_name", F.lit("orphan").alias("rule")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    return rules.unionByName(repeats).unionByName(orphans)


def wide_register_readings(ledger: Ledger) -> DataFrame:
    """Readings at or above their meter's register size (10^digits)."""
    return (
        ledger.readings.where(F.col("kwh").isNotNull())
        .join(ledger.meters.select("meter_id", "digits"), "meter_id")
        .where(at_or_above_register(F.col("kwh"), F.col("digits")))
        .select("rdate", "meter_id", "zone", "kwh", "digits")
        .distinct()
    )


def rollover_events(ledger: Ledger) -> DataFrame:
    """Report lines where the reading went down, counted as a register wrap."""
    return (
        consumption(ledger)
        .where(F.col("cur_kwh") < F.col("pre_kwh"))
        .select("rdate", "meter_id", "zone", "pre_kwh", "cur_kwh", "digits", "diff")
        .distinct()
    )


def uncounted_gaps(ledger: Ledger) -> DataFrame:
    """Readings whose use is never counted: a series' first reading and every
    reading with no known reading exactly one month before."""
    from wattbook.functions.dates import NEXT_MONTH_MAX, NEXT_MONTH_MIN, month_key

    read = ledger.readings.where(F.col("kwh").isNotNull()).select("rdate", "meter_id", "zone")
    known = (
        by_meter(read.join(ledger.meters.select("meter_id"), "meter_id", "left_semi"), read.count())
        .withColumn("_mkey", month_key(F.col("rdate")))
    )
    series = Window.partitionBy("meter_id", "zone").orderBy("_mkey")
    prev_month = series.rangeBetween(-NEXT_MONTH_MAX, -NEXT_MONTH_MIN)
    earlier = series.rangeBetween(Window.unboundedPreceding, -1)
    target = F.add_months(F.col("rdate"), -1)
    return (
        known.withColumn("_cands", F.collect_set("rdate").over(prev_month))
        .withColumn("previous_rdate", F.max("rdate").over(earlier))
        .where(~F.exists("_cands", lambda d: d == target))
        .select("rdate", "meter_id", "zone", "previous_rdate")
        .dropDuplicates(["rdate", "meter_id", "zone"])
    )


def implausible_use(ledger: Ledger, factor: int = 10) -> DataFrame:
    """Report lines whose use is negative or over ``factor`` times what is usual for
    their series: the median over all months, taken as at least 1."""
    usual = F.median("diff").over(Window.partitionBy("meter_id", "zone"))
    return (
        consumption(ledger)
        .withColumn("usual", usual)
        .where((F.col("diff") < 0) | (F.col("diff") > factor * F.greatest("usual", F.lit(1.0))))
        .select("rdate", "meter_id", "place_id", "zone", "pre_kwh", "cur_kwh", "diff", "energy", "usual")
    )
