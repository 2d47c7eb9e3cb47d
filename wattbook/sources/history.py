"""Bulk import of past places, meters and readings into a new ledger.

Every row is checked against the ledger's rules before anything is written.
Exact repeated rows count once. A row is rejected for a named rule, for a key
that another (different) row also holds, for a place name held by another row,
or for a parent (place, meter) that is not itself accepted. Accepted rows are
written once each; the rejects come back as ``(table_name, key, rule)``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.ledger import Ledger
from wattbook.operators.quality import (
    READING_KEY, broken_rules, meter_key, meter_rules, place_key, place_rules, reading_rules, readings_key,
)
from wattbook.sources.ledger_io import LedgerStore


@dataclass
class HistoryReview:
    places: DataFrame
    meters: DataFrame
    readings: DataFrame
    rejects: DataFrame


def _rule_rejects(rows: DataFrame, table: str, key: Column, rules) -> DataFrame:
    return (
        rows.select(key.alias("key"), broken_rules(rules).alias("_r"))
        .select(F.lit(table).alias("table_name"), "key", F.explode("_r").alias("rule"))
    )


def _shared(rows: DataFrame, table: str, key: Column, shared_by: Column, rule: str) -> DataFrame:
    """Rows whose ``shared_by`` value is held by more than one distinct row."""
    repeated = (
        rows.where(shared_by.isNotNull())
        .groupBy(shared_by.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return (
        rows.join(repeated, shared_by == F.col("_v"))
        .select(F.lit(table).alias("table_name"), key.alias("key"), F.lit(rule).alias("rule"))
    )


def _accepted(rows: DataFrame, key: Column, rejects: DataFrame) -> DataFrame:
    return rows.withColumn("_key", key).join(rejects.select(F.col("key").alias("_key")), "_key", "left_anti").drop("_key")


def review_history(places: DataFrame, meters: DataFrame, readings: DataFrame) -> HistoryReview:
    """Split history tables into accepted rows and rejects."""
    places = places.distinct()
    meters = meters.distinct()

    place_rejects = (
        _rule_rejects(places, "places", place_key(), place_rules())
        .unionByName(_shared(places, "places", place_key(), F.col("place_id"), "duplicate_key"))
        .unionByName(_shared(places, "places", place_key(), F.col("name"), "name_not_unique"))
    )
    good_places = _accepted(places, place_key(), place_rejects).checkpoint()

    meter_orphans = meters.join(good_places.select("place_id"), "place_id", "left_anti").select(
        F.lit("meters").alias("table_name"), meter_key().alias("key"), F.lit("orphan").alias("rule")
    )
    meter_rejects = (
        _rule_rejects(meters, "meters", meter_key(), meter_rules())
        .unionByName(_shared(meters, "meters", meter_key(), F.col("meter_id"), "duplicate_key"))
        .unionByName(meter_orphans)
    )
    good_meters = _accepted(meters, meter_key(), meter_rejects).checkpoint()

    # One row for each key. If its smallest and largest values are equal, it is held by
    # one row, however often that is repeated.
    values = F.struct("kwh", "annotation")
    keys = (
        readings.groupBy(*READING_KEY).agg(F.min(values).alias("_low"), F.max(values).alias("_high"))
        .join(good_meters.select("meter_id", F.lit(True).alias("_known")), "meter_id", "left")
        .select(*READING_KEY, "_low.*", (~F.col("_low").eqNullSafe(F.col("_high"))).alias("_shared"),
                F.col("_known").isNull().alias("_orphan"))
        .checkpoint()
    )
    findings = F.array_compact(F.array(
        F.when(F.col("_shared"), F.lit("duplicate_key")), F.when(F.col("_orphan"), F.lit("orphan"))))
    reading_rejects = _rule_rejects(readings, "readings", readings_key(), reading_rules()).unionByName(
        keys.where("_shared or _orphan").select(
            F.lit("readings").alias("table_name"), readings_key().alias("key"),
            F.explode(findings).alias("rule")))
    good_readings = keys.where(
        ~F.col("_shared") & ~F.col("_orphan") & (F.size(broken_rules(reading_rules())) == 0)
    ).select(*readings.columns)
    rejects = place_rejects.unionByName(meter_rejects).unionByName(reading_rejects).distinct()
    return HistoryReview(good_places, good_meters, good_readings, rejects)


def import_history(places: DataFrame, meters: DataFrame, readings: DataFrame,
                   open_month: dt.date, location: str) -> DataFrame:
    """Write the accepted history as a new ledger at ``location`` (which must not
    exist yet), starting at ``open_month``; return the rejects."""
    review = review_history(places, meters, readings)
    spark = places.sparkSession
    period = spark.createDataFrame([(open_month,)], "open_month date")
    rejects = review.rejects.checkpoint()
    LedgerStore.create(Ledger(review.places, review.meters, review.readings, period), location)
    return rejects
