"""Comparing two ledgers key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.dates import id_key, reading_key
from wattbook.ledger import Ledger

KEYS = {
    "places": ["place_id"],
    "meters": ["meter_id"],
    "readings": ["rdate", "meter_id", "zone"],
    "ledger_period": ["open_month"],
}


def _changed_keys(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Keys whose rows differ, counting how often each row occurs."""
    keys = KEYS[table]
    ones = {"_before": (F.lit(1), F.lit(0)), "_after": (F.lit(0), F.lit(1))}
    first, second = (rows.select("*", *[values[side].alias(name) for name, values in ones.items()])
                     for side, rows in enumerate((before, after)))
    # Equal rows are counted together first, which also thins out a key that repeats a lot.
    rows = first.unionByName(second).groupBy(*before.columns).agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    text = {"readings": lambda: reading_key(*map(F.col, keys)),
            "ledger_period": lambda: F.date_format("open_month", "yyyy-MM-dd")}
    return (
        rows.groupBy(*keys)
        .agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
             F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
        .where("_differs")
        .select(
            F.lit(table).alias("table_name"), text.get(table, lambda: id_key(F.col(keys[0])))().alias("key"),
            F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
            .otherwise("changed").alias("change"),
            "rows_before", "rows_after")
    )


def compare_ledgers(before: Ledger, after: Ledger) -> DataFrame:
    """``table_name``, ``key``, ``change`` (added, removed or changed) and the key's rows in
    each ledger, for every key whose rows are not the same in both, repeats included."""
    parts = [
        _changed_keys(before.places, after.places, "places"),
        _changed_keys(before.meters, after.meters, "meters"),
        _changed_keys(before.readings, after.readings, "readings"),
        _changed_keys(before.period, after.period, "ledger_period"),
    ]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes
