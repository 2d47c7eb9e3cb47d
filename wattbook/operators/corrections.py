"""Readings that arrive late or after a gap: their use so far, and what they would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.registers import energy, stored_diff
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption, meter_dimension
from wattbook.operators.cycle import SERIES, submission_rules, winning_submissions
from wattbook.session import checkpoint_root

KEY = ["rdate", *SERIES]


def use_since_last_reading(ledger: Ledger, submissions: DataFrame) -> DataFrame:
    """Each submission's use since the latest earlier stored reading of its series.

    The previous reading is the one with a known value and the latest date before the
    submission's, however old; of several on one date, the largest. One row per ``seq``;
    meters must exist. Without a previous reading, what depends on it is NULL.
    """
    # Each reading is the latest one for submissions after its date, up to the next reading's
    # date. Of several on one date only the last, the largest, has such a span of time.
    series = Window.partitionBy(*SERIES).orderBy("previous_rdate", "pre_kwh")
    previous = (
        ledger.readings.where(F.col("kwh").isNotNull())
        .select(*SERIES, F.col("rdate").alias("previous_rdate"), F.col("kwh").alias("pre_kwh"))
        .withColumn("_until", F.lead("previous_rdate").over(series))
        .where(F.col("_until").isNull() | (F.col("_until") > F.col("previous_rdate")))
    )
    rows = submissions.where(F.col("zone").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", "rdate", *SERIES, "cur_kwh")
    in_time = (F.col("rdate") > F.col("previous_rdate")) & (
        F.col("_until").isNull() | (F.col("rdate") <= F.col("_until")))
    same_series = [F.col(f"s.{name}") == F.col(f"r.{name}") for name in SERIES]
    return (
        rows.join(ledger.meters.select("meter_id", "digits", "ratio"), "meter_id").alias("s")
        .join(previous.alias("r"), [*same_series, in_time], "left")
        .withColumn("diff", stored_diff(F.col("cur_kwh"), F.col("pre_kwh"), F.col("digits")))
        .select("seq", "rdate", *[f"s.{name}" for name in SERIES], "cur_kwh", "previous_rdate", "pre_kwh",
                F.date_diff("rdate", "previous_rdate").alias("days"), "diff",
                energy(F.col("diff"), F.col("ratio")).alias("energy"))
    )


def valid_submissions(submissions: DataFrame) -> DataFrame:
    """The submissions that would be valid if the month of their date were open."""
    for _, broken in submission_rules(F.trunc("rdate", "month")):
        submissions = submissions.where(~F.coalesce(broken, F.lit(False)))
    return submissions


def restate_closed_months(ledger: Ledger, submissions: DataFrame) -> DataFrame:
    """The report lines whose energy late submissions would change, before and after.

    A correction replaces the stored readings of its month, or adds one, and so changes the
    use of that month and of the next. Energies are summed over the repeated lines of a key;
    NULL means that there is no line. The ledger stays as it is.
    """
    late = submissions.where(F.col("rdate") < F.lit(ledger.open_month()))
    checkpoint_root(ledger.spark)
    corrections = winning_submissions(valid_submissions(late), KEY).checkpoint()
    # Only meters with a correction can change.
    meters = meter_dimension(ledger).join(corrections.select("meter_id").distinct(), "meter_id", "left_semi")
    stored = ledger.readings.join(corrections.select("meter_id").distinct(), "meter_id", "left_semi")
    restated = stored.join(corrections, KEY, "left_anti").unionByName(corrections)
    rows = ledger.readings.count() + corrections.count()

    def energies(readings: DataFrame, name: str) -> DataFrame:
        lines = consumption(ledger.with_tables(readings=readings), dimension=meters, rows=rows)
        return lines.groupBy(*KEY, "place_id").agg(
            F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint").alias(name))

    before, after = energies(stored, "energy_before"), energies(restated, "energy_after")
    return before.join(after, [*KEY, "place_id"], "full").where(
        ~F.col("energy_before").eqNullSafe(F.col("energy_after"))
    ).select(*KEY, "place_id", "energy_before", "energy_after")
