"""The monthly cycle: what is due, entering readings, and closing the month.

The open month ``O`` is the only month that takes readings. A series is due in
``O`` when its meter is active, its place exists, and it has a reading dated
``O - 1 month``. The month closes when every due series has a reading with a
known ``kwh``; then the open month moves on by one.

Submissions are ``(seq, received_at, rdate, meter_id, zone, cur_kwh,
annotation)``; a larger ``seq`` is a later submission. For a key, only the
submission with the largest ``seq`` counts. That choice is an aggregate
(``max_by``) and not a window, so a meter that submits very often is reduced
map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import NEXT_MONTH_MAX, NEXT_MONTH_MIN, month_key, shift_months
from wattbook.functions.partitions import by_meter
from wattbook.functions.registers import draft_diff, energy, stored_diff
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption, meter_dimension, shown
from wattbook.schemas import REPORT_COLUMNS
from wattbook.session import checkpoint_root

SERIES = ["meter_id", "zone"]
SUBMISSION_COLUMNS = ["seq", "received_at", "rdate", "meter_id", "zone", "cur_kwh", "annotation"]


def _open(ledger: Ledger, open_month: dt.date | None) -> dt.date:
    return open_month or ledger.open_month()


# --- what is due ---------------------------------------------------------------

def due_lines(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Pending lines with ``place_id`` kept: one row per (pre, cur) pair, cur optional."""
    month = _open(ledger, open_month)
    before = shift_months(month, -1)
    frame = (
        Window.partitionBy("meter_id", "zone")
        .orderBy("_mkey")
        .rangeBetween(NEXT_MONTH_MIN, NEXT_MONTH_MAX)
    )
    cur = F.struct(F.col("rdate").alias("d"), F.col("kwh").alias("k"), F.col("annotation").alias("a"))
    pairs = (
        by_meter(ledger.readings.where(F.col("rdate").isin(F.lit(before), F.lit(month)))
                 .select("rdate", "meter_id", "zone", "kwh", "annotation"))
        .withColumn("_mkey", month_key(F.col("rdate")))
        .withColumn("_next", F.collect_list(cur).over(frame))
        .where(F.col("rdate") == F.lit(before))
        .select(
            "meter_id", "zone", F.col("kwh").alias("pre_kwh"),
            F.explode_outer(F.filter("_next", lambda c: c["d"] == F.lit(month))).alias("_cur"),
        )
    )
    active = meter_dimension(ledger).where(F.col("active"))
    lines = pairs.join(active, "meter_id").select(
        "*", F.col("_cur.k").alias("cur_kwh"), F.col("_cur.a").alias("annotation")
    )
    diff = stored_diff(F.col("cur_kwh"), F.col("pre_kwh"), F.col("digits"))
    return (
        lines.withColumn("diff", diff)
        .withColumn("energy", energy(F.col("diff"), F.col("ratio")))
        .select(*REPORT_COLUMNS, "place_id")
    )


def pending_readings(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """The readings due in the open month, with the open month's reading if stored."""
    return due_lines(ledger, open_month).select(*REPORT_COLUMNS)


def due_series(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Distinct ``(meter_id, zone)`` keys that are due, with their previous reading."""
    return due_lines(ledger, open_month).groupBy(*SERIES).agg(F.max("pre_kwh").alias("pre_kwh"))


def missing_readings(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Due lines that still have no reading; they block the close."""
    cols = [c for c in REPORT_COLUMNS if c not in ("cur_kwh", "diff", "energy", "annotation")]
    return pending_readings(ledger, open_month).where(F.col("cur_kwh").isNull()).select(*cols)


def close_blockers_by_place(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Places with missing readings: how many series are missing and how many are due."""
    lines = due_lines(ledger, open_month)
    missing_key = F.when(F.col("cur_kwh").isNull(), F.struct(*SERIES))
    return (
        lines.groupBy("place_id", "name")
        .agg(
            F.countDistinct(missing_key).alias("missing"),
            F.countDistinct(F.struct(*SERIES)).alias("due"),
        )
        .where(F.col("missing") > 0)
    )


# --- the entry sheet and its draft --------------------------------------------------

def prefilled_lines(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """The lines of the entry sheet, in no order."""
    sheet = (
        pending_readings(ledger, open_month)
        .withColumn("cur_kwh", F.coalesce("cur_kwh", "pre_kwh"))
        .withColumn("diff", F.coalesce("diff", F.lit(0).cast("bigint")))
        .withColumn("energy", F.coalesce("energy", F.lit(0).cast("bigint")))
    )
    return shown(sheet).select(*REPORT_COLUMNS)


def entry_sheet(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Due lines prefilled: an unread series shows its previous value and zero use."""
    return prefilled_lines(ledger, open_month).orderBy("name", "meter_id", "zone")


def latest_edits(submissions: DataFrame, month: dt.date) -> DataFrame:
    """For each series, the fields of its latest submission dated ``month``."""
    return (
        submissions.where(
            (F.col("rdate") == F.lit(month)) & F.col("meter_id").isNotNull() & F.col("zone").isNotNull()
        )
        .groupBy(*SERIES)
        .agg(F.max_by(F.struct("cur_kwh", "annotation"), "seq").alias("_edit"))
        .select(*SERIES, F.col("_edit.cur_kwh").alias("edit_kwh"), F.col("_edit.annotation").alias("edit_note"))
    )


def draft_lines(ledger: Ledger, submissions: DataFrame, open_month: dt.date | None = None) -> DataFrame:
    """The entry sheet's lines under unsaved edits, recalculated with the draft rule; in
    no order."""
    month = _open(ledger, open_month)
    sheet = prefilled_lines(ledger, month)
    edits = latest_edits(submissions, month)
    draft = (
        sheet.join(edits, SERIES, "left")
        .withColumn("cur_kwh", F.coalesce("edit_kwh", "cur_kwh"))
        .withColumn("annotation", F.coalesce("edit_note", "annotation"))
        .withColumn("diff", draft_diff(F.col("cur_kwh"), F.col("pre_kwh"), F.col("digits")))
        .withColumn("energy", energy(F.col("diff"), F.col("ratio")))
    )
    return draft.select(*REPORT_COLUMNS)


def apply_draft(ledger: Ledger, submissions: DataFrame, open_month: dt.date | None = None) -> DataFrame:
    """The entry sheet under unsaved edits, in the sheet's order."""
    return draft_lines(ledger, submissions, open_month).orderBy("name", "meter_id", "zone")


def _retired_open_month_energy(ledger: Ledger, month: dt.date) -> DataFrame:
    retired = meter_dimension(ledger).where(~F.col("active"))
    return consumption(ledger, months=[month], dimension=retired).select("energy")


def projected_total(ledger: Ledger, draft: DataFrame | None = None,
                    open_month: dt.date | None = None) -> DataFrame:
    """The open month's projected total: the draft of active meters plus the stored
    open-month energy of retired meters. Without a draft, the retired part alone."""
    month = _open(ledger, open_month)
    parts = _retired_open_month_energy(ledger, month)
    if draft is not None:
        active_ids = ledger.meters.where(F.col("active")).select("meter_id")
        parts = parts.unionByName(draft.join(active_ids, "meter_id", "left_semi").select("energy"))
    return parts.agg(F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint").alias("total"))


# --- submissions ---------------------------------------------------------------------

def in_open_month(submissions: DataFrame, month: dt.date) -> DataFrame:
    """The batch of an open month: submissions whose date falls in that month."""
    return submissions.where(
        (F.col("rdate") >= F.lit(month)) & (F.col("rdate") < F.lit(shift_months(month, 1)))
    )


def submission_rules(month: dt.date | Column) -> list[tuple[str, Column]]:
    """Named rules a submission must pass; a NULL value passes a named rule."""
    return [
        ("meter_id_null", F.col("meter_id").isNull()),
        ("zone_null", F.col("zone").isNull()),
        ("kwh_null", F.col("cur_kwh").isNull()),
        ("kwh_not_valid", F.col("cur_kwh") < 0),
        ("zone_not_valid", ~F.col("zone").between(1, 3)),
        ("annotation_too_long", F.length("annotation") > 32),
        ("wrong_day_in_date", F.col("rdate") != (month if isinstance(month, Column) else F.lit(month))),
    ]


def _broken_rules(month: dt.date) -> Column:
    rules = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in submission_rules(month)]
    return F.array_compact(F.array(*rules))


def checked_batch(ledger: Ledger, submissions: DataFrame, month: dt.date) -> DataFrame:
    """The open month's batch with ``_broken``, the list of rules each row breaks."""
    return in_open_month(submissions, month).withColumn("_broken", _broken_rules(month))


def submission_rejects(ledger: Ledger, submissions: DataFrame, open_month: dt.date | None = None,
                       due: DataFrame | None = None) -> DataFrame:
    """Rejected batch rows, one row per ``(seq, rule)``; valid rows for series that
    are not due are rejected as ``not_due``. ``due`` saves working out the due series."""
    month = _open(ledger, open_month)
    batch = checked_batch(ledger, submissions, month)
    broken = batch.where(F.size("_broken") > 0).select(
        "seq", "meter_id", "zone", F.explode("_broken").alias("rule")
    )
    valid = batch.where(F.size("_broken") == 0)
    due = due if due is not None else due_series(ledger, month)
    # One row per series first, so that a meter that submits often is compared once.
    strangers = valid.select(*SERIES).distinct().join(due.select(*SERIES), SERIES, "left_anti")
    not_due = valid.join(strangers, SERIES, "left_semi").select(
        "seq", "meter_id", "zone", F.lit("not_due").alias("rule"))
    return broken.unionByName(not_due).dropDuplicates(["seq", "rule"])


def winning_submissions(candidates: DataFrame, key: list[str] = SERIES) -> DataFrame:
    """Per ``key``, the candidate with the largest ``seq``."""
    return (
        candidates.groupBy(*key)
        .agg(F.max_by(F.struct("cur_kwh", "annotation"), "seq").alias("_w"))
        .select(*key, F.col("_w.cur_kwh").alias("kwh"), F.col("_w.annotation").alias("annotation"))
    )


def _store_winners(ledger: Ledger, winners: DataFrame, month: dt.date,
                   carried: DataFrame | None = None) -> DataFrame:
    """The open month's readings after storing ``winners`` (and ``carried``)."""
    new_rows = winners.select(
        F.lit(month).alias("rdate"), *SERIES, "kwh",
        F.coalesce("annotation", F.lit("")).alias("annotation"),
    )
    if carried is not None:
        new_rows = new_rows.unionByName(carried)
    stored = ledger.readings.where(F.col("rdate") == F.lit(month))
    kept = stored.join(new_rows.select(*SERIES), SERIES, "left_anti")
    return kept.unionByName(new_rows)


def upsert_readings(ledger: Ledger, submissions: DataFrame,
                    open_month: dt.date | None = None) -> DataFrame:
    """The open month's readings after inserting or replacing the latest submission
    of each due series (values taken as given, NULL fields excepted)."""
    month = _open(ledger, open_month)
    candidates = submissions.where(
        (F.col("rdate") == F.lit(month))
        & F.col("meter_id").isNotNull() & F.col("zone").isNotNull() & F.col("cur_kwh").isNotNull()
    )
    winners = winning_submissions(candidates).join(due_series(ledger, month).select(*SERIES), SERIES, "left_semi")
    return _store_winners(ledger, winners, month)


@dataclass
class SubmissionPlan:
    """What entering a batch does, before anything is written."""

    month: dt.date
    month_rows: DataFrame       # the open month's readings after the batch
    rejects: DataFrame          # as submission_rejects
    due: DataFrame              # due series with their previous reading, checkpointed


def plan_submission(ledger: Ledger, submissions: DataFrame, carry_forward: bool = False,
                    open_month: dt.date | None = None) -> SubmissionPlan:
    """Validate a batch and compute the open month's readings after storing it.

    With ``carry_forward``, a due series with no valid submission and no stored
    reading is saved at its previous value, as saving a whole prefilled sheet does.
    """
    month = _open(ledger, open_month)
    batch = checked_batch(ledger, submissions, month)
    # Saved first: all parts of the plan read it.
    checkpoint_root(ledger.spark)
    due = due_series(ledger, month).checkpoint()
    valid = batch.where(F.size("_broken") == 0)
    winners = winning_submissions(valid).join(due.select(*SERIES), SERIES, "left_semi")
    carried = None
    if carry_forward:
        stored_keys = ledger.readings.where(F.col("rdate") == F.lit(month)).select(*SERIES)
        carried = (
            due.join(winners.select(*SERIES), SERIES, "left_anti")
            .join(stored_keys, SERIES, "left_anti")
            .select(F.lit(month).alias("rdate"), *SERIES, F.col("pre_kwh").alias("kwh"), F.lit("").alias("annotation"))
        )
    return SubmissionPlan(
        month=month,
        month_rows=_store_winners(ledger, winners, month, carried),
        rejects=submission_rejects(ledger, submissions, month, due),
        due=due,
    )


def unread_due_series(due: DataFrame, month_rows: DataFrame) -> DataFrame:
    """Due series without a reading of known ``kwh`` among ``month_rows``."""
    read = month_rows.where(F.col("kwh").isNotNull()).select(*SERIES)
    return due.select(*SERIES).join(read, SERIES, "left_anti")


# --- side tables of the submission feed ---------------------------------------------

def late_submissions(submissions: DataFrame, open_month: dt.date) -> DataFrame:
    """Submissions for months already closed, one row per ``seq``."""
    return (
        submissions.where(F.col("rdate") < F.lit(open_month))
        .dropDuplicates(["seq"])
        .select(*SUBMISSION_COLUMNS)
    )


def waiting_submissions(submissions: DataFrame, open_month: dt.date) -> DataFrame:
    """Submissions for months after the open month, one row per ``seq``."""
    return (
        submissions.where(F.col("rdate") >= F.lit(shift_months(open_month, 1)))
        .dropDuplicates(["seq"])
        .select(*SUBMISSION_COLUMNS)
    )


# --- series that dropped out ----------------------------------------------------------

def stale_active_series(ledger: Ledger, open_month: dt.date | None = None) -> DataFrame:
    """Series of active meters last read before ``O - 1 month``, and active meters
    never read at all (zone and last_rdate NULL)."""
    month = _open(ledger, open_month)
    cutoff = shift_months(month, -1)
    active = ledger.meters.where(F.col("active")).select("meter_id", "place_id")
    last = (
        ledger.readings.where(F.col("kwh").isNotNull())
        .groupBy(*SERIES)
        .agg(F.max("rdate").alias("last_rdate"))
    )
    stale = (
        last.where(F.col("last_rdate") < F.lit(cutoff))
        .join(active, "meter_id")
        .select("meter_id", "place_id", "zone", "last_rdate")
    )
    never = active.join(last.select("meter_id"), "meter_id", "left_anti").select(
        "meter_id", "place_id", F.lit(None).cast("int").alias("zone"),
        F.lit(None).cast("date").alias("last_rdate"),
    )
    return stale.unionByName(never)
