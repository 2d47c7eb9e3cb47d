"""Structured Streaming over the submission feed.

Streams that restart from their checkpoints without losing or repeating rows:

* :func:`latest_submissions` keeps, in the state store, the latest submission
  (by ``seq``) of every ``(rdate, meter_id, zone)`` and writes the keys each
  micro-batch changed;
* :func:`arrivals_by_month` counts, per reading month, distinct submissions and
  series and the first and last arrival, deduplicating redelivered copies by
  ``seq`` in state;
* :func:`daily_arrivals` counts distinct submissions per day of arrival and forgets old ones,
  so its state does not grow with the feed's age;
* :func:`live_consumption` keeps the energy of open and later months current while their
  readings still come in;
* :func:`contact_slots` sums up when each meter was in contact;
* :func:`stream_readings` runs the monthly cycle on a ledger store as rows
  arrive: rows for closed months go to a quarantine table, rows for later
  months wait in a side table, and the open month's rows are validated, stored
  and the month closed as soon as every due series has a reading.

Sinks are written per micro-batch with the batch id as a partition that is
overwritten on replay, so a batch that is run twice after a failure writes the
same files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import shift_months
from wattbook.ledger import Ledger
from wattbook.operators import cycle
from wattbook.operators.consumption import consumption
from wattbook.operators.corrections import valid_submissions
from wattbook.plans import monthly_cycle
from wattbook.schemas import SUBMISSIONS
from wattbook.sources.ledger_io import LedgerStore, table_path

KEY = ["rdate", "meter_id", "zone"]


def read_submission_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<location>/submissions.parquet``, a folder of files or one file."""
    path = table_path(location, "submissions")
    files = spark.read.schema(SUBMISSIONS).parquet(path).inputFiles()
    reader = spark.readStream.schema(SUBMISSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith("/submissions.parquet"):
        return reader.option("pathGlobFilter", "submissions.parquet").parquet(location)
    return reader.parquet(path)


def _batch_writer(path: str):
    """foreachBatch sink that overwrites the micro-batch's own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(path))
    return write


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# --- latest submission per key ----------------------------------------------------------

LATEST_SCHEMA = (
    "rdate date, meter_id bigint, zone int, seq bigint, received_at timestamp, "
    "cur_kwh bigint, annotation string, batch_id bigint"
)


def _latest_by_key(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*KEY)
        .agg(F.max_by(F.struct("seq", "received_at", "cur_kwh", "annotation"), "seq").alias("_w"))
        .select(*KEY, "_w.*")
    )


def latest_submissions(stream: DataFrame, output: str, checkpoint: str):
    """Start the stream that keeps the latest submission of each key."""
    latest = _latest_by_key(stream.where(F.col("meter_id").isNotNull() & F.col("zone").isNotNull()))
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(output))
    )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The current latest submission per key, from the change log of the stream."""
    return _latest_by_key(spark.read.schema(LATEST_SCHEMA).parquet(output))


# --- arrivals per reading month --------------------------------------------------------------

def arrivals_by_month(stream: DataFrame, output: str, checkpoint: str):
    """Start the two streams behind the arrivals monitor (submissions and series)."""
    submissions = (
        stream.dropDuplicates(["seq"])
        .groupBy("rdate")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    series = (
        stream.where(F.col("meter_id").isNotNull() & F.col("zone").isNotNull())
        .dropDuplicates(KEY)
        .groupBy("rdate")
        .agg(F.count(F.lit(1)).alias("series"))
    )
    return [
        submissions.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/submissions")
        .foreachBatch(_snapshot_writer(f"{output}/submissions")),
        series.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/series")
        .foreachBatch(_snapshot_writer(f"{output}/series")),
    ]


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    subs = spark.read.parquet(f"{output}/submissions")
    series = spark.read.parquet(f"{output}/series")
    return subs.join(series, "rdate", "left").select(
        "rdate", "submissions", F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        "first_received_at", "last_received_at",
    )


# --- arrivals per day, with bounded state ----------------------------------------------------

ARRIVALS_SCHEMA = "day date, submissions bigint, first timestamp, last timestamp, batch_id bigint"


def daily_arrivals(stream: DataFrame, limit: str, output: str, checkpoint: str):
    """Start the stream behind :func:`read_daily_arrivals`.

    Only the submissions of the last ``limit`` (such as ``7 days``) before the newest stay in
    state. Copies that come within it count once. Whatever is older when it comes is a late
    copy or was held back too long: it isn't counted, and :func:`passed_over` says how many
    such rows there were.
    """
    write = _batch_writer(output)

    def write_days(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(F.to_date("received_at").alias("day")).agg(
            F.count("*").alias("submissions"), F.min("received_at").alias("first"),
            F.max("received_at").alias("last")), batch_id)

    return (
        stream.select("seq", "received_at").withWatermark("received_at", limit)
        .dropDuplicatesWithinWatermark(["seq"])
        .writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_days)
    )


def passed_over(query) -> int:
    """How many rows came too late to be counted, in the micro-batches that ``query`` reports."""
    return sum(state["numRowsDroppedByWatermark"]
               for progress in query.recentProgress for state in progress["stateOperators"])


def read_daily_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Distinct submissions per day of arrival so far, and the first and last of each day."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(output).groupBy("day").agg(
        F.sum("submissions").alias("submissions"), F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"))


# --- consumption before any month closes -----------------------------------------------------

def live_consumption(stream: DataFrame, ledger: Ledger, output: str, checkpoint: str):
    """Start the stream that keeps the latest valid reading of each series and month from the
    open month on, and the total energy of each month.

    A reading changes the use of its own month and of the next, so a micro-batch recounts
    the totals of these months only.
    """
    month = ledger.open_month()
    latest = _latest_by_key(valid_submissions(stream.where(F.col("rdate") >= F.lit(month))))
    write_readings = _batch_writer(f"{output}/readings")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_readings(batch, batch_id)
        changed = spark.read.schema(LATEST_SCHEMA).parquet(f"{output}/readings").where(
            F.col("batch_id") == batch_id).select("rdate").distinct().collect()
        months = {shift_months(row.rdate, n) for row in changed for n in (0, 1)}
        if months:
            totals = read_live_consumption(ledger, output, sorted(months)).groupBy("rdate").agg(
                F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint").alias("total"))
            (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("rdate").parquet(f"{output}/totals"))

    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    )


def read_live_consumption(ledger: Ledger, output: str, months: list | None = None) -> DataFrame:
    """Consumption lines from the open month on (or of ``months``) with the readings that
    :func:`live_consumption` has so far; where it has none, the largest stored reading counts."""
    month = ledger.open_month()
    sent = read_latest(ledger.spark, f"{output}/readings").select(
        *KEY, F.col("cur_kwh").alias("kwh"), F.col("seq").alias("_seq"))
    stored = ledger.readings.where(
        (F.col("rdate") >= F.lit(shift_months(month, -1))) & F.col("kwh").isNotNull()
    ).select(*KEY, "kwh", F.lit(None).cast("bigint").alias("_seq"))
    # A sent reading goes before stored ones, whatever their values.
    current = sent.unionByName(stored).groupBy(*KEY).agg(
        F.max(F.struct(F.col("_seq").isNotNull().alias("sent"), "kwh")).alias("_r"))
    readings = current.select(*KEY, F.col("_r.kwh").alias("kwh"), F.lit(None).cast("string").alias("annotation"))
    # Every stored row, which files tell at once; the current readings are hardly fewer.
    rows = stored.count() + ledger.spark.read.schema(LATEST_SCHEMA).parquet(f"{output}/readings").count()
    lines = consumption(ledger.with_tables(readings=readings), months=months, rows=rows)
    return lines.where(F.col("rdate") >= F.lit(month))


def read_live_totals(spark: SparkSession, output: str) -> DataFrame:
    """The total energy of each month so far."""
    return spark.read.schema("total bigint, rdate date").parquet(f"{output}/totals").select("rdate", "total")


# --- spells of contact -----------------------------------------------------------------------

SPELL_SCHEMA = "meter_id bigint, slot bigint, first timestamp, last timestamp, submissions bigint, batch_id bigint"


def contact_slots(stream: DataFrame, gap_hours: int, output: str, checkpoint: str):
    """Start the stream behind :func:`read_sessions`: per meter and slot of ``gap_hours``, the
    first and last arrival and the number of distinct submissions.

    Arrivals in one slot are less than the gap apart, so they always belong together. That
    leaves a row for each slot, however often a meter sends.
    """
    slot = F.floor(F.unix_seconds("received_at") / (gap_hours * 3600))
    write = _batch_writer(output)

    def write_slots(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("meter_id", slot.alias("slot")).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"),
            F.count("*").alias("submissions")), batch_id)

    return (
        stream.where(F.col("meter_id").isNotNull()).dropDuplicates(["seq"])
        .writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_slots)
    )


def read_sessions(spark: SparkSession, output: str, gap_hours: int) -> DataFrame:
    """Each meter's spells of contact: arrivals that follow each other within the gap."""
    slots = spark.read.schema(SPELL_SCHEMA).parquet(output).groupBy("meter_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("submissions").alias("submissions"))
    in_order = Window.partitionBy("meter_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause <= gap_hours * 3_600_000_000, 0).otherwise(1)
    return (
        slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
        .groupBy("meter_id", "session")
        .agg(F.min("first").alias("first_received_at"), F.max("last").alias("last_received_at"),
             F.sum("submissions").alias("submissions"))
        .drop("session")
    )


# --- the monthly cycle, fed by the stream ----------------------------------------------------

HELD_SCHEMA = (
    "seq bigint, received_at timestamp, rdate date, meter_id bigint, zone int, "
    "cur_kwh bigint, annotation string, batch_id bigint"
)


def _held(spark: SparkSession, store: LedgerStore, name: str) -> DataFrame:
    return spark.read.schema(HELD_SCHEMA).parquet(table_path(store.location, name))


def _was_held(spark: SparkSession, store: LedgerStore, batch_id: int) -> bool:
    try:
        held = _held(spark, store, "held_submissions")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return not held.where(F.col("batch_id") == batch_id).isEmpty()


def process_submission_batch(store: LedgerStore, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch: route rows by month, then store and close while complete.

    Rows for closed months go to ``late_submissions``; all other rows are kept in
    ``held_submissions``. The open month's held rows are then entered (the valid
    row with the largest ``seq`` per due series, whichever batch brought it), and
    the month closes once every due series is read; invalid rows are rejected
    and do not block the close. A close opens the next month, whose held rows
    are entered in turn.
    """
    spark = batch.sparkSession
    month = store.load().open_month()
    rows = batch.select(*cycle.SUBMISSION_COLUMNS).withColumn("batch_id", F.lit(batch_id)).checkpoint()
    routes = [("late_submissions", F.col("rdate") < F.lit(month)),
              ("held_submissions", F.col("rdate") >= F.lit(month))]
    # A replayed batch that was routed keeps its routes: its month may be closed by now.
    if _was_held(spark, store, batch_id):
        routes = []
    for name, cond in routes:
        (rows.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(table_path(store.location, name)))
    while True:
        ledger = store.load()
        month = ledger.open_month()
        held = cycle.in_open_month(_held(spark, store, "held_submissions"), month)
        plan = cycle.plan_submission(ledger, held.drop("batch_id"), open_month=month)
        month_rows = plan.month_rows.checkpoint()
        store.replace_month(month, month_rows, plan.rejects)
        if cycle.unread_due_series(plan.due, month_rows).limit(1).count():
            return
        store.write_open_month(shift_months(month, 1))
        # Without rows for a later month there is nothing that could complete it.
        waiting = _held(spark, store, "held_submissions").where(F.col("rdate") > F.last_day(F.lit(month)))
        if not waiting.limit(1).count():
            return


def stream_readings(stream: DataFrame, store: LedgerStore, checkpoint: str):
    """Start the stream that feeds the monthly cycle of ``store``."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: process_submission_batch(store, batch, batch_id))
    )


def stream_status(store: LedgerStore) -> DataFrame:
    """Per month touched by the stream: stored readings, late and waiting rows."""
    spark = store.spark
    ledger = store.load()
    month = ledger.open_month()
    stored = (
        ledger.readings.where(F.col("rdate") >= F.lit(shift_months(month, -1)))
        .groupBy("rdate").agg(F.count(F.lit(1)).alias("stored"))
    )
    late = _held(spark, store, "late_submissions").dropDuplicates(["seq"]).groupBy(
        F.trunc("rdate", "month").alias("rdate")).agg(F.count(F.lit(1)).alias("late"))
    waiting = (
        _held(spark, store, "held_submissions").where(F.col("rdate") >= F.lit(shift_months(month, 1)))
        .dropDuplicates(["seq"])
        .groupBy(F.trunc("rdate", "month").alias("rdate")).agg(F.count(F.lit(1)).alias("waiting"))
    )
    return (
        stored.join(late, "rdate", "full").join(waiting, "rdate", "full")
        .select(
            "rdate",
            F.coalesce("stored", F.lit(0)).alias("stored"),
            F.coalesce("late", F.lit(0)).alias("late"),
            F.coalesce("waiting", F.lit(0)).alias("waiting"),
            (F.col("rdate") < F.lit(month)).alias("closed"),
        )
    )
