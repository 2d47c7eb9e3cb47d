"""Open, create and update a ledger stored as Parquet.

A ledger location holds one folder per table, ``<location>/<table>.parquet``.
``readings`` is written partitioned by ``rdate``, so month filters prune whole folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from wattbook.ledger import Ledger, LedgerError
from wattbook.schemas import FEED_TABLES, LEDGER_TABLES


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def _plain(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_table(spark: SparkSession, location: str, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table, failing with the table's name if it is missing or its
    stored columns differ from the fixed schema by name or type."""
    schema = schema or LEDGER_TABLES.get(table) or FEED_TABLES[table]
    path = table_path(location, table)
    try:
        stored_df = spark.read.parquet(path)
    except AnalysisException:
        # An existing folder with no data files (an empty table) has no schema to
        # infer; a missing folder fails again here.
        try:
            stored_df = spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            raise LedgerError(f"{table}: table is missing at {path}") from exc
    if _plain(stored_df.schema) != _plain(schema):
        raise LedgerError(
            f"{table}: stored schema {_plain(stored_df.schema)} differs from {_plain(schema)}"
        )
    # Partitioned tables list the partition column last; restore the fixed order.
    return stored_df.select(*schema.fieldNames())


def _exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a file or folder at ``location``, in any store Spark can read."""
    try:
        spark.read.format("binaryFile").load(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return True


def load_ledger(spark: SparkSession, location: str) -> Ledger:
    """Open the four ledger tables with their fixed schemas."""
    return Ledger(
        places=read_table(spark, location, "places"),
        meters=read_table(spark, location, "meters"),
        readings=read_table(spark, location, "readings"),
        period=read_table(spark, location, "ledger_period"),
    )


def read_feed(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read an input feed (submissions, onboarding_feed, retirements, place_priority)."""
    return read_table(spark, location, table, FEED_TABLES[table])


def ledger_row_counts(ledger: Ledger) -> DataFrame:
    """Stored rows per table; fails unless ``ledger_period`` holds exactly one row."""
    ledger.open_month()
    tables = [("places", ledger.places), ("meters", ledger.meters),
              ("readings", ledger.readings), ("ledger_period", ledger.period)]
    # A global count per table gives a row even for an empty table; Parquet
    # answers the counts from file footers.
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables]
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)
    return union


# What the journal of a store records: the number of a change, what it does, the month
# it is about, the folder with its rows, and the step of a longer job that it completes.
JOURNAL = "number bigint, change string, month date, folder string, step string"


class LedgerStore:
    """A ledger that can be changed, kept as a base ledger and a journal of changes.

    The base is only read. A change first writes its rows to a new folder and then adds
    one row to the journal, which is a single file. So a change that stops half way
    leaves the ledger as it was, and nothing is copied or overwritten. What a change
    refused, and other notes on it, lie in the same folder and so are kept or lost with it.

    One writer at a time: if two record a change at once, the second one fails.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = base or self.location

    # -- creating ---------------------------------------------------------
    @classmethod
    def create(cls, ledger: Ledger, location: str) -> "LedgerStore":
        """Write a new ledger; refuses a location that exists, whatever it holds."""
        store = cls(ledger.spark, location)
        if _exists(ledger.spark, location):
            raise LedgerError(f"{location} exists already")
        # Range partitions keep each task on a contiguous slice of months and meters:
        # few files per month, balanced tasks, sorted row groups.
        readings = _typed(ledger.readings, "readings").repartitionByRange("rdate", "meter_id", "zone")
        # The period makes the ledger readable, so it comes last.
        for table, writer in (("places", _typed(ledger.places, "places").write),
                              ("meters", _typed(ledger.meters, "meters").write),
                              ("readings", readings.write.partitionBy("rdate")),
                              ("ledger_period", _typed(ledger.period, "ledger_period").write)):
            writer.parquet(table_path(store.location, table))
        return store

    @classmethod
    def create_empty(cls, spark: SparkSession, location: str, open_month: dt.date) -> "LedgerStore":
        """A new, empty ledger that starts at ``open_month``."""
        empty = {name: spark.createDataFrame([], schema) for name, schema in LEDGER_TABLES.items()}
        ledger = Ledger(empty["places"], empty["meters"], empty["readings"],
                        spark.createDataFrame([(open_month,)], LEDGER_TABLES["ledger_period"]))
        return cls.create(ledger, location)

    # -- reading ----------------------------------------------------------
    def _changes(self) -> list[Row]:
        """The journal in order; it has one row for each write."""
        try:
            journal = self.spark.read.schema(JOURNAL).parquet(table_path(self.location, "journal"))
            return sorted(journal.select("number", "change", "month", "folder", "step").collect(),
                          key=lambda change: change.number)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return []

    def load(self) -> Ledger:
        """The ledger with all finished changes.

        Only the last change of each month is read, so the plan stays as short as it is
        after one change, however often a month was written.
        """
        ledger = load_ledger(self.spark, self.base)
        changes = self._changes()
        months = {c.month: c for c in changes if c.change == "month"}
        added = [c for c in changes if c.change == "onboarding"]
        opened = [c.month for c in changes if c.change == "open_month"]
        listed = [c for c in changes if c.change == "meters"]

        meters, since = ledger.meters, 0
        if listed:
            meters, since = self._rows(listed[-1:], "meters"), listed[-1].number
        readings = ledger.readings
        if months:
            replaced = F.col("rdate").isin([F.lit(month) for month in months])
            readings = readings.where(~F.coalesce(replaced, F.lit(False)))
        # A month written after an onboarding holds its opening readings already.
        recent = [c for c in added if c.month not in months or c.number > months[c.month].number]
        ledger = ledger.with_tables(
            places=self._with_rows(ledger.places, added, "places"),
            meters=self._with_rows(meters, [c for c in added if c.number > since], "meters"),
            readings=self._with_rows(readings, [*months.values(), *recent], "readings"))
        return ledger.with_open_month(opened[-1]) if opened else ledger

    def _rows(self, changes: list[Row], table: str) -> DataFrame:
        paths = [table_path(change.folder, table) for change in changes]
        return self.spark.read.schema(LEDGER_TABLES[table]).parquet(*paths)

    def _with_rows(self, rows: DataFrame, changes: list[Row], table: str) -> DataFrame:
        return rows.unionByName(self._rows(changes, table)) if changes else rows

    def notes(self, name: str, schema: str, month: dt.date | None = None) -> DataFrame:
        """What changes noted under ``name``: for a month its last change only, else all."""
        found = [c for c in self._changes() if c.folder and name in _note_names(c.change)]
        if month:
            found = [c for c in found if c.month == month][-1:]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[table_path(c.folder, name) for c in found])

    def finished_steps(self) -> set[str]:
        """The steps of longer jobs that are done."""
        return {change.step for change in self._changes() if change.step}

    # -- writing ----------------------------------------------------------
    def _record(self, change: str, month: dt.date | None = None, step: str | None = None,
                **tables: DataFrame) -> None:
        """Write ``tables`` to a new folder, then the change to the journal."""
        folder = None
        if tables:
            folder = f"{self.location}/changes/{uuid.uuid4().hex}"
            for table, rows in tables.items():
                rows = _typed(rows, table) if table in LEDGER_TABLES else rows
                rows.write.parquet(table_path(folder, table))
        number = max((c.number for c in self._changes()), default=0) + 1
        row = [(change, month, folder, step)]
        # A folder for each number, so that two writers cannot take the same one.
        self.spark.createDataFrame(row, "change string, month date, folder string, step string").coalesce(
            1).write.parquet(f"{table_path(self.location, 'journal')}/number={number}")

    def replace_month(self, month: dt.date, rows: DataFrame, rejects: DataFrame | None = None,
                      step: str | None = None) -> None:
        """Make ``rows`` the readings of ``month``; no other month is written. ``rejects``
        are the submissions refused on the way (``REJECTED_SUBMISSIONS``)."""
        if rejects is None:
            rejects = self.spark.createDataFrame([], REJECTED_SUBMISSIONS)
        self._record("month", month, step, readings=rows, rejected_submissions=rejects)

    def replace_meters(self, meters: DataFrame, outcomes: DataFrame | None = None, step: str | None = None) -> None:
        """Make ``meters`` the meters table; ``outcomes`` says what each request did."""
        if outcomes is None:
            outcomes = self.spark.createDataFrame([], RETIREMENT_OUTCOMES)
        self._record("meters", step=step, meters=meters, retirement_outcomes=outcomes)

    def add_onboarded(self, month: dt.date, places: DataFrame, meters: DataFrame, readings: DataFrame,
                      requests: DataFrame, rejects: DataFrame, step: str | None = None) -> None:
        """Add the rows of one onboarding all at once. Its ``readings`` are dated ``month``;
        ``requests`` are the ``seq`` it dealt with, ``rejects`` those refused and why."""
        self._record("onboarding", month, step, places=places, meters=meters, readings=readings,
                     requests=requests.select("seq"), onboarding_rejects=rejects)

    def write_open_month(self, month: dt.date, step: str | None = None) -> None:
        self._record("open_month", month, step)

    def finish_step(self, step: str) -> None:
        """Note that a step is done which changes nothing."""
        self._record("none", step=step)


REJECTED_SUBMISSIONS = "seq bigint, meter_id bigint, zone int, rule string"
ONBOARDING_REJECTS = "seq bigint, rule string"
RETIREMENT_OUTCOMES = "meter_id bigint, outcome string"


def _note_names(change: str) -> list[str]:
    """The notes that each kind of change keeps."""
    return {"month": ["rejected_submissions"], "meters": ["retirement_outcomes"],
            "onboarding": ["requests", "onboarding_rejects"]}.get(change, [])


def _typed(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the columns and types of ``table``."""
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_TABLES[table].fields])
