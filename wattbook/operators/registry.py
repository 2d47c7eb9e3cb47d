"""The meter registry: listing, onboarding and retiring meters.

Onboarding takes raw form text (``onboarding_feed``), types it into requests,
checks every rule, and for each valid request adds the place if its name is new,
the meter under a new id, and one opening reading per zone dated the month
before the open month. New ids are the largest existing id plus the request's
rank by ``seq``, numbered without funnelling the requests through one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import shift_months
from wattbook.functions.numbering import number_rows
from wattbook.functions.text import blank, form_number, form_numbers
from wattbook.ledger import Ledger
from wattbook.operators.consumption import shown
from wattbook.session import checkpoint_root

METER_FIELDS = ["meter_id", "place_id", "active", "model", "year", "serial", "digits", "ratio"]


# --- listing ---------------------------------------------------------------------

def active_meters(ledger: Ledger) -> DataFrame:
    """Active meters with their place, NULLs shown as 0 or '', by place name and id."""
    rows = ledger.meters.where(F.col("active")).join(ledger.places, "place_id")
    rows = shown(rows.withColumn("annotation", F.lit("")))
    return rows.orderBy("name", "meter_id").select(
        "meter_id", "substation", "eic", "name", "model", "year", "serial", "digits", "ratio"
    )


def meters_per_place(ledger: Ledger) -> DataFrame:
    """Active and retired meter counts of every place (0 when none)."""
    counts = ledger.meters.groupBy("place_id").agg(
        F.count(F.when(F.col("active"), 1)).alias("active"),
        F.count(F.when(~F.col("active"), 1)).alias("retired"),
    )
    return ledger.places.select("place_id", "name").join(counts, "place_id", "left").select(
        "place_id", "name",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("retired", F.lit(0)).cast("bigint").alias("retired"),
    )


def shared_serials(ledger: Ledger) -> DataFrame:
    """Serials carried by two or more meters (NULL and empty serials left out)."""
    return (
        ledger.meters.where(F.col("serial").isNotNull() & (F.col("serial") != ""))
        .groupBy("serial")
        .agg(
            F.countDistinct("meter_id").alias("meters"),
            F.countDistinct("place_id").alias("places"),
            F.min("meter_id").alias("first_meter_id"),
        )
        .where(F.col("meters") >= 2)
    )


def meter_swaps(ledger: Ledger) -> DataFrame:
    """Retired meters and the meters at the same place that started reporting in
    the retired meter's last month."""
    spans = ledger.readings.groupBy("meter_id").agg(
        F.min("rdate").alias("first_rdate"), F.max("rdate").alias("last_rdate")
    )
    located = spans.join(ledger.meters.select("meter_id", "place_id", "active"), "meter_id")
    old = located.where(~F.col("active")).select(
        "place_id", F.col("meter_id").alias("old_meter_id"), F.col("last_rdate").alias("rdate")
    )
    new = located.select(
        "place_id", F.col("meter_id").alias("new_meter_id"), F.col("first_rdate").alias("rdate")
    )
    # Equi-join on (place, month): only meters that meet in one month pair up.
    return (
        old.join(new, ["place_id", "rdate"])
        .where(F.col("old_meter_id") != F.col("new_meter_id"))
        .select("place_id", "old_meter_id", "new_meter_id", "rdate")
    )


def meters_in_service(ledger: Ledger) -> DataFrame:
    """Meters in service in each month, and how many started and ended in it.

    A meter is in service from the month of its first reading on, a retired one until that
    of its last. No month is left out up to the open month or the last reading.
    """
    spans = (
        ledger.readings.groupBy("meter_id")
        .agg(F.trunc(F.min("rdate"), "month").alias("first"), F.trunc(F.max("rdate"), "month").alias("last"))
        .join(ledger.meters.select("meter_id", "active"), "meter_id")
    )
    # Each meter gives two events at most, which are summed by month before anything else.
    events = F.inline(F.array(
        F.struct(F.col("first").alias("rdate"), F.lit(1).alias("started"), F.lit(0).alias("ended"),
                 F.col("last").alias("latest")),
        F.struct(F.col("last").alias("rdate"), F.lit(0).alias("started"), F.when(F.col("active"), 0).otherwise(1)
                 .alias("ended"), F.col("last").alias("latest"))))
    checkpoint_root(ledger.spark)
    changes = spans.select(events).groupBy("rdate").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.max("latest").alias("latest")
    ).checkpoint()
    end = F.greatest(F.max("latest"), F.trunc(F.lit(ledger.open_month()), "month"))
    months = changes.agg(F.min("rdate").alias("start"), end.alias("end")).where("start is not null").select(
        F.explode(F.sequence("start", "end", F.expr("interval 1 month"))).alias("rdate"))
    # One row a month is left.
    until = Window.orderBy("rdate").rowsBetween(Window.unboundedPreceding, 0)
    started, ended = (F.coalesce(name, F.lit(0)) for name in ("started", "ended"))
    return months.join(changes, "rdate", "left").select(
        "rdate", (F.sum(started).over(until) - F.sum(ended).over(until) + ended).alias("meters"),
        started.alias("started"), ended.alias("ended"))


# --- retiring ----------------------------------------------------------------------

def _requested_ids(retirements: DataFrame) -> DataFrame:
    return (
        retirements.where(F.col("meter_id").isNotNull() & (F.col("meter_id") != 0))
        .select("meter_id")
        .distinct()
    )


def retire_meters(ledger: Ledger, retirements: DataFrame) -> DataFrame:
    """The meters table after retiring every requested id; nothing is deleted."""
    requested = _requested_ids(retirements).withColumn("_retire", F.lit(True))
    return (
        ledger.meters.join(requested, "meter_id", "left")
        .withColumn("active", F.when(F.col("_retire"), F.lit(False)).otherwise(F.col("active")))
        .select(*METER_FIELDS)
    )


def retirement_outcomes(ledger: Ledger, retirements: DataFrame) -> DataFrame:
    """What each distinct requested id did: retired, already retired, unknown, or
    ``missing meter`` for a NULL or zero id."""
    requested = retirements.select("meter_id").distinct()
    known = ledger.meters.select("meter_id", F.col("active").alias("_was_active"))
    outcome = (
        F.when(F.col("meter_id").isNull() | (F.col("meter_id") == 0), F.lit("missing meter"))
        .when(F.col("_was_active").isNull(), F.lit("unknown"))
        .when(F.col("_was_active"), F.lit("retired"))
        .otherwise(F.lit("already retired"))
    )
    return requested.join(known, "meter_id", "left").select("meter_id", outcome.alias("outcome"))


# --- onboarding ----------------------------------------------------------------------

def normalize_onboarding_feed(raw: DataFrame) -> DataFrame:
    """Type raw form text into onboarding requests."""
    return raw.select(
        "seq",
        F.nullif(form_number(F.col("substation")), F.lit(0)).alias("substation"),
        F.nullif(F.col("eic"), F.lit("")).alias("eic"),
        "name",
        F.nullif(F.col("model"), F.lit("")).alias("model"),
        F.nullif(form_number(F.col("year")), F.lit(0)).alias("year"),
        "serial",
        form_number(F.col("digits")).alias("digits"),
        form_number(F.col("ratio")).alias("ratio"),
        form_numbers(F.col("first_kwh")).alias("first_kwh"),
    )


def request_rules() -> list[tuple[str, Column]]:
    """Rules of a request other than the EIC rule, which depends on the name."""
    name = F.col("name")
    return [
        ("name_null", name.isNull()),
        ("name_empty", blank(name)),
        ("name_too_long", F.length(name) > 24),
        ("model_too_long", F.length("model") > 24),
        ("serial_too_long", F.length("serial") > 24),
        ("serial_null", F.col("serial").isNull()),
        ("year_not_valid", ~F.col("year").between(1000, 9999)),
        ("digits_not_valid", F.col("digits").isNull() | ~F.col("digits").between(1, 8)),
        ("ratio_not_valid", F.col("ratio").isNull() | (F.col("ratio") <= 0)),
        ("no_first_kwh", F.coalesce(F.size("first_kwh"), F.lit(0)) <= 0),
        ("zone_not_valid", F.size("first_kwh") > 3),
        ("kwh_not_valid", F.exists("first_kwh", lambda v: v < 0)),
    ]


def reviewed_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Requests with ``_broken`` (every rule broken) and ``_new_name``.

    The EIC is checked only for a name that matches no place, whether existing or
    added by an earlier valid request. So for each new name, the first request
    that passes every rule (EIC included) creates the place, and later requests
    of that name skip the EIC check.
    """
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in request_rules()]
    eic_bad = F.col("eic").isNotNull() & (F.length("eic") != 16)
    known = ledger.places.where(F.col("name").isNotNull()).select("name").distinct().withColumn("_known", F.lit(True))
    base = (
        requests.withColumn("_base", F.array_compact(F.array(*checks)))
        .withColumn("_eic_bad", F.coalesce(eic_bad, F.lit(False)))
        .join(known, "name", "left")
        .withColumn("_new_name", F.col("_known").isNull())
    )
    creators = (
        base.where(F.col("_new_name") & (F.size("_base") == 0) & ~F.col("_eic_bad") & F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("seq").alias("_creator_seq"))
    )
    checked = base.join(creators, "name", "left")
    eic_applies = F.col("_new_name") & (F.col("_creator_seq").isNull() | (F.col("seq") <= F.col("_creator_seq")))
    eic_rule = F.when(eic_applies & F.col("_eic_bad"), F.lit("eic_not_valid"))
    return checked.withColumn("_broken", F.array_compact(F.concat(F.col("_base"), F.array(eic_rule)))).drop(
        "_base", "_eic_bad", "_known"
    )


def onboarding_rejects(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Refused requests, one row per ``(seq, rule)`` broken."""
    return reviewed_requests(ledger, requests).select("seq", F.explode("_broken").alias("rule"))


def _valid_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    return reviewed_requests(ledger, requests).where(F.size("_broken") == 0)


def _max_id(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def add_places(ledger: Ledger, requests: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """New places: one per new name among valid requests, from its first request."""
    valid = valid if valid is not None else _valid_requests(ledger, requests)
    firsts = (
        valid.where(F.col("_new_name"))
        .groupBy("name")
        .agg(F.min_by(F.struct("seq", "substation", "eic"), "seq").alias("_first"))
        .select("name", "_first.*")
    )
    base = _max_id(ledger.places, "place_id")
    numbered = number_rows(firsts, [F.col("seq")], name="_rank")
    return numbered.select(
        (F.lit(base) + F.col("_rank")).cast("bigint").alias("place_id"),
        "substation", "eic", "name", "seq",
    )


@dataclass
class OnboardingPlan:
    """What onboarding adds, before anything is written."""

    places: DataFrame      # new places (place_id, substation, eic, name, seq)
    meters: DataFrame      # new meters, ledger columns
    readings: DataFrame    # opening readings
    added: DataFrame       # seq, meter_id, place_id, name, zones
    rejects: DataFrame     # seq, rule


def plan_onboarding(ledger: Ledger, requests: DataFrame, open_month: dt.date | None = None) -> OnboardingPlan:
    """Places, meters and opening readings that the valid requests add."""
    month = open_month or ledger.open_month()
    reviewed = reviewed_requests(ledger, requests).checkpoint()
    valid = reviewed.where(F.size("_broken") == 0)
    new_places = add_places(ledger, requests, valid).checkpoint()
    all_places = ledger.places.select("place_id", "name").unionByName(new_places.select("place_id", "name"))
    place_of_name = all_places.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("place_id").alias("place_id")
    )
    base = _max_id(ledger.meters, "meter_id")
    numbered = number_rows(valid, [F.col("seq")], name="_rank")
    meters = (
        numbered.join(place_of_name, "name")
        .withColumn("meter_id", (F.lit(base) + F.col("_rank")).cast("bigint"))
        .withColumn("active", F.lit(True))
    ).checkpoint()
    readings = meters.select(
        F.lit(shift_months(month, -1)).alias("rdate"), "meter_id",
        F.posexplode("first_kwh").alias("_pos", "kwh"),
    ).select(
        "rdate", "meter_id", (F.col("_pos") + 1).cast("int").alias("zone"), "kwh",
        F.lit(None).cast("string").alias("annotation"),
    )
    added = meters.select("seq", "meter_id", "place_id", "name", F.size("first_kwh").cast("int").alias("zones"))
    return OnboardingPlan(
        places=new_places,
        meters=meters.select(*METER_FIELDS),
        readings=readings,
        added=added,
        rejects=reviewed.select("seq", F.explode("_broken").alias("rule")),
    )


def opening_readings(ledger: Ledger, requests: DataFrame, open_month: dt.date | None = None) -> DataFrame:
    """Opening readings of the meters that onboarding adds, one per zone."""
    return plan_onboarding(ledger, requests, open_month).readings
