"""Fixed schemas of the ledger tables and of the inputs of its operators.

The ledger is four tables: ``places`` (metering points), ``meters`` (devices at a
place), ``readings`` (monthly cumulative register readings, one series per
``(meter_id, zone)``) and ``ledger_period`` (one row: the open month, the only
month that takes new readings).
"""

from __future__ import annotations

from pyspark.sql import types as T

PLACES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("substation", T.IntegerType()),
        T.StructField("eic", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

METERS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("serial", T.StringType()),
        T.StructField("digits", T.IntegerType()),
        T.StructField("ratio", T.IntegerType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("rdate", T.DateType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("zone", T.IntegerType()),
        T.StructField("kwh", T.LongType()),
        T.StructField("annotation", T.StringType()),
    ]
)

PERIOD = T.StructType([T.StructField("open_month", T.DateType())])

LEDGER_TABLES = {
    "places": PLACES,
    "meters": METERS,
    "readings": READINGS,
    "ledger_period": PERIOD,
}

SUBMISSIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("rdate", T.DateType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("zone", T.IntegerType()),
        T.StructField("cur_kwh", T.LongType()),
        T.StructField("annotation", T.StringType()),
    ]
)

ONBOARDING_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("substation", T.StringType()),
        T.StructField("eic", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("serial", T.StringType()),
        T.StructField("digits", T.StringType()),
        T.StructField("ratio", T.StringType()),
        T.StructField("first_kwh", T.StringType()),
    ]
)

ONBOARDING_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("substation", T.IntegerType()),
        T.StructField("eic", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("serial", T.StringType()),
        T.StructField("digits", T.IntegerType()),
        T.StructField("ratio", T.IntegerType()),
        T.StructField("first_kwh", T.ArrayType(T.LongType())),
    ]
)

RETIREMENTS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("meter_id", T.LongType())]
)

PLACE_PRIORITY = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType())]
)

FEED_TABLES = {
    "submissions": SUBMISSIONS,
    "onboarding_feed": ONBOARDING_FEED,
    "retirements": RETIREMENTS,
    "place_priority": PLACE_PRIORITY,
}

# Column order of a consumption row (one report line per meter, zone and month).
REPORT_COLUMNS = [
    "meter_id", "substation", "eic", "name", "model", "year", "serial",
    "digits", "ratio", "zone", "cur_kwh", "pre_kwh", "diff", "energy", "annotation",
]
CONSUMPTION_COLUMNS = ["rdate"] + REPORT_COLUMNS
