"""Monthly statements: the report shaped as place → meter → zone.

A statement lists, for a month, every place with report lines, numbered 1, 2, …
with listed priority places first (in list order) and the rest by name. Under
each place come its meters by id, and under each meter its zone lines. The last
line of a month is its total.

Line and place numbers are consecutive within a month. They are assigned by a
range-partitioned sort with per-partition offsets
(:func:`wattbook.functions.numbering.number_rows`), so a month is never routed
through one task. Row spans and first rows are found on the way: a meter's from its own
lines, a place's from sums that come with its number. No window spans the lines of a place,
which may hold a large share of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattbook.functions.dates import as_date, month_name
from wattbook.functions.numbering import number_rows
from wattbook.ledger import Ledger
from wattbook.operators.consumption import consumption, meter_dimension

# Tasks that share the rows of one place and month. Every place is copied for each of them;
# adaptive execution splits what is still too large for a task.
PLACE_SALTS = 8

ZONE_FIELDS = ["zone", "cur_kwh", "pre_kwh", "diff", "energy", "annotation"]


def nested_statement(ledger: Ledger, start, end) -> DataFrame:
    """Statement rows per month, place and meter, with the meter's zones nested.

    ``place_lines`` counts the zone lines of the place and ``lines`` those of the
    meter. The place level stays as rows: a place's meters are not gathered
    into one value, since one place can hold a large share of all meters.
    """
    lines = consumption(ledger, as_date(start), as_date(end))
    zones = F.sort_array(F.collect_list(F.struct(*ZONE_FIELDS)))
    meters = lines.groupBy(
        "rdate", "place_id", "substation", "eic", "name",
        "meter_id", "model", "year", "serial", "digits", "ratio",
    ).agg(zones.alias("zones"), F.count(F.lit(1)).cast("int").alias("lines")).checkpoint()
    place_lines = meters.groupBy("rdate", "place_id").agg(F.sum("lines").cast("int").alias("place_lines"))
    return join_places(meters, place_lines)


def join_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` of meters with the columns of their place and month in ``places``.

    A place can hold a large share of all meters, so its rows are dealt to several
    tasks by meter, and each of them gets the place.
    """
    salts = F.sequence(F.lit(0), F.lit(PLACE_SALTS - 1))
    return (
        rows.withColumn("_salt", F.pmod(F.xxhash64("meter_id"), F.lit(PLACE_SALTS)).cast("int"))
        .join(places.withColumn("_salt", F.explode(salts)), ["rdate", "place_id", "_salt"])
        .drop("_salt")
    )


def rank_places(ledger: Ledger, start, end, priority: DataFrame) -> DataFrame:
    """Number each month's places: listed names first in list order (a repeated name
    takes its last position), then the rest by name (a place without a name last);
    ties by place_id."""
    return number_places(consumption(ledger, as_date(start), as_date(end)), priority)


def number_places(lines: DataFrame, priority: DataFrame, sums: dict[str, Column] | None = None) -> DataFrame:
    """:func:`rank_places` for the places of these report lines, with ``sums`` over the
    lines of each place and month."""
    listed = priority.where(F.col("name").isNotNull()).groupBy("name").agg(F.max("position").alias("_pos"))
    sums = sums or {}
    places = lines.select("rdate", "place_id", "name").distinct() if not sums else lines.groupBy(
        "rdate", "place_id", "name").agg(*[value.alias(name) for name, value in sums.items()])
    places = places.join(listed, "name", "left")
    ranked = number_rows(
        places, [F.col("_pos").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("place_id")],
        groups=["rdate"], name="number",
    )
    return ranked.select("rdate", "place_id", "name", "number", *sums)


def statement_lines(ledger: Ledger, start, end, priority: DataFrame) -> DataFrame:
    """The printed statement as data: zone lines with place numbers, row spans and
    first-row flags, then each month's total line."""
    lines = consumption(ledger, as_date(start), as_date(end)).select(
        "rdate", "place_id", "name", "meter_id", "serial", "zone", "cur_kwh", "pre_kwh", "diff", "energy",
        F.coalesce("annotation", F.lit("")).alias("annotation"),
    ).checkpoint()
    # A place that is stored under several names has as many numbers, and each of its lines
    # stands at all of them; it starts at the lowest.
    place = Window.partitionBy("rdate", "place_id")
    numbers = number_places(lines, priority, {
        "_lines": F.count(F.lit(1)), "_meter": F.min("meter_id")},
    ).select(
        "rdate", "place_id", "number",
        F.count(F.lit(1)).over(place).cast("int").alias("_copies"),
        F.sum("_lines").over(place).cast("int").alias("_place_lines"),
        F.when(F.col("number") == F.min("number").over(place), F.min("_meter").over(place)).alias("_first_meter"),
    )
    # Dealt out so that the lines of a meter stay together, in the order of the statement:
    # numbering them needs no further shuffle or sort.
    zone_lines = join_places(lines, numbers).repartitionByRange("rdate", "number", "meter_id")
    order = ["zone", "cur_kwh", "pre_kwh", "annotation"]
    so_far = Window.partitionBy("rdate", "number", "meter_id").orderBy(*order)
    meter = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_spans = zone_lines.withColumns({
        "_meter_line": F.row_number().over(so_far),
        "_meter_lines": F.count(F.lit(1)).over(meter).cast("int"),
    })
    numbered = number_rows(with_spans, ["number", "meter_id", *order], groups=["rdate"], name="line")
    meter_first = (F.col("_meter_line") == 1) & F.col("_first_meter").isNotNull()
    place_first = meter_first & (F.col("meter_id") == F.col("_first_meter"))
    body = numbered.select(
        "rdate", "line", F.lit(False).alias("is_total"), "number",
        place_first.alias("place_first"),
        F.when(place_first, F.col("_place_lines") * F.col("_copies")).otherwise(0).alias("place_span"),
        meter_first.alias("meter_first"),
        F.when(meter_first, F.col("_meter_lines") * F.col("_copies")).otherwise(0).alias("meter_span"),
        "name", "meter_id", "serial", "zone", "cur_kwh", "pre_kwh", "diff", "energy",
    )
    totals = numbered.groupBy("rdate").agg(
        (F.max("line") + 1).cast("int").alias("line"),
        F.coalesce(F.sum("energy"), F.lit(0)).cast("bigint").alias("energy"),
    ).select(
        "rdate", "line", F.lit(True).alias("is_total"), F.lit(None).cast("int").alias("number"),
        F.lit(False).alias("place_first"), F.lit(0).alias("place_span"),
        F.lit(False).alias("meter_first"), F.lit(0).alias("meter_span"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("meter_id"),
        F.lit(None).cast("string").alias("serial"), F.lit(None).cast("int").alias("zone"),
        F.lit(None).cast("bigint").alias("cur_kwh"), F.lit(None).cast("bigint").alias("pre_kwh"),
        F.lit(None).cast("bigint").alias("diff"), "energy",
    )
    return body.unionByName(totals)


# --- rendering -----------------------------------------------------------------------

# Default layout: the rows of a LaTeX table. Callers pass their own format strings
# (Java/Spark ``format_string`` syntax) for other layouts.
DEFAULT_FORMATS = {
    "heading": "\\section*{Споживання за місяць: %s %d}",
    "place": "\\midrule %d & %s & %s & %s & %d & %d & %d & %d & %d \\\\",
    "line": " & & & %s & %d & %d & %d & %d & %d \\\\",
    "total": "\\bottomrule Разом, кВт·год & & & & & & & & %d \\\\",
}

# What LaTeX needs in place of characters that have a meaning there.
LATEX_TEXT = {
    "\\": "\\textbackslash{}", "~": "\\textasciitilde{}", "^": "\\textasciicircum{}",
    **{mark: "\\" + mark for mark in "&%$#_{}"},
}


def latex_text(text):
    """Text as LaTeX shows it; each character is replaced on its own."""
    escapes = F.create_map(*[F.lit(part) for pair in LATEX_TEXT.items() for part in pair])
    letters = F.split(F.coalesce(text, F.lit("")), "")
    return F.array_join(F.transform(letters, lambda c: F.coalesce(F.try_element_at(escapes, c), c)), "")


def plain_text(text):
    return F.coalesce(text, F.lit(""))


def render_statements(ledger: Ledger, lines: DataFrame, formats: dict[str, str] | None = None) -> DataFrame:
    """Statement text, one row per output line: ``(rdate, line, text)``.

    ``lines`` are :func:`statement_lines`; the meter's ratio and the place's
    substation are looked up by ``meter_id``. Line 0 of each month is the heading,
    with the Ukrainian month name and the year. ``formats`` overrides any of the
    ``heading``, ``place`` (a place's first line), ``line`` and ``total`` formats; names
    are escaped for LaTeX only without them.
    """
    fmt = {**DEFAULT_FORMATS, **(formats or {})}
    escape_text = plain_text if formats else latex_text
    meta = meter_dimension(ledger).select("meter_id", "ratio", "substation")
    body = lines.where(~F.col("is_total")).join(meta, "meter_id", "left")
    values = [F.coalesce(F.col(c), F.lit(0)) for c in ("cur_kwh", "pre_kwh", "diff")]
    tail = [F.coalesce("ratio", F.lit(0)), F.coalesce("energy", F.lit(0))]
    place_text = F.format_string(
        fmt["place"], F.col("number"), F.coalesce("substation", F.lit(0)).cast("string"),
        escape_text(F.col("name")), escape_text(F.col("serial")), *values, *tail,
    )
    line_text = F.format_string(fmt["line"], escape_text(F.col("serial")), *values, *tail)
    body_text = body.select(
        "rdate", "line",
        F.when(F.col("place_first"), place_text).otherwise(line_text).alias("text"),
    )
    totals = lines.where(F.col("is_total"))
    total_text = totals.select("rdate", "line", F.format_string(fmt["total"], F.col("energy")).alias("text"))
    headings = totals.select(
        "rdate", F.lit(0).alias("line"),
        F.format_string(fmt["heading"], month_name(F.col("rdate")), F.year("rdate")).alias("text"),
    )
    return headings.unionByName(body_text).unionByName(total_text)


def write_statements(text: DataFrame, location: str) -> None:
    """Write one folder of text files per month, lines in order.

    Range partitions keep each task on a contiguous run of lines, so reading a
    month's part files in name order gives its statement in order.
    """
    (text.repartitionByRange("rdate", "line")
         .sortWithinPartitions("rdate", "line")
         .select("rdate", "text")
         .write.mode("errorifexists")
         .partitionBy("rdate")
         .text(location))
