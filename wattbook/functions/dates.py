"""Month arithmetic and the text forms of dates and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ukrainian month names in the nominative case, January first; used in statement
# headings ("за грудень 2025 року").
UKRAINIAN_MONTHS = [
    "січень", "лютий", "березень", "квітень", "травень", "червень",
    "липень", "серпень", "вересень", "жовтень", "листопад", "грудень",
]


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD`` or ``YYYY-MM`` text, or a date."""
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that keeps the day, clamped to the month's length."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def month_key(rdate: Column) -> Column:
    """An integer that orders dates and puts the same day of the next month 32 higher.

    A date and the date one calendar month later (``add_months``) differ by 32 to
    35 in this key: exactly 32 unless the later month is shorter and the day is
    clamped. Windows use it as a range frame that holds every candidate of the
    neighbouring month; an exact date test then keeps the true matches.
    """
    return (F.year(rdate) * 12 + F.month(rdate) - 1) * 32 + F.dayofmonth(rdate)


# Offsets, in month_key units, between a date and the date one month later.
NEXT_MONTH_MIN = 32
NEXT_MONTH_MAX = 35


def reading_key(rdate: Column, meter_id: Column, zone: Column) -> Column:
    """Text key of a reading: ``YYYY-MM-DD/meter_id/zone``, a NULL part as ``NULL``."""
    return F.concat_ws(
        "/",
        F.coalesce(F.date_format(rdate, "yyyy-MM-dd"), F.lit("NULL")),
        F.coalesce(meter_id.cast("string"), F.lit("NULL")),
        F.coalesce(zone.cast("string"), F.lit("NULL")),
    )


def id_key(value: Column) -> Column:
    """Decimal text of an id, ``NULL`` when absent."""
    return F.coalesce(value.cast("string"), F.lit("NULL"))


def month_name(rdate: Column) -> Column:
    """Ukrainian name of the date's month."""
    return F.element_at(F.array(*[F.lit(m) for m in UKRAINIAN_MONTHS]), F.month(rdate))
