"""Register arithmetic: turning two cumulative readings into use.

A register of ``digits`` digits counts up to ``10**digits - 1`` and then wraps to
zero. Two rules are in use:

* the stored rule, used by reports: ``diff = (cur - pre + M) % M`` where the
  remainder keeps the sign of the dividend, so any fall counts as one wrap and a
  reading at or above ``M`` can give a negative ``diff``;
* the draft rule, used while a month's readings are being entered:
  ``diff = cur - pre``, plus ``M`` once if that is negative.

Both agree while both readings are below ``M``. ``energy = diff * ratio``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def register_size(digits: Column) -> Column:
    """``10 ** digits`` as a 64-bit integer (NULL when it does not fit)."""
    return F.pow(F.lit(10), digits).try_cast("bigint")


def stored_diff(cur: Column, pre: Column, digits: Column) -> Column:
    """Use between two readings by the stored (remainder) rule."""
    size = register_size(digits)
    return F.try_mod(cur - pre + size, size)


def draft_diff(cur: Column, pre: Column, digits: Column) -> Column:
    """Use between two readings by the draft rule: add the register size once."""
    raw = cur - pre
    return F.when(raw < 0, raw + register_size(digits)).otherwise(raw)


def energy(diff: Column, ratio: Column) -> Column:
    """Energy of a line: register use times the transformer ratio."""
    return diff * ratio.cast("bigint")


def at_or_above_register(kwh: Column, digits: Column) -> Column:
    """True for a reading too large for its register (``kwh >= 10**digits``)."""
    return kwh.cast("double") >= F.pow(F.lit(10), digits)
