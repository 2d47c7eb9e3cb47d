"""The two register rules on hand-made cases, including readings too wide for
the register, where they disagree."""

import pytest
from pyspark.sql import functions as F

from wattbook.functions.registers import draft_diff, energy, stored_diff

# digits, ratio, pre, cur, stored diff, draft diff, stored energy
CASES = [
    ("plain", 4, 40, 120, 170, 50, 50, 2000),
    ("idle", 4, 1, 500, 500, 0, 0, 0),
    ("rollover", 4, 10, 9990, 15, 25, 25, 250),
    ("typo", 4, 1, 500, 499, 9999, 9999, 9999),
    ("current too wide", 4, 1, 100, 10150, 50, 10050, 50),
    ("previous too wide", 4, 1, 25000, 100, -4900, -14900, -4900),
    ("beyond 32 bits", 8, 40, 0, 99999999, 99999999, 99999999, 3999999960),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_register_rules(spark, case):
    _, digits, ratio, pre, cur, stored, draft, stored_energy = case
    df = spark.createDataFrame([(digits, ratio, pre, cur)], "digits int, ratio int, pre bigint, cur bigint")
    s = stored_diff(F.col("cur"), F.col("pre"), F.col("digits"))
    row = df.select(
        s.alias("stored"),
        draft_diff(F.col("cur"), F.col("pre"), F.col("digits")).alias("draft"),
        energy(s, F.col("ratio")).alias("energy"),
    ).first()
    assert (row.stored, row.draft, row.energy) == (stored, draft, stored_energy)


def test_null_reading_gives_null_use(spark):
    df = spark.createDataFrame([(4, None, 10)], "digits int, cur bigint, pre bigint")
    row = df.select(stored_diff(F.col("cur"), F.col("pre"), F.col("digits")).alias("d")).first()
    assert row.d is None
