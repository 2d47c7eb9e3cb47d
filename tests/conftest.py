import datetime as dt
import os
import tempfile

import pytest

from wattbook.ledger import Ledger
from wattbook.schemas import METERS, PERIOD, PLACES, READINGS
from wattbook.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="wattbook-tests",
        extra_conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_ledger(spark, places, meters, readings, open_month) -> Ledger:
    return Ledger(
        places=spark.createDataFrame(places, PLACES),
        meters=spark.createDataFrame(meters, METERS),
        readings=spark.createDataFrame(readings, READINGS),
        period=spark.createDataFrame([(d(open_month),)], PERIOD),
    )


# A small ledger with the shape and figures of a hand-checked example: three
# places (names sort place 2 < place 1 < place 3), four meters, six months.
PARITY_PLACES = [
    (1, 208, "A1B2C3D4E5F6G7H8", "Вежа"),
    (2, 220, None, "Бар"),
    (3, 205, None, "Гай"),
]
PARITY_METERS = [
    (1, 1, True, "М-1", 2020, "700213", 4, 40),
    (2, 2, False, "М-2", 2021, "615208", 4, 40),
    (3, 3, True, None, None, "004417", 5, 1),
    (4, 2, False, "М-2", 2022, "K90866", 4, 40),
]
_SERIES = {
    (1, 1): [9348, 9525, 9721, 9907, 64, None],
    (2, 1): [3371, 3400, 3426, None, None, None],
    (3, 1): [10736, 11577, 12575, 13350, 13745, None],
    (3, 2): [10000, 11500, 12500, 13300, 13700, None],
    (4, 1): [None, 7400, 7426, 7455, 7481, 7581],
}
_MONTHS = ["2021-10-01", "2021-11-01", "2021-12-01", "2022-01-01", "2022-02-01", "2022-03-01"]
PARITY_READINGS = [
    (d(month), meter, zone, kwh, None)
    for (meter, zone), values in _SERIES.items()
    for month, kwh in zip(_MONTHS, values)
    if kwh is not None
]


@pytest.fixture
def parity(spark) -> Ledger:
    return make_ledger(spark, PARITY_PLACES, PARITY_METERS, PARITY_READINGS, "2022-03-01")
