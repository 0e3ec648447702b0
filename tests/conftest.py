import os
import time

import pytest

from voxlake.session import build_session


# Collected timestamps come back as naive local datetimes; run the tests on UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "voxlake-tests", shuffle_partitions=4)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request, data_dir):
    """Each data set the comparisons run on: the smallest scale and the odd copy."""
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="session")
def tables(spark, root):
    """The raw tables of ``root`` as lists of dicts (small data only)."""
    from voxlake.sources.tables import TABLES, read_table
    from tests.plain import rows
    return {t: rows(read_table(spark, root, t)) for t in TABLES}
