import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("wardlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def tables(data_dir, name):
    return os.path.join(data_dir, name)


def approx_equal_rows(a, b, tol=1e-9):
    """Order-insensitive comparison of row lists with a float tolerance."""
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    def key(r):
        return tuple((x is None, type(x).__name__ if not isinstance(x, (int, float)) else "n",
                      round(x, 6) if isinstance(x, float) else x) for x in r)

    ra = sorted([tuple(norm(x) for x in r) for r in a], key=key)
    rb = sorted([tuple(norm(x) for x in r) for r in b], key=key)
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or isinstance(u, str) or isinstance(v, str):
                    assert u == v, (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=tol, abs_tol=tol), (x, y)
            else:
                assert u == v, (x, y)
