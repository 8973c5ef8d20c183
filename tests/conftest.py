"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and the odd-rows copy comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tradeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folders of the test tables by name: small, mid and odd."""
    root = data_dir()
    return {
        "small": os.path.join(root, "sf0.001"),
        "mid": os.path.join(root, "sf0.01"),
        "odd": os.path.join(root, "odd"),
    }


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same_float(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(actual, expected) -> bool:
    """Row tuples equal as multisets, doubles compared with a tolerance."""
    if len(actual) != len(expected):
        return False
    key = lambda r: tuple("" if v is None else str(v) if not isinstance(v, float) else "" for v in r)
    a_sorted = sorted(actual, key=key)
    e_sorted = sorted(expected, key=key)
    for ra, re_ in zip(a_sorted, e_sorted):
        if len(ra) != len(re_) or not all(same_float(x, y) for x, y in zip(ra, re_)):
            return False
    return True
