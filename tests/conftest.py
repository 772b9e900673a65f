"""Shared fixtures: one local Spark session and the folder of sample tables.

Sample tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and so on) lie in the
folder named by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers start on their own and need the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from panelsmith.session import apply_recommended_conf

    scratch = tempfile.mkdtemp(prefix="panelsmith-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelsmith-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sample table sets."""
    return os.environ["TEST_DATA_DIR"]


def rows(df, *order):
    """Collected rows as plain tuples, sorted by ``order`` (all columns by default)."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, x) for x in t))
