"""Fixtures shared by all tests."""

import os
import sys
import time

import pytest

from flowloom.schemas import TABLE_SCHEMAS
from flowloom.session import build_session
from flowloom.sources.storage import scratch_scope
from tests.odd_tables import make_edge_case_tables
from tests.support import data_dir, write_table


@pytest.fixture(scope="session")
def spark():
    # Rows are built and collected in UTC, while the session uses a time zone with a half-hour offset
    # and daylight saving time, to expose any dependency on the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return the data directories for the ``sample``, ``odd`` (small edge-case) and ``empty`` tables."""
    root = tmp_path_factory.mktemp("tables")
    tables = make_edge_case_tables(spark)
    for name in TABLE_SCHEMAS:
        write_table(root / "odd" / f"{name}.parquet", name, tables[name])
        write_table(root / "empty" / f"{name}.parquet", name, [])
    return {
        "sample": data_dir(),
        "odd": str(root / "odd"),
        "empty": str(root / "empty"),
    }


@pytest.fixture(autouse=True)
def scratch():
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
