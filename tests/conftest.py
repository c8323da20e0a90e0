"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    warehouse = tempfile.mkdtemp(prefix="ledgerflow-warehouse-")
    session = build_session(
        "local[*]",
        app_name="ledgerflow-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": warehouse,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    """Folder of landed tables at one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerflow-test-")


def job_fails(match: str):
    """Expect a Spark job to fail with ``match`` in its message.

    When several stages fail at once, Spark reports a Java error instead of a
    converted one, so both kinds are accepted; checks that run before any job
    (such as the chart check) raise ValueError.
    """
    return pytest.raises((PySparkException, Py4JJavaError, ValueError), match=match)
