"""Shared pytest fixtures, including the local Spark session used by all tests."""

import pytest

from kerbsight.session import build_session
from kerbsight.storage import CHECKPOINT_DIR
from tests.builders import write_tables

SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
