import os

import pytest

from gustline.session import build_local_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    """Create a small local session in a DST time zone to expose time zone dependencies.

    Implicit cross joins are rejected, including in a job's intermediate query plans.
    """
    spark_conf = {
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_local_session(8, "6g", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
