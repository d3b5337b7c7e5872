import os
from pathlib import Path

import pytest

from samecar.session import build_local_session
from tests import tables


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league(data_dir, tmp_path_factory):
    """Return the root directory of the smallest sample dataset, extended with edge-case rows."""
    return tables.write(
        tmp_path_factory.mktemp("league"),
        base=data_dir / "sf0.001",
        **tables.make_edge_case_rows()
    )


@pytest.fixture
def settings(spark):
    """Override Spark config options for the duration of one test."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Disable broadcasts and partition coalescing so small inputs exercise the large-input code paths."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("samecar.runtime.BROADCAST_ROW_LIMIT", -1)
