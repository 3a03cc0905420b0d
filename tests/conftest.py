from __future__ import annotations

import pytest

from talentloom.runtime import settings
from talentloom.sources.store import TableStore
from tests import made_up
from tests.support import get_sample_dir, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins, so that plans match those for large tables."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )
