import os

import pytest

from eigentide.session import get_or_create_session
from tests import awkward_store
from tests.support import LOW_LIMIT_CONF, configured


@pytest.fixture(scope="session")
def spark():
    options = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = get_or_create_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("awkward")
    awkward_store.build_store(store_dir)
    return str(store_dir)


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LOW_LIMIT_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample dataset with default limits, then the edge-case dataset with low limits to simulate scale."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
