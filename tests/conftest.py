import os
from pathlib import Path

import pytest

from saltwing.session import get_session
from saltwing.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.build import write_dataset
from tests.support.settings import DATASETS, cluster_like

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        # The tests run thousands of tiny stages, all too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "10000",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    with cluster_like(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_sample_dataset_path(name):
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir or not Path(data_dir, name).is_dir():
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample dataset {name}",
            pytrace=False,
        )
    return str(Path(data_dir, name))


@pytest.fixture(scope="session")
def sample():
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATASETS)
def dataset(request, spark):
    """Parametrize a test over every dataset in `DATASETS`."""
    with cluster_like(spark, request.param == "awkward"):
        yield request.getfixturevalue(request.param)
