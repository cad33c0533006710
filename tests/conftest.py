from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lodgestar.session import build_session, settings
from lodgestar.sources.systems import Sources
from tests.awkward_chain import generate_edge_case_tables
from tests.support import AT_SCALE_SETTINGS, get_data_dir, write_sources

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    return build_session("local[*,2]", TEST_SETTINGS)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample, edge-case and empty datasets.

    The skewed edge-case dataset runs with the query plans used for large data.
    """
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def awkward(spark: SparkSession, awkward_dir: str) -> Sources:
    return Sources(spark, awkward_dir)
