import os
from pathlib import Path

import pytest

from starload.session import get_session
from tests.awkward_store import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Use different JVM and session time zones, both with DST, to expose unintended timestamp conversions.
    java_options = f"-Duser.timezone=America/Sao_Paulo -Dderby.stream.error.file={temp_dir}/derby.log"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def get_sample_store_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_store() -> str:
    return get_sample_store_path("sf0.001")


@pytest.fixture(scope="session")
def medium_store() -> str:
    return get_sample_store_path("sf0.01")


@pytest.fixture(scope="session")
def large_store() -> str:
    return get_sample_store_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
