import os
from pathlib import Path

import pytest

from aerotally.cli import main
from aerotally.session import build_session
from tests.messy_dataset import write_messy_dataset
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "aerotally tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # A large, fractional UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_messy_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cli(spark):
    """Return a function that runs a CLI subcommand in the test Spark session."""
    return lambda *args: main([str(arg) for arg in args], spark)
