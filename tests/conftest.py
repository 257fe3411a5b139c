import os
from pathlib import Path

import pytest

from arpent.session import build_session

# The tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler (C2).
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a large UTC offset to expose logic that depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the generated sample tables (about 15,000 sales)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(tmp_path) -> str:
    """Create an empty data directory and return its path."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "out")
