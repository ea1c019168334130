import os
from pathlib import Path

import pytest

from ledgerfold.runtime import session_builder
from tests.metering import Meter
from tests.scrambled import generate_random_billing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("ledgerfold-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.checkpoint.dir", str(folder / "shared"))
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def metered(spark, tmp_path_factory):
    return lambda: Meter(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scrambled():
    return generate_random_billing(seed=1)


@pytest.fixture(scope="session")
def scrambled_dir(scrambled, tmp_path_factory) -> str:
    return scrambled.save(
        tmp_path_factory.mktemp("scrambled"), mended=generate_random_billing(seed=9)
    )
