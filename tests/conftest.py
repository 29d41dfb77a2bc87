from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest

from emberline.session import build_session, temporary_settings
from emberline.sources.files import Location
from tests.support import Crashes, get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to catch expressions that shift wall-clock times.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Jobs on small inputs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return get_test_data_dir()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="module")
def crashes():
    injector = Crashes()
    with patch.object(
        Location, "create_text", lambda *args: injector.create_text(*args)
    ):
        yield injector
