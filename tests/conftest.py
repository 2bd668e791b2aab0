import os
import uuid
from pathlib import Path

import pytest

from barwright.market import Market
from barwright.session import get_session
from tests.awkward_market import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("barwright tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data sets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def market(spark, tmp_path) -> Market:
    return Market(spark, str(tmp_path / "market"), database=f"test_{uuid.uuid4().hex}")
