import os
from pathlib import Path

import pytest

from custlake import build_session
from custlake.operators.skew import MIN_HOT_ROWS_SETTING
from custlake.workspace import create_scratch_environment
from tests import odd_shop
from tests.helpers import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.log.level": "OFF",
    }
    return build_session("custlake tests", settings)


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return str(odd_shop.write(tmp_path_factory.mktemp("odd_shop")))


@pytest.fixture
def env(spark):
    return create_scratch_environment(spark)


@pytest.fixture
def no_broadcasts(spark):
    """Force small tables through the large-table code paths: shuffle joins with salting on hot keys."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        spark, MIN_HOT_ROWS_SETTING, "1000"
    ):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
