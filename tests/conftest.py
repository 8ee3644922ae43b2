import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # Each test session writes its own tables in a fresh folder.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[*]").appName("cohortline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", root)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.helpers import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.helpers import data_dir
    return data_dir("odd")
