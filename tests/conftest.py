import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tripflow.session import build_session
from tripflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with daylight saving, since results must not depend on either."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        # Disable the JVM's optimising JIT compiler: its overhead outweighs the benefit for hundreds of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Run `check(session, name)` concurrently for each selected `name` in a module and return the futures by name.

    On small tables, single-threaded query planning dominates the runtime. Each check gets its own session.
    """

    def run_concurrently(check):
        module_items = (
            item for item in request.session.items if item.module is request.module
        )
        names = dict.fromkeys(item.callspec.params["name"] for item in module_items)
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(check, spark.newSession(), name) for name in names
            }

    return run_concurrently


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return str(awkward.write_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir):
    return str(
        awkward.write_empty_dataset(tmp_path_factory.mktemp("empty"), Path(awkward_dir))
    )


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
