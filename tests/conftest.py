"""Fixtures for a local Spark session, the shared test tables and small edge-case tables."""

import pytest

from caseflow.runtime import build_session
from caseflow.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables
from tests.support import as_if_huge, get_data_dir, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=UTC -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["shared", "odd"])
def data_dir(request, spark):
    """Yield the shared tables with default settings, or the edge-case tables with small slices and a DST time zone."""
    if request.param == "shared":
        yield get_data_dir("sf0.01")
        return
    with as_if_huge(spark, slice_rows=24), setting(
        spark, "spark.sql.session.timeZone", "Europe/Berlin"
    ):
        yield request.getfixturevalue("odd_dir")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
