import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from chargetally.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.plan_metrics import count_shuffled_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, so favor fast JIT compilation over highly optimized code.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_by_writes(monkeypatch):
    """Record the number of rows shuffled by each Parquet write in the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        writer._df.collect()
        row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return row_counts


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_tables():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def tables(request):
    """Parametrize over the data directories that the queries are tested against."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Concurrently run each `query` used by the module's selected tests and map it to its completed future."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in items)
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(lambda query_fn=query: query_fn(spark, tables).toArrow())
            for query in queries
        }
