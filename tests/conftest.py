"""Shared fixtures for the Spark session and test data."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import make_edge_case_tables, write_archive
from tests.small_index import collection
from wordtide.operators.lookup import BROADCAST_SETTING
from wordtide.plans.index import build_index
from wordtide.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # As on a cluster, Python workers must not import the package from the working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archives(data_root, tmp_path_factory):
    """Return the paths of three test archives: a small sample, edge cases, and empty tables."""
    tables = make_edge_case_tables()
    empty_tables = {
        name: rows if name == "field_descriptions" else []
        for name, rows in tables.items()
    }
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_archive(tmp_path_factory.mktemp("odd"), tables),
        "empty": write_archive(tmp_path_factory.mktemp("empty"), empty_tables),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "index"))


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Build an index shared by the whole session. Tests must treat it as read-only."""
    folder = tmp_path_factory.mktemp("built")
    store = Store(spark, str(folder / "index"))
    build_index(store, collection(spark, folder))
    return store.reopen()


@pytest.fixture
def index(spark, built, tmp_path):
    """Return a copy of the shared index that a test can modify."""
    return Store(spark, shutil.copytree(built.folder, str(tmp_path / "copy")))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys if request.param == "salted" else ():
        spark.conf.set(key, "-1")
    yield request.param
    for key in config_keys:
        spark.conf.unset(key)
