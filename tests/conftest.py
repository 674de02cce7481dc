import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.operators.frames import create_literal_df
from starmart.sources.staging import Staging
from starmart.sources.store import TableStore
from tests import messy_shop
from tests.support import build_small_shop, write_empty_shop, write_tables

# Tests run thousands of tiny stages. These settings reduce overhead without changing query plans.
_FAST_TEST_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with default query planning and a non-UTC zone to catch time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_FAST_TEST_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so tiny tables span multiple partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, list(rows), schema)


@pytest.fixture(scope="session")
def staged(spark, tmp_path_factory):
    """Return a factory that stages a small, clean shop dataset with optional table overrides."""

    def create_staging(**overrides) -> Staging:
        folder = write_tables(
            tmp_path_factory.mktemp("staging"), **build_small_shop(**overrides)
        )
        return Staging.open(spark, folder)

    return create_staging


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    return messy_shop.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def tables_named(tmp_path_factory, messy_tables):
    """Look up the folder of a built-in test dataset or a generated one such as ``sf0.001``."""
    builtin_datasets = {
        "messy": messy_tables,
        "tiny": write_tables(tmp_path_factory.mktemp("tiny"), **build_small_shop()),
        "empty": write_empty_shop(tmp_path_factory.mktemp("empty")),
    }

    def get_dataset_path(name: str) -> str:
        if name not in builtin_datasets and "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
        return builtin_datasets.get(name) or str(
            Path(os.environ["TEST_DATA_DIR"]) / name
        )

    return get_dataset_path


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
