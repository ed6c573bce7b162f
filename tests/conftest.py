import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimscope.models.holdout import Holdout
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load
from tests import brute_force
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.planted import write_synthetic_tables
from tests.support import read_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Toronto")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_book() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def book() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_book() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted_book(tmp_path_factory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="session")
def usable(planted_book) -> list[dict]:
    """Return the synthetic claims that are valid for training a cost model."""
    return brute_force.filter_trainable(read_rows(planted_book, "claims"))


@pytest.fixture(scope="session")
def holdout(spark, planted_book) -> Holdout:
    return Holdout.of_claims(load(spark, planted_book, "claims"))


@pytest.fixture(scope="session")
def models(holdout) -> dict:
    """Fit both standard models once on the synthetic training claims."""
    return holdout.fit_standard_models()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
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
def collected(spark, monkeypatch) -> list[int]:
    """Record the row count of each result subsequently collected to the driver."""
    row_counts, df_class = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            rows = action(df)
            row_counts.append(len(rows))
            return rows

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return row_counts


@pytest.fixture
def many_slices(configure):
    """Disable partition coalescing and automatic broadcast joins so small tables shuffle like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
