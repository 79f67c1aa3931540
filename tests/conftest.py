import os
from pathlib import Path

import pytest

from dayfold.plans.ingest import Loader
from dayfold.queries.sandbox import Sandbox
from dayfold.session import build_session, generate_unique_name
from dayfold.sources.stage import Stage
from dayfold.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler only adds overhead.
_SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a high stage retry limit and static overwrite mode, which tables must override."""
    settings = _SMALL_JOB_SETTINGS | {
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    Sandbox.discard_all()
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_warehouse(spark, tmp_path):
    def create_warehouse() -> Warehouse:
        name = generate_unique_name("test")
        return Warehouse.open(spark, name, str(tmp_path / name))

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    (tmp_path / "stage").mkdir()
    return Stage(spark, str(tmp_path / "stage"), "@test")


@pytest.fixture
def loader(warehouse, stage) -> Loader:
    return Loader(warehouse, stage)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
