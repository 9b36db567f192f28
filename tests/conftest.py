import os

import pytest

from feedlens.session import build_local_session
from tests import awkward
from tests.support import ADVERSARIAL_SPARK_CONF, settings, write_tables


def get_dataset_dir(scale):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{data_dir}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_local_session(8, "6g", warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def unhelpful_spark(spark):
    with settings(spark, ADVERSARIAL_SPARK_CONF):
        yield spark


@pytest.fixture(scope="session")
def realistic_tables():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.awkward_tables())


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory):
    tables = awkward.awkward_tables()
    dimension_tables = {name: tables[name] for name in ("experiments", "campaigns")}
    return write_tables(tmp_path_factory.mktemp("empty"), **dimension_tables)


@pytest.fixture(scope="session")
def small_tables():
    return get_dataset_dir("sf0.001")
