import os
from pathlib import Path

import pytest

from shelfscore import Scorecard, Settings, build_session
from tests.support import SqlResults

TEST_SESSION_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": "5000",
}

# The inputs are tiny, so generating and compiling code takes longer than running it.
NO_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="folder under TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--codegen", action="store_true", help="generate code in all tests"
    )


@pytest.fixture(scope="session")
def production_spark(tmp_path_factory):
    """A Spark session with codegen enabled, as in production."""
    session = build_session("local[*]", TEST_SESSION_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spark(request, production_spark):
    session = production_spark.newSession()
    if not request.config.getoption("--codegen"):
        for name, value in NO_CODEGEN_CONF.items():
            session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    """The directory containing the sample raw tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")


@pytest.fixture(scope="session")
def expected(data_dir):
    """Expected results of the reference SQL on the sample tables, keyed by name."""
    return SqlResults(data_dir)


@pytest.fixture(scope="session")
def products(spark, data_dir):
    """The product plan for the sample data, shared so that the product master is built only once."""
    return Scorecard(spark, data_dir).products


@pytest.fixture
def card(spark, data_dir, products, tmp_path):
    """A scorecard over the sample tables with an empty output directory."""
    return Scorecard(
        spark, data_dir, Settings(output_dir=str(tmp_path / "output")), products
    )
