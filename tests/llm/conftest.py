import pytest


@pytest.fixture(scope="session")
def spark(production_spark):
    """Run all corpus operator tests with codegen enabled."""
    return production_spark
