import pytest

from tallyfold.sources.schemas import REGIONAL_TABLES
from tallyfold.sources.tables import read_tables
from tests.made_up import make_small_regional_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), make_small_regional_tables())


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return read_tables(spark, small_dir, REGIONAL_TABLES)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return read_tables(spark, odd_dir, REGIONAL_TABLES)
