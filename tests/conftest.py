from uuid import uuid4

import pytest

from shelfward.scale.scratch import settings
from shelfward.sources.catalog import create_database
from shelfward.sources.findings_table import FindingsTable
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_CONFIG, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONFIG):
        yield


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    create_database(spark, name, str(tmp_path / "tables"))
    return name


@pytest.fixture
def findings(spark, database):
    findings_table = FindingsTable(spark, database)
    findings_table.create()
    return findings_table
