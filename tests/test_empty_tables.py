"""Tests that jobs handle empty input tables."""

import pytest

from boxtally.jobs import JOBS
from tests.tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"export_table_schemas"}))
def test_empty_input_produces_empty_output(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
