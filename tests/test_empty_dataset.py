"""Test that every query runs on an empty dataset."""

import pytest

from tests.awkward import write_dataset
from tests.support import collect_rows
from waybill.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    expected = [(0,) * 9] if name == "load_report_counts" else []
    assert collect_rows(QUERIES[name](spark, empty_dir)) == expected
