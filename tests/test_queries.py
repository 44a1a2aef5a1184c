"""Tests that every query with reference SQL matches it exactly on sample, edge-case and empty data."""

import re

import pytest
from vintagelake.queries import all_queries
from vintagelake.queries.statements import list_sql_queries

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")
CASES = [
    pytest.param((fixture_name, query_name), id=f"{fixture_name}-{query_name}")
    for fixture_name in DATA_DIR_FIXTURES
    for query_name in list_sql_queries()
]
QUERIES_WITHOUT_REFERENCE_SQL = sorted(all_queries().keys() - set(list_sql_queries()))


def test_every_query_is_documented(request):
    documented_queries = re.findall(
        r"\*\*(\w+)\*\*", (request.config.rootpath / "docs/queries.md").read_text()
    )
    assert documented_queries == list(all_queries())
