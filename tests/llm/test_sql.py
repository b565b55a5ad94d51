"""Tests that corpus queries match their SQL equivalents, where one exists."""

import pytest

from tallystar.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["mixed_corpus", "backoff_scores", "near_duplicate_groups"]
)
def test_query_matches_sql(spark, data_dir, name):
    dataset_dir = str(data_dir / "sf0.001")
    sql = getattr(queries_sql, name.upper())
    assert_matches_sql(getattr(queries, name)(spark, dataset_dir), dataset_dir, sql)
