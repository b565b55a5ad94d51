"""Tests comparing each named query with its reference SQL on exports with data quality issues."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql.functions import col, lit

from tallystar.queries.catalog import all_queries
from tests.comparing import assert_matches_sql
from tests.exports import write_dirty_exports, write_export

QUERIES = all_queries()

# Queries with no exact expected result. The adoption, estimate and model tests cover these.
QUERIES_WITHOUT_SQL = {
    "adopt_legacy_warehouse",
    "approx_active_counts",
    "approx_booking_quantiles",
    "booking_audit_sample",
    "unusual_booking_scores",
}

# Columns excluded from the comparison because the reference SQL cannot reproduce their values.
NONDETERMINISTIC_COLUMNS = {
    **dict.fromkeys(("task_dimension", "story_dimension"), ("id", "type1hash")),
    "hours_fact": ("id", "s_id", "t_id"),
    **dict.fromkeys(
        ("refresh_task_dimension", "refresh_story_dimension", "refresh_hours_fact"),
        ("id", "first_id"),
    ),
    **dict.fromkeys(("load_dimension", "upgrade_warehouse_schema"), ("id", "first_id")),
    **dict.fromkeys(
        ("shadow_dimensions", "after_load_hook", "sql_transform_load"), ("id",)
    ),
    **dict.fromkeys(("task_history_versions", "insert_new", "backfill_keys"), ("id",)),
    "vanished_keys": ("id",),
    "predict_task_effort": ("predicted_minutes",),
    "predict_task_overrun": ("risk",),
    "suggest_story_points": ("suggested_points",),
    "forecast_project_minutes": ("forecast_minutes",),
    "cluster_work_patterns": ("pattern",),
}


@pytest.fixture(scope="module")
def dirty_checks(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected checks concurrently, since one query on tiny tables leaves cores idle."""
    folder = write_dirty_exports(tmp_path_factory.mktemp("dirty"), seed=1)
    selected_tests = (
        item for item in request.session.items if "dirty_checks" in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(check_query, spark.newSession(), name, folder)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def check_query(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    excluded_columns = NONDETERMINISTIC_COLUMNS.get(name, ())
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    result_df = query(spark, folder)
    assert_matches_sql(result_df.drop(*excluded_columns), folder, sql)
    if "id" in excluded_columns:
        first_id = col("first_id") if "first_id" in excluded_columns else lit(None)
        assert_valid_surrogate_ids(result_df.select("id", first_id).collect())


def assert_valid_surrogate_ids(id_pairs) -> None:
    ids = [current for current, _ in id_pairs]
    assert len(set(ids)) == len(ids)
    max_initial_id = max((initial for _, initial in id_pairs if initial), default=0)
    assert all(
        current == initial if initial else current > max_initial_id
        for current, initial in id_pairs
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_sql_on_dirty_exports(dirty_checks, name):
    dirty_checks[name].result()


@pytest.mark.parametrize(
    "name", ["refresh_warehouse", "rejected_hours", "story_subtree_effort"]
)
def test_query_matches_sql_on_sample_exports(spark, data_dir, name):
    check_query(spark, name, str(data_dir / "sf0.01"))


@pytest.mark.parametrize(
    "name",
    [
        "refresh_unchanged_rerun",
        "refresh_changed_months",
        "assign_surrogate_keys",
        "story_tree_roots",
        "predict_task_effort",
        "cluster_work_patterns",
    ],
)
def test_query_matches_sql_on_empty_exports(spark, tmp_path, name):
    write_export(tmp_path, {}, "_prev", older_layout=True)
    check_query(spark, name, write_export(tmp_path, {}))
