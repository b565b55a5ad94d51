"""Tests comparing sketches, approximate quantiles and the audit sample with exact values."""

from bisect import bisect_left, bisect_right
from math import ceil, sqrt
from statistics import mean

import pytest

from tallystar.queries import reports
from tallystar.queries.reports_sql import EXACT_ACTIVE_COUNTS
from tallystar.reports.activity import estimate_active_counts, daily_activity
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.exports import write_dirty_exports


@pytest.fixture(params=["sample", "dirty"])
def folder(request, data_dir, tmp_path) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_dirty_exports(tmp_path, seed=2)


def test_small_active_counts_are_exact(spark, folder):
    assert_matches_sql(
        reports.approx_active_counts(spark, folder), folder, EXACT_ACTIVE_COUNTS
    )


def test_large_active_counts_are_within_tolerance_and_ignore_duplicates(spark):
    entries_df = spark.range(120_000).selectExpr(
        "id AS task_id",
        "CAST(NULL AS long) AS user_id",
        "DATE '2024-01-31' + int(id % 2) AS date",
    )
    estimates_df = estimate_active_counts(daily_activity(entries_df))
    for row in estimates_df.collect():
        assert row.active_users == 0
        assert abs(row.active_tasks - row.entry_count) < 0.05 * row.entry_count

    duplicated_df = estimate_active_counts(
        daily_activity(entries_df.union(entries_df).repartition(3))
    )
    assert_rows(
        duplicated_df.drop("entry_count"), estimates_df.drop("entry_count").collect()
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    _, groups = run_sql(
        folder,
        """SELECT CASE WHEN task_id > 0 THEN 'task' WHEN story_id > 0 THEN 'story'
                       WHEN backlog_id > 0 THEN 'backlog' ELSE 'none' END,
                  year(date), month(date), list(minutesspent ORDER BY minutesspent)
           FROM hourentries WHERE minutesspent IS NOT NULL GROUP BY ALL""",
    )
    values_by_group = {group[:3]: group[3] for group in groups}
    for row in reports.approx_booking_quantiles(spark, folder).collect():
        values = values_by_group.pop(row[:3])
        assert (row.entry_count, row.max_minutes) == (len(values), values[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 200 + 1
    assert not values_by_group


def test_audit_sample_is_not_biased_by_entry_order(spark, folder):
    _, rows = run_sql(
        folder, "SELECT user_id, list(id ORDER BY id) FROM hourentries GROUP BY 1"
    )
    ids_by_user = dict(rows)
    sample = reports.booking_audit_sample(spark, folder).collect()
    assert len(sample) == sum(
        ceil(len(entry_ids) / 50) for entry_ids in ids_by_user.values()
    )
    relative_ranks = [
        (ids_by_user[row.user_id].index(row.entry_id) + 0.5) / row.group_size
        for row in sample
    ]
    assert abs(mean(relative_ranks) - 0.5) < 1.5 / sqrt(len(sample))
