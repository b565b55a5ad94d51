"""Tests for the reports, using small inputs and hand-calculated expected values."""

import hashlib
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import DataFrame

from tallystar.queries.catalog import all_queries
from tests.comparing import assert_rows
from tests.exports import (
    Tables,
    march_datetime,
    make_rows,
    make_shop_export,
    write_export,
)

BACKLOG_HIERARCHY = [
    (1, "Shop", "Product"),
    (10, "Web", "Project", 1),
    (100, "One", "Iteration", 10),
]


@pytest.fixture
def report(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on a current and optional previous export."""
    run_ids = count()

    def run_query(
        name: str, tables: Tables, previous_tables: Tables | None = None
    ) -> DataFrame:
        folder = tmp_path / str(next(run_ids))
        write_export(folder, previous_tables or {}, "_prev", older_layout=True)
        return all_queries()[name](spark, write_export(folder, tables))

    return run_query


def build_source_tables(**overrides) -> Tables:
    users = [(1, "b"), (2, "B"), (3, "a"), (4, "c"), (5, None), (6, "b")]
    tables = {"backlogs": BACKLOG_HIERARCHY, "tracker_users": users, **overrides}
    return {table: make_rows(table, *rows) for table, rows in tables.items()}


def story(story_id: int, state=5, points=None, sprint=100, value=None) -> tuple:
    return story_id, "Story", state, points, value, 10, sprint


def booking(
    entry_id: int,
    minutes,
    timestamp=None,
    *,
    story=None,
    task=None,
    backlog=None,
    user=1
):
    return entry_id, minutes, backlog, story, task, timestamp, user


def test_monthly_hours_are_rounded_after_aggregation_and_match_view_totals(report):
    assert_rows(
        report("project_sprint_month_hours", make_shop_export()),
        [
            (10, "Web", 100, "Sprint 1", 2024, 3, 159, Decimal("2.7"), 24, 2, 2),
            (10, "Web", 100, "Sprint 1", None, None, 0, Decimal("0.0"), 0, 1, 0),
            (-3, "None", -6, "None", 2024, 3, 20, Decimal("0.3"), 20, 1, 1),
            (-3, "None", -6, "None", None, None, 0, Decimal("0.0"), 0, 1, 0),
        ],
    )


def test_top_contributors_break_ties_by_code_point_and_report_share_of_positive_minutes(
    report,
):
    entries = [
        booking(user, 20, march_datetime(31), story=1, user=user)
        for user in range(1, 7)
    ]
    entries += [
        booking(7, 99, None, story=1, user=4),
        booking(8, 5, datetime(2024, 4, 1), story=1, user=4),
        booking(9, -5, datetime(2024, 4, 1), story=1, user=3),
    ]
    assert_rows(
        report(
            "top_contributors",
            build_source_tables(stories=[story(1)], hourentries=entries),
        ),
        [
            (10, 2024, 1, 1, "b", 40, 0.4),
            (10, 2024, 1, 2, "B", 20, 0.2),
            (10, 2024, 1, 3, "a", 20, 0.2),
            (10, 2024, 2, 1, "c", 5, 1.0),
        ],
    )


def test_rollup_covers_two_levels_without_double_counting_cycles(report):
    parents = {101: 100, 7: 8, 8: 7, 9: 9}
    tables = build_source_tables(
        backlogs=[
            *BACKLOG_HIERARCHY,
            *((child, "Odd", None, parent) for child, parent in parents.items()),
        ],
        stories=[story(1), story(2, sprint=999)],
        tasks=[(1, "In story", 0, 0, 0, 7, 1), (2, "Loose", 0, 0, 0, 101)],
        hourentries=[
            booking(1, 1, task=1, story=2),
            booking(2, 2, story=2),
            booking(3, 4, task=2, user=None),
            booking(4, 8, backlog=7),
            booking(5, 16, task=99, story=1, backlog=8),
            booking(6, -32, backlog=9),
            booking(7, 64, backlog=99),
        ],
    )
    assert_rows(
        report("backlog_hours_rollup", tables).drop("backlogtype", "name"),
        [
            (1, 0, 0, 3),
            (10, 2, 0, 7),
            (100, 1, 0, 5),
            (101, 4, 0, 4),
            (7, 8, 8, 24),
            (8, 16, 0, 24),
            (9, -32, -32, -32),
        ],
    )


def test_estimates_are_not_double_counted(report):
    assert_rows(
        report("story_estimate_vs_actual", make_shop_export()),
        [(1, 2, 120, 120, 145, 145, 145 / 120), (2, 0, 0, 0, 20, 20, None)],
    )


def test_label_allocations_sum_to_total_and_ignore_duplicates(report):
    labels = [
        (1, " UI "),
        (1, "ui"),
        (1, "ui"),
        (1, "É,e"),
        (2, "ui"),
        (3, " "),
        (9, "lost"),
    ]
    entries = [booking(n, 30 * n, story=n) for n in (1, 2, 3)]
    tables = build_source_tables(
        stories=map(story, (1, 2, 3, 4)), story_labels=labels, hourentries=entries
    )
    expected = [("ui", 2, 90, 75.0), ("é,e", 1, 30, 15.0), (None, 2, 90, 90.0)]
    assert_rows(report("label_hours", tables), expected)


def test_project_status_treats_zero_points_as_estimated(report):
    stories = [story(1, 5, 3, value=7), story(2, 3, 0), story(3, 1, None, None)]
    stories.append(story(4, 0, 9, value=1))
    tables = build_source_tables(stories=stories, tasks=[(1, "Loose", 0, 0, 0, 100)])
    assert_rows(
        report("project_status", tables),
        [(10, "Web", 4, 1, 1, 1, 1, 12, 3, 8, 7, 0.25)],
    )


def test_cycle_time_percentiles_use_nearest_rank(report):
    last_days = dict(enumerate([1, 2, 2, 5, 9, 20, 30], start=1))
    entries = [booking(n, 1, march_datetime(1), story=n) for n in last_days]
    entries += [
        booking(10 + n, 1, march_datetime(day, 23), story=n)
        for n, day in last_days.items()
    ]
    entries.append(booking(99, -1, march_datetime(31), story=1))
    tables = build_source_tables(
        stories=[*map(story, range(1, 7)), story(7, state=1)], hourentries=entries
    )
    # With six sorted values, p50 is the third value and p85 is the sixth.
    assert_rows(report("story_cycle_time", tables), [(10, 6, 6.5, 2, 20, 20)])


def test_open_stories_carry_over_weeks_without_time_entries(report):
    story_days = [(1, 10), (1, 25), (2, 4), (2, 11), (3, 26)]
    entries = [
        booking(n, 5, march_datetime(day), story=story_id)
        for n, (story_id, day) in enumerate(story_days, start=1)
    ]
    tables = build_source_tables(stories=map(story, (1, 2, 3)), hourentries=entries)
    assert_rows(
        report("weekly_work_in_progress", tables),
        [
            (10, date(2024, 3, 4), 2, 2, 0, 0),
            (10, date(2024, 3, 11), 2, 0, 1, 1),
            (10, date(2024, 3, 18), 1, 0, 0, 1),
            (10, date(2024, 3, 25), 2, 1, 2, 0),
        ],
    )


def test_velocity_uses_three_sprint_moving_average_with_null_dates_last(report):
    start_dates = {
        101: march_datetime(9),
        102: march_datetime(9),
        103: march_datetime(1),
    }
    sprints = [
        (sprint, "S", "Iteration", 10, start) for sprint, start in start_dates.items()
    ]
    stories = [
        story(1, 5, 6, 103),
        story(2, 1, 2, 103),
        story(3, 5, None, 102),
        story(4, 5, 3),
    ]
    tables = build_source_tables(
        backlogs=[*BACKLOG_HIERARCHY, *sprints, (104, "S", "Iteration", 1)],
        stories=stories,
    )
    assert_rows(
        report("sprint_velocity", tables),
        [
            (103, 10, 1, 2, 0, 8, 6, 6.0),
            (101, 10, 2, 0, 0, 0, 0, 3.0),
            (102, 10, 3, 1, 1, 0, 0, 2.0),
            (100, 10, 4, 1, 0, 3, 3, 1.0),
        ],
    )


def test_burndown_covers_every_day_and_includes_pre_sprint_work(report):
    time_spent = [
        (10, march_datetime(1)),
        (20, march_datetime(8)),
        (100, march_datetime(10, 23)),
        (7, march_datetime(11)),
        (7, None),
    ]
    tables = build_source_tables(
        backlogs=[
            (
                100,
                "One",
                "Iteration",
                None,
                march_datetime(8, 17),
                march_datetime(10, 0),
            ),
            (101, "Backwards", "Iteration", None, march_datetime(9), march_datetime(8)),
        ],
        stories=[story(1), story(2, sprint=None)],
        tasks=[
            (1, "a", 60, 0, 0, 101, 1),
            (2, "b", 40, 0, 0, 100, 99),
            (3, "c", 9, 0, 0, 100, 2),
        ],
        hourentries=[
            booking(n, *entry, task=1) for n, entry in enumerate(time_spent, start=1)
        ],
    )
    minutes_by_day = {8: (20, 70), 9: (0, 70), 10: (100, -30)}
    expected = [
        (100, date(2024, 3, day), 100, *minutes)
        for day, minutes in minutes_by_day.items()
    ]
    assert_rows(report("sprint_burndown", tables), expected)


def test_scope_change_reconciles_previous_and_current_points(report):
    backlogs = [*BACKLOG_HIERARCHY, (101, "Two", "Iteration", 10)]
    before = [story(n, 0, points) for n, points in ((1, 1), (2, 2), (3, 4), (4, 8))]
    after = [story(1, 0, 3), story(2, 0, 5, 101), story(3, 0, 4, None), story(5, 0, 16)]
    exports = (
        build_source_tables(backlogs=backlogs, stories=stories)
        for stories in (after, before)
    )
    assert_rows(
        report("sprint_scope_change", *exports),
        [(100, 15, 16, 14, 2, 2, 19), (101, 0, 5, 0, 0, 0, 5)],
    )


def test_restatement_reconciles_previous_and_current_minutes(report):
    before = [
        booking(1, 1, march_datetime(1)),
        booking(2, 2, march_datetime(1)),
        booking(3, 4, march_datetime(1)),
    ]
    after = [
        booking(1, None, march_datetime(9)),
        booking(2, 8, None),
        booking(4, 16, march_datetime(1)),
    ]
    assert_rows(
        report(
            "monthly_restatement",
            build_source_tables(hourentries=after),
            build_source_tables(hourentries=before),
        ),
        [(1, 2024, 3, 7, 16, 4, 0, 2, -1, 16), (1, None, None, 0, 0, 0, 8, 0, 0, 8)],
    )


def test_transition_shares_sum_to_one_per_previous_state(report):
    before = build_source_tables(
        stories=[story(n, 1) for n in (1, 2, 3, 4)], tasks=[(1, "a", 0, 0, 77)]
    )
    after = build_source_tables(
        stories=[story(1), story(2), story(3, 1), story(5, 0)], tasks=[(1, "a")]
    )
    assert_rows(
        report("state_transitions", after, before),
        [
            ("story", "Started", "Done", 2, 0.5),
            ("story", "Started", "Started", 1, 0.25),
            ("story", "Started", None, 1, 0.25),
            ("story", None, "Not started", 1, 1.0),
            ("task", "Unknown", "Unknown", 1, 1.0),
        ],
    )


def test_all_six_stale_fact_causes_account_for_excess_minutes(report):
    def build_export(story_ids: list[int], task_story_ids: list[int | None]) -> Tables:
        task_story_pairs = enumerate(task_story_ids, start=1)
        tasks = [
            (n, "Task", 0, 0, 0, None, story_id)
            for n, story_id in task_story_pairs
            if story_id
        ]
        return build_source_tables(
            stories=map(story, story_ids), tasks=tasks, hourentries=entries
        )

    entries = [booking(n, 2**n, march_datetime(4), task=n) for n in (1, 2, 3, 5, 6)]
    before = build_export([1, 2, 3], [1, 2, 1, 1, 1, 3])
    entries[3:] = [
        booking(4, 16, march_datetime(4), task=4),
        booking(5, 32, march_datetime(4), task=5, user=2),
        booking(6, 64, march_datetime(5), task=6),
    ]
    after = build_export([1, 3], [None, 2, 3, 1, 1, 3])
    stale_df = report("stale_fact_causes", after, before)
    assert_rows(
        stale_df.select("task_id", "effort_spent_minutes", "cause"),
        [
            (1, 2, "task_gone"),
            (2, 4, "story_gone"),
            (3, 8, "task_moved"),
            (4, 0, "first_booking"),
            (5, 32, "user_changed"),
            (6, 64, "entries_changed"),
        ],
    )
    assert_rows(
        report("minutes_reconciliation", after, before),
        [(2024, 3, 126, 6, 230, 110, 0), (None, None, 0, 0, 0, 0, 0)],
    )


def test_legacy_concat_hash_misses_changes_due_to_nulls_and_collisions(report):
    labels = [(n, "ui") for n in (1, 3, 4)]
    before = [story(n, 5, 1, value=23) for n in (1, 2, 3, 4)]
    after = [
        before[0],
        story(3, 5, 12, value=3),
        *(story(n, 5, 2, value=23) for n in (2, 4)),
    ]
    exports = (
        build_source_tables(stories=stories, story_labels=labels)
        for stories in (after, before)
    )
    hashes_df = report("legacy_row_hash", *exports)
    outcomes = ("unchanged", "missed_null", "missed_collision", "detected")
    old_hash = hashlib.md5(b"StoryDone12311100One10Webui").hexdigest()
    assert_rows(
        hashes_df.drop("new_hash"),
        zip((1, 2, 3, 4), (old_hash, None, old_hash, old_hash), outcomes),
    )


def test_weekly_timesheet_spans_year_boundary_and_groups_by_user_name(report):
    entries = [
        booking(1, 90, datetime(2024, 12, 30), story=1),
        booking(2, -15, datetime(2025, 1, 5, 23), story=1, user=6),
        booking(3, -3, datetime(2025, 1, 7), story=1, user=5),
        booking(4, 9, None, story=1),
    ]
    assert_rows(
        report(
            "weekly_timesheet",
            build_source_tables(stories=[story(1)], hourentries=entries),
        ),
        [
            ("b", 10, date(2024, 12, 30), 90, 0, 0, 0, 0, 0, -15, 75, Decimal("1.3")),
            (None, 10, date(2025, 1, 6), 0, -3, 0, 0, 0, 0, 0, -3, Decimal("-0.1")),
        ],
    )


def test_timesheet_gaps_span_weekends_and_require_three_working_days(report):
    day_minutes = [(4, 1), (7, 1), (7, 1), (9, 1), (11, 0), (13, 1)]
    entries = [
        booking(n, minutes, march_datetime(day))
        for n, (day, minutes) in enumerate(day_minutes, start=1)
    ]
    tables = build_source_tables(
        hourentries=[*entries, booking(9, 1, march_datetime(11), user=6)]
    )
    expected_gap = (1, "b", date(2024, 3, 8), date(2024, 3, 12), 3)
    assert_rows(report("timesheet_gaps", tables), [expected_gap])


def test_overlaps_use_latest_preceding_end_and_exclude_adjacent_entries(report):
    entries = [
        *(booking(n, 120, march_datetime(4, 23)) for n in (1, 2)),
        booking(3, 10, march_datetime(4, 23, 30)),
        booking(4, 60, march_datetime(5, 0, 45)),
        booking(5, 5, march_datetime(5, 1, 45)),
        booking(6, 1441, march_datetime(4)),
        booking(7, 60, march_datetime(4, 23), user=2),
    ]
    expected = [(2, 1, 1, 7200), (3, 1, 1, 600), (4, 1, 1, 900)]
    assert_rows(
        report("overlapping_bookings", build_source_tables(hourentries=entries)),
        expected,
    )


def test_hierarchy_conflicts_reports_each_type_and_skips_incomplete_hierarchies(report):
    extra_backlogs = [
        (2, "Other", "Product"),
        (20, "App", "Project", 2),
        (101, "Stray", "Iteration", 1),
    ]
    backlog_sprint_pairs = [(20, 100), (2, 100), (1, 100), (20, 101), (10, None)]
    tables = build_source_tables(
        backlogs=[*BACKLOG_HIERARCHY, *extra_backlogs],
        stories=[
            (n, "Story", 0, 0, 0, *pair)
            for n, pair in enumerate(backlog_sprint_pairs, start=1)
        ],
        tasks=[
            (1, "a", 0, 0, 0, 100, 5),
            (2, "b", 0, 0, 0, 100, 1),
            (3, "c", 0, 0, 0, 100, 99),
        ],
        hourentries=[booking(1, 1, task=2, story=3), booking(2, 1, task=99, story=3)],
    )
    assert_rows(
        report("hierarchy_conflicts", tables),
        [
            ("story_project", 1, 20, 10),
            ("story_product", 2, 2, 1),
            ("task_sprint", 1, 100, None),
            ("entry_story", 1, 3, 1),
        ],
    )


def test_swapping_exports_swaps_inserts_and_deletes(report):
    before = build_source_tables(
        hourentries=[booking(1, 5), booking(2, None), booking(3, 5)]
    )
    after = build_source_tables(
        hourentries=[booking(1, 5), (*booking(2, 0), ""), booking(4, 5)]
    )
    update = (2, "U", "minutesspent,description")
    assert_rows(
        report("classify_changes", after, before),
        [update, (3, "V", None), (4, "I", None)],
    )
    assert_rows(
        report("classify_changes", before, after),
        [update, (3, "I", None), (4, "V", None)],
    )


def test_surrogate_keys_continue_sequence_in_key_order_with_nulls_first(report):
    before = [
        booking(1, 1, march_datetime(4), task=5),
        booking(2, 1, march_datetime(4, 15), task=5),
        booking(3, 1),
    ]
    after = [
        before[0],
        booking(4, 1, march_datetime(4), task=5, user=None),
        booking(5, 1, march_datetime(9), task=2),
    ]
    assert_rows(
        report(
            "assign_surrogate_keys",
            build_source_tables(hourentries=after),
            build_source_tables(hourentries=before),
        ),
        [
            (None, 1, None, 1, 1),
            (5, 1, date(2024, 3, 4), 2, 1),
            (2, 1, date(2024, 3, 9), 3, 2),
            (5, None, date(2024, 3, 4), 4, 2),
        ],
    )
