"""Tests for migrating a legacy warehouse whose placeholder IDs changed between runs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, isnotnull, when
from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.functions.measures import minutes_to_hours
from tallystar.plans.preview import preview_hours_view
from tallystar.queries import exports, loads
from tests.exports import make_shop_export

TODAY = datetime(2024, 4, 3)
STORY_COLUMNS = """ID long, story_id long, story_name string, story_state string, story_points int,
    story_value int, story_points_present boolean, story_value_present boolean, sprint_id long,
    sprint_name string, project_id long, project_name string, label string"""
FACT_COLUMNS = """ID long, run int, s_id long, t_id long, date_day int, user_full_name string,
    original_estimate_minutes int, effort_left_minutes int, effort_spent_minutes int"""


@pytest.fixture
def old_tables(table) -> dict:
    """Return the tables produced by two runs of the legacy loader on the shop export.

    In the first run, placeholder task 9 held story 2's direct hours. In the second, it was reused
    for a since-deleted story with no tasks, and the direct hours moved to task 8.
    """
    stories = table(
        STORY_COLUMNS,
        (
            1,
            1,
            "Login",
            "Started",
            5,
            0,
            True,
            False,
            100,
            "Sprint 1",
            10,
            "Web",
            "auth,ui",
        ),
        (2, 2, "Search", "Unknown", 0, 3, False, True, -1, "None", -1, "None", None),
        (
            3,
            -1,
            "None",
            "Unknown",
            0,
            0,
            False,
            False,
            100,
            "Sprint 1",
            10,
            "Web",
            None,
        ),
        (4, 7, "Deleted", "Done", 0, 0, False, False, -1, "None", -1, "None", None),
        (
            5,
            8,
            "Of a deleted product",
            "Done",
            0,
            0,
            False,
            False,
            -2,
            "None",
            -3,
            "None",
            None,
        ),
    )
    tasks = table(
        "ID long, task_id long, task_name string, task_state string",
        (1, 11, "Form", "Started"),
        (2, 12, "Proofread", "Not started"),
        (3, 13, "Standup", "Done"),
        *((4 + n, 10 - n, "None", "Unknown") for n in range(3)),
    )
    facts = table(
        FACT_COLUMNS,
        (1, 1, 1, 1, 4, "User A", 120, 120, 75),
        (2, 1, 1, 1, 5, "User B", 120, 120, 60),
        (3, 1, 3, 3, 4, "User A", 120, 30, 24),
        (4, 1, 2, 5, 6, "User B", 0, 0, 15),
        (5, 1, 1, 2, None, None, 0, 0, 0),
        (6, 1, 2, 4, None, None, 0, 0, 0),
        (7, 2, 2, 6, 6, "User B", 0, 0, 20),
        (8, 2, 1, 2, None, None, 0, 0, 0),
        (9, 2, 4, 5, None, None, 0, 0, 0),
        (10, 2, 5, 4, None, None, 0, 0, 0),
    )
    facts = facts.withColumns(
        {
            "date_year": when(isnotnull("date_day"), 2024),
            "date_month": when(isnotnull("date_day"), 3),
            "lastUpdated": expr("make_timestamp_ntz(2024, 4, run, 0, 0, 0)"),
            **{
                name.replace("minutes", "hours"): minutes_to_hours(name)
                for name in facts.columns
                if name.endswith("minutes")
            },
        }
    )
    first_load_time = timestamp_ntz_literal(datetime(2024, 4, 1))
    return {
        "di_story": stories.withColumn("lastUpdated", first_load_time),
        "di_task": tasks.withColumn("lastUpdated", first_load_time),
        "di_hourentry": facts.drop("run"),
    }


def test_migrated_warehouse_reflects_export_and_preserves_ids(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    view = loads.adopt_legacy_warehouse(spark, dataset_dir)
    legacy_tables = exports.read_legacy_tables(spark, dataset_dir)
    rows = view.collect()
    id_by_fact_key = {
        tuple(row[name] for name in loads.FACT_KEY): row.id for row in rows
    }
    assert len(rows) == len(id_by_fact_key) == len(set(id_by_fact_key.values()))
    preview_df = preview_hours_view(exports.repair_current_export(spark, dataset_dir))
    assert set(preview_df.collect()) <= {row[:-2] for row in rows}

    facts = (
        legacy_tables["di_hourentry"]
        .join(legacy_tables["di_story"].selectExpr("id AS s_id", "story_id"), "s_id")
        .join(legacy_tables["di_task"].selectExpr("id AS t_id", "task_id"), "t_id")
    )
    min_ids_df = (
        facts.filter("story_id > 0 AND task_id > 0").groupBy(*loads.FACT_KEY).min("id")
    )
    assert {
        row[:-1]: row[-1] for row in min_ids_df.collect()
    }.items() <= id_by_fact_key.items()
