"""Report hour entries rejected from the fact table, so that no booked time is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallystar.operators.checks import is_complete
from tallystar.operators.joins import lookup, mark_join_candidates
from tallystar.plans.hours import booked_task_id
from tallystar.plans.warehouse import STORY_REQUIRED_COLUMNS, STORY_COLUMN_MAPPING
from tallystar.scratch import materialize

REJECTED_HOURS = "rejected_hours"


def validate_tasks(tasks: DataFrame, stories: DataFrame) -> DataFrame:
    """Add ``task_problem``: the reason a task's hours cannot be loaded, or null if it is valid.

    ``tasks`` and ``stories`` are the repaired tables, including placeholders.
    """
    is_valid_story = is_complete(
        STORY_COLUMN_MAPPING[name] for name in STORY_REQUIRED_COLUMNS
    )
    stories = stories.withColumn("story_loads", is_valid_story)
    problem_expr = """CASE WHEN task_name IS NULL THEN 'task_quarantined'
                      WHEN story_loads IS NULL THEN 'no_story'
                      WHEN NOT story_loads THEN 'story_quarantined' END AS task_problem"""
    joined = lookup(
        tasks, stories, "story_id", ["story_loads"], spread_nulls_by=["task_id"]
    )
    return joined.selectExpr("* EXCEPT (story_loads)", problem_expr)


def get_rejected_entries(
    entries: DataFrame, users: DataFrame, validated_tasks: DataFrame
) -> DataFrame:
    """Return entries excluded from the facts, with all columns and the first matching ``reason``.

    ``validated_tasks`` is the output of `validate_tasks`. Unusual minute values and missing dates
    do not cause rejection. The reasons are:

    - ``unknown_user``: the user is null or does not exist.
    - ``no_target`` and ``backlog_only``: the entry has no target, or only a backlog.
    - ``unknown_task`` and ``task_quarantined``: the task does not exist, or has no name.
    - ``no_story`` and ``story_quarantined``: no story is found, or the story cannot be loaded.
    """
    reason_expr = """CASE WHEN has_user IS NULL THEN 'unknown_user'
                     WHEN has_task THEN task_problem
                     WHEN task_id IS NOT NULL THEN 'unknown_task'
                     WHEN story_id IS NOT NULL THEN 'no_story'
                     WHEN backlog_id IS NOT NULL THEN 'backlog_only'
                     ELSE 'no_target' END AS reason"""
    # Descriptions can be long, so drop them for the user and task joins and rejoin them by id last.
    enriched = entries.drop("description")
    invalid_tasks = _find_invalid_tasks(entries, validated_tasks)
    validation_cols = ["task_missing", "task_problem"]
    enriched = lookup(
        enriched, users, "user_id", ["true AS has_user"], spread_nulls_by=["id"]
    )
    enriched = lookup(
        enriched,
        invalid_tasks,
        booked_task_id(),
        validation_cols,
        key="task_id",
        spread_nulls_by=["id"],
    )
    enriched = enriched.withColumn(
        "has_task", booked_task_id().isNotNull() & isnull("task_missing")
    )
    rejected = enriched.selectExpr("*", reason_expr).filter("reason IS NOT NULL")
    if "description" in entries.columns:
        descriptions = _get_reject_candidates(entries, users, invalid_tasks).filter(
            "description IS NOT NULL"
        )
        rejected = lookup(rejected, descriptions, "id", ["description"])
    return rejected.select(*entries.columns, "reason")


def _get_reject_candidates(
    entries: DataFrame, users: DataFrame, invalid_tasks: DataFrame
) -> DataFrame:
    """Return all rejected entries, with few false positives, without shuffling the entries."""
    user_ids = entries.select("user_id").distinct()
    unknown_users = user_ids.join(
        users.selectExpr("id AS user_id"), "user_id", "left_anti"
    )
    flagged = mark_join_candidates(
        entries, unknown_users, "user_id", "odd_user", key="user_id"
    )
    flagged = mark_join_candidates(
        flagged, invalid_tasks, booked_task_id(), "odd_task", key="task_id"
    )
    return flagged.filter(col("odd_user") | col("odd_task") | booked_task_id().isNull())


def _find_invalid_tasks(entries: DataFrame, validated_tasks: DataFrame) -> DataFrame:
    """Return the booked tasks that are missing, duplicated, or have a ``task_problem``.

    The result is materialized so that Spark knows its size and can broadcast it when it is small,
    which avoids shuffling the entries.
    """
    booked_task_ids = (
        entries.select(booked_task_id().alias("task_id")).dropna().distinct()
    )
    known_tasks = validated_tasks.selectExpr("task_id", "task_problem", "true AS known")
    task_status = booked_task_ids.join(known_tasks, "task_id", "left").selectExpr(
        "task_id",
        "task_problem",
        "IF(known, NULL, true) AS task_missing",
        "count(*) OVER (PARTITION BY task_id) AS copies",
    )
    return materialize(
        task_status.filter("task_missing OR task_problem IS NOT NULL OR copies > 1")
    )
