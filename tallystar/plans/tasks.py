"""Conform tasks, link them to stories, and build placeholders for missing tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallystar.operators.conform import fill_default_with_flag
from tallystar.operators.joins import lookup, anti_join_children
from tallystar.operators.keys import placeholder_id
from tallystar.plans.backlogs import filter_complete_sprints
from tallystar.plans.states import UNKNOWN_STATE, decode_state
from tallystar.plans.stories import PLACEHOLDER_NAME

TASK_COLUMNS = (
    "task_id",
    "task_name",
    "has_original_estimate",
    "has_effort_left",
    "original_estimate",
    "effort_left",
    "state_id",
    "state",
    "sprint_id",
    "story_id",
)


def empty_story_task_id(story_id_col: str) -> Column:
    """Return the id of the placeholder task that keeps a story without tasks in the hours view."""
    return placeholder_id(story_id_col, slot=0, slots=2)


def direct_hours_task_id(story_id_col: str) -> Column:
    """Return the id of the placeholder task for time booked directly on a story."""
    return placeholder_id(story_id_col, slot=1, slots=2)


def conform_tasks(tasks: DataFrame, paths: DataFrame) -> DataFrame:
    """Conform source tasks to `TASK_COLUMNS`.

    Each task keeps its own sprint. The warehouse takes sprints from stories, so callers that
    need the inherited sprint must apply `inherit_sprint` themselves.
    """
    conformed = default_effort(decode_state(add_placeholder_stories(tasks, paths)))
    renames = {"id": "task_id", "name": "task_name", "iteration_id": "sprint_id"}
    return conformed.withColumnsRenamed(renames).selectExpr(*TASK_COLUMNS)


def default_effort(tasks: DataFrame) -> DataFrame:
    """Default a null estimate to 0 and null effort left to the estimate, adding presence flags."""
    tasks = fill_default_with_flag(
        tasks,
        "originalestimate",
        value="original_estimate",
        flag="has_original_estimate",
    )
    estimate = col("original_estimate")
    return fill_default_with_flag(
        tasks,
        "effortleft",
        value="effort_left",
        flag="has_effort_left",
        default=estimate,
    )


def add_placeholder_stories(tasks: DataFrame, paths: DataFrame) -> DataFrame:
    """Assign orphan tasks to their sprint's placeholder story, if the sprint's path is complete."""
    orphans = tasks.filter("story_id IS NULL")
    assigned = lookup(
        orphans, filter_complete_sprints(paths), "iteration_id", ["sprint_id"]
    )
    assigned = assigned.withColumn("story_id", placeholder_id("sprint_id")).drop(
        "sprint_id"
    )
    return tasks.filter("story_id IS NOT NULL").unionByName(assigned)


def inherit_sprint(tasks: DataFrame, resolved_stories: DataFrame) -> DataFrame:
    """Overwrite each task's sprint with its story's sprint, even a null one, if the story exists."""
    select_exprs = ["struct(sprint_id) AS story"]
    joined = lookup(
        tasks, resolved_stories, "story_id", select_exprs, spread_nulls_by=["task_id"]
    )
    sprint_id = expr("IF(story IS NULL, sprint_id, story.sprint_id)")
    return joined.withColumn("sprint_id", sprint_id).drop("story")


def stories_without_tasks(stories: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the stories that no task references."""
    return anti_join_children(stories, tasks, "story_id")


def empty_story_tasks(stories: DataFrame) -> DataFrame:
    """Build one placeholder task per input story, for use with stories that have no tasks."""
    return _build_placeholder_tasks(stories, empty_story_task_id("id"))


def direct_hours_tasks(stories: DataFrame) -> DataFrame:
    """Build one placeholder task per input story, for time booked directly on the story."""
    return _build_placeholder_tasks(stories, direct_hours_task_id("id"))


def _build_placeholder_tasks(stories: DataFrame, task_id: Column) -> DataFrame:
    return stories.select("id", task_id.alias("task_id")).selectExpr(
        "task_id",
        f"'{PLACEHOLDER_NAME}' AS task_name",
        "false AS has_original_estimate",
        "false AS has_effort_left",
        "0 AS original_estimate",
        "0 AS effort_left",
        *UNKNOWN_STATE,
        "CAST(NULL AS bigint) AS sprint_id",
        "id AS story_id",
    )
