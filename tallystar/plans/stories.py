"""Resolve each story's product, project and sprint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tallystar.operators.conform import (
    concat_values,
    fill_default_with_flag,
    has_column,
)
from tallystar.operators.joins import lookup, semi_join_children
from tallystar.operators.keys import placeholder_id
from tallystar.plans.backlogs import PATH_COLUMNS, filter_complete_sprints
from tallystar.plans.states import UNKNOWN_STATE, decode_state

# Name given to every placeholder member generated for a missing hierarchy level.
PLACEHOLDER_NAME = "None"

STORY_COLUMNS = (
    "id",
    "name",
    "state_id",
    "state",
    "has_points",
    "has_value",
    "story_points",
    "story_value",
    "backlog_id",
    "parent_id",
    "parent_name",
    *PATH_COLUMNS,
    "label",
)

_RESOLVED_STORY_COLUMNS = [
    name for name in STORY_COLUMNS if name not in ("parent_name", "label")
]
_PATH_STRUCT = f"struct({', '.join(PATH_COLUMNS)})"


def resolve_story_hierarchy(stories: DataFrame, paths: DataFrame) -> DataFrame:
    """Decode source stories and resolve their hierarchy, using placeholders for missing levels.

    The source layout (current or legacy) is detected from the schema alone, never from the data.
    """
    resolved = resolve_backlog(fill_missing_points(decode_state(stories)), paths)
    if has_column(stories, "iteration_id"):
        resolved = sprint_from_iteration(resolved, paths)
    else:
        resolved = sprint_from_backlog(resolved)
    filled = add_placeholder_sprints(add_placeholder_projects(fill_ancestors(resolved)))
    return filled.selectExpr(*_RESOLVED_STORY_COLUMNS)


def fill_missing_points(stories: DataFrame) -> DataFrame:
    """Default null story points and value to 0, and flag whether each was present."""
    stories = fill_default_with_flag(
        stories, "storypoints", value="story_points", flag="has_points"
    )
    return fill_default_with_flag(
        stories, "storyvalue", value="story_value", flag="has_value"
    )


def resolve_backlog(stories: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``home``, the hierarchy path of the story's backlog, which can be at any level."""
    return lookup(stories, paths, "backlog_id", [f"{_PATH_STRUCT} AS home"])


def sprint_from_iteration(stories: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``sprint_id``, even if it is a dangling reference, and the sprint's path as ``plan``."""
    joined = lookup(
        stories,
        paths,
        "iteration_id",
        [f"{_PATH_STRUCT} AS plan"],
        spread_nulls_by=["id"],
    )
    sprint_path = expr("IF(plan.sprint_id IS NULL, NULL, plan)")
    return joined.withColumns({"sprint_id": col("iteration_id"), "plan": sprint_path})


def sprint_from_backlog(stories: DataFrame) -> DataFrame:
    """Add ``sprint_id`` and ``plan`` for the legacy layout, where the backlog may be a sprint."""
    sprint_path = expr("IF(home.sprint_id IS NULL, NULL, home)")
    return stories.withColumns(
        {"sprint_id": col("home.sprint_id"), "plan": sprint_path}
    )


def fill_ancestors(stories: DataFrame) -> DataFrame:
    """Resolve the hierarchy bottom-up, preferring inherited ancestors over the story's backlog."""
    project_path = expr("IF(plan.project_id IS NULL, home, plan)")
    product_path = expr(
        "IF(project.product_id IS NULL AND home.project_id IS NULL, home, project)"
    )
    return (
        # A backlog that is itself a sprint is not used to derive the project.
        stories.withColumn("home", expr("IF(home.sprint_id IS NULL, home, NULL)"))
        .withColumn("project", project_path)
        .withColumn("product", product_path)
        .selectExpr(
            "* EXCEPT (home, plan, project, product)",
            "plan.sprint_name",
            "project.project_id",
            "project.project_name",
            "product.product_id",
            "product.product_name",
        )
    )


def add_placeholder_projects(stories: DataFrame) -> DataFrame:
    """Assign stories with a product but no project to that product's placeholder project."""
    return _fill_level_with_placeholder(stories, "project", parent_id="product_id")


def add_placeholder_sprints(stories: DataFrame) -> DataFrame:
    """Assign stories with a project but no sprint to that project's placeholder sprint."""
    return _fill_level_with_placeholder(stories, "sprint", parent_id="project_id")


def attach_parent_name(df: DataFrame, stories: DataFrame) -> DataFrame:
    """Add ``parent_name``, the name of the direct parent story, if there is one."""
    return lookup(
        df, stories, "parent_id", ["name AS parent_name"], spread_nulls_by=["id"]
    )


def concat_labels(labels: DataFrame) -> DataFrame:
    """Concatenate the tags of each ``story_id`` into one sorted, untruncated ``label``."""
    return concat_values(labels, "story_id", "displayname").toDF("story_id", "label")


def attach_labels(stories: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``, which is null for a story without tags."""
    return lookup(stories, concat_labels(labels), "id", ["label"], key="story_id")


def get_placeholder_projects(resolved_stories: DataFrame) -> DataFrame:
    """Return the placeholder projects referenced by resolved stories, in the project schema."""
    placeholder_refs = resolved_stories.filter("project_id < 0")
    return placeholder_refs.selectExpr(
        "project_id AS id", "project_name AS name", "product_id"
    ).distinct()


def get_placeholder_sprints(resolved_stories: DataFrame) -> DataFrame:
    """Return the placeholder sprints referenced by resolved stories, in the sprint schema."""
    placeholder_refs = resolved_stories.filter("sprint_id < 0")
    return placeholder_refs.selectExpr(
        "sprint_id AS id", "sprint_name AS name", "project_id"
    ).distinct()


def sprints_with_orphan_tasks(tasks: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the complete paths of sprints that contain source tasks without a story."""
    return semi_join_children(
        filter_complete_sprints(paths), tasks.filter("story_id IS NULL"), "iteration_id"
    )


def placeholder_stories(tasks: DataFrame, paths: DataFrame) -> DataFrame:
    """Build one placeholder story per sprint with orphan tasks, with no backlog, parent or label."""
    sprints = sprints_with_orphan_tasks(tasks, paths)
    return sprints.withColumn("id", placeholder_id("sprint_id")).selectExpr(
        "id",
        f"'{PLACEHOLDER_NAME}' AS name",
        *UNKNOWN_STATE,
        "false AS has_points",
        "false AS has_value",
        "0 AS story_points",
        "0 AS story_value",
        *PATH_COLUMNS,
    )


def _fill_level_with_placeholder(
    stories: DataFrame, level: str, parent_id: str
) -> DataFrame:
    id_col, name_col = f"{level}_id", f"{level}_name"
    is_missing = expr(f"{id_col} IS NULL AND {parent_id} IS NOT NULL")
    return stories.withColumns(
        {
            id_col: coalesce(id_col, placeholder_id(parent_id)),
            name_col: when(is_missing, PLACEHOLDER_NAME).otherwise(col(name_col)),
        }
    )
