"""Data quality constraints and hierarchy consistency checks for tracker exports."""

from pyspark.sql import DataFrame

from tallystar.operators.checks import ColumnConstraint, ForeignKey, UniqueKey
from tallystar.operators.joins import lookup, union_all
from tallystar.plans.backlogs import PRODUCT, PROJECT, SPRINT, build_backlog_paths
from tallystar.plans.warehouse import DEFAULT_MAX_TEXT_LENGTH
from tallystar.sources.export import TrackerExport

_MINUTES_RANGE = (0, 2**31 - 1)
_IS_PRODUCT, _IS_PROJECT, _IS_SPRINT = (
    f"backlogtype = '{backlog_type}'" for backlog_type in (PRODUCT, PROJECT, SPRINT)
)

COLUMN_LIMITS = (
    ColumnConstraint(
        "backlogs", "name", required=True, max_length=DEFAULT_MAX_TEXT_LENGTH
    ),
    ColumnConstraint(
        "stories", "name", required=True, max_length=DEFAULT_MAX_TEXT_LENGTH
    ),
    ColumnConstraint(
        "story_labels",
        "displayname",
        max_length=DEFAULT_MAX_TEXT_LENGTH,
        row_id="story_id",
        joined_by=",",
    ),
    ColumnConstraint(
        "tasks", "name", required=True, max_length=DEFAULT_MAX_TEXT_LENGTH
    ),
    ColumnConstraint("tasks", "originalestimate", value_range=_MINUTES_RANGE),
    ColumnConstraint("tasks", "effortleft", value_range=_MINUTES_RANGE),
    ColumnConstraint(
        "hourentries", "minutesspent", required=True, value_range=_MINUTES_RANGE
    ),
    ColumnConstraint("tracker_users", "fullname", max_length=DEFAULT_MAX_TEXT_LENGTH),
)

UNIQUE_KEYS = (
    UniqueKey(
        "label", "story_labels", {"key_id": "story_id", "key_text": "displayname"}
    ),
    UniqueKey("user_name", "tracker_users", {"key_text": "fullname"}),
    UniqueKey("backlog_name", "backlogs", {"key_id": "parent_id", "key_text": "name"}),
    UniqueKey("task_name", "tasks", {"key_id": "story_id", "key_text": "name"}),
    *(
        UniqueKey(f"{table}_id", table, {"key_id": "id"})
        for table in ("backlogs", "stories", "tasks", "hourentries", "tracker_users")
    ),
)

FOREIGN_KEYS = (
    ForeignKey(
        "backlogs", "parent_id", "backlogs", where=_IS_PROJECT, parent_where=_IS_PRODUCT
    ),
    ForeignKey(
        "backlogs", "parent_id", "backlogs", where=_IS_SPRINT, parent_where=_IS_PROJECT
    ),
    ForeignKey("stories", "backlog_id", "backlogs"),
    ForeignKey("stories", "iteration_id", "backlogs", parent_where=_IS_SPRINT),
    ForeignKey("stories", "parent_id", "stories"),
    ForeignKey("story_labels", "story_id", "stories"),
    ForeignKey("tasks", "iteration_id", "backlogs", parent_where=_IS_SPRINT),
    ForeignKey("tasks", "story_id", "stories"),
    ForeignKey("hourentries", "backlog_id", "backlogs"),
    ForeignKey("hourentries", "story_id", "stories"),
    ForeignKey("hourentries", "task_id", "tasks"),
    ForeignKey("hourentries", "user_id", "tracker_users"),
)


def hierarchy_conflicts(export: TrackerExport) -> DataFrame:
    """Return rows whose own hierarchy reference is overridden by a different inherited one.

    ``kind`` identifies the mismatch: a story's backlog vs. its sprint's project or product
    ('story_project', 'story_product'), a task's sprint vs. its story's ('task_sprint'), or an
    entry's story vs. its task's ('entry_story'). Dangling foreign keys are not conflicts.
    """
    comparisons = [
        _get_story_hierarchy_ids(export.stories, export.backlogs),
        _get_own_and_inherited_ids(
            "task_sprint", export.tasks, export.stories, "story_id", "iteration_id"
        ),
        _get_own_and_inherited_ids(
            "entry_story", export.entries, export.tasks, "task_id", "story_id"
        ),
    ]
    return union_all(comparisons).filter("NOT own_id <=> inherited_id")


def _get_own_and_inherited_ids(
    kind: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    hierarchy_col: str,
) -> DataFrame:
    assigned_df = child_df.dropna(subset=[hierarchy_col])
    return lookup(
        assigned_df,
        parent_df,
        join_key,
        [f"{hierarchy_col} AS inherited_id"],
        how="inner",
    ).selectExpr(
        f"'{kind}' AS kind",
        "id AS row_id",
        f"{hierarchy_col} AS own_id",
        "inherited_id",
    )


def _get_story_hierarchy_ids(stories: DataFrame, backlogs: DataFrame) -> DataFrame:
    parent_backlogs = backlogs.filter(f"{_IS_PROJECT} OR {_IS_PRODUCT}")
    sprints = build_backlog_paths(backlogs).dropna(subset=["sprint_id"])
    joined_df = lookup(
        stories,
        parent_backlogs,
        "backlog_id",
        [f"{_IS_PROJECT} AS in_project"],
        how="inner",
    )
    joined_df = lookup(
        joined_df, sprints, "iteration_id", ["project_id", "product_id"], how="inner"
    )
    return joined_df.selectExpr(
        "IF(in_project, 'story_project', 'story_product') AS kind",
        "id AS row_id",
        "backlog_id AS own_id",
        "IF(in_project, project_id, product_id) AS inherited_id",
    ).dropna(subset=["inherited_id"])
