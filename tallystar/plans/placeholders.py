"""Placeholder dimension members, with the ids assigned by loaders that use a descending sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tallystar.operators.joins import lookup, union_all
from tallystar.operators.running import with_group_row_number
from tallystar.plans.repair import RepairedExport
from tallystar.scratch import materialize


def placeholder_members(repaired: RepairedExport) -> DataFrame:
    """Return the ``kind``, ``stable_id``, ``parent_id`` and ``dense_id`` of every placeholder.

    The warehouse uses stable ids, which are derived from the parent alone. Dense ids instead
    decrement in parent order: from -1 for projects, sprints and stories, and from just below the
    smallest source id for tasks. A parent that is itself a placeholder is referenced by dense id.
    """
    # Stable and dense project ids have the same sort order, so one ranking also covers sprints.
    ranked = with_group_row_number(
        materialize(_list_placeholders(repaired)),
        "place",
        ["counter"],
        ["turn", "parent_id"],
    )
    min_task_id = zeroifnull(repaired.export.tasks.agg(F.min("id")).scalar())
    base_id = when(col("counter") == "task", min_task_id).otherwise(0)
    with_dense_id = ranked.withColumn("dense_id", base_id - col("place"))

    projects = ranked.filter("counter = 'project'")
    with_dense_parent = lookup(
        with_dense_id.filter("parent_id < 0"),
        projects,
        "parent_id",
        ["-place AS dense"],
        key="stable_id",
    )
    return union_all(
        [
            with_dense_id.filter("parent_id >= 0"),
            with_dense_parent.withColumn("parent_id", col("dense")),
        ]
    ).select("kind", "stable_id", "parent_id", "dense_id")


def _list_placeholders(repaired: RepairedExport) -> DataFrame:
    def select_members(
        df: DataFrame,
        kind: str,
        sequence_name: str,
        sort_order: int,
        id_col: str,
        parent_col: str,
    ):
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"'{sequence_name}' AS counter",
            f"{sort_order} AS turn",
            f"{id_col} AS stable_id",
            f"{parent_col} AS parent_id",
        )

    unpivot_expr = (
        "stack(2, 'project', project_id, product_id, 'sprint', sprint_id, project_id)"
    )
    backlogs = repaired.placed_stories.selectExpr(
        f"{unpivot_expr} AS (kind, stable_id, parent_id)"
    )
    empty_story_tasks = repaired.empty_story_tasks
    direct_tasks = repaired.direct_hours_tasks
    return union_all(
        [
            backlogs.filter("stable_id < 0")
            .distinct()
            .selectExpr("*", "kind AS counter"),
            select_members(
                repaired.placeholder_stories, "story", "story", 1, "id", "sprint_id"
            ),
            select_members(
                empty_story_tasks, "empty_story_task", "task", 1, "task_id", "story_id"
            ),
            select_members(
                direct_tasks, "direct_hours_task", "task", 2, "task_id", "story_id"
            ),
        ]
    )
