"""The star schema: two dimensions, the hours fact table, and a denormalized view over them.

The load functions read extract tables from the same store. The caller is responsible for committing.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tallystar.errors import MissingParentError
from tallystar.functions.dates import MONTH_PARTS
from tallystar.operators.checks import (
    ColumnConstraint,
    ForeignKey,
    check_columns,
    check_foreign_keys,
    find_incomplete_rows,
    is_complete,
    require_unique,
)
from tallystar.operators.dimension import (
    Dimension,
    LoadAction,
    LoadCounts,
    load_dimension,
)
from tallystar.operators.joins import lookup
from tallystar.operators.star import Link, Star
from tallystar.parallel import run_in_parallel
from tallystar.plans.hours import (
    DAY_AND_USER,
    MEASURES,
    estimate_num_partitions,
    build_effort_facts_single_shuffle,
)
from tallystar.sources.store import TableStore

TASKS = Dimension("task", ["task_id"])
STORIES = Dimension("story", ["story_id"])
HOURS = Dimension(
    "hourentry", ["s_id", "t_id", *DAY_AND_USER], partition_by=MONTH_PARTS
)
WAREHOUSE_TABLES = (TASKS, STORIES, HOURS)

# Maps each foreign key of the fact table to the dimension whose surrogate key it references.
FACT_FOREIGN_KEYS = {"s_id": STORIES, "t_id": TASKS}
HOURS_STAR = Star(
    HOURS.table,
    [Link(fk_col, parent.table) for fk_col, parent in FACT_FOREIGN_KEYS.items()],
)

# Table of fact rows whose minutes overflow an hours column, leaving that column null.
OVERFLOWING_HOURS = "overflowing_hours"

# Maps each dimension's columns, in table order, to their source columns in the extract table.
TASK_COLUMN_MAPPING = {
    "task_id": "task_id",
    "task_name": "task_name",
    "task_state": "state",
}
STORY_COLUMN_MAPPING = {
    "story_id": "id",
    "story_name": "name",
    "story_state": "state",
    "story_points": "story_points",
    "story_value": "story_value",
    "story_points_present": "has_points",
    "story_value_present": "has_value",
    "sprint_id": "sprint_id",
    "sprint_name": "sprint_name",
    "project_id": "project_id",
    "project_name": "project_name",
    "label": "label",
}
TASK_REQUIRED_COLUMNS = tuple(TASK_COLUMN_MAPPING)
STORY_REQUIRED_COLUMNS = tuple(name for name in STORY_COLUMN_MAPPING if name != "label")

# Longer strings are loaded in full but reported, as downstream varchar columns would truncate them.
DEFAULT_MAX_TEXT_LENGTH = 255


def stage_tasks(tasks: DataFrame) -> DataFrame:
    """Map repaired tasks to the task dimension's columns."""
    return _map_columns(tasks, TASK_COLUMN_MAPPING)


def stage_stories(stories: DataFrame) -> DataFrame:
    """Map repaired stories to the story dimension's columns."""
    return _map_columns(stories, STORY_COLUMN_MAPPING)


def lookup_surrogate_keys(
    tasks: DataFrame,
    keyed_tasks: DataFrame,
    keyed_stories: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``s_id`` and ``t_id`` to repaired tasks, keeping only those loaded along with their story.

    The join on ``task_id`` runs last, with ``num_partitions`` partitions if given, so that a
    downstream join can reuse the partitioning.
    """
    if num_partitions:
        keyed_tasks = keyed_tasks.repartition(num_partitions, "task_id")
    with_story_key = lookup(
        tasks, keyed_stories, "story_id", ["id AS s_id"], key="story_id", how="inner"
    )
    with_both_keys = with_story_key.join(
        keyed_tasks.selectExpr("task_id", "id AS t_id"), "task_id"
    )
    return with_both_keys.select(*tasks.columns, "t_id", "s_id")


def stage_hours(store: TableStore) -> DataFrame:
    """Build this run's fact rows, using only the stories and tasks loaded in this run."""
    hours = store.read("ex_hourentry")
    num_partitions = estimate_num_partitions(hours, hours.count())
    keyed_tasks, keyed_stories = (
        store.read(dimension.staging_table) for dimension in (TASKS, STORIES)
    )
    tasks_with_keys = lookup_surrogate_keys(
        store.read("ex_task"), keyed_tasks, keyed_stories, num_partitions
    )
    return build_effort_facts_single_shuffle(
        hours, tasks_with_keys, list(FACT_FOREIGN_KEYS), num_partitions
    )


def load_tasks(
    store: TableStore,
    load_time: datetime,
    after_load: LoadAction | None = None,
    added: Mapping[str, str] | None = None,
) -> LoadCounts:
    """Upsert ``di_task``, including any columns ``added`` by schema upgrades.

    Tasks without a name are written to ``quarantine_task``.
    """
    staged = _map_columns(
        store.read("ex_task"), {**TASK_COLUMN_MAPPING, **(added or {})}
    )
    dimension = replace(TASKS, after_load=after_load)
    return _validate_and_load(
        store, dimension, staged, TASK_REQUIRED_COLUMNS, load_time
    )


def load_stories(
    store: TableStore,
    load_time: datetime,
    after_load: LoadAction | None = None,
    added: Mapping[str, str] | None = None,
) -> LoadCounts:
    """Upsert ``di_story``, including any columns ``added`` by schema upgrades.

    Stories without a name, sprint or project are written to ``quarantine_story``.
    """
    staged = _map_columns(
        store.read("ex_story"), {**STORY_COLUMN_MAPPING, **(added or {})}
    )
    dimension = replace(STORIES, after_load=after_load)
    return _validate_and_load(
        store, dimension, staged, STORY_REQUIRED_COLUMNS, load_time
    )


def load_hours(
    store: TableStore, load_time: datetime, after_load: LoadAction | None = None
) -> LoadCounts:
    """Upsert ``di_hourentry`` and write `OVERFLOWING_HOURS`. Load both dimensions first."""
    dimension = replace(HOURS, after_load=after_load)
    counts = load_dimension(store, dimension, stage_hours(store), load_time)
    staged_files = store.files(HOURS.staging_table)
    overflow_filter = " OR ".join(
        f"{name} IS NULL" for name in MEASURES if name.endswith("_hours")
    )
    store.put(
        OVERFLOWING_HOURS,
        staged_files.select(staged_files.columns, where=overflow_filter),
    )
    return counts


def check_fact_foreign_keys(
    store: TableStore, partitions: Collection[str] | None = None
) -> None:
    """Raise `MissingParentError` if any fact (in ``partitions``, if given) lacks a dimension row."""
    tables = {
        parent.table: store.read(parent.table) for parent in FACT_FOREIGN_KEYS.values()
    }
    tables[HOURS.table] = store.read(HOURS.table, partitions)
    foreign_keys = [
        ForeignKey(HOURS.table, fk_col, parent.table)
        for fk_col, parent in FACT_FOREIGN_KEYS.items()
    ]
    if violation := check_foreign_keys(tables, foreign_keys).first():
        raise MissingParentError(
            f"Facts point at a missing dimension row: {violation}."
        )


def hours_view(store: TableStore) -> DataFrame:
    """Return all stored facts joined to their story and task, excluding audit columns."""
    return HOURS_STAR.read(store)


def with_natural_ids(facts: DataFrame, store: TableStore) -> DataFrame:
    """Add the natural keys ``story_id`` and ``task_id`` by looking up the facts' surrogate keys."""
    for fk_col, parent in FACT_FOREIGN_KEYS.items():
        facts = lookup(facts, store.read(parent.table), fk_col, parent.keys)
    return facts


def with_surrogate_keys(facts: DataFrame, store: TableStore) -> DataFrame:
    """Add the surrogate keys by looking up the facts' ``story_id`` and ``task_id``."""
    for fk_col, parent in FACT_FOREIGN_KEYS.items():
        (natural_key,) = parent.keys
        facts = lookup(
            facts,
            store.read(parent.table),
            natural_key,
            [f"id AS {fk_col}"],
            key=natural_key,
        )
    return facts


def _map_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{source_expr} AS {name}" for name, source_expr in column_mapping.items())
    )


def _validate_and_load(
    store: TableStore,
    dimension: Dimension,
    staged: DataFrame,
    required_cols: Sequence[str],
    load_time: datetime,
) -> LoadCounts:
    length_constraints = [
        ColumnConstraint(
            dimension.table,
            name,
            max_length=DEFAULT_MAX_TEXT_LENGTH,
            row_id=dimension.keys[0],
        )
        for name, dtype in staged.dtypes
        if dtype == "string"
    ]
    counts, *_ = run_in_parallel(
        store.spark,
        lambda: load_dimension(
            store, dimension, staged.filter(is_complete(required_cols)), load_time
        ),
        lambda: require_unique(staged, dimension.keys, dimension.table),
        lambda: store.replace(
            f"quarantine_{dimension.name}", find_incomplete_rows(staged, required_cols)
        ),
        lambda: store.replace(
            f"long_texts_{dimension.name}",
            check_columns({dimension.table: staged}, length_constraints),
        ),
    )
    return counts
