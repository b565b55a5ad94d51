"""Queries that expose individual pipeline steps, for tracing where a row's values come from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.functions import dates, hashing, measures
from tallystar.operators import conform, dimension, keys, merge
from tallystar.operators.checks import is_complete
from tallystar.operators.joins import lookup
from tallystar.plans import hours, states, stories, tasks, warehouse
from tallystar.plans.backlogs import PATH_COLUMNS
from tallystar.plans.preview import preview_hours_view, preview_stories
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import TASKS
from tallystar.queries.exports import (
    PREVIOUS_EXPORT_TIME,
    read_current_export,
    in_order,
    create_store,
    create_target_folder,
    read_previous_export,
    repair_current_export,
)
from tallystar.queries.loads import FACT_KEY
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore

_BOOKKEEPING = (*dimension.AUDIT_COLUMNS, "action")


def optional_column(spark: SparkSession, folder: str) -> DataFrame:
    """Add the sprint column that is missing from the previous export's story schema."""
    return conform.add_column_if_missing(
        read_previous_export(spark, folder).stories, "iteration_id", "bigint"
    )


def default_with_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null story points and values with 0, and flag whether each was present."""
    stories_df = stories.fill_missing_points(read_current_export(spark, folder).stories)
    return stories_df.select(
        "id", "has_points", "has_value", "story_points", "story_value"
    )


def decode_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's normalized state code and state name."""
    return states.decode_state(read_current_export(spark, folder).stories).select(
        "id", "state_id", "state"
    )


def concat_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sort and concatenate the labels for each story ID into a single string."""
    return stories.concat_labels(read_current_export(spark, folder).labels)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story with its concatenated labels, or null if it has none."""
    export = read_current_export(spark, folder)
    return stories.attach_labels(export.stories.select("id", "name"), export.labels)


def attach_parent_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story with the name of its parent story."""
    stories_df = read_current_export(spark, folder).stories
    return stories.attach_parent_name(stories_df.select("id", "parent_id"), stories_df)


def resolve_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each story's backlog path, whether the backlog is a product, project or sprint."""
    repaired = repair_current_export(spark, folder)
    return stories.resolve_backlog(repaired.export.stories, repaired.paths).select(
        "id", "home.*"
    )


def sprint_from_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each story's sprint using the current story schema."""
    repaired = repair_current_export(spark, folder)
    with_sprint_df = stories.sprint_from_iteration(
        repaired.export.stories, repaired.paths
    )
    return with_sprint_df.select("id", "sprint_id", "plan.sprint_name")


def sprint_from_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each story's sprint using the previous export's legacy schema."""
    repaired = RepairedExport(read_previous_export(spark, folder))
    with_backlog_df = stories.resolve_backlog(repaired.export.stories, repaired.paths)
    return stories.sprint_from_backlog(with_backlog_df).select(
        "id", "sprint_id", "plan.sprint_name"
    )


def fill_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's backlog path before placeholders are added."""
    repaired = repair_current_export(spark, folder)
    with_backlog_df = stories.resolve_backlog(repaired.export.stories, repaired.paths)
    with_sprint_df = stories.sprint_from_iteration(with_backlog_df, repaired.paths)
    return stories.fill_ancestors(with_sprint_df).select("id", *PATH_COLUMNS)


def add_placeholder_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder projects for products that have stories without a project."""
    return stories.get_placeholder_projects(
        repair_current_export(spark, folder).placed_stories
    )


def add_placeholder_sprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder sprints for projects that have stories without a sprint."""
    return stories.get_placeholder_sprints(
        repair_current_export(spark, folder).placed_stories
    )


def map_unknown_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's raw and normalized state codes."""
    state_code = conform.map_unknown_code("state", states.STATE_NAMES, states.UNKNOWN)
    return read_current_export(spark, folder).tasks.select(
        "id", "state", state_code.alias("state_id")
    )


def default_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null task estimates and remaining effort, and flag whether each was present."""
    return tasks.default_effort(read_current_export(spark, folder).tasks).select(
        "id",
        "has_original_estimate",
        "has_effort_left",
        "original_estimate",
        "effort_left",
    )


def sprints_with_orphan_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backlog paths of sprints that need a placeholder story."""
    repaired = repair_current_export(spark, folder)
    return stories.sprints_with_orphan_tasks(
        repaired.export.tasks, repaired.paths
    ).drop("id")


def add_placeholder_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's story ID, using the sprint's placeholder story for orphan tasks."""
    repaired = repair_current_export(spark, folder)
    with_story_df = tasks.add_placeholder_stories(repaired.export.tasks, repaired.paths)
    return with_story_df.select("id", "iteration_id", "story_id")


def inherit_sprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's original and resolved sprint IDs."""
    repaired = repair_current_export(spark, folder)
    tasks_df = repaired.source_tasks.withColumn("own_sprint_id", col("sprint_id"))
    resolved_df = tasks.inherit_sprint(tasks_df, repaired.placed_stories)
    return resolved_df.select("task_id", "own_sprint_id", "sprint_id")


def stories_without_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories that are not referenced by any task."""
    export = read_current_export(spark, folder)
    return tasks.stories_without_tasks(export.stories, export.tasks).select(
        "id", "name"
    )


def add_tasks_for_empty_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder tasks for stories that have no tasks."""
    repaired = repair_current_export(spark, folder)
    return tasks.inherit_sprint(repaired.empty_story_tasks, repaired.placed_stories)


def attach_user(spark: SparkSession, folder: str) -> DataFrame:
    """Join user names to time entries, dropping entries without a matching user."""
    export = read_current_export(spark, folder)
    return hours.join_users(export.entries.select("id", "user_id"), export.users)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year, month and day of each time entry."""
    return read_current_export(spark, folder).entries.select(
        "id", *dates.date_parts("date")
    )


def minutes_to_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each time entry's minutes to hours, rounded to one decimal place."""
    hours_col = measures.minutes_to_hours("minutesspent").alias("hours")
    return read_current_export(spark, folder).entries.select(
        "id", "minutesspent", hours_col
    )


def daily_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate minutes and entry counts by direct booking target, day and user name."""
    export = read_current_export(spark, folder)
    return hours.daily_minutes(hours.join_users(export.entries, export.users))


def inherit_story(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals with the task and story they are attributed to."""
    repaired = repair_current_export(spark, folder)
    return hours.join_task_story(repaired.daily_minutes, repaired.possible_tasks)


def stories_with_direct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories on which a known user booked time directly, without a task."""
    export = read_current_export(spark, folder)
    entries_df = hours.join_users(export.entries, export.users)
    return hours.stories_with_direct_hours(export.stories, entries_df).select(
        "id", "name"
    )


def add_tasks_for_direct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder tasks for time booked directly on a story."""
    repaired = repair_current_export(spark, folder)
    return tasks.inherit_sprint(repaired.direct_hours_tasks, repaired.placed_stories)


def tasks_without_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks, including placeholders, with no time entries from a known user."""
    repaired = repair_current_export(spark, folder)
    unbooked_tasks_df = hours.tasks_without_hours(
        repaired.listed_tasks, repaired.known_entries
    )
    return unbooked_tasks_df.select("task_id", "task_name", "story_id")


def zero_fill_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-hour rows that keep tasks without booked time in the hours view."""
    return hours.build_zero_hour_rows(tasks_without_hours(spark, folder))


def stage_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged task dimension rows before validation."""
    return warehouse.stage_tasks(repair_current_export(spark, folder).all_tasks)


def stage_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged story dimension rows before validation."""
    return warehouse.stage_stories(repair_current_export(spark, folder).all_stories)


def lookup_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up sequentially assigned story and task surrogate keys for tasks that can have facts."""
    repaired = repair_current_export(spark, folder)
    valid_tasks_df = warehouse.stage_tasks(repaired.all_tasks).filter(
        is_complete(warehouse.TASK_REQUIRED_COLUMNS)
    )
    with_keys_df = warehouse.lookup_surrogate_keys(
        repaired.possible_tasks,
        keys.assign_surrogate_keys(valid_tasks_df, None, ["task_id"]),
        keys.assign_surrogate_keys(preview_stories(repaired), None, ["story_id"]),
    )
    return with_keys_df.select("story_id", "task_id", "s_id", "t_id")


def effort_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return effort measures per story, task, day and user name, using natural keys."""
    return preview_hours_view(repair_current_export(spark, folder)).select(
        *FACT_KEY, *hours.MEASURES
    )


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each task's estimate, remaining effort and state in both change detection modes."""
    tasks_df = read_current_export(spark, folder).tasks
    fields = [
        tasks_df.schema[name] for name in ("originalestimate", "effortleft", "state")
    ]
    return tasks_df.select(
        "id",
        *(
            hashing.row_hash(fields, mode).alias(f"{mode}_hash")
            for mode in ("safe", "concat")
        ),
    )


def match_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match current tasks by natural key to the dimension rows loaded from the previous export."""
    store = create_store(spark)
    dimension.load_dimension(
        store,
        TASKS,
        _select_task_columns(read_previous_export(spark, folder)),
        PREVIOUS_EXPORT_TIME,
    )
    staged_df = _select_task_columns(read_current_export(spark, folder))
    return merge.match_natural_keys(
        staged_df, store.read(TASKS.table), TASKS.keys
    ).selectExpr(
        "task_id",
        "_is_staged AS is_staged",
        "task_name",
        "_stored IS NOT NULL AS is_stored",
        "_stored.task_name AS stored_name",
    )


def insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks inserted by the second of two loads, with their new surrogate keys."""
    return (
        backfill_keys(spark, folder)
        .filter(col("action") == merge.INSERT)
        .drop("action")
    )


def overwrite_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks updated by the second load, with their previous name and state."""
    first_store, second_store = _load_tasks_twice(spark, folder)
    updated_df = second_store.read(TASKS.staging_table).filter(
        col("action") == merge.UPDATE
    )
    old_columns = ["task_name AS old_name", "task_state AS old_state"]
    return lookup(updated_df, first_store.read(TASKS.table), "id", old_columns).drop(
        *_BOOKKEEPING
    )


def stamp_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task with the timestamp of the load that last wrote it."""
    _, store = _load_tasks_twice(spark, folder)
    return store.read(TASKS.table).select("task_id", "lastupdated")


def backfill_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second load's staged rows, both existing and new, with their surrogate keys."""
    _, store = _load_tasks_twice(spark, folder)
    return store.read(TASKS.staging_table).drop("type1hash", "lastupdated")


def vanished_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored tasks that are missing from the second load's source."""
    _, store = _load_tasks_twice(spark, folder)
    return store.read(TASKS.vanished_table).drop("type1hash", "lastupdated")


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks table after a full refresh from each export in order."""
    store = create_store(spark)
    for export, _ in in_order(spark, folder):
        store.replace("tasks", export.tasks)
        store.commit()
    return store.read("tasks")


def _select_task_columns(export: TrackerExport) -> DataFrame:
    return export.tasks.select("id", "name", states.state_name("state")).toDF(
        *warehouse.TASK_COLUMN_MAPPING
    )


def _load_tasks_twice(spark: SparkSession, folder: str) -> list[TableStore]:
    """Load source tasks from both exports in order and return the store as of each load."""
    target_folder = create_target_folder(spark)
    stores = []
    for export, load_time in in_order(spark, folder):
        store = TableStore(spark, target_folder)
        dimension.load_dimension(store, TASKS, _select_task_columns(export), load_time)
        store.commit()
        stores.append(store)
    return stores
