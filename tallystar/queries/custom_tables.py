"""Queries that apply the generic loader and view builder to user-defined tables of tracker data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from tallystar.operators import dimension, keys
from tallystar.operators.diff import list_changes
from tallystar.operators.dimension import Dimension
from tallystar.operators.history import VersionedTable, load_scd2
from tallystar.operators.hooks import flag_vanished, keep_stored
from tallystar.operators.joins import lookup
from tallystar.operators.sql_steps import sql_transform
from tallystar.operators.star import Link, Star, StarKey, publish_view, star_join
from tallystar.parallel import run_in_parallel
from tallystar.queries.exports import (
    CURRENT_EXPORT_TIME,
    NEXT_DAY_TIME,
    read_current_export,
    in_order,
    create_store,
    read_previous_export,
)
from tallystar.queries.loads import LOAD_TRACE, with_initial_id
from tallystar.scratch import materialize
from tallystar.sources.export import TrackerExport

SPRINT_DIMENSION_STEPS = {
    "sprints": """
        SELECT id, name, parent_id FROM backlogs WHERE backlogtype = 'Iteration'
    """,
    "sprint_totals": """
        SELECT sprints.id, story_count, total_points
        FROM sprints
        JOIN (SELECT iteration_id, count(*) AS story_count, sum(storypoints) AS total_points
              FROM stories GROUP BY iteration_id) ON iteration_id = sprints.id
    """,
    "sprint_rows": """
        SELECT sprints.id AS sprint_id, sprints.name AS sprint_name,
               projects.id AS project_id, projects.name AS project_name,
               coalesce(story_count, 0) AS story_count, coalesce(total_points, 0) AS total_points
        FROM sprints
        LEFT JOIN sprint_totals ON sprint_totals.id = sprints.id
        LEFT JOIN backlogs projects
               ON projects.id = sprints.parent_id AND projects.backlogtype = 'Project'
    """,
}


def load_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load time per user and task from both exports into a table with a nullable composite key."""
    table = Dimension("user_task", ["user_id", "task_id"])
    store = create_store(spark)
    snapshots = []
    for export, load_time in in_order(spark, folder):
        staged = export.entries.groupBy(*table.keys).agg(
            F.sum("minutesspent").alias("spent_minutes"),
            F.max("date").alias("last_date"),
        )
        dimension.load_dimension(store, table, staged, load_time)
        store.commit()
        snapshots.append(store.read(table.table))
    loaded = with_initial_id(
        dimension.read_with_outcome(store, table), snapshots[0], table.keys
    )
    return loaded.select(*staged.columns, *LOAD_TRACE)


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List inserted, updated and deleted entries with their changed columns, as a dry run."""
    changes = list_changes(
        read_previous_export(spark, folder).entries,
        read_current_export(spark, folder).entries,
        ["id"],
    )
    return changes.withColumnRenamed("id", "entry_id")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys per task, user and day, incrementally across exports."""
    table_name = "work_day_keys"
    key_cols = ["task_id", "user_id", "work_day"]
    store = create_store(spark)
    for run_no, (export, _) in enumerate(in_order(spark, folder), start=1):
        entries = export.entries.withColumn("work_day", to_date("date"))
        new_keys = keys.assign_surrogate_keys(entries, store.get(table_name), key_cols)
        store.append(table_name, new_keys.withColumn("run_no", lit(run_no)))
        store.commit()
    return store.read(table_name)


def shadow_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load a story dimension from both exports and join it to its two role-playing copies."""
    table = Dimension("story", ["story_id"], shadows=["parent", "booked"])
    store = create_store(spark)
    for export, load_time in in_order(spark, folder):
        staged = export.stories.selectExpr("id AS story_id", "name", "state")
        dimension.load_dimension(store, table, staged, load_time)
        store.commit()
    joined = store.read(table.table).select("story_id", *dimension.AUDIT_COLUMNS)
    for role in table.shadows:
        joined = joined.join(store.read(f"di_{role}"), list(dimension.AUDIT_COLUMNS))
    role_cols = joined.drop("story_id", *dimension.AUDIT_COLUMNS).columns
    return joined.select("story_id", "id", *role_cols, "lastupdated")


def after_match_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Load tasks with a hook that ignores null estimates and whitespace-only name changes."""
    hook = keep_stored(if_null=["originalestimate"], if_respaced=["name"])
    table = Dimension("task", ["task_id"], after_match=hook)
    store = create_store(spark)
    for export, load_time in in_order(spark, folder):
        staged = export.tasks.selectExpr("id AS task_id", "name", "originalestimate")
        dimension.load_dimension(store, table, staged, load_time)
        store.commit()
    values_struct = "struct(name, originalestimate)"
    loaded = store.read(table.staging_table)
    return lookup(
        loaded, staged, "task_id", [f"{values_struct} AS offered"], key="task_id"
    ).selectExpr(*staged.columns, f"{values_struct} <> offered AS adjusted", "action")


def after_load_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-delete and restore tasks by loading both exports, then reloading the previous one."""
    table = Dimension("task", ["task_id"], after_load=flag_vanished)
    store = create_store(spark)
    for export, load_time in (
        *in_order(spark, folder),
        (read_previous_export(spark, folder), NEXT_DAY_TIME),
    ):
        staged = export.tasks.selectExpr("id AS task_id", "name", "state")
        dimension.load_dimension(store, table, staged, load_time)
        store.commit()
    return store.read(table.table).select(
        "task_id", "id", "name", "state", "lastupdated", "deleted_at", "times_vanished"
    )


def sql_transform_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the sprint dimension defined by `SPRINT_DIMENSION_STEPS`."""
    table = Dimension("sprint", ["sprint_id"])
    store = create_store(spark)
    export = read_current_export(spark, folder)
    inputs = {"backlogs": export.backlogs, "stories": export.stories}
    staged = sql_transform(spark, SPRINT_DIMENSION_STEPS, inputs)
    dimension.load_dimension(store, table, staged, CURRENT_EXPORT_TIME)
    store.commit()
    return store.read(table.table).drop("type1hash")


def star_join_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized view of stories, joining backlogs twice as a role-playing dimension."""
    export = read_current_export(spark, folder)
    roles = [
        StarKey("backlog_id", export.backlogs, prefix="backlog_"),
        StarKey("iteration_id", export.backlogs, prefix="sprint_"),
    ]
    excluded_cols = ("description", "parent_id", "startdate", "enddate")
    return publish_view(star_join(export.stories, roles, excluded_cols), "v_stories")


def declared_star_lasting_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a star view of bookings, people and stories to the catalog; read it in a new session."""
    people = Dimension("person", ["user_id"])
    stories = Dimension("story", ["story_id"])
    bookings = Dimension("booking", ["entry_id"])
    store = create_store(spark)
    roles = {"worker": people, "booked": stories, "parent": stories}
    links = [
        Link(f"{role}_ref", dim.table, prefix=f"{role}_") for role, dim in roles.items()
    ]

    for export, load_time in in_order(spark, folder):
        load = partial(dimension.load_dimension, store, load_time=load_time)
        run_in_parallel(
            spark,
            partial(load, people, export.users.selectExpr("id AS user_id", "fullname")),
            partial(
                load,
                stories,
                export.stories.selectExpr("id AS story_id", "name", "state"),
            ),
        )
        staged_dims = (store.read(dim.staging_table) for dim in (people, stories))
        load(bookings, _build_keyed_bookings(export, *staged_dims))
        store.commit()
        Star(bookings.table, links).publish_in_catalog(store, "v_bookings")
    return spark.newSession().table("v_bookings")


def task_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load task history, tracking story and state as SCD Type 2 and name as SCD Type 1."""
    table = VersionedTable("task_history", ["task_id"], versioned=["story_id", "state"])
    store = create_store(spark)
    for export, load_time in in_order(spark, folder):
        staged = export.tasks.selectExpr("id AS task_id", "story_id", "state", "name")
        load_scd2(store, table, staged, load_time)
        store.commit()
    return store.read(table.name).select(
        "id", "task_id", "valid_from", "valid_to", "story_id", "state", "name"
    )


def _build_keyed_bookings(
    export: TrackerExport, people: DataFrame, stories: DataFrame
) -> DataFrame:
    """Return the entries with the surrogate keys of their user, story and parent story."""
    salted_lookup = partial(lookup, spread_nulls_by=["id"])
    story_refs = lookup(
        export.stories, stories, "id", ["id AS booked_ref"], key="story_id"
    )
    story_refs = salted_lookup(
        story_refs, stories, "parent_id", ["id AS parent_ref"], key="story_id"
    )
    ref_cols = ["booked_ref", "parent_ref"]
    story_refs = materialize(story_refs.select("id", *ref_cols))
    # Add the story keys to tasks first, so one join covers both task-level and story-level entries.
    task_refs = lookup(export.tasks, story_refs, "story_id", ref_cols, how="inner")
    targets = task_refs.selectExpr("'task' AS level", "id AS target", *ref_cols).union(
        story_refs.selectExpr("'story'", "id", *ref_cols)
    )
    entries = export.entries.selectExpr(
        "*",
        "nvl2(task_id, 'task', nvl2(story_id, 'story', 'none')) AS level",
        "coalesce(task_id, story_id, id) AS target",
    ).join(targets, ["level", "target"], "left")
    return salted_lookup(
        entries, people, "user_id", ["id AS worker_ref"], key="user_id"
    ).selectExpr(
        "id AS entry_id",
        "minutesspent",
        "date",
        "worker_ref",
        "booked_ref",
        "parent_ref",
    )
