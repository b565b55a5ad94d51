"""Write the extract tables: the export, repaired so every hour entry has a full hierarchy path.

Each function replaces the tables of its own level and all parent levels, because a level adds the
placeholders it needs to its parent level. The caller is responsible for committing.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallystar.operators.joins import union_all
from tallystar.parallel import run_in_parallel
from tallystar.plans import backlogs, hours
from tallystar.plans.repair import RepairedExport
from tallystar.plans.states import build_state_lookup
from tallystar.plans.stories import (
    STORY_COLUMNS,
    attach_parent_name,
    get_placeholder_projects,
    get_placeholder_sprints,
)
from tallystar.plans.tasks import direct_hours_tasks, inherit_sprint
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore


def extract_backlogs(store: TableStore, export: TrackerExport) -> None:
    """Replace ``ex_product``, ``ex_project`` and ``ex_sprint``."""
    _replace_tables(store, _build_backlog_tables(export))


def extract_stories(store: TableStore, repaired: RepairedExport) -> None:
    """Replace ``ex_state``, ``ex_story`` and the backlog tables, adding placeholder backlogs."""
    _write_members(store, repaired, repaired.source_stories)


def extract_tasks(store: TableStore, repaired: RepairedExport) -> None:
    """Replace ``ex_task`` and its parent tables, adding placeholder stories."""
    _write_members(store, repaired, repaired.all_stories, repaired.listed_tasks)


def extract_members(store: TableStore, repaired: RepairedExport) -> None:
    """Extract all members of both dimensions, including tasks for time booked directly on a story."""
    _write_members(store, repaired, repaired.all_stories, repaired.all_tasks)


def extract_hours(store: TableStore, repaired: RepairedExport) -> None:
    """Replace ``ex_hourentry`` and its parent tables. Entries are aggregated once and reused."""
    export = repaired.export
    totals = hours.daily_minutes_with_story(
        export.entries, export.users, repaired.possible_tasks
    )
    _replace_tables(
        store,
        {"ex_hourentry": totals, **_build_story_tables(export, repaired.all_stories)},
    )

    stored_hours = store.read("ex_hourentry")
    direct_tasks = direct_hours_tasks(
        hours.stories_with_direct_hours(export.stories, stored_hours)
    )
    zero_hour_tasks = hours.tasks_without_hours(repaired.listed_tasks, stored_hours)
    run_in_parallel(
        store.spark,
        partial(
            _write_backlogs_and_tasks,
            store,
            export,
            union_all([repaired.listed_tasks, direct_tasks]),
        ),
        partial(
            store.append, "ex_hourentry", hours.build_zero_hour_rows(zero_hour_tasks)
        ),
    )


def _build_backlog_tables(export: TrackerExport) -> dict[str, DataFrame]:
    return {
        "ex_product": backlogs.select_products(export.backlogs),
        "ex_project": backlogs.select_projects(export.backlogs),
        "ex_sprint": backlogs.sprints(export.backlogs),
    }


def _write_members(
    store: TableStore,
    repaired: RepairedExport,
    stories: DataFrame,
    tasks: DataFrame | None = None,
) -> None:
    _replace_tables(store, _build_story_tables(repaired.export, stories))
    _write_backlogs_and_tasks(store, repaired.export, tasks)


def _build_story_tables(
    export: TrackerExport, stories: DataFrame
) -> dict[str, DataFrame]:
    stories = attach_parent_name(stories, export.stories).select(*STORY_COLUMNS)
    return {"ex_state": build_state_lookup(export.spark), "ex_story": stories}


def _write_backlogs_and_tasks(
    store: TableStore, export: TrackerExport, tasks: DataFrame | None
) -> None:
    """Write the backlog and task tables, which depend on the paths stored in ``ex_story``."""
    stored_stories = store.read("ex_story")
    tables = _build_backlog_tables(export)
    tables["ex_project"] = tables["ex_project"].unionByName(
        get_placeholder_projects(stored_stories)
    )
    tables["ex_sprint"] = tables["ex_sprint"].unionByName(
        get_placeholder_sprints(stored_stories)
    )
    if tasks is not None:
        tables["ex_task"] = inherit_sprint(tasks, stored_stories)
    _replace_tables(store, tables)


def _replace_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    run_in_parallel(
        store.spark, *(partial(store.replace, name, df) for name, df in tables.items())
    )
