"""Post-refresh warehouse audits: minutes reconciliation, stale facts and hash reliability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallystar.functions.dates import DATE_PARTS, MONTH_PARTS, month_parts
from tallystar.functions.hashing import row_hash
from tallystar.functions.measures import total
from tallystar.operators.joins import lookup, mark_join_candidates, union_all
from tallystar.operators.merge import INSERT
from tallystar.plans.hours import DAY_AND_USER
from tallystar.plans.rejects import REJECTED_HOURS
from tallystar.plans.warehouse import (
    FACT_FOREIGN_KEYS,
    HOURS,
    STORIES,
    TASKS,
    hours_view,
    with_natural_ids,
)
from tallystar.sources.store import TableStore


def minutes_reconciliation(store: TableStore, entries: DataFrame) -> DataFrame:
    """Reconcile monthly minutes in the most recently loaded entries against the hours view.

    Each total is computed from its own table. ``difference`` is the discrepancy left after
    accounting for rejected and stale minutes, and should be 0.
    """
    source_minutes = col("minutesspent")
    fact_minutes = col("effort_spent_minutes")
    dfs_by_measure = {
        "source_minutes": entries.select(*month_parts("date"), source_minutes),
        "rejected_minutes": store.read(REJECTED_HOURS).select(
            *month_parts("date"), source_minutes
        ),
        "reported_minutes": hours_view(store).select(*MONTH_PARTS, fact_minutes),
        "stale_minutes": store.read(HOURS.vanished_table).select(
            *MONTH_PARTS, fact_minutes
        ),
    }
    difference_expr = (
        "source_minutes - rejected_minutes - reported_minutes + stale_minutes"
    )
    return (
        union_all(
            df.toDF(*MONTH_PARTS, measure) for measure, df in dfs_by_measure.items()
        )
        .groupBy(*MONTH_PARTS)
        .agg(*(total(measure).alias(measure) for measure in dfs_by_measure))
        .withColumn("difference", expr(difference_expr))
    )


def stale_fact_causes(store: TableStore) -> DataFrame:
    """Classify facts the last run retained but did not stage, to assess double counting.

    Use this before a purge. ``cause`` is the first match of:

    - ``task_gone`` or ``story_gone``: the run did not load that dimension member.
    - ``task_moved``: no staged fact has this task under this story.
    - ``first_booking``: the fact is the zero-minute placeholder for a task that now has hours.
    - ``user_changed``: the run inserted a fact for the same task and day with another user name.
    - ``entries_changed``: its entries were deleted, or moved to another day or task.
    """
    staged_df = store.read(HOURS.staging_table)
    missing_df = store.read(HOURS.vanished_table)
    # Prefilter staged facts: only those for the same task can explain a stale fact.
    staged_df = mark_join_candidates(
        staged_df, missing_df, "t_id", "related", key="t_id"
    ).filter("related")
    inserted_df = staged_df.filter(col("action") == INSERT)
    stale_df = with_natural_ids(missing_df, store)
    stale_df = lookup(
        stale_df, store.read(TASKS.vanished_table), "t_id", ["true AS task_gone"]
    )
    stale_df = lookup(
        stale_df, store.read(STORIES.vanished_table), "s_id", ["true AS story_gone"]
    )
    stale_df = _flag_matching_rows(
        stale_df, staged_df, list(FACT_FOREIGN_KEYS), "task_in_story"
    )
    stale_df = _flag_matching_rows(
        stale_df, inserted_df, [*FACT_FOREIGN_KEYS, *DATE_PARTS], "day_rebooked"
    )
    cause_expr = """CASE WHEN task_gone THEN 'task_gone'
                    WHEN story_gone THEN 'story_gone'
                    WHEN task_in_story IS NULL THEN 'task_moved'
                    WHEN date_year IS NULL AND user_full_name IS NULL THEN 'first_booking'
                    WHEN day_rebooked THEN 'user_changed'
                    ELSE 'entries_changed' END AS cause"""
    return stale_df.selectExpr(
        "story_id", "task_id", *DAY_AND_USER, "effort_spent_minutes", cause_expr
    )


def audit_concat_hashes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare ``concat`` hashes for each key in both tables and report whether they detect changes.

    A changed row is either 'detected' or missed by hash-based change detection, because a hash is
    null ('missed_null') or different values concatenate to the same string ('missed_collision').
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        value_schema = df.drop(key).schema
        value_struct = struct(*value_schema.names).alias(side)
        return df.select(
            key,
            value_struct,
            row_hash(value_schema.fields, "concat").alias(f"{side}_hash"),
        )

    verdict_expr = """CASE WHEN old = new THEN 'unchanged'
                      WHEN old_hash IS NULL OR new_hash IS NULL THEN 'missed_null'
                      WHEN old_hash = new_hash THEN 'missed_collision'
                      ELSE 'detected' END AS verdict"""
    joined_df = hash_rows(before, "old").join(hash_rows(after, "new"), key)
    return joined_df.selectExpr(key, "old_hash", "new_hash", verdict_expr)


def _flag_matching_rows(
    df: DataFrame, other_df: DataFrame, join_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Set ``flag_col`` on rows that have a null-safe match in ``other_df`` on ``join_cols``."""
    join_key = struct(*join_cols)
    distinct_keys = (
        other_df.select(*join_cols).distinct().select(join_key.alias("shared"))
    )
    return lookup(df, distinct_keys, join_key, [f"true AS {flag_col}"], key="shared")
