"""Incrementally maintain daily totals per booking target and user name."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import date_from_parts, month_label
from tallystar.operators.joins import lookup
from tallystar.parallel import run_in_parallel
from tallystar.plans.hours import join_users, daily_minutes
from tallystar.sources.store import TableStore
from tallystar.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    add_to_totals,
    start_foreach_batch,
    get_affected_partitions,
)

DAILY_MINUTES = "daily_minutes"
UNKNOWN_USER_ENTRIES = "unknown_user_entries"


def maintain_daily_minutes(
    entries: DataFrame,
    users: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain `DAILY_MINUTES`, routing entries with unknown users to `UNKNOWN_USER_ENTRIES`."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        flagged = lookup(batch, users, "user_id", ["true AS has_user"])
        unmatched = flagged.filter("has_user IS NULL").drop("has_user")
        run_in_parallel(
            store.spark,
            lambda: add_daily_minutes(store, batch, users),
            lambda: store.append(UNKNOWN_USER_ENTRIES, unmatched),
        )

    return start_foreach_batch(entries, target, process_batch, trigger)


def add_daily_minutes(
    store: TableStore, entries: DataFrame, users: DataFrame
) -> set[str]:
    """Add entries to `DAILY_MINUTES`, rewriting only the affected months, and return those months."""
    months = get_affected_partitions(entries, month_label("date"))
    deltas = daily_minutes(join_users(entries, users))
    sum_cols = ["minutes_spent", "entry_count"]
    add_to_totals(
        store, DAILY_MINUTES, deltas, sum_cols, month_label(date_from_parts()), months
    )
    return months
