"""A table of daily totals, partitioned by month. Only changed partitions are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, trunc

from tallystar.functions.dates import MONTH_PARTS, month_label, month_parts
from tallystar.functions.hashing import fingerprint
from tallystar.functions.measures import total
from tallystar.operators.diff import pair_versions
from tallystar.operators.joins import lookup
from tallystar.sources.store import TableStore, repartition_by_label

DAILY_TOTALS = "daily_totals"
MONTH_REFRESH_LOG = "daily_totals_months"


def daily_totals(entries: DataFrame) -> DataFrame:
    """Sum the minutes per day, task and user."""
    return entries.groupBy(to_date("date").alias("work_day"), "task_id", "user_id").agg(
        total("minutesspent").alias("spent_minutes")
    )


def refresh_months(store: TableStore, entries: DataFrame) -> None:
    """Refresh `DAILY_TOTALS` from a full export of the entries, and commit.

    `MONTH_REFRESH_LOG` stores a fingerprint of each month's rows, so change detection does not
    read the stored totals. It also records which months this refresh added, replaced, kept and
    removed.
    """
    totals = daily_totals(entries)
    current = _compute_month_fingerprints(totals)
    previous = store.get(MONTH_REFRESH_LOG)
    previous = (
        current.limit(0) if previous is None else previous.filter("action <> 'removed'")
    )
    refresh_log = pair_versions(previous, current, ["month"]).selectExpr(
        "month",
        *(f"coalesce(new.{part}, old.{part}) AS {part}" for part in MONTH_PARTS),
        "new.fingerprint",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old.fingerprint = new.fingerprint THEN 'kept'
                ELSE 'replaced' END AS action""",
    )
    store.replace(MONTH_REFRESH_LOG, refresh_log)

    changed_months = [
        row.month
        for row in store.read(MONTH_REFRESH_LOG).filter("action <> 'kept'").collect()
    ]
    month = month_label("work_day")
    store.replace_parts(
        DAILY_TOTALS,
        repartition_by_label(totals.filter(month.isin(changed_months)), month),
        changed_months,
    )
    store.commit()


def summarize_month_refresh(store: TableStore) -> DataFrame:
    """Return each month's action in the last refresh, with its stored row count and minutes."""
    month_stats = (
        store.read(DAILY_TOTALS)
        .groupBy(month_label("work_day").alias("month"))
        .agg(
            count("*").alias("stored_rows"),
            F.sum("spent_minutes").alias("spent_minutes"),
        )
    )
    stats_cols = ["stored_rows", "spent_minutes"]
    summary = lookup(
        store.read(MONTH_REFRESH_LOG), month_stats, "month", stats_cols, key="month"
    )
    return summary.fillna(0, stats_cols).select(*MONTH_PARTS, "action", *stats_cols)


def _compute_month_fingerprints(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy(trunc("work_day", "month").alias("first_day"))
        .agg(fingerprint(totals.columns).alias("fingerprint"))
        .select(
            month_label("first_day").alias("month"),
            *month_parts("first_day"),
            "fingerprint",
        )
    )
