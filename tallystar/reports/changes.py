"""Reports on changes between two exports, which are lost when a load overwrites existing rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, zeroifnull

from tallystar.functions.dates import month_parts
from tallystar.functions.measures import total
from tallystar.operators.diff import pair_versions
from tallystar.operators.joins import union_all
from tallystar.plans.states import state_name
from tallystar.sources.export import TrackerExport


def monthly_restatement(
    previous_entries_df: DataFrame, current_entries_df: DataFrame
) -> DataFrame:
    """Reconcile each user's monthly total between two exports of the time entries.

    An entry counts as moved if its user or month changed, and as corrected if its minutes changed
    within the same user and month. The columns satisfy ``old_minutes + added - deleted +
    moved_in - moved_out + corrected = new_minutes``.
    """
    user_month = struct("user_id", *month_parts("date")).alias("user_month")
    minutes = zeroifnull("minutesspent").alias("minutes")
    old_df, new_df = (
        df.select("id", user_month, minutes)
        for df in (previous_entries_df, current_entries_df)
    )

    is_same_key = "old.user_month = new.user_month"
    both_keys = "array(old.user_month, new.user_month)"
    affected_keys = (
        f"explode(IF({is_same_key}, array(new.user_month), {both_keys})) AS user_month"
    )
    is_old_key = expr("old.user_month <=> user_month")
    is_new_key = expr("new.user_month <=> user_month")
    changes_df = (
        pair_versions(old_df, new_df, ["id"])
        .selectExpr("old", "new", affected_keys)
        .dropna(subset=["user_month"])
        .select(
            "user_month.*",
            is_old_key.alias("was"),
            is_new_key.alias("is_now"),
            "old",
            "new",
        )
    )
    aggregations = {
        "old_minutes": ("old.minutes", "was"),
        "added": ("new.minutes", "old IS NULL"),
        "deleted": ("old.minutes", "new IS NULL"),
        "moved_in": ("new.minutes", "NOT was AND old IS NOT NULL"),
        "moved_out": ("old.minutes", "NOT is_now AND new IS NOT NULL"),
        "corrected": ("new.minutes - old.minutes", "was AND is_now"),
        "new_minutes": ("new.minutes", "is_now"),
    }
    return changes_df.groupBy("user_id", "date_year", "date_month").agg(
        *(
            total(expr(value), expr(condition)).alias(name)
            for name, (value, condition) in aggregations.items()
        )
    )


def state_transitions(
    previous_export: TrackerExport, current_export: TrackerExport
) -> DataFrame:
    """Count stories and tasks per state transition between two exports.

    A null state means the item is absent from that export.
    """

    def get_transitions(kind: str, table: str) -> DataFrame:
        old_df, new_df = (
            export[table].select("id", state_name("state").alias("state"))
            for export in (previous_export, current_export)
        )
        return pair_versions(old_df, new_df, ["id"]).selectExpr(
            f"'{kind}' AS kind", "old.state AS from_state", "new.state AS to_state"
        )

    from_state_total = F.sum("item_count").over(
        Window.partitionBy("kind", "from_state")
    )
    return (
        union_all(
            [get_transitions("story", "stories"), get_transitions("task", "tasks")]
        )
        .groupBy("kind", "from_state", "to_state")
        .agg(count("*").alias("item_count"))
        .withColumn("from_share", col("item_count") / from_state_total)
    )
