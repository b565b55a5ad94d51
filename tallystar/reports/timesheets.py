"""Time tracking reports: timesheets, gaps, overlapping bookings and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, min_by, to_date, weekday

from tallystar.functions.dates import date_from_parts, week_start
from tallystar.functions.measures import minutes_to_hours, total
from tallystar.functions.text import normalize_name
from tallystar.operators.joins import lookup
from tallystar.operators.running import with_preceding_max
from tallystar.operators.sampling import stratified_sample

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Longer bookings are treated as data entry errors and not used to infer when a user was working.
MAX_BOOKING_MINUTES = 24 * 60

_FIRST_MONDAY = "DATE '0001-01-01'"


def weekly_timesheet(view: DataFrame) -> DataFrame:
    """Return one row per user name, project and week, with minutes pivoted by weekday."""
    weekday_totals = [
        total("effort_spent_minutes", where=weekday("day") == day_index).alias(
            f"{day_name}_minutes"
        )
        for day_index, day_name in enumerate(WEEKDAYS)
    ]
    return (
        view.dropna(subset=["date_year"])
        .withColumn("day", date_from_parts())
        .groupBy("user_full_name", "project_id", week_start("day").alias("week_start"))
        .agg(*weekday_totals, total("effort_spent_minutes").alias("total_minutes"))
        .withColumn("total_hours", minutes_to_hours("total_minutes"))
    )


def daily_minutes_folded_names(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Sum daily minutes per user name, emulating a case- and accent-insensitive collation.

    Each row merges ``account_count`` accounts. ``shown_name`` comes from the lowest user ID.
    """
    daily_user_minutes = entries.groupBy(
        "user_id", to_date("date").alias("work_day")
    ).agg(total("minutesspent").alias("minutes"))
    normalized_users = users.withColumn("name_key", normalize_name("fullname"))
    return (
        lookup(
            daily_user_minutes,
            normalized_users,
            "user_id",
            ["fullname", "name_key"],
            how="inner",
        )
        .groupBy("name_key", "work_day")
        .agg(
            min_by("fullname", "user_id").alias("shown_name"),
            count("*").alias("account_count"),
            F.sum("minutes").alias("spent_minutes"),
        )
    )


def get_timed_entries(entries: DataFrame) -> DataFrame:
    """Filter to entries with a user, start time and valid duration; add an ``ends`` timestamp."""
    return (
        entries.dropna(subset=["user_id", "date"])
        .filter(col("minutesspent").between(1, MAX_BOOKING_MINUTES))
        .withColumn("ends", expr("date + minutesspent * INTERVAL 1 MINUTE"))
    )


def overlapping_bookings(entries: DataFrame) -> DataFrame:
    """Return entries that start before an earlier entry by the same user has ended.

    ``earlier_id`` is the earlier entry with the latest end time, and ``overlap_seconds`` is the
    double-booked duration. Back-to-back entries do not count as overlapping.
    """
    timed_entries = get_timed_entries(entries).select("id", "user_id", "date", "ends")
    latest_end_then_lowest_id = expr("struct(ends, -id AS negated_id)")
    return (
        with_preceding_max(
            timed_entries,
            "earlier",
            latest_end_then_lowest_id,
            ["user_id"],
            ["date", "id"],
        )
        .filter("date < earlier.ends")
        .selectExpr(
            "id AS entry_id",
            "user_id",
            "-earlier.negated_id AS earlier_id",
            "(least(ends, earlier.ends) - date) div INTERVAL 1 SECOND AS overlap_seconds",
        )
    )


def timesheet_gaps(
    entries: DataFrame, users: DataFrame, min_gap_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_gap_days`` working days between a user's booked days.

    Working days are Monday to Friday. They are numbered consecutively, so weekends neither split
    a gap nor count toward it. Each user's window partition has at most one row per day.
    """
    days_elapsed = f"datediff(day, {_FIRST_MONDAY})"
    booked_workdays = (
        entries.filter("minutesspent > 0 AND user_id IS NOT NULL")
        .selectExpr("user_id", "to_date(date) AS day")
        .filter("weekday(day) < 5")
        .selectExpr(
            "user_id", f"{days_elapsed} div 7 * 5 + {days_elapsed} % 7 AS workday"
        )
        .distinct()
    )
    previous_workday = lag("workday").over(
        Window.partitionBy("user_id").orderBy("workday")
    )
    gaps = (
        booked_workdays.select(
            "user_id",
            (previous_workday + 1).alias("first"),
            expr("workday - 1 AS last"),
        )
        .withColumn("missing_days", expr("CAST(last - first + 1 AS int)"))
        .filter(col("missing_days") >= min_gap_days)
    )
    return lookup(gaps, users, "user_id", ["fullname"], how="inner").selectExpr(
        "user_id",
        "fullname",
        *(
            f"{_FIRST_MONDAY} + CAST({bound} div 5 * 7 + {bound} % 5 AS int) AS {bound}_day"
            for bound in ("first", "last")
        ),
        "missing_days",
    )


def booking_audit_sample(
    entries: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by user, with weights for estimating totals."""
    df = entries.selectExpr("id AS entry_id", "user_id", "date", "minutesspent")
    return stratified_sample(df, "user_id", "entry_id", sampling_interval, seed)
