"""Tests for the streaming jobs, which are stopped and restarted after each input batch."""

import shutil
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallystar import TableStore
from tallystar.errors import CheckpointMismatchError
from tallystar.plans.preview import preview_hours_view
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import check_fact_foreign_keys, hours_view
from tallystar.sources.schemas import TRACKER_SCHEMAS
from tallystar.streaming.daily_minutes import maintain_daily_minutes
from tallystar.streaming.hours_fact import maintain_hours_fact
from tallystar.streaming.overload import monitor_overload
from tallystar.streaming.overruns import monitor_overruns
from tallystar.streaming.runner import read_parquet_stream
from tallystar.streaming.sessions import maintain_work_sessions
from tallystar.streaming.task_dimension import (
    TIMESTAMPED_TASK_SCHEMA,
    maintain_task_dimension,
)
from tallystar.streaming.unique_bookings import deduplicate_bookings
from tests.comparing import assert_rows
from tests.exports import march_datetime, make_rows, make_shop_export, write_table


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a function that writes input entries, runs a job to completion, and opens its store."""
    file_counter = count()
    input_dir = tmp_path / "inbox"

    def run(job, *entries: dict) -> TableStore:
        write_table(input_dir / f"{next(file_counter)}.parquet", "hourentries", entries)
        job(
            read_parquet_stream(spark, str(input_dir), TRACKER_SCHEMAS["hourentries"])
        ).awaitTermination()
        return TableStore(spark, target)

    return run


def entry(entry_id: int, minutes, timestamp=None, task=1, user=1) -> dict:
    return make_rows(
        "hourentries", (entry_id, minutes, None, None, task, timestamp, user)
    )[0]


def read_rewritten_rows(before: TableStore, after: TableStore, name: str):
    return after.read(
        name, dict(after.folders(name).items() - before.folders(name).items())
    )


def test_late_entry_rewrites_only_its_month(deliver, table, target):
    users = table("id long, fullname string", (1, "Twin"), (2, "Twin"))

    def job(stream):
        return maintain_daily_minutes(stream, users, target)

    before = deliver(
        job,
        entry(1, 10, march_datetime(4)),
        entry(2, 5, datetime(2024, 8, 1)),
        entry(3, None),
    )
    after = deliver(
        job,
        entry(4, -3, march_datetime(4), user=2),
        entry(5, 9, march_datetime(4), user=None),
    )
    assert_rows(
        after.read("daily_minutes").select(
            "date_month", "minutes_spent", "entry_count"
        ),
        [(3, 7, 2), (8, 5, 1), (None, 0, 1)],
    )
    assert_rows(after.read("unknown_user_entries").select("id"), [(5,)])
    unchanged = (
        before.folders("daily_minutes").items() & after.folders("daily_minutes").items()
    )
    assert {month for month, _ in unchanged} == {"2024-08", "undated"}


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("stateful", [False, True])
def test_crash_recovery_is_exactly_once(
    deliver, table, target, monkeypatch, after_commit, stateful
):
    def job(stream):
        if stateful:
            return deduplicate_bookings(stream, target)
        return maintain_daily_minutes(
            stream, table("id long, fullname string", (1, "A")), target
        )

    def failing_commit(store, original_commit=TableStore.commit):
        if after_commit:
            original_commit(store)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        deliver(job, entry(1, 10))
    store = deliver(job, entry(2, 10), entry(3, 1))
    if stateful:
        assert_rows(store.read("unique_bookings").select("entry_id"), [(1,), (3,)])
    else:
        assert_rows(store.read("daily_minutes").select("minutes_spent"), [(21,)])


def test_restart_fails_when_checkpoint_does_not_match_tables(
    deliver, table, target, tmp_path
):
    users = table("id long, fullname string", (1, "A"))

    def make_job(output_dir):
        return lambda stream: maintain_daily_minutes(stream, users, str(output_dir))

    deliver(make_job(target), entry(1, 10))
    shutil.copytree(
        target, tmp_path / "lost", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(CheckpointMismatchError):
        deliver(make_job(tmp_path / "lost"), entry(2, 1))

    deliver(make_job(tmp_path / "other"))
    shutil.copytree(tmp_path / "other/_progress", tmp_path / "lost/_progress")
    with pytest.raises(CheckpointMismatchError):
        deliver(make_job(tmp_path / "lost"), entry(3, 1))

    shutil.copytree(f"{target}/_progress", tmp_path / "no_tables/_progress")
    with pytest.raises(StreamingQueryException, match="does not match the tables"):
        deliver(make_job(tmp_path / "no_tables"), entry(4, 1))


def test_first_booking_does_not_rewrite_zero_effort_rows_of_other_tasks(
    deliver, export, target
):
    tables = make_shop_export() | {"hourentries": []}
    tables["tasks"] += make_rows(
        "tasks", *((task_id, "More", 1, 1, 0, None, 1) for task_id in range(20, 60))
    )
    source = export(tables)

    def job(stream):
        return maintain_hours_fact(stream, source, target, ids_per_part=16)

    before = deliver(job)
    after = deliver(job, entry(1, 5, march_datetime(4), task=11))
    assert (
        before.read("di_hourentry").count() == after.read("di_hourentry").count() == 44
    )
    assert_rows(
        read_rewritten_rows(before, after, "di_hourentry").select(
            "effort_spent_minutes"
        ),
        [[5]],
    )
    assert all(
        before.files(name) == after.files(name)
        for name in ("di_task", "possible_tasks")
    )


def test_fact_table_matches_full_load_after_every_batch(deliver, export, target):
    tables = make_shop_export()
    tables["tracker_users"] += make_rows("tracker_users", (3, None))
    # The last entry has a null date and user name, so its key collides with its task's zero-effort row.
    entries = [*tables["hourentries"], entry(9, 7, task=12, user=3)]
    source = export(tables | {"hourentries": []})

    previous_keys: set = set()
    for start, end in ((0, 0), (0, 4), (4, 9)):
        store = deliver(
            lambda stream: maintain_hours_fact(stream, source, target),
            *entries[start:end],
        )
        expected = preview_hours_view(
            RepairedExport(export(tables | {"hourentries": entries[:end]}))
        )
        assert_rows(hours_view(store), expected.collect())
        check_fact_foreign_keys(store)
        dated_facts = store.read("di_hourentry").dropna(subset="date_day")
        current_keys = set(dated_facts.select("id", "t_id", "date_day").collect())
        assert previous_keys <= current_keys
        previous_keys = current_keys
    assert_rows(
        store.read("rejected_hours").select("id", "reason"),
        [(7, "backlog_only"), (8, "unknown_user")],
    )


def test_task_upsert_keeps_latest_record_and_preserves_surrogate_keys(
    spark, table, tmp_path, target
):
    input_dir = str(tmp_path / "inbox")
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)

    def run_batch(*rows):
        schema = "id long, name string, state int, exported_at timestamp_ntz"
        table(schema, *rows).write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, TIMESTAMPED_TASK_SCHEMA)
        maintain_task_dimension(stream, target).awaitTermination()
        return TableStore(spark, target)

    before = run_batch(
        (1, None, 5, new_ts), (2, "old", 0, old_ts), (2**15, "far", 1, old_ts)
    )
    after = run_batch(
        (1, "old", 0, old_ts), (1, None, 5, new_ts), (2, "new", 9, new_ts)
    )
    assert_rows(
        read_rewritten_rows(before, after, "di_task").select("task_id"), [(1,), (2,)]
    )
    tasks_before = before.read("di_task")
    tasks_after = after.read("di_task")
    assert_rows(
        tasks_after.select("task_id", "task_name", "task_state", "seen_at"),
        [
            (1, None, "Done", new_ts),
            (2, "new", "Unknown", new_ts),
            (2**15, "far", "Started", old_ts),
        ],
    )
    assert_rows(
        tasks_after.select("id", "task_id"),
        tasks_before.select("id", "task_id").collect(),
    )


def test_overrun_alert_is_emitted_once_in_triggering_batch(deliver, table, target):
    tasks = table("id long, originalestimate int", (1, 60), (2, 10), (2**15, 0))

    def job(stream):
        return monitor_overruns(stream, tasks, target)

    offsetting_entries = entry(2, 11, task=2), entry(3, -11, task=2)
    before = deliver(job, entry(1, 60), *offsetting_entries, entry(4, 5, task=2**15))
    assert_rows(before.read("overrun_alerts"), [(2, 2, 10, 11)])
    after = deliver(job, entry(5, None), entry(7, 9), entry(6, 1), entry(8, 99, task=2))
    assert_rows(after.read("overrun_alerts"), [(2, 2, 10, 11), (1, 6, 60, 61)])
    assert_rows(
        read_rewritten_rows(before, after, "task_minutes"), [(1, 70, 1), (2, 99, 1)]
    )


def test_correction_removes_overloaded_window(deliver, target):
    def job(stream):
        return monitor_overload(stream, target)

    before = deliver(
        job,
        entry(1, 3000, march_datetime(5, 0)),
        entry(2, 1, march_datetime(10, 23, 59)),
    )
    assert_rows(
        before.read("overloaded_windows"),
        [(1, date(2024, 3, 4), 3001, 2), (1, date(2024, 3, 5), 3001, 2)],
    )
    after = deliver(job, entry(3, -1, march_datetime(4)))
    assert_rows(after.read("overloaded_windows"), [(1, date(2024, 3, 5), 3001, 2)])


def test_late_entries_merge_sessions_across_month_boundary(deliver, target):
    def sessionize(*entries):
        store = deliver(lambda stream: maintain_work_sessions(stream, target), *entries)
        return store.read("work_sessions").drop("user_id")

    february_end = datetime(2024, 2, 29, 23)
    # A gap of exactly 30 minutes ends a session.
    separate = sessionize(
        entry(1, 90, february_end), entry(2, 60, march_datetime(1, 1), task=2)
    )
    assert_rows(separate.select(F.month("session_start")), [(2,), (3,)])
    merged = sessionize(
        entry(3, 1, march_datetime(1, 0, 45), task=None),
        entry(4, 5, march_datetime(1, 1)),
    )
    assert_rows(merged, [(february_end, march_datetime(1, 2), 4, 156, 2)])
    extended = sessionize(
        entry(5, 10, march_datetime(1, 2, 29)), entry(6, 1441, march_datetime(1, 2))
    )
    assert_rows(extended, [(february_end, march_datetime(1, 2, 39), 5, 166, 2)])
