"""Tests for the table store, incremental monthly refresh, and scratch directories."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallystar import TableStore
from tallystar.parallel import run_in_parallel
from tallystar.plans.monthly import (
    DAILY_TOTALS,
    daily_totals,
    summarize_month_refresh,
    refresh_months,
)
from tallystar.scratch import create_scratch_folder, scratch_scope
from tallystar.sources.files import Folder
from tallystar.sources.store import repartition_by_label
from tests.comparing import assert_rows


def test_changes_are_visible_only_after_commit(spark, store, table):
    store.replace("numbers", table("n int", (1,)))
    store.commit()
    store.replace("numbers", table("n int", (2,)))
    store.properties["note"] = "second"
    assert_rows(TableStore(spark, store.root).read("numbers"), [(1,)])

    store.commit()
    reopened = TableStore(spark, store.root)
    assert_rows(reopened.read("numbers"), [(2,)])
    assert reopened.properties == {"note": "second"}
    (unused_folder,) = reopened.unused_folders()
    assert_rows(spark.read.parquet(unused_folder), [(1,)])


def test_concurrent_commit_of_same_version_fails(spark, store):
    concurrent_store = TableStore(spark, store.root)
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_store.commit()


def test_append_matches_columns_by_name(store, table):
    store.append("pairs", table("a bigint, b string", (1, "x")))
    store.append("pairs", table("b string, a int", (None, 2)))
    assert_rows(store.read("pairs"), [(1, "x"), (2, None)])


def test_appended_files_are_not_rewritten_until_compaction(spark, store):
    for i in range(3):
        store.append("numbers", spark.range(i, i + 1))
    assert len(store.folders("numbers")) == 3 and not store.unused_folders()
    store.compact("numbers")
    assert len(store.folders("numbers")) == 1
    assert_rows(store.read("numbers"), [(0,), (1,), (2,)])


def test_store_opens_latest_commit(spark, store):
    for i in range(18):
        store.properties["number"] = i
        store.commit()
        assert TableStore(spark, store.root).properties == {"number": i}


def test_replace_parts_rejects_rows_outside_target_partitions(store, table):
    words = repartition_by_label(table("word string", ("a",), ("b",)), col("word"))
    with pytest.raises(ValueError, match="outside"):
        store.replace_parts("words", words, ["a"])


def test_sql_reads_partitions_with_special_characters_in_names(spark, store, table):
    words = [("a,b",), ("{c}",), ("d/e %",)]
    store.replace_parts(
        "words", repartition_by_label(table("word string", *words), col("word"))
    )
    assert_rows(store.read("words", ["d/e %"]), words[2:])
    assert_rows(spark.newSession().sql(store.as_sql("words")), words)


def test_only_changed_months_are_rewritten(store, table):
    def make_entries(*rows):
        dated_rows = [
            (month and datetime(2024, month, 1), *rest) for month, *rest in rows
        ]
        return table(
            "date timestamp_ntz, task_id int, user_id int, minutesspent int",
            *dated_rows
        )

    refresh_months(
        store,
        make_entries((1, 1, 1, 5), (2, 1, None, 5), (3, 1, 1, 5), (None, 1, 1, 5)),
    )
    folders_before = store.folders(DAILY_TOTALS)
    # February keeps the same total, but its task_id and user_id values are swapped.
    updated = make_entries(
        (1, 1, 1, 2), (1, 1, 1, 3), (2, None, 1, 5), (4, 1, 1, None), (None, 1, 1, 5)
    )
    refresh_months(store, updated)

    assert_rows(
        summarize_month_refresh(store).drop("date_year"),
        [
            (1, "kept", 1, 5),
            (2, "replaced", 1, 5),
            (3, "removed", 0, 0),
            (4, "added", 1, 0),
            (None, "kept", 1, 5),
        ],
    )
    assert_rows(store.read(DAILY_TOTALS), daily_totals(updated).collect())
    unchanged = folders_before.items() & store.folders(DAILY_TOTALS).items()
    assert {month for month, _ in unchanged} == {"2024-01", "undated"}

    refresh_months(store, updated)
    assert_rows(summarize_month_refresh(store).groupBy("action").count(), [("kept", 4)])


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    with scratch_scope():
        (folder,) = map(
            Path, run_in_parallel(spark, lambda: create_scratch_folder(spark, "test"))
        )
        assert folder.is_dir() and folder.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not folder.exists() and folder.parent.is_dir()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_existing_folder_is_not_treated_as_temporary(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create_temporary()
    folder.remove_temporary()
    assert tmp_path.is_dir()
