"""Tests for the generic dimension loader, its hooks, and SCD Type 2 tables."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallystar import (
    Dimension,
    TableStore,
    load_dimension,
)
from tallystar.errors import DuplicateKeyError, SchemaError
from tallystar.operators import keys
from tallystar.operators.history import VersionedTable, load_scd2
from tests.comparing import assert_rows

DAYS = [datetime(2024, 1, day) for day in range(1, 6)]
ITEM_DIMENSION = Dimension("item", ["code"])
COLUMNS = "code int, name string"


def ids_by_code(store) -> dict:
    return dict(store.read("di_item").select("code", "id").collect())


def test_second_load_upserts_and_retains_missing_rows(store, table):
    first_df = table(COLUMNS, (1, "same"), (2, "old"), (3, "gone"), (None, None))
    load_dimension(store, ITEM_DIMENSION, first_df, DAYS[0])
    old_ids = ids_by_code(store)
    second_df = table(COLUMNS, (1, "same"), (2, None), (4, "new"), (None, None))
    counts = load_dimension(store, ITEM_DIMENSION, second_df, DAYS[1])

    assert (counts.inserted, counts.updated, counts.unchanged, counts.vanished) == (
        1,
        1,
        2,
        1,
    )
    assert_rows(
        store.read("di_item").select("code", "name", F.day("lastupdated")),
        [(1, "same", 1), (2, None, 2), (3, "gone", 1), (4, "new", 2), (None, None, 1)],
    )
    new_ids = ids_by_code(store)
    assert new_ids == old_ids | {4: counts.last_id} and counts.last_id > max(
        old_ids.values()
    )
    assert_rows(
        store.read("vanished_item").drop("type1hash"),
        [(old_ids[3], DAYS[0], 3, "gone")],
    )
    assert_rows(
        store.read("st_item").select("id", "action"),
        [
            (new_ids[1], None),
            (new_ids[2], "U"),
            (new_ids[4], "I"),
            (new_ids[None], None),
        ],
    )


def test_surrogate_ids_are_unique_and_deterministic_with_bucket_collisions(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(keys, "_LANES", 5)
    ids_per_run = []
    for num_partitions in (1, 7):
        store = TableStore(spark, str(tmp_path / str(num_partitions)))
        for step, day in zip((3, 2), DAYS):
            staged_df = (
                spark.range(0, 600, step).toDF("code").repartition(num_partitions)
            )
            load_dimension(store, ITEM_DIMENSION, staged_df, day)
        ids_per_run.append(ids_by_code(store))
    ids = ids_per_run[0]
    assert ids == ids_per_run[1] and len(set(ids.values())) == 400
    initial_ids = [ids[code] for code in range(0, 600, 3)]
    assert 0 < min(initial_ids) and max(initial_ids) < min(
        set(ids.values()) - set(initial_ids)
    )


@pytest.mark.parametrize("rule", [None, lambda matched_df: matched_df])
@pytest.mark.parametrize("code", [1, 5, None])
def test_duplicate_key_raises_and_leaves_table_unchanged(store, table, code, rule):
    load_dimension(store, ITEM_DIMENSION, table(COLUMNS, (1, "kept")), DAYS[0])
    staged_df = table(COLUMNS, (code, "a"), (code, "a"))
    with pytest.raises(DuplicateKeyError):
        load_dimension(
            store, Dimension("item", ["code"], after_match=rule), staged_df, DAYS[1]
        )
    assert_rows(store.read("di_item").select("code", "name"), [(1, "kept")])


def test_key_column_name_is_case_insensitive_and_excluded_from_hash(store, table):
    load_dimension(
        store, Dimension("item", ["CODE"]), table(COLUMNS, (1, "a"), (2, "a")), DAYS[0]
    )
    assert store.read("di_item").select("type1hash").distinct().count() == 1
    mixed_case_df = table("Name string, Code int", ("a", 1), ("a", 2))
    assert load_dimension(store, ITEM_DIMENSION, mixed_case_df, DAYS[1]).unchanged == 2


@pytest.mark.parametrize("columns", ["other int", "code int, action string"])
def test_missing_key_or_reserved_column_raises_schema_error(store, table, columns):
    with pytest.raises(SchemaError):
        load_dimension(store, ITEM_DIMENSION, table(columns), DAYS[0])


def test_new_column_updates_only_rows_with_non_null_values(store, table):
    load_dimension(store, ITEM_DIMENSION, table(COLUMNS, (1, "a"), (2, "b")), DAYS[0])
    evolved_df = table(f"{COLUMNS}, `unit price` int", (1, "a", None), (2, "b", 5))
    counts = load_dimension(store, ITEM_DIMENSION, evolved_df, DAYS[1])
    assert (counts.unchanged, counts.updated) == (1, 1)
    assert_rows(store.read("di_item").select("code", "unit price"), [(1, None), (2, 5)])


@pytest.mark.parametrize("mode, updated", [("safe", 3), ("concat", 1)])
def test_only_safe_hash_mode_detects_all_changes(store, table, mode, updated):
    dimension = Dimension("item", ["code"], hash_mode=mode)
    schema = "code int, a int, b int"
    load_dimension(
        store, dimension, table(schema, (1, 1, 23), (2, 1, None), (3, 1, 1)), DAYS[0]
    )
    changed_df = table(schema, (1, 12, 3), (2, 2, None), (3, 1, 2))
    assert load_dimension(store, dimension, changed_df, DAYS[1]).updated == updated


def test_null_keys_are_reinserted_without_null_safe_matching(store, table):
    staged_df = table(COLUMNS, (1, "a"), (None, "b"))
    for day in DAYS[:3]:
        load_dimension(
            store, Dimension("item", ["code"], null_safe_keys=False), staged_df, day
        )
    assert store.read("di_item").select("id").distinct().count() == 4
    with pytest.raises(DuplicateKeyError):
        load_dimension(store, ITEM_DIMENSION, staged_df, DAYS[3])


def test_after_match_hook_can_remap_row_to_existing_id(store, table):
    load_dimension(store, ITEM_DIMENSION, table(COLUMNS, (1, "old")), DAYS[0])
    stored_id = ids_by_code(store)[1]
    dimension = Dimension(
        "item", ["code"], after_match=lambda df: df.fillna({"id": stored_id})
    )
    load_dimension(store, dimension, table(COLUMNS, (2, "new")), DAYS[1])
    assert_rows(
        store.read("di_item").select("id", "code", "name"), [(stored_id, 1, "new")]
    )


def test_failing_after_load_hook_leaves_table_unchanged(store, table):
    def failing_hook(loaded_df, vanished_df, load_time):
        raise LookupError([row.code for row in vanished_df.collect()])

    load_dimension(store, ITEM_DIMENSION, table(COLUMNS, (1, "kept")), DAYS[0])
    with pytest.raises(LookupError, match=r"\[1\]"):
        dimension = Dimension("item", ["code"], after_load=failing_hook)
        load_dimension(store, dimension, table(COLUMNS, (2, "new")), DAYS[1])
    assert_rows(store.read("di_item").select("code", "name"), [(1, "kept")])


def test_scd2_handles_changes_gaps_and_type1_updates(store, table):
    history = VersionedTable("history", ["code"], ["state"])
    schema = f"{COLUMNS}, state int"
    snapshots = ([(1, "a", None)], [(1, "b", None)], [(1, "b", 2)], [], [(1, None, 2)])
    previous_versions: set = set()
    for rows, day in zip(snapshots, DAYS):
        load_scd2(store, history, table(schema, *rows), day)
        versions = set(store.read("history").select("id", "valid_from").collect())
        assert previous_versions <= versions and len(
            {row.id for row in versions}
        ) == len(versions)
        previous_versions = versions
    assert_rows(
        store.read("history").select(
            F.day("valid_from"), F.day("valid_to"), "state", "name"
        ),
        [(1, 3, None, None), (3, 4, 2, None), (5, None, 2, None)],
    )
    with pytest.raises(DuplicateKeyError):
        load_scd2(store, history, table(schema, (1, "a", 1), (1, "b", 2)), DAYS[4])
