"""Tests for Spark physical plans under data skew, where one key holds a third of the rows.

Automatic broadcast joins are disabled and the AQE size thresholds are lowered, so that small
tables are planned like very large ones.
"""

import re
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, udf

from tallystar import Dimension, TableStore, TrackerExport
from tallystar.operators import joins
from tallystar.operators.dimension import load_dimension, merge_rows
from tallystar.operators.joins import lookup
from tallystar.operators.running import with_running_total
from tallystar.plans import hours as hour_steps
from tallystar.plans import warehouse
from tallystar.plans.extract import extract_hours
from tallystar.plans.preview import preview_hours_view
from tallystar.plans.rejects import get_rejected_entries
from tallystar.plans.repair import RepairedExport
from tallystar.queries.custom_tables import declared_star_lasting_view
from tallystar.reports.warehouse_audit import stale_fact_causes
from tallystar.scratch import materialize
from tallystar.streaming import hours_fact
from tallystar.streaming.runner import read_parquet_stream
from tests.comparing import assert_rows
from tests.exports import march_datetime, make_shop_export, write_export

NUM_ROWS = 60_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 1, id)"


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def get_final_plan(df: DataFrame, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the output columns of each shuffle in the physical plan."""

    def visit(node) -> list[str]:
        children = (node.children().apply(i) for i in range(node.children().size()))
        node_columns = [node.output().toString()] * (node.nodeName() == "Exchange")
        return node_columns + sum(map(visit, children), [])

    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def merges(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrame that each load passes to ``TableStore.write_parts``."""
    written_dfs = []
    original_write_parts = TableStore.write_parts

    def spy_write_parts(store, name, df):
        written_dfs.append(df)
        return original_write_parts(store, name, df)

    monkeypatch.setattr(TableStore, "write_parts", spy_write_parts)
    return written_dfs


def test_lookup_uses_skew_join_even_when_grouped_by_join_key(spark, capsys):
    df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS parent", "hash(id) AS value"
    )
    joined = lookup(df, spark.range(NUM_ROWS), "parent", ["id * 2 AS twice"])
    assert "skew=true" in get_final_plan(
        joined.groupBy("parent", "value").sum("twice"), capsys
    )


def test_hours_view_uses_skew_joins_and_prunes_description(spark, export, capsys):
    entries = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id",
        "hash(id) AS minutesspent",
        "NULL AS backlog_id",
        "NULL AS story_id",
        f"{SKEWED_KEY_EXPR} AS task_id",
        "DATE '2000-01-01' + int(id) AS date",
        "IF(id % 3 = 1, 1, id) AS user_id",
    )
    users = spark.range(NUM_ROWS).selectExpr("id", "string(id) AS fullname")
    tables = {
        **export(make_shop_export()),
        "hourentries": entries,
        "tracker_users": users,
    }
    plan = get_final_plan(
        preview_hours_view(RepairedExport(TrackerExport(spark, tables.get))), capsys
    )
    # Users are joined twice (for the totals and for the zero-effort rows) and tasks once.
    assert plan.count("skew=true") == 3
    assert not re.search(
        "description|Python|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_null_join_keys_are_salted_and_never_match(spark, many_partitions, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(NUM_ROWS).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS parent")
    parents = df.selectExpr("explode(array(id, xxhash64(id))) AS id")
    joined = lookup(df, parents, "parent", ["id AS found"], spread_nulls_by=["id"])
    partition_sizes = (
        joined.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.sum() == NUM_ROWS and partition_sizes.max() < NUM_ROWS / 20
    assert joined.where("NOT found <=> parent").isEmpty()


def test_load_shuffles_once(spark, capsys):
    item_dim = Dimension("item", ["code"])
    staged = spark.range(1000).selectExpr("id AS code", "1 AS n")
    stored = materialize(
        merge_rows(item_dim, staged, None, 0, march_datetime(1)).drop(
            "action", "_repeated"
        )
    )
    plan = get_final_plan(
        merge_rows(item_dim, staged, stored, 0, march_datetime(2)), capsys
    )
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1


def test_running_total_splits_skewed_group_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr(f"{SKEWED_KEY_EXPR} AS g", "id")
    totals = with_running_total(df, "total", col("id"), ["g"], ["id"])
    partition_sizes = (
        totals.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.max() < NUM_ROWS / 6


def test_partitioned_load_shuffles_once(spark, store, merges):
    item_dim = Dimension("item", ["shelf", "code"], partition_by=["shelf"])
    staged = spark.range(90).selectExpr("id % 3 AS shelf", "id AS code", "1 AS n")
    assert load_dimension(store, item_dim, staged, march_datetime(1)).inserted == 90
    assert [len(get_shuffle_columns(df)) for df in merges] == [1]
    sizes = [
        store.read(item_dim.table, [partition]).count()
        for partition in store.folders(item_dim.table)
    ]
    assert sizes == [30, 30, 30]


def test_incremental_load_evaluates_staged_rows_once(spark, store):
    item_dim = Dimension("item", ["shelf", "code"], partition_by=["shelf"])
    staged = spark.range(0, 90, 1, 1).selectExpr(
        "id % 3 AS shelf", "id AS code", "0L AS n"
    )
    load_dimension(store, item_dim, staged, march_datetime(1))
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(code):
        call_count.add(1)
        return code

    counts = load_dimension(
        store, item_dim, staged.withColumn("n", count_calls("code")), march_datetime(2)
    )
    assert (counts.updated, counts.unchanged, call_count.value) == (89, 1, 90)


def bookings(spark, num_rows: int, task_id_expr: str = "id") -> DataFrame:
    return spark.range(0, num_rows, 1, 4).selectExpr(
        "id",
        "30L AS minutesspent",
        "bigint(NULL) AS backlog_id",
        "bigint(NULL) AS story_id",
        f"{task_id_expr} AS task_id",
        "DATE '2000-01-01' + int(id) AS date",
        "id % 2 AS user_id",
    )


def test_entries_are_not_shuffled_when_few_tasks_are_invalid(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    tasks = spark.range(1, NUM_ROWS).selectExpr(
        "id AS task_id", "IF(id = 7, 'no_story', NULL) AS task_problem"
    )
    rejected = get_rejected_entries(bookings(spark, NUM_ROWS), spark.range(2), tasks)
    assert get_shuffle_columns(rejected) == []
    assert_rows(rejected.select("id", "reason"), [(0, "unknown_task"), (7, "no_story")])


def test_stored_bytes_per_row_are_below_hex_hash_length(spark, store, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    staged = spark.range(NUM_ROWS).selectExpr("id AS code", "id AS n")
    load_dimension(store, Dimension("item", ["code"]), staged, march_datetime(1))
    assert (
        sum(file.stat().st_size for file in Path(store.root).rglob("*.parquet"))
        < 32 * NUM_ROWS
    )


def daily_totals(entries: DataFrame) -> DataFrame:
    with_user_names = entries.withColumn(
        "user_full_name", col("user_id").cast("string")
    )
    return materialize(hour_steps.daily_minutes(with_user_names))


def make_estimated_tasks(spark, num_rows: int) -> DataFrame:
    return spark.range(num_rows).selectExpr(
        "id AS task_id",
        "id AS story_id",
        "90 AS original_estimate",
        "15 AS effort_left",
    )


def test_staging_shuffles_daily_totals_once(spark, store):
    store.replace("ex_hourentry", daily_totals(bookings(spark, 50)))
    store.replace("ex_task", make_estimated_tasks(spark, 40))
    for name in ("task", "story"):
        store.replace(
            f"st_{name}", spark.range(40).selectExpr("id", f"id AS {name}_id")
        )
    staged = warehouse.stage_hours(store)
    assert (
        sum("user_full_name" in columns for columns in get_shuffle_columns(staged)) == 1
    )
    assert staged.count() == 40


def test_effort_facts_are_balanced_and_correct_for_skewed_task_id(spark, monkeypatch):
    monkeypatch.setattr(hour_steps, "ROWS_PER_SLICE", 2000)
    totals = daily_totals(bookings(spark, 9000, SKEWED_KEY_EXPR))
    tasks = make_estimated_tasks(spark, 8000)
    totals = totals.union(totals.where("date_day = 1"))
    facts = hour_steps.build_effort_facts_single_shuffle(totals, tasks, ["task_id"])
    assert_rows(
        facts, hour_steps.build_effort_facts(totals, tasks, ["task_id"]).collect()
    )
    partition_sizes = (
        facts.withColumn("task", spark_partition_id()).toPandas().groupby("task").size()
    )
    assert partition_sizes.max() < 2000


def test_stream_shuffles_daily_totals_once(
    spark, export, target, tmp_path, monkeypatch
):
    source = export(make_shop_export())
    input_dir = str(tmp_path / "inbox")
    shuffle_counts = []

    def spy_materialize(df):
        if "effort_spent_hours" in df.columns and "id" not in df.columns:
            shuffle_counts.append(
                sum("user_full_name" in columns for columns in get_shuffle_columns(df))
            )
        return materialize(df)

    monkeypatch.setattr(hours_fact, "materialize", spy_materialize)
    source.entries.write.parquet(input_dir)
    stream = read_parquet_stream(spark, input_dir, source.entries.schema)
    hours_fact.maintain_hours_fact(stream, source, target).awaitTermination()
    assert shuffle_counts == [1]


def test_bookings_are_shuffled_once_each_for_target_user_and_merge(
    spark, tmp_path, merges
):
    for suffix in ("_prev", ""):
        folder = write_export(tmp_path / "exports", make_shop_export(), suffix, False)
    declared_star_lasting_view(spark, folder)
    shuffle_counts = [
        sum("minutesspent" in columns for columns in get_shuffle_columns(df))
        for df in merges
    ]
    assert shuffle_counts == [0, 0, 3] * 2


def test_hours_view_partition_count_scales_with_row_count(
    spark, export, monkeypatch, capsys
):
    monkeypatch.setattr(hour_steps, "ROWS_PER_SLICE", 1)
    tables = {**export(make_shop_export()), "hourentries": bookings(spark, 5000)}
    preview_hours_view(RepairedExport(TrackerExport(spark, tables.get))).explain()
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert partition_counts == [str(5000 + tables["tasks"].count())] * 2


def sum_shuffle_metric(df: DataFrame, metric: str, column: str) -> int:
    """Run the query and sum ``metric`` over the shuffles whose output includes ``column``."""

    def visit(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_match = node.nodeName() == "Exchange" and column in node.output().toString()
        return (node.metrics().apply(metric).value() if is_match else 0) + sum(
            map(visit, children)
        )

    df.toArrow()
    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def test_shuffle_bytes_per_stored_row_are_below_hex_hash_length(spark):
    item_dim = Dimension("item", ["code"])
    staged = spark.range(NUM_ROWS).selectExpr("id code", "id n")
    stored = materialize(
        merge_rows(item_dim, staged, None, 0, march_datetime(1)).drop(
            "action", "_repeated"
        )
    )
    merged = merge_rows(item_dim, staged.limit(0), stored, 0, march_datetime(2)).select(
        *stored.columns
    )
    assert 0 < sum_shuffle_metric(merged, "shuffleBytesWritten", "code") < 32 * NUM_ROWS
    assert_rows(merged, stored.collect())


@pytest.mark.parametrize("mode", ["safe", "concat"])
def test_merge_preserves_hashes_written_by_another_loader(table, mode):
    hashes = [(1, ""), (2, None), (3, "#"), (4, "0" * 32), (5, "")]
    stored = table(
        "id long, type1hash string, lastupdated timestamp_ntz, code int, N int",
        *((code, row_hash, march_datetime(1), code, 7) for code, row_hash in hashes),
    )
    item_dim = Dimension("item", ["code"], hash_mode=mode)
    staged = table("code int, n long", (5, 7))
    merged = merge_rows(item_dim, staged, stored, 5, march_datetime(2))
    assert_rows(
        merged.where("action = 'V' AND n = 7").select("id", "type1hash"), hashes[:4]
    )
    assert_rows(merged.where("action = 'U'").select("id", "n"), [(5, 7)])


@pytest.mark.parametrize("words, most", [(1, 1001), (1024, 120)])
def test_join_candidate_bitmap_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    df = spark.range(-500, 501).selectExpr("int(nullif(id, 500)) AS parent")
    parents = df.where("parent % 10 = 0 OR parent IS NULL").selectExpr(
        "bigint(parent) AS id"
    )
    candidates = (
        joins.mark_join_candidates(df, parents, "parent", "maybe")
        .where("maybe")
        .collect()
    )
    assert {row.id for row in parents.collect()} <= {row.parent for row in candidates}
    assert len(candidates) <= most


def test_stale_fact_causes_does_not_shuffle_unrelated_facts(spark, store):
    facts = spark.range(5000).selectExpr(
        "id AS s_id",
        "id AS t_id",
        *(f"1 AS date_{part}" for part in ("year", "month", "day")),
        "'User A' AS user_full_name",
        "30L AS effort_spent_minutes",
        "IF(id % 2 = 0, 'I', NULL) AS action",
    )
    store.replace("st_hourentry", facts.where("t_id > 0").replace("User A", "User B"))
    store.replace("vanished_hourentry", facts.where("t_id < 3").drop("action"))
    for name in ("task", "story"):
        store.replace(
            f"di_{name}", spark.range(5000).selectExpr("id", f"id AS {name}_id")
        )
        store.replace(f"vanished_{name}", spark.range(0))
    causes = stale_fact_causes(store).select("task_id", "cause")
    assert 0 < sum_shuffle_metric(causes, "shuffleRecordsWritten", "t_id") < 100
    assert_rows(
        causes, [(0, "task_moved"), (1, "entries_changed"), (2, "user_changed")]
    )


def test_extract_shuffles_entries_once_after_user_join(export, store, monkeypatch):
    shuffles_by_table = {}
    original_replace = TableStore.replace

    def spy_replace(store, name, df):
        if name == "ex_hourentry":
            shuffles_by_table[name] = get_shuffle_columns(df)
        original_replace(store, name, df)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    extract_hours(store, RepairedExport(export(make_shop_export())))
    user_shuffles = [
        columns
        for columns in shuffles_by_table["ex_hourentry"]
        if "user_full_name" in columns
    ]
    assert sum("task_id" in columns for columns in user_shuffles) == 1


def test_daily_totals_are_balanced_and_correct_for_skewed_and_null_task_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(hour_steps, "ROWS_PER_SLICE", 2000)
    entries = bookings(
        spark, 9000, f"IF(id % 3 = 1, NULL, {SKEWED_KEY_EXPR})"
    ).withColumns(
        {
            "story_id": expr("IF(id < 90, id, NULL)"),
            "date": expr("IF(id % 50 > 0, date, NULL)"),
        }
    )
    entries = entries.union(entries.where("id < 500"))
    tasks = make_estimated_tasks(spark, 8000)
    users = spark.range(2).selectExpr("id", "nullif(string(id), '0') AS fullname")
    totals = hour_steps.daily_minutes_with_story(entries, users, tasks)
    reference_totals = hour_steps.daily_minutes(hour_steps.join_users(entries, users))
    assert_rows(totals, hour_steps.join_task_story(reference_totals, tasks).collect())
    partition_sizes = (
        totals.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.max() < 2000


def get_input_size_bytes(df: DataFrame) -> int:
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def test_materialized_data_is_no_larger_than_stored_table(spark, store):
    df = bookings(spark, NUM_ROWS)
    store.replace("bookings", df)
    assert (
        0
        < get_input_size_bytes(materialize(df))
        <= get_input_size_bytes(store.read("bookings"))
    )


def test_skips_per_task_counts_unless_skew_is_possible(spark, monkeypatch):
    totals = daily_totals(bookings(spark, NUM_ROWS))
    shuffle_record_counts = []
    original_first = type(totals).first

    def spy_first(df):
        shuffle_record_counts.append(
            sum_shuffle_metric(df, "shuffleRecordsWritten", "count")
        )
        return original_first(df)

    monkeypatch.setattr(type(totals), "first", spy_first)
    hour_steps.build_effort_facts_single_shuffle(
        totals, make_estimated_tasks(spark, NUM_ROWS), ["task_id"]
    )
    assert 0 < sum(shuffle_record_counts) < NUM_ROWS / 3


def test_partitioned_load_clusters_rows_with_equal_attributes(spark, store):
    item_dim = Dimension("item", ["shelf", "code"], partition_by=["shelf"])
    staged = spark.range(3000).selectExpr(
        "id % 2 AS shelf", "id AS code", "id % 5 AS n"
    )
    load_dimension(store, item_dim, staged, march_datetime(1))
    values_per_file = [
        pq.read_table(file)["n"].to_pylist()
        for file in Path(store.root).rglob("*.parquet")
    ]
    assert sum(map(len, values_per_file)) == 3000
    assert all(
        len(list(groupby(values))) == len(set(values)) for values in values_per_file
    )


@pytest.mark.parametrize("rows_per_slice", [1, 1000])
def test_staging_shuffles_tasks_once_by_story_and_once_by_task(
    spark, store, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(hour_steps, "ROWS_PER_SLICE", rows_per_slice)
    store.replace("ex_hourentry", daily_totals(bookings(spark, 50)))
    store.replace("ex_task", make_estimated_tasks(spark, 40))
    for name in ("task", "story"):
        store.replace(
            f"st_{name}", spark.range(40).selectExpr("id", f"id AS {name}_id")
        )
    staged = warehouse.stage_hours(store)
    assert sum("effort_left" in columns for columns in get_shuffle_columns(staged)) == 2
    assert staged.count() == 40


def test_descriptions_of_valid_entries_are_not_shuffled(spark):
    entries = bookings(spark, 5000, "nullif(id, 3)").withColumns(
        {
            "user_id": expr("CASE id WHEN 1 THEN NULL WHEN 2 THEN 9 ELSE user_id END"),
            "description": expr("'Note ' || id"),
        }
    )
    tasks = spark.range(1, 5000).selectExpr(
        "id AS task_id", "IF(id = 4, 'no_story', NULL) AS task_problem"
    )
    rejected = get_rejected_entries(entries, spark.range(2), tasks).select(
        "description", "reason"
    )
    assert (
        5 <= sum_shuffle_metric(rejected, "shuffleRecordsWritten", "description") < 50
    )
    reasons = ["unknown_task", "unknown_user", "unknown_user", "no_target", "no_story"]
    assert_rows(
        rejected,
        [(f"Note {entry_id}", reason) for entry_id, reason in enumerate(reasons)],
    )
