"""Test scalar functions, views, SQL steps, running aggregates and sampling against plain Python."""

import hashlib
import random
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftrightunsigned, xxhash64

from tallystar import sql_transform
from tallystar.functions.hashing import row_hash
from tallystar.functions.measures import minutes_to_hours
from tallystar.functions.text import normalize_name
from tallystar.operators import running
from tallystar.operators.checks import UniqueKey, check_unique
from tallystar.operators.conform import concat_values
from tallystar.operators.keys import placeholder_id
from tallystar.operators.sampling import stratified_sample
from tests.comparing import assert_rows


def test_minutes_to_hours_rounds_half_away_from_zero(table):
    minutes = [*range(-200, 200), 2**31 + 1, 5_999_999_999_996]
    df = table("m bigint", *([m] for m in (*minutes, None, 2**63 - 1)))
    expected = [
        (m, (Decimal(m) / 60).quantize(Decimal("0.1"), ROUND_HALF_UP)) for m in minutes
    ]
    assert_rows(
        df.select("m", minutes_to_hours("m")),
        [*expected, (None, None), (2**63 - 1, None)],
    )


def test_safe_hash_distinguishes_similar_rows(table):
    noon = datetime(2024, 1, 1, 12)
    texts = [
        None,
        "",
        "null",
        " ",
        "a",
        "A",
        'a","b":"a',
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    rows = [
        (a, b, t)
        for a in texts
        for b in texts
        for t in (noon, noon.replace(microsecond=1))
    ]
    df = table("a string, b string, t timestamp_ntz", *rows)
    assert df.select(row_hash(df.schema.fields)).dropna().distinct().count() == len(
        rows
    )


def test_concat_hash_follows_sql_concat_semantics(table):
    df = table("a string, b int, c boolean", ("é", -5, True), ("é", None, True))
    expected = hashlib.md5("é-51".encode()).hexdigest()
    assert_rows(df.select(row_hash(df.schema.fields, "concat")), [(expected,), (None,)])


def test_normalize_name_changes_only_case_accents_and_trailing_spaces(table):
    expected = {
        "ZOË  ": "zoe",
        "Zoe\N{COMBINING DIAERESIS}": "zoe",
        " Z  ø\t": " z  ø\t",
        None: None,
    }
    df = table("name string", *([name] for name in expected))
    assert_rows(df.select("name", normalize_name("name")), expected.items())


def test_concat_values_sorts_by_code_point_and_keeps_duplicates(table):
    tags = ["b", "a", "a", None, "", "😀", "～", "a b", "B"]
    df = table("k int, v string", *((1, tag) for tag in tags), (2, None), (None, "x"))
    assert_rows(concat_values(df, "k", "v"), [(1, ",B,a,a,a b,b,～,😀")])


def test_placeholder_ids_are_negative_and_unique(spark):
    id_col = explode(array(*(placeholder_id("id", slot, slots=2) for slot in (0, 1))))
    ids = [value for (value,) in spark.range(-500, 500).select(id_col).collect()]
    assert len(set(ids)) == 2000 and max(ids) < 0


def test_check_unique_reports_duplicate_ids_and_nulls(table):
    df = table("id int, name string", (1, None), (1, ""), (2, None), (3, "a"), (4, "A"))
    keys = [
        UniqueKey(column, "rows", {f"key_{column}": column}) for column in df.columns
    ]
    assert_rows(
        check_unique({"rows": df}, keys), [("id", 1, None, 2), ("name", None, None, 2)]
    )


def test_sql_transform_chains_steps_and_leaves_no_temp_views(spark, table):
    tables_before = spark.catalog.listTables()
    steps = {
        "doubled": "WITH own AS (SELECT n * 2 AS n FROM numbers) SELECT * FROM own;",
        "labelled": "SELECT '{n}', d.n + o.n FROM doubled d JOIN numbers o ON d.n = 2 * o.n -- end",
    }
    assert_rows(
        sql_transform(spark, steps, {"numbers": table("n int", (2,))}), [("{n}", 6)]
    )
    assert spark.catalog.listTables() == tables_before


def test_invalid_sql_step_raises_even_if_unused(spark):
    with pytest.raises(AnalysisException):
        sql_transform(
            spark, {"broken": "SELECT * FROM nowhere", "fine": "SELECT 1"}, {}
        )


def test_running_aggregates_are_exact_across_partitions(table, many_partitions):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 1, 2, 3]),
            step,
            rng.choice([None, None, *range(-9, 9)]),
        )
        for step in rng.sample(range(400), 400)
    ]
    df = table("g int, step int, v int", *rows)
    value_col = col("v")
    df = running.with_running_total(df, "total", value_col, ["g"], ["step"])
    df = running.with_preceding_max(df, "peak", value_col, ["g"], ["step"])
    df = running.with_group_row_number(df, "place", ["g"], ["step"])
    df = running.with_row_number(df, "number", ["g", "step"])

    expected = []
    for row_number, (g, step, v) in enumerate(
        sorted(rows, key=lambda r: (r[0] or 0, r[1])), 1
    ):
        preceding = [
            value
            for group, other_step, value in rows
            if group == g and other_step < step
        ]
        non_null = [value for value in preceding if value is not None]
        preceding_max = max(non_null, default=None)
        expected.append(
            (
                g,
                step,
                v,
                sum(non_null) + (v or 0),
                preceding_max,
                len(preceding) + 1,
                row_number,
            )
        )
    assert_rows(df, expected)


def test_stratified_sample_selects_lowest_hashes_per_group(table, many_partitions):
    sizes = {None: 120, 1: 1, 2: 50, 3: 51, 4: 6000, **dict.fromkeys(range(10, 60), 60)}
    groups = [group for group, size in sizes.items() for _ in range(size)]
    df = table("id bigint, g int", *enumerate(groups))
    sample = stratified_sample(
        df.repartition(5), "g", "id", one_in=50, seed=7
    ).collect()

    assert Counter(row.g for row in sample) == {
        g: ceil(n / 50) for g, n in sizes.items()
    }
    assert all(row.group_size == sizes[row.g] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(groups))

    hash_window = Window.partitionBy("g").orderBy(
        shiftrightunsigned(xxhash64(lit(7), "id"), 1)
    )
    ranked_rows = df.withColumn("place", F.row_number().over(hash_window)).collect()
    sampled_ids = {row.id for row in sample}
    assert sampled_ids == {
        row.id for row in ranked_rows if row.place <= ceil(sizes[row.g] / 50)
    }
    assert sampled_ids != {
        row.id for row in stratified_sample(df, "g", "id", one_in=50).collect()
    }
