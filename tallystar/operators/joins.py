"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    pmod,
    xxhash64,
    zeroifnull,
)

_PROBE, _KEY = "_probe", "_key"

# Maximum number of 64-bit words in the `mark_join_candidates` bitmap (4 MB).
_BITMAP_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Column | str,
    take: Iterable[str],
    *,
    key: str = "id",
    how: Literal["left", "inner"] = "left",
    null_safe: bool = False,
    spread_nulls_by: Sequence[str] = (),
    dealt_by: str | None = None,
) -> DataFrame:
    """Add columns from the single row of ``table`` whose ``key`` equals ``on``.

    ``take`` holds SQL expressions over ``table``, such as ``"name AS parent_name"``. They are
    null for unmatched rows, unless ``how="inner"`` drops those rows.

    No broadcast hint is used: Spark picks the strategy from runtime sizes, and splits skewed
    partitions of a shuffle join. It skips the split when a downstream step could reuse the
    partitioning, so the join runs on a temporary copy of ``on`` that is dropped afterwards.

    If an integer ``on`` is often null, ``spread_nulls_by`` names columns whose hash salts the null
    keys, so those rows do not all go to one partition. They remain unmatched.

    If ``rows`` is already partitioned by a column that equals ``on`` wherever ``on`` is not null,
    pass it as ``dealt_by`` to avoid a shuffle. The caller must then exclude hot keys.
    """
    probe_df = rows.withColumn(_PROBE, col(on) if isinstance(on, str) else on)
    lookup_df = table.selectExpr(f"`{key}` AS {_KEY}", *take)
    join_condition = f"{_PROBE} {'<=>' if null_safe else '='} {_KEY}"
    if dealt_by:
        join_condition = f"`{dealt_by}` = {_KEY} AND {_PROBE} IS NOT NULL"
    elif spread_nulls_by:
        salt = f"xxhash64({', '.join(spread_nulls_by)})"
        join_condition = f"coalesce({_PROBE}, {salt}) = {_KEY} AND {_PROBE} IS NOT NULL"
    return probe_df.join(lookup_df, expr(join_condition), how).drop(_PROBE, _KEY)


def mark_join_candidates(
    rows: DataFrame, table: DataFrame, on: Column | str, flag: str, *, key: str = "id"
) -> DataFrame:
    """Add ``flag``, which is false only where no ``key`` of ``table`` equals the integer ``on``.

    Like a Bloom filter, the flag can prune most unmatched rows before an exact join without
    shuffling them. The keys, including null, are hashed into a bounded bitmap that is always small
    enough to broadcast. The false positive rate is about 10% at three million keys and grows with
    the number of keys.
    """

    def hash_to_word_and_mask(column: Column | str) -> tuple[Column, Column]:
        value = (col(column) if isinstance(column, str) else column).cast("bigint")
        bit_mask = call_function("shiftleft", expr("1L"), pmod(F.hash(value), 64))
        return pmod(xxhash64(value), _BITMAP_WORDS), bit_mask

    word_index, bit_mask = hash_to_word_and_mask(key)
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_word_and_mask(on)
    joined = lookup(rows, broadcast(bitmap), word_index, ["_bits"], key="_word")
    return joined.withColumn(flag, zeroifnull("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_bits"
    )


def semi_join_children(
    parents: DataFrame, children: DataFrame, foreign_key: str, key: str = "id"
) -> DataFrame:
    """Return the parents whose ``key`` appears in the children's ``foreign_key`` column."""
    return parents.join(
        _distinct_values(children, foreign_key), col(key) == col(_KEY), "left_semi"
    )


def anti_join_children(
    parents: DataFrame, children: DataFrame, foreign_key: str, key: str = "id"
) -> DataFrame:
    """Return the parents with no children. Unlike ``NOT IN``, this ignores null foreign keys."""
    return parents.join(
        _distinct_values(children, foreign_key), col(key) == col(_KEY), "left_anti"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _distinct_values(rows: DataFrame, column: str) -> DataFrame:
    return rows.selectExpr(f"`{column}` AS {_KEY}").distinct()
