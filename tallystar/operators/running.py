"""Exact row numbers and running aggregates that stay parallel under data skew.

A plain window function processes a whole group in one task. Here the rows are first range
partitioned into partitions of about equal size, so a skewed group spans many. Each partition is
computed independently, then combined with one carry value aggregated from the preceding ones.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallystar.scratch import materialize

_SLICE = "_slice"
_ROW = "_row"
_GROUP = "_group"
_CARRY = "_carry"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, output_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by ``order_cols`` ascending with nulls first."""
    local_row_number = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    partitioned = _materialize_partition_ids(
        sorted_df.withColumn(_ROW, local_row_number)
    )
    # Only one count per partition is collected to the driver.
    counts = dict(partitioned.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = expr(f"array({offsets_sql})[{_SLICE}] + {_ROW}")
    return partitioned.withColumn(output_col, row_number).drop(_SLICE, _ROW)


def with_group_row_number(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add row numbers within each group, starting at 1."""
    return with_running_total(df, output_col, lit(1), group_cols, order_cols)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row. Nulls count as 0."""
    window = _partition_window(group_cols, order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = zeroifnull(col(_CARRY)) + zeroifnull(F.sum(value).over(window))
    return _with_partition_carry(df, value, F.sum, group_cols, order_cols).select(
        *df.columns, running_total.alias(output_col)
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group; null for the first row."""
    window = _partition_window(group_cols, order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = greatest(col(_CARRY), F.max(value).over(window))
    return _with_partition_carry(df, value, F.max, group_cols, order_cols).select(
        *df.columns, preceding_max.alias(output_col)
    )


def _materialize_partition_ids(df: DataFrame) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep partition ids stable.
    return materialize(df.withColumn(_SLICE, spark_partition_id()))


def _partition_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)


def _with_partition_carry(
    df: DataFrame,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    partitioned = _materialize_partition_ids(
        df.repartitionByRange(*group_cols, *order_cols)
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct(*group_cols, _SLICE).alias(_GROUP)
    carry_df = (
        partitioned.groupBy(*group_cols, _SLICE)
        .agg(agg_func(value).alias(_CARRY))
        .select(join_key, agg_func(_CARRY).over(preceding_window).alias(_CARRY))
        .dropna(subset=[_CARRY])
    )
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so
    # there is at most one carry row per partition.
    carry_df = broadcast(carry_df)
    # Use one task per range partition; hashing could colocate several from one skewed group.
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = partitioned.repartitionById(max_partitions, _SLICE)
    return repartitioned.select("*", join_key).join(carry_df, _GROUP, "left")
