"""Exact, reproducible stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallystar.operators.joins import lookup
from tallystar.operators.running import with_group_row_number
from tallystar.scratch import materialize

# Multiples of the sampling rate to try as score thresholds for each group.
_OVERSAMPLING_FACTORS = (1.1, 1.5, 2.5, 5, 12)


def stratified_sample(
    df: DataFrame, group_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each group's n rows, adding ``group_size`` and ``weight``.

    Each row is scored by hashing its id with the seed, and the lowest scores are selected. One
    counting pass finds a threshold per group that is guaranteed to retain enough rows, so only
    the few rows below it are sorted. Null is treated as its own group.
    """
    score = shiftrightunsigned(xxhash64(lit(seed), id_col), 11) / (1 << 53)
    scored = df.withColumn("_ticket", score)
    sample_size = expr(f"(count(*) + {one_in - 1}) div {one_in}")
    candidate_thresholds = [
        when(count_if(col("_ticket") < factor / one_in) >= sample_size, factor / one_in)
        for factor in _OVERSAMPLING_FACTORS
    ]
    group_stats = scored.groupBy(group_col).agg(
        count("*").alias("group_size"),
        sample_size.alias("_quota"),
        coalesce(*candidate_thresholds, lit(1.0)).alias("_bound"),
    )
    stats_cols = ["group_size", "_quota", "_bound"]
    with_stats = lookup(
        scored,
        materialize(group_stats),
        group_col,
        stats_cols,
        key=group_col,
        null_safe=True,
    )
    return (
        with_group_row_number(
            with_stats.filter("_ticket < _bound"),
            "_place",
            [group_col],
            ["_ticket", id_col],
        )
        .filter("_place <= _quota")
        .select(*df.columns, "group_size", expr("group_size / _quota AS weight"))
    )
