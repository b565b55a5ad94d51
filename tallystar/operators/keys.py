"""Deterministic surrogate keys and placeholder ids, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tallystar.functions.names import quote_identifiers
from tallystar.operators.running import with_row_number

# Natural keys are hashed into buckets (LANE) with interleaved id sequences. Each bucket numbers its
# new keys independently (TURN), which avoids a global sort and an extra pass but leaves id gaps.
LANE, TURN = "_lane", "_turn"

# Enough buckets to keep each at a few million rows in a table with trillions of rows.
_LANES = 1 << 20


def repartition_by_key_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the hash bucket of the natural key, and add the bucket as `LANE`."""
    bucket = expr(f"pmod(xxhash64({', '.join(quote_identifiers(keys))}), {_LANES})")
    # Bucket numbers do not compress, so recompute them after the shuffle.
    return rows.repartition(bucket).select("*", bucket.alias(LANE))


def surrogate_id(last_id: int) -> Column:
    """Compute an id above ``last_id`` from a key's bucket (`LANE`) and 1-based rank (`TURN`)."""
    return expr(f"{last_id + 1}L + ({TURN} - 1L) * {_LANES} + {LANE}")


def with_surrogate_ids(rows: DataFrame, keys: Sequence[str], last_id: int) -> DataFrame:
    """Prepend a unique ``id`` column with values above ``last_id``. The ids are not consecutive."""
    row_number = F.row_number().over(Window.partitionBy(LANE).orderBy(*keys))
    numbered = repartition_by_key_bucket(rows, keys).withColumn(TURN, row_number)
    return numbered.select(surrogate_id(last_id).alias("id"), *rows.columns)


def assign_surrogate_keys(
    rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys not yet in ``existing``, with ids following its highest ``id``.

    Ids are consecutive in ascending key order. Null is treated as a regular value and sorts first.
    """
    if existing is None:
        return with_row_number(rows.select(*keys).distinct(), "id", keys)
    all_keys = rows.select(*keys).unionByName(
        existing.select(*keys, "id"), allowMissingColumns=True
    )
    new_keys = (
        all_keys.groupBy(*keys)
        .agg(F.max("id").alias("id"))
        .filter("id IS NULL")
        .drop("id")
    )
    last_id = zeroifnull(existing.agg(F.max("id")).scalar())
    return with_row_number(new_keys, "id", keys).withColumn("id", col("id") + last_id)


def placeholder_id(parent_id: str, slot: int = 0, slots: int = 1) -> Column:
    """Return a deterministic id for a parent's placeholder child.

    Placeholder ids are negative, so they never collide with real ids, which are positive. A parent
    may itself be a placeholder and may have ``slots`` kinds of placeholder child; every
    combination of parent and slot gets a unique id.
    """
    parent_expr = f"CAST(`{parent_id}` AS bigint)"
    zigzag_encoded = (
        f"IF({parent_expr} >= 0, 2 * {parent_expr}, -2 * {parent_expr} - 1)"
    )
    return expr(f"-({slots} * {zigzag_encoded} + {slot + 1})")
