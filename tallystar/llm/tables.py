"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, to_json, xxhash64

from tallystar.scratch import materialize, create_scratch_folder, scratch_scope

MAX_BROADCAST_ROWS = 500_000

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to run eagerly and persist only its result, on shared storage.

    The job's first argument must be a DataFrame. To keep peak disk usage low, shuffle files are
    cleaned up as soon as each step is written, and intermediate tables when the job ends.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, 'result')}/data"
        previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
        spark.conf.set(_RELEASE_SHUFFLES, "true")
        try:
            with scratch_scope():
                result = job(rows, *args, **kwargs)
                result.write.parquet(path)
        finally:
            spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small, to avoid a shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )


def deduplicate_by_key(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` by non-null ``key``, without shuffling rows that have no duplicates.

    ``keys`` is a narrow table with the same values in its ``key`` column as ``rows``.
    """
    key_counts = keys.dropna(subset=[key]).groupBy(key).count()
    duplicate_keys = materialize(key_counts.filter("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return rows
    name = unique_column_name(rows, "repeated")
    duplicate_keys = broadcast_if_small(duplicate_keys.toDF(name))
    condition = col(key) == col(name)
    min_hash_row = min_by(struct("*"), xxhash64(to_json(struct("*")))).alias(name)
    deduplicated = (
        rows.join(duplicate_keys, condition, "left_semi").groupBy(key).agg(min_hash_row)
    )
    return rows.join(duplicate_keys, condition, "left_anti").union(
        deduplicated.select(f"{name}.*")
    )
