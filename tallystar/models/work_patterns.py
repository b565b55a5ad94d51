"""Cluster users by the times at which they work."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

# SQL conditions under which an entry counts towards each of a user's three share features.
SHARE_CONDITIONS = {
    "early_share": "hour(date) < 9",
    "late_share": "hour(date) >= 13",
    "weekend_share": "weekday(date) >= 5",
}

_POINTS_PER_TASK = 1_000_000


def work_patterns(
    entries: DataFrame,
    users: DataFrame,
    num_clusters: int = 4,
    min_entries: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the share features and k-means ``pattern`` of each user with enough dated entries.

    The features are defined by `SHARE_CONDITIONS`. The model is fitted to the distinct feature
    vectors, weighted by user count. Their partitioning and sort order depend only on the data,
    which makes the clustering reproducible.
    """
    profiles = (
        entries.dropna(subset=["date"])
        .groupBy("user_id")
        .agg(
            count("*").alias("dated"),
            *(
                expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in SHARE_CONDITIONS.items()
            ),
        )
        .filter(col("dated") >= min_entries)
    )
    profiles = materialize(
        lookup(profiles, users, "user_id", [], how="inner").drop("dated")
    )
    if not (user_count := profiles.count()):
        return profiles.withColumn("pattern", lit(0))

    features = array_to_vector(array(*SHARE_CONDITIONS))
    training_df = (
        profiles.groupBy(*SHARE_CONDITIONS)
        .count()
        .repartition(1 + user_count // _POINTS_PER_TASK, *SHARE_CONDITIONS)
        .sortWithinPartitions(*SHARE_CONDITIONS)
        .withColumn("features", features)
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        weightCol="count",
        predictionCol="pattern",
    )
    return (
        kmeans.fit(training_df)
        .transform(profiles.withColumn("features", features))
        .drop("features")
    )
