"""Mix sources to target weights with Poisson resampling, in pure Spark SQL.

Each source gets the sampling rate at which its text reaches its target share of the mix. Each
document's copy count is drawn from a Poisson distribution with that mean, which handles both
downsampling and upsampling. All draws are hash-based, so task retries and reruns give the same mix.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    greatest,
    length,
    lit,
    md5,
    struct,
    substring,
    try_divide,
)

from tallystar.llm.tables import broadcast_if_small
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize
from tallystar.sources.literals import create_literal_table

# Copies are generated in chunks of this size. Above this rate, chunks are repartitioned across all
# tasks to avoid skew.
_COPIES_PER_CHUNK = 16


@dataclass(frozen=True)
class MixConfig:
    """Target source proportions and total size of the mix, both measured in characters.

    ``weights`` need not sum to 1, and sources missing from it are excluded. Without ``weights``,
    each source is weighted by its size to the power ``1 / temperature``, which flattens the
    distribution. The expected output size is ``epochs`` times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [1] if self.weights is None else self.weights.values()
        if (
            self.temperature <= 0
            or self.epochs <= 0
            or not any(weights)
            or min(weights) < 0
        ):
            raise ValueError(
                "Temperature, epochs and some weight must be positive, none negative."
            )


def compute_source_rates(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each ``source`` in the mix with its ``size``, target ``share`` and sampling ``rate``."""
    size = greatest(length("text"), lit(1))
    source = col("source").cast("string").alias("source")
    sizes = docs.groupBy(source).agg(F.sum(size).alias("size"))
    if config.weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / config.temperature))
    else:
        rows = (
            {"source": name, "weight": float(weight)}
            for name, weight in config.weights.items()
        )
        weights = create_literal_table(docs.sparkSession, rows)
        weighted = lookup(
            sizes, weights, "source", ["weight"], key="source", null_safe=True
        )
    weighted = materialize(weighted)
    total_size, total_weight = weighted.select(F.sum("size"), F.sum("weight")).first()
    share = try_divide("weight", lit(total_weight))
    rate = share * config.epochs * lit(total_size) / col("size")
    rates = weighted.select("source", "size", share.alias("share"), rate.alias("rate"))
    return rates.filter("rate > 0")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), *, numbered: bool = False
) -> DataFrame:
    """Resample the rows of ``docs`` and return them in random order, with all their columns.

    The order is global when partitions are read in index order. If ``numbered``, the columns
    ``copy`` (zero-based) and ``shuffle_key`` (ascending, between 0 and 1) are added or replaced.

    A null source is treated as a separate source. A null or empty text counts as one character.
    Draws are keyed on ``doc_id``, or on the text if that is null, so duplicates get the same draw.
    """
    rates = compute_source_rates(docs, config)
    sampling_key = concat_ws(
        ":", lit(config.seed), expr("nvl(string(doc_id), md5(text))")
    )
    keyed_docs = docs.select(
        struct("*").alias("document"),
        col("source").cast("string"),
        sampling_key.alias("key"),
    )
    rate_lookup = broadcast_if_small(rates)
    with_rates = lookup(
        keyed_docs,
        rate_lookup,
        "source",
        ["rate"],
        key="source",
        how="inner",
        null_safe=True,
    )
    # Exploding a single-element array stops Spark from recomputing the count in each filter on it.
    with_counts = with_rates.withColumn("draw", _hash_to_uniform(col("key"))).select(
        "document",
        "key",
        "rate",
        explode(array(poisson_quantile("draw", "rate"))).alias("n"),
    )
    chunks = with_counts.filter("n > 0").selectExpr(
        "*", f"explode(sequence(0, n - 1, {_COPIES_PER_CHUNK})) AS first"
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(f"rate > {_COPIES_PER_CHUNK}").isEmpty():
        high_rate_chunks = chunks.filter(f"rate > {_COPIES_PER_CHUNK}").repartition(
            num_partitions, "key", "first"
        )
        chunks = chunks.filter(f"rate <= {_COPIES_PER_CHUNK}").union(high_rate_chunks)
    copies = chunks.selectExpr(
        "document",
        "key",
        f"explode(sequence(first, least(first + {_COPIES_PER_CHUNK}, n) - 1)) AS copy",
    ).select(
        "document",
        "copy",
        _hash_to_uniform(concat_ws(":", "key", "copy")).alias("shuffle_key"),
    )

    # Shuffle keys are uniform, so equal-width ranges give balanced partitions without sampling.
    shuffled = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    document = col("document")
    for name in ("copy", "shuffle_key") if numbered else ():
        document = document.withField(name, col(name))
    ordered = shuffled.sortWithinPartitions("shuffle_key")
    return ordered.select(document.alias("document")).select("document.*")


def poisson_quantile(probability: str, mean: str) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Both arguments are column names, and the mean must be positive. Terms are computed in log space
    because the first ones underflow for a large mean. The tail beyond nine standard deviations is
    below double precision and is truncated.
    """
    return expr(f"""aggregate(
            sequence(1, CAST({mean} + 9 * sqrt({mean}) + 16 AS int)),
            named_struct('count', 0, 'log_term', -{mean}, 'below', 0D),
            (at, k) -> named_struct(
                'count', at.count + IF(at.below + exp(at.log_term) < {probability}, 1, 0),
                'log_term', at.log_term + ln({mean} / k),
                'below', at.below + exp(at.log_term)),
            at -> at.count)""")


def _hash_to_uniform(key: Column) -> Column:
    """Map the key to a uniform value in (0, 1) using the first 52 bits of its MD5 hash."""
    return (conv(substring(md5(key), 1, 13), 16, 10).cast("long") + 0.5) / 2**52
