"""Tests for source mixing by Poisson resampling: quantiles, source proportions and row order."""

import math
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tallystar.llm.mixing import (
    MixConfig,
    mix_sources,
    poisson_quantile,
    compute_source_rates,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS


def test_poisson_quantile_for_small_and_large_means(table):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(10**5)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (u, mean)
        for u in (1e-9, 0.1, 0.5, 0.9, 0.99999)
        for mean in (1e-6, 0.4, 3.0, 5000.0)
    ]
    actual_df = table("u double, mean double", *cases).select(
        "*", poisson_quantile("u", "mean")
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_proportions_match_weights_and_order_is_deterministic(documents):
    sources = ["hot"] * 6000 + [None] * 1500 + ["tiny"] * 20 + ["unwanted"] * 480
    docs = documents(
        ["long text" if name == "hot" else "abc" for name in sources], source=sources
    )
    config = MixConfig({"hot": 2, None: 1, "tiny": 1, "absent": 5}, epochs=2)
    rows = mix_sources(docs, config, numbered=True).toPandas()
    proportions = rows.fillna({"source": ""}).groupby("source").n_chars.sum() / (
        2 * 60_000
    )
    assert proportions.to_dict() == pytest.approx(
        {"hot": 0.5, "": 0.25, "tiny": 0.25}, rel=0.05
    )
    assert rows.shuffle_key.is_monotonic_increasing
    assert all(
        sorted(copy_indices) == list(range(len(copy_indices)))
        for _, copy_indices in rows.groupby("doc_id")["copy"]
    )

    rerun_df = mix_sources(docs.repartition(5), config)
    assert rerun_df.dtypes == docs.dtypes
    assert [row.doc_id for row in rerun_df.select("doc_id").collect()] == list(
        rows.doc_id
    )


def test_edge_case_rows_are_replicated_unchanged_without_python_udfs(documents):
    docs = documents(
        [*EDGE_CASE_TEXTS, "a", "a"], doc_id=[None] * len(EDGE_CASE_TEXTS) + [1, 1]
    )
    mixed_df = mix_sources(docs, MixConfig(epochs=15))
    assert set(mixed_df.collect()) == set(docs.collect())
    assert mixed_df.where(col("doc_id") == 1).count() % 2 == 0
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_temperature_flattens_source_distribution(documents):
    docs = documents(["x" * 90, "x" * 10], source=["large", "small"])
    expected = [("large", 90, 0.75, 75 / 90), ("small", 10, 0.25, 2.5)]
    assert_rows(compute_source_rates(docs, MixConfig(temperature=2)), expected)


def test_empty_input_unmatched_sources_and_zero_weights(documents):
    assert mix_sources(documents([])).isEmpty()
    assert mix_sources(documents(["a"]), MixConfig({"absent": 1})).isEmpty()
    with pytest.raises(ValueError):
        MixConfig({"web": 0})
