"""Tests for quality metrics against a pure-Python reference, and for per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.quality_rules import (
    QualityRules,
    QualitySignal,
    filter_by_quality,
    fit_thresholds,
    evaluate_quality,
    compute_text_stats,
    build_signal_sketches,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_text, split_words

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_edge_case_metrics_match_reference(documents, small_batches):
    rng = random.Random(3)
    fuzz_texts = [
        "".join(rng.choices("aAb#<é \n\r", k=rng.randrange(400))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(generate_random_text(rng, 60, 3) for _ in range(50)),
        *["a b c d e"] * 2,
    ]
    expected = [(n, *reference_base_metrics(text)) for n, text in enumerate(texts)]
    assert_rows(
        evaluate_quality(documents(texts)).select("doc_id", *BASE_METRIC_COLUMNS),
        expected,
    )


def test_quality_filter_agrees_with_sample_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    rows = queries.quality_verdicts(spark, sample).join(labels, "doc_id").toPandas()
    assert not rows.kept[rows.base_failed].any()
    assert rows.kept[(rows.quality == 1) & ~rows.base_failed].mean() > 0.995
    assert rows.kept[rows.quality == 0].mean() < 0.05


def test_thresholds_fall_back_from_source_to_language_to_corpus(documents):
    rng = random.Random(4)

    def generate_code_text() -> str:
        return generate_random_text(rng, 40).replace(" ", " && ")

    rows = [
        *[(generate_random_text(rng, 40), "en", "web", True) for _ in range(500)],
        *[(generate_code_text(), None, "code", True) for _ in range(100)],
        (generate_code_text(), "en", "web", False),
        (generate_code_text(), None, "rare", True),
        (generate_code_text(), "en", None, False),
        (generate_code_text(), "rare", "code", False),
    ]
    texts, langs, sources, should_keep = zip(*rows)
    docs = documents(texts, lang=langs, source=sources)
    assert_rows(evaluate_quality(docs).select("doc_id", "kept"), enumerate(should_keep))
    docs_with_duplicate = docs.union(docs.where("doc_id = 0"))
    assert_rows(
        filter_by_quality(docs_with_duplicate),
        [row for row in docs_with_duplicate.collect() if should_keep[row.doc_id]],
    )


def test_merged_sketches_approximate_full_corpus_quartiles(documents):
    rng = random.Random(5)
    lengths = [int(rng.lognormvariate(4.5, 0.5)) + 10 for _ in range(600)]
    docs = documents(generate_random_text(rng, length) for length in lengths)
    rules = QualityRules(
        [QualitySignal("length", "n_words", 0, two_sided=True)], reach=0
    )
    short_doc_sketches, long_doc_sketches = (
        build_signal_sketches(compute_text_stats(docs.where(predicate)), rules)
        for predicate in ("n_chars < 500", "n_chars >= 500")
    )
    (thresholds,) = (
        fit_thresholds(short_doc_sketches.union(long_doc_sketches), rules)
        .select("limits.length.*")
        .collect()
    )
    exact_quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert list(thresholds) == pytest.approx(list(exact_quartiles), rel=0.01)


def test_handles_empty_and_null_only_input(documents):
    assert filter_by_quality(documents([])).isEmpty()
    assert_rows(
        evaluate_quality(documents([None], doc_id=[None])).select("kept"), [[False]]
    )
