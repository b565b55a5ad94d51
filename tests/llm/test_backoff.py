"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tallystar.llm.backoff import BackoffConfig, count_ngrams, score_documents
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    generate_random_text,
)


def ngrams_of(text: str | None, order: int) -> Counter:
    words = tuple(split_lowercase_words(text))
    ngrams = (
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    )
    return Counter(ngrams) + Counter({(): len(words)})


def compute_reference_scores(text: str | None, counts: Counter, order: int) -> tuple:
    def score(ngram: tuple) -> float:
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * score(ngram[1:]) if ngram[1:] else 0.4 / max(counts[()], 1)

    words = tuple(split_lowercase_words(text))
    ngrams = [words[max(stop - order, 0) : stop] for stop in range(1, len(words) + 1)]
    log_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
    return (
        len(words),
        sum(not counts[ngram[-1:]] for ngram in ngrams),
        sum(not counts[ngram] for ngram in ngrams),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(documents, small_batches, order):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, n, rng.choice([4, 30, 900])) for n in range(100)),
    ]
    texts.append(texts[-1])
    doc_counts = [ngrams_of(text, order) for text in texts]
    corpus_counts = sum(doc_counts, Counter())
    expected = [
        (n, *compute_reference_scores(text, corpus_counts - doc_counts[n], order))
        for n, text in enumerate(texts)
    ]
    config = BackoffConfig(order, shard_bytes=1500, partition_ngrams=700)
    assert_rows(score_documents(documents(texts), config), expected)


def test_scores_against_separate_training_corpus(documents):
    training = documents(["the cat sat", "The cat ran", "a cat sat", None])
    docs = documents(["the cat sat down"] * 2 + ["a cat ran"], doc_id=[1, 1, None])
    first_score = math.log10(2 / 9 * 2 / 2 * 1 / 2 * 0.4**3 / 9)
    second_score = math.log10(1 / 9 * 1 / 1 * 0.4 * 1 / 3)
    scored = score_documents(docs, tables=count_ngrams(training)).drop("perplexity")
    assert_rows(
        scored,
        [
            (1, 4, 1, 1, first_score),
            (1, 4, 1, 1, first_score),
            (None, 3, 0, 1, second_score),
        ],
    )


def test_scores_larger_corpus_with_saved_ngram_counts(
    spark, documents, small_batches, tmp_path
):
    rng = random.Random(17)
    config = BackoffConfig(shard_bytes=800, partition_ngrams=100)
    training, texts = (
        [generate_random_text(rng, 40, 12) for _ in range(size)] for size in (10, 60)
    )
    count_ngrams(documents(training), config).write.parquet(str(tmp_path / "tables"))
    counts = sum((ngrams_of(text, 3) for text in training), Counter())
    assert_rows(
        score_documents(
            documents(texts), config, spark.read.parquet(str(tmp_path / "tables"))
        ),
        [
            (n, *compute_reference_scores(text, counts, 3))
            for n, text in enumerate(texts)
        ],
    )


def test_handles_empty_corpus(documents):
    assert score_documents(documents([])).isEmpty()
    scored = score_documents(
        documents([None, "word"]), tables=count_ngrams(documents([]))
    )
    assert_rows(scored, [(0, 0, 0, 0, 0.0, None), (1, 1, 1, 1, math.log10(0.4), 2.5)])
