"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import queries
from tallystar.llm.repeated_passages import remove_repeated_passages
from tallystar.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_text,
)


def reference_repeated_passages(
    texts: dict[int, str | None], width: int = 50
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            duplicate_mask[start : start + width] = b"x" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80), st.integers(1, 20))
def test_suffix_lcp_and_lpf_arrays_match_brute_force(values, depth):
    data = bytes(values)
    starts = np.arange(max(len(values) - depth + 1, 0))
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts]
    assert [windows[n] for n in order] == sorted(windows)
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in pairwise(sorted(windows))
    ]
    expected_lpf = [
        max(
            (len(commonprefix([windows[n], previous])) for previous in windows[:n]),
            default=0,
        )
        for n in order
    ]
    assert list(longest_previous_factors(order, lcp)) == expected_lpf


@pytest.mark.parametrize(
    "width, bucket_size", [(50, 1_000_000), (50, 1000), (17, 20_000)]
)
def test_edge_cases_and_frequent_passages_match_reference(
    documents, small_batches, width, bucket_size
):
    rng = random.Random(8)
    passage = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 2000),
    ]
    texts += ["é" * 25, "ũ" + "é" * 30]
    texts += [
        f"{generate_random_text(rng, 9)} {passage} {generate_random_text(rng, 9)}"
        for _ in range(300)
    ]
    texts += [passage[:size] for size in (49, 50, 51)] + [passage[:30], passage[30:60]]
    texts += [generate_random_text(rng, 80, 2) for _ in range(50)] + [
        generate_random_text(rng, 20) * 3
    ]
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    rows = remove_repeated_passages(
        documents(texts, doc_id=ids), width, bucket_size
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }
    assert len(rows) == len(texts) and actual == reference_repeated_passages(
        dict(zip(ids, texts)), width
    )


def test_sample_corpus_matches_reference(spark, sample):
    texts = dict(queries.read_table(spark, sample).select("doc_id", "text").collect())
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in reference_repeated_passages(
            texts
        ).items()
    ]
    assert_rows(queries.repeated_passage_cuts(spark, sample), expected)


def test_handles_duplicate_and_null_ids(documents):
    text = generate_random_text(random.Random(9), 20)
    deduplicated_df = remove_repeated_passages(
        documents([text] * 5, doc_id=[None, 1, 1, 2, 2])
    )
    expected = [(None, text), (1, text), (1, text), (2, ""), (2, "")]
    assert_rows(deduplicated_df.selectExpr("doc_id", "CAST(kept AS string)"), expected)


def test_preserves_nul_bytes_after_repeated_passage(documents):
    texts = [
        generate_random_text(random.Random(seed), 20) + suffix
        for seed in range(20)
        for suffix in ("", "\0")
    ]
    deduplicated_df = remove_repeated_passages(documents(texts).coalesce(1))
    assert_rows(deduplicated_df.filter("doc_id % 2 = 1").select("kept"), [[b"\0"]] * 20)


def test_handles_empty_input_and_texts_shorter_than_window(documents):
    assert remove_repeated_passages(documents([])).isEmpty()
    assert_rows(
        remove_repeated_passages(documents([None, "a"])).select("n_bytes"), [[0], [1]]
    )
