"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from tallystar.llm import near_duplicates, queries, tables
from tallystar.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    replace_random_words,
    split_lowercase_words,
    generate_random_text,
)


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    edges = (
        (a, b)
        for a, b in combinations(filter(shingles.get, shingles), 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    )
    component_ids = find_connected_components(list(shingles), edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = dict(queries.read_table(spark, sample).select("doc_id", "text").collect())
    assert_rows(
        queries.near_duplicate_groups(spark, sample), brute_force_clusters(texts, 2)
    )


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(documents):
    def make_numbered_text(prefix: str, start: int, stop: int) -> str:
        return " ".join(f"{prefix}_{n}" for n in range(start, stop))

    at_threshold = [
        make_numbered_text(f"at{n}", 0, stop) for n in range(40) for stop in (84, 104)
    ]
    below_threshold = [
        make_numbered_text(f"below{n}", 0, stop)
        for n in range(40)
        for stop in (83, 104)
    ]
    chain = [
        make_numbered_text("chain", start, start + 104) for start in range(300, 0, -10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é a",
        "b a",
        "a b",
        *at_threshold,
        *below_threshold,
        *chain,
    ]
    expected = brute_force_clusters(dict(enumerate(texts)), 5)
    assert (
        sum(not is_representative for *_, is_representative in expected) == 7 + 40 + 29
    )
    assert_rows(find_near_duplicates(documents(texts)), expected)


def test_large_clusters_match_brute_force(documents, small_batches, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 1 << 16)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    original, hub, template = (generate_random_text(rng, 200) for _ in range(3))
    # Spokes match only their hub, and a templated text matches only its own edited variant.
    near_copies = [replace_random_words(rng, original, 1) for _ in range(300)]
    spokes = [replace_random_words(rng, hub, 4) for _ in range(300)]
    templated_texts = [
        f"{template} {generate_random_text(rng, 30)}" for _ in range(300)
    ]
    variants = [replace_random_words(rng, text, 3) for text in templated_texts[:30]]
    texts = [*near_copies, *[original] * 200, *spokes, hub, *templated_texts, *variants]
    rng.shuffle(texts)
    assert_rows(
        find_near_duplicates(documents(texts)),
        brute_force_clusters(dict(enumerate(texts)), 5),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(documents):
    text = generate_random_text(random.Random(2), 100)
    texts = [text, text, f"{text} more", text, None, None, "other", "other"]
    docs = documents(texts, doc_id=[-5, -5, 2**62, None, 3, 4, 9, 9])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df.select("doc_id"), [[-5], [None], [3], [4], [9]])


def test_empty_table(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_config_rejects_too_few_trees_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        LshForestConfig(threshold=0.2, trees=4)
