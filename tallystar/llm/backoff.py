"""Stupid Backoff language model scoring (Brants et al., 2007), as a join with count tables.

Documents are grouped into shards of about a million words. For each order, a shard's n-grams are
exploded, counted and hash-partitioned. Each partition aggregates its n-grams into a count table
and joins them to it; the counts are shuffled back to their shards, where scores are summed per
document. Pre-aggregating within each shard keeps frequent n-grams from causing skew, and each
shard sends a partition a single row of arrays. No n-gram is pruned and no table is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tallystar.llm.arrays import (
    to_list_array,
    pack_by_bucket,
    run_start_mask,
    elements,
    segment_indices,
)
from tallystar.llm.tables import select_id_and_text, stored_result
from tallystar.llm.words import ngram_hashes, split_words, slice_text_batches
from tallystar.operators.joins import union_all
from tallystar.scratch import materialize

_COUNT_TABLE_SCHEMA = "bucket long, ngrams array<long>, counts array<long>, total long"
_MATCHED_COUNTS_SCHEMA = "shard long, bucket long, counts array<long>"


@dataclass(frozen=True)
class BackoffConfig:
    """The maximum n-gram ``order``, and the ``discount`` applied at each backoff step.

    ``shard_bytes`` (of text) and ``partition_ngrams`` control how much data a task holds in
    memory. They do not affect the scores.
    """

    order: int = 3
    discount: float = 0.4
    shard_bytes: int = 6 << 20
    partition_ngrams: int = 1_500_000

    def __post_init__(self):
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "The order must be at least 1, and the discount in (0, 1]."
            )


@stored_result
def count_ngrams(docs: DataFrame, model: BackoffConfig = BackoffConfig()) -> DataFrame:
    """Build n-gram count tables for a corpus, which can be saved and used to score other documents.

    Returns one row per order ``n`` and ``bucket`` (one of ``buckets`` hash partitions), with the
    hashed ``ngrams``, their ``counts`` and the ``total`` of those counts.
    """
    shards, n_words = _shard_documents(docs, model)
    buckets = _num_buckets(n_words, model)
    return union_all(
        materialize(
            _explode_ngrams(shards, n, buckets)
            .groupBy("bucket")
            .applyInArrow(_build_count_table, _COUNT_TABLE_SCHEMA)
            .withColumns({"n": lit(n), "buckets": lit(buckets)})
        )
        for n in range(1, model.order + 1)
    )


@stored_result
def score_documents(
    docs: DataFrame,
    model: BackoffConfig = BackoffConfig(),
    tables: DataFrame | None = None,
) -> DataFrame:
    """Score each row of ``docs`` by how well n-gram counts from other texts predict its words.

    Counts come from ``tables`` (see `count_ngrams`) or, by default, from all *other* rows of
    ``docs`` (leave-one-out). A document never contributes to its own score, but its duplicates do.
    Words are compared after ASCII lowercasing, and n-grams by a 64-bit hash. A word's score is its
    n-gram count divided by its context count or, if the n-gram is unseen, the discount times its
    score with a shorter context. The unigram score is the word's relative frequency, with the
    discount used as the count of an unknown word. The first words of a text use whatever context
    is available.

    The output columns are ``doc_id``, ``n_words``, ``n_unknown``, ``n_backed_off`` (words whose
    longest n-gram is unseen), ``log10_score`` (summed over the words) and ``perplexity``. A null
    text, or one without words, scores 0 and has null perplexity. ``doc_id`` is passed through
    unchanged, and other input columns are ignored.
    """
    shards, n_words = _shard_documents(docs, model)
    buckets = _num_buckets(n_words, model)
    if tables is None:
        join_counts = partial(_self_join_counts, shards, buckets)
    else:
        join_counts = partial(_join_reference_counts, shards, buckets, tables)
        n_words = tables.filter("n = 1").select(F.sum("total")).first()[0] or 0
    # Materialize each order separately so that only one order's shuffle data is on disk at a time.
    counts = union_all(
        materialize(join_counts(n).withColumn("n", lit(n)))
        for n in range(1, model.order + 1)
    )
    leave_one_out = tables is None
    cogrouped = shards.groupBy("shard").cogroup(counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_counts: _score_shard(
            shard, shard_counts, model, n_words, leave_one_out
        ),
        "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double",
    ).withColumn("perplexity", expr("pow(10, try_divide(-log10_score, n_words))"))


def _num_buckets(n_words: int, model: BackoffConfig) -> int:
    return max(1, math.ceil(n_words / model.partition_ngrams))


def _shard_documents(docs: DataFrame, model: BackoffConfig) -> tuple[DataFrame, int]:
    """Return the dictionary-encoded words as one row per ``shard``, and the total word count."""

    def encode_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(pc.ascii_lower(batch["text"]))
        offsets = np.array([0, len(batch)])
        shard = {
            "doc_ids": to_list_array(batch["doc_id"], offsets),
            "lengths": to_list_array(words.counts, offsets),
            "n_words": [len(words.codes)],
            "vocabulary": [words.vocabulary_hashes().tobytes()],
            "codes": [zstandard.compress(words.codes.tobytes(), 1)],
        }
        return pa.record_batch(shard)

    shards = select_id_and_text(docs).mapInArrow(
        lambda batches: map(
            encode_shard, slice_text_batches(batches, model.shard_bytes)
        ),
        "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, codes binary",
    )
    shards = materialize(shards.withColumn("shard", monotonically_increasing_id()))
    return shards, shards.select(F.sum("n_words")).first()[0] or 0


def _word_hashes(shard: pa.Table | pa.RecordBatch) -> np.ndarray:
    codes = np.frombuffer(zstandard.decompress(shard["codes"][0].as_py()), np.int32)
    return np.frombuffer(shard["vocabulary"][0].as_py(), np.uint64)[codes]


def _compute_ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram ending at each word, skipping n-grams that cross a document boundary."""
    return ngram_hashes(hashes, n)[positions[n - 1 :] >= n - 1]


def _explode_ngrams(shards: DataFrame, n: int, buckets: int) -> DataFrame:
    """Return distinct ``ngrams`` in hash order and their ``counts`` per shard and bucket."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            _, positions = segment_indices(elements(shard["lengths"]))
            ngrams, counts = np.unique(
                _compute_ngram_hashes(_word_hashes(shard), positions, n),
                return_counts=True,
            )
            bucket = (ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            packed = pack_by_bucket(
                bucket, ngrams=ngrams.view(np.int64), counts=counts.astype(np.int32)
            )
            yield packed.append_column(
                "shard", pa.repeat(shard["shard"][0], len(packed))
            )

    schema = "bucket long, ngrams array<long>, counts array<int>, shard long"
    return shards.mapInArrow(explode, schema)


def _self_join_counts(shards: DataFrame, buckets: int, n: int) -> DataFrame:
    """Join n-grams to their corpus counts. Both sides share an input, so one shuffle suffices."""
    partitions = _explode_ngrams(shards, n, buckets).groupBy("bucket")
    return partitions.applyInArrow(
        lambda ngrams: _lookup_counts(ngrams, _build_count_table(ngrams)),
        _MATCHED_COUNTS_SCHEMA,
    )


def _join_reference_counts(
    shards: DataFrame, groups: int, tables: DataFrame, n: int
) -> DataFrame:
    """Join n-grams to the reference count ``tables``.

    Tables from a smaller corpus are salted and replicated so that the join still has at least
    ``groups`` groups.
    """
    tables = tables.filter(col("n") == n)
    buckets = tables.select(F.max("buckets")).first()[0] or 1
    n_salts = math.ceil(groups / buckets)
    ngrams = _explode_ngrams(shards, n, buckets).selectExpr(
        "*", f"pmod(hash(shard), {n_salts}) AS salt"
    )
    tables = tables.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS salt")
    partitions = ngrams.groupBy("bucket", "salt").cogroup(
        tables.groupBy("bucket", "salt")
    )
    return partitions.applyInArrow(_lookup_counts, _MATCHED_COUNTS_SCHEMA)


def _build_count_table(partition: pa.Table) -> pa.Table:
    ngrams = elements(partition["ngrams"])
    order = np.argsort(ngrams)
    run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
    counts = np.add.reduceat(
        elements(partition["counts"])[order], run_starts, dtype=np.int64
    )
    offsets = np.array([0, len(run_starts)])
    table = {
        "bucket": partition["bucket"][:1],
        "ngrams": to_list_array(ngrams[order[run_starts]], offsets),
        "counts": to_list_array(counts, offsets),
        "total": [counts.sum()],
    }
    return pa.table(table)


def _lookup_counts(partition: pa.Table, table: pa.Table) -> pa.Table:
    """Look up each n-gram of ``partition`` in the count ``table``, defaulting to 0."""
    query_ngrams = partition["ngrams"].combine_chunks()
    table_ngrams = np.append(elements(table["ngrams"]), 0)
    indices = np.searchsorted(table_ngrams[:-1], elements(query_ngrams))
    counts = np.append(elements(table["counts"]), 0)[indices] * (
        table_ngrams[indices] == elements(query_ngrams)
    )
    counts = to_list_array(counts, query_ngrams.offsets.to_numpy())
    return partition.select(["shard", "bucket"]).append_column("counts", counts)


def _score_shard(
    shard: pa.Table,
    shard_counts: pa.Table,
    model: BackoffConfig,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score a shard's documents, subtracting each document's own counts if ``leave_one_out``."""
    lengths = elements(shard["lengths"])
    hashes = _word_hashes(shard)
    doc_idx, positions = segment_indices(lengths)

    def get_reference_counts(n: int) -> np.ndarray:
        has_context = positions >= n - 1
        counts = np.zeros(len(doc_idx), np.int64)
        _, ngram_idx = np.unique(
            _compute_ngram_hashes(hashes, positions, n), return_inverse=True
        )
        totals = elements(
            shard_counts.filter(pc.equal(shard_counts["n"], n)).sort_by("bucket")[
                "counts"
            ]
        )
        counts[has_context] = totals[ngram_idx]
        if leave_one_out:
            doc_ngram_keys = doc_idx[has_context] << 32 | ngram_idx
            _, key_idx, own_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[has_context] -= own_counts[key_idx]
        return counts

    counts = get_reference_counts(1)
    n_reference_words = np.maximum(n_corpus_words - lengths * leave_one_out, 1)
    scores = np.maximum(counts, model.discount) / n_reference_words[doc_idx]
    is_unknown = is_backed_off = counts == 0
    for n in range(2, model.order + 1):
        context_counts, counts = np.roll(counts, 1), get_reference_counts(n)
        is_unseen = (counts == 0) & (positions >= n - 1)
        scores[is_unseen] *= model.discount
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        is_backed_off = is_backed_off | is_unseen
    doc_stats = {
        "doc_id": pc.list_flatten(shard["doc_ids"]),
        "n_words": lengths,
        "n_unknown": np.bincount(doc_idx[is_unknown], minlength=len(lengths)),
        "n_backed_off": np.bincount(doc_idx[is_backed_off], minlength=len(lengths)),
        "log10_score": np.bincount(doc_idx, np.log10(scores), len(lengths)).astype(
            float
        ),
    }
    return pa.table(doc_stats)
