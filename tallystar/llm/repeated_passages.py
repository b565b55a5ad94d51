"""Exact substring deduplication across documents, using longest previous factors (LPF).

A suffix whose LPF reaches the minimum length starts a duplicate passage. A suffix array of the
whole corpus would be many times the corpus size, so it is built in independent buckets, and only
over candidate duplicates:

1. A *window* is the first ``min_bytes`` of a suffix. Its *anchor* (minimizer) is the smallest hash
   among its substrings of about two thirds that length. Equal windows have equal anchors, and
   adjacent windows usually do, so a text splits into *runs* of windows that share an anchor.
2. The first pass shuffles only anchors. A run whose anchor is in no other document cannot match.
3. The second pass shuffles the bytes of the remaining runs by anchor, co-locating equal windows.
   Each bucket sorts its suffixes and finds the previous and next smaller ``doc_id`` in that order.

Hashes only determine where bytes are compared, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, octet_length

from tallystar.llm.arrays import (
    to_binary_array,
    to_list_array,
    pack_by_bucket,
    get_bytes_and_offsets,
    run_start_mask,
    elements,
    splitmix64,
    sizes_to_offsets,
    segment_indices,
)
from tallystar.llm.suffix_array import (
    uint64_window_view,
    longest_previous_factors,
    sort_suffixes,
)
from tallystar.llm.tables import select_id_and_text, stored_result
from tallystar.llm.words import slice_text_batches
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

ColumnArrays = dict[str, np.ndarray]

_SPANS_SCHEMA = "bucket long, doc_id array<long>, start array<int>, stop array<int>"
_RUNS_SCHEMA = "bucket long, doc_id array<long>, start array<int>, windows array<short>"
_SCAN_BYTES = 1 << 16
_BUFFER_BYTES = 24 << 20
_SLICE_BYTES = 4 << 20
_MAX_HOT_ANCHORS = 1 << 22


@dataclass(frozen=True)
class _AnchorConfig:
    """Window bucketing settings. Windows with a ``hot`` anchor are keyed by a full-window hash."""

    window: int
    buckets: int
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def longest_run(self) -> int:
        """The number of candidate substrings for a window's anchor."""
        return 1 + self.window * 3 // 8

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to anchor keys: the bucket in the high 32 bits, a fingerprint in the low 32."""
        return (splitmix64(hashes) % np.uint64(self.buckets << 32)).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_size: int = 500_000
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    Texts are compared as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes``
    that also occurs in a document with a smaller ``doc_id``; repeats within a document are kept.
    ``removed`` lists the maximal removed spans by ``start`` and ``stop``, and ``kept`` holds the
    remaining bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty. Rows that share a ``doc_id`` are one document and have the same
    ranges removed; rows with a null ``doc_id`` are excluded from matching. Other columns are
    ignored. ``bucket_size`` is the approximate number of suffixes a task sorts at a time.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be between 16 and 4096.")
    texts = select_id_and_text(docs)
    spans_df = _find_duplicate_spans(
        texts.dropna(subset=["doc_id"]), min_bytes, bucket_size
    )
    return lookup(texts, spans_df, "doc_id", ["spans"], key="doc_id").mapInArrow(
        lambda batches: map(_remove_spans, slice_text_batches(batches, _SLICE_BYTES)),
        "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary",
    )


@stored_result
def _find_duplicate_spans(texts: DataFrame, window: int, bucket_size: int) -> DataFrame:
    total_bytes = _total_bytes(texts)
    # The average run length is a fifth of the window size.
    anchoring = _AnchorConfig(window, math.ceil(5 * total_bytes / window / bucket_size))
    # There are no more windows than bytes, which bounds the number of hot anchors.
    hot_threshold = max(bucket_size // 4, total_bytes // _MAX_HOT_ANCHORS)
    # A run's bucket depends on the preceding runs, so a retried task must see the same row order.
    sorted_df = texts.sortWithinPartitions("doc_id", "text").withColumn("start", lit(0))
    anchors_df = sorted_df.mapInArrow(
        partial(_bucket_anchors, anchoring),
        f"{_RUNS_SCHEMA}, anchor array<int>, shared array<int>",
    )
    shared_df = materialize(
        anchors_df.groupBy("bucket").applyInArrow(
            lambda runs: _find_shared_runs(runs, anchoring, hot_threshold),
            f"{_SPANS_SCHEMA}, hot array<long>",
        )
    )
    hot_anchors = shared_df.select(explode("hot")).toArrow().column(0).to_numpy()

    candidates_df = lookup(
        texts, _merge_spans(shared_df), "doc_id", ["spans"], key="doc_id", how="inner"
    )
    passages_df = materialize(
        candidates_df.mapInArrow(
            lambda batches: map(
                _extract_spans, slice_text_batches(batches, _SLICE_BYTES)
            ),
            "doc_id long, start int, text binary",
        )
    )
    buckets = math.ceil(_total_bytes(passages_df) / bucket_size)
    runs_df = passages_df.mapInArrow(
        partial(
            _bucket_runs_with_bytes,
            replace(anchoring, hot=np.sort(hot_anchors)),
            buckets,
        ),
        f"{_RUNS_SCHEMA}, is_copy array<boolean>, data binary",
    )
    return _merge_spans(
        runs_df.groupBy("bucket").applyInArrow(
            lambda runs: _find_duplicate_windows(runs, anchoring), _SPANS_SCHEMA
        )
    )


def _total_bytes(texts: DataFrame) -> int:
    return texts.select(F.sum(octet_length("text"))).first()[0] or 1


def _iter_runs(
    anchoring: _AnchorConfig, batches: Iterable[pa.RecordBatch], with_bytes: bool
) -> Iterator[ColumnArrays]:
    """Yield the runs in each text. The input ``start`` is the text's byte offset in its document."""
    window = anchoring.window
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        shifts = batch["start"].to_numpy() - offsets[:-1]
        for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
            starts, sizes, anchors = _find_runs(anchoring, chunk, offsets - chunk_start)
            row_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            runs = {
                "doc_id": doc_ids[row_idx],
                "start": (shifts[row_idx] + chunk_start + starts).astype(np.int32),
                "windows": sizes.astype(np.int16),
                "anchor": anchors,
            }
            if with_bytes:
                width = anchoring.longest_run + window - 1
                runs["data"] = _padded_rows(chunk, starts, sizes + window - 1, width)
            yield runs


def _find_runs(
    anchoring: _AnchorConfig, data: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor of each run in texts delimited by ``text_ends``."""
    window = anchoring.window
    max_run = anchoring.longest_run
    hot_anchors = anchoring.hot
    hashes = _substring_hashes(data, window - max_run + 1)
    minimizers = _sliding_minimum(hashes, max_run)
    is_run_start = run_start_mask(minimizers)
    # Windows that cross a text boundary form separate runs, which are dropped by zeroing their size.
    boundaries = np.concatenate([text_ends - window + 1, text_ends])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(is_run_start))
    anchors = anchoring.keys(minimizers[starts])
    sizes[starts + window > text_ends[np.searchsorted(text_ends, starts, "right")]] = 0

    # Split the oversized runs that periodic text produces, and split hot runs into single windows.
    is_hot = np.searchsorted(hot_anchors, anchors) < np.searchsorted(
        hot_anchors, anchors, "right"
    )
    steps = np.where(is_hot, 1, max_run)
    run_idx, split_idx = segment_indices(-(-sizes // steps))
    split_offsets = split_idx * steps[run_idx]
    anchors = anchors[run_idx]
    is_hot = is_hot[run_idx]
    starts = starts[run_idx] + split_offsets
    sizes = np.minimum(sizes[run_idx] - split_offsets, steps[run_idx])
    hot_starts = starts[is_hot]
    anchors[is_hot] = anchoring.keys(
        splitmix64(hashes[hot_starts]) + hashes[hot_starts + max_run - 1]
    )
    return starts, sizes, anchors


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = uint64_window_view(data)[:-7].astype(np.uint64)
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    return rows * (np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None])


def _rebatch(chunks: Iterable[ColumnArrays]) -> Iterator[ColumnArrays]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += sum(column.nbytes for column in chunk.values())
        if buffered_bytes >= _BUFFER_BYTES:
            yield {
                name: np.concatenate([chunk.pop(name) for chunk in buffer])
                for name in list(chunk)
            }
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }


def _bucket_anchors(
    anchoring: _AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket runs by anchor. ``shared`` counts windows whose anchor is already in several documents.

    One representative run keeps such an anchor and carries the total count. The others are salted,
    so that a very common passage (e.g. one in a third of the corpus) does not skew one bucket.
    """
    for runs in _rebatch(_iter_runs(anchoring, batches, with_bytes=False)):
        anchors = runs.pop("anchor")
        group_ids, representatives, is_shared = _group_by_anchor(
            anchors, runs["doc_id"]
        )
        shared_counts = is_shared[group_ids].astype(np.int32)
        is_salted = is_shared[group_ids]
        shared_counts[representatives] *= np.bincount(
            group_ids, runs["windows"]
        ).astype(np.int32)
        is_salted[representatives] = False
        salts = splitmix64(runs["doc_id"][is_salted]) + runs["start"][is_salted].astype(
            np.uint64
        )
        anchors[is_salted] = anchoring.keys(salts)
        yield pack_by_bucket(
            anchors >> 32, **runs, anchor=anchors.astype(np.int32), shared=shared_counts
        )


def _group_by_anchor(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each run's group ID, each group's first run, and a mask of multi-document groups."""
    order = np.argsort(anchors)
    is_group_start = run_start_mask(anchors[order])
    representatives = np.minimum.reduceat(order, np.flatnonzero(is_group_start))
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    is_shared = np.zeros(len(representatives), bool)
    is_shared[group_ids[doc_ids != doc_ids[representatives][group_ids]]] = True
    return group_ids, representatives, is_shared


def _find_shared_runs(
    runs: pa.Table, anchoring: _AnchorConfig, hot_threshold: int
) -> pa.Table:
    """Return a bucket's spans whose anchor is in several documents, plus a row of its hot anchors."""
    doc_ids, starts, window_counts, anchors, shared_counts = map(
        elements, runs.columns[1:]
    )
    group_ids, representatives, is_shared = _group_by_anchor(anchors, doc_ids)
    is_shared[group_ids[shared_counts > 0]] = True
    is_candidate = is_shared[group_ids]
    spans = _bucket_spans_by_document(
        doc_ids[is_candidate],
        starts[is_candidate],
        window_counts[is_candidate],
        anchoring,
    )
    is_hot = (
        np.bincount(group_ids, np.maximum(shared_counts, window_counts)) > hot_threshold
    )
    hot_anchors = np.int64(runs["bucket"][0].as_py() << 32) | anchors[
        representatives[is_hot]
    ].view(np.uint32)
    hot_anchors = pa.table(
        {"hot": to_list_array(hot_anchors, np.array([0, len(hot_anchors)]))}
    )
    return pa.concat_tables([spans, hot_anchors], promote_options="default")


def _bucket_runs_with_bytes(
    anchoring: _AnchorConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket runs by anchor, including their bytes.

    A run that duplicates one from an earlier document in the same buffer adds nothing to the suffix
    order. It is flagged as a copy and salted, so that large duplicate groups do not cause skew.
    """
    for runs in _rebatch(_iter_runs(anchoring, batches, with_bytes=True)):
        anchors = runs.pop("anchor")
        data = runs.pop("data")
        doc_ids = runs["doc_id"]
        encoded = to_binary_array(
            data, np.arange(len(data) + 1) * data.shape[1]
        ).dictionary_encode()
        # Include the length in the key to distinguish zero bytes in the text from padding.
        content_keys = (
            encoded.indices.to_numpy().astype(np.int64) << 16 | runs["windows"]
        )
        unique_keys, content_ids = np.unique(content_keys, return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), doc_ids.max())
        np.minimum.at(min_doc_ids, content_ids, doc_ids)
        is_copy = doc_ids > min_doc_ids[content_ids]
        data[is_copy] = 0
        bucket_ids = splitmix64(anchors ^ doc_ids * is_copy) % np.uint64(buckets)
        yield pack_by_bucket(bucket_ids, **runs, is_copy=is_copy, data=data)


def _find_duplicate_windows(runs: pa.Table, anchoring: _AnchorConfig) -> pa.Table:
    """Return the spans of a bucket's windows that also occur under a smaller ``doc_id``."""
    doc_ids, starts, window_counts, is_copy, data = map(elements, runs.columns[1:])
    run_idx, window_idx = segment_indices(window_counts)
    is_duplicate = is_copy[run_idx]
    suffixes = np.flatnonzero(~is_duplicate)
    positions = (
        run_idx[suffixes] * (len(data) // len(window_counts)) + window_idx[suffixes]
    )
    order, lcp = sort_suffixes(data, positions, anchoring.window)
    suffixes = suffixes[order]
    lpf = longest_previous_factors(doc_ids[run_idx[suffixes]], lcp, anchoring.window)
    is_duplicate[suffixes] = lpf >= anchoring.window

    segment_starts = np.flatnonzero(run_start_mask(is_duplicate) | (window_idx == 0))
    counts = np.diff(segment_starts, append=len(run_idx))[is_duplicate[segment_starts]]
    run_idx, window_idx = (
        values[segment_starts[is_duplicate[segment_starts]]]
        for values in (run_idx, window_idx)
    )
    return _bucket_spans_by_document(
        doc_ids[run_idx], starts[run_idx] + window_idx, counts, anchoring
    )


def _bucket_spans_by_document(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchoring: _AnchorConfig,
) -> pa.Table:
    """Convert consecutive windows to byte spans, bucketed by ``doc_id``."""
    stops = (starts + window_counts + (anchoring.window - 1)).astype(np.int32)
    bucket_ids = splitmix64(doc_ids) % np.uint64(anchoring.buckets)
    return pa.table(
        pack_by_bucket(
            bucket_ids, doc_id=doc_ids, start=starts.astype(np.int32), stop=stops
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning each ``doc_id`` with its sorted ``spans``."""

    def merge_bucket(table: pa.Table) -> pa.Table:
        doc_ids, doc_idx = np.unique(elements(table["doc_id"]), return_inverse=True)
        starts, stops = (
            np.sort(doc_idx << 32 | elements(table[name])) for name in ("start", "stop")
        )
        has_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, has_gap)]
        stops = stops[np.append(has_gap, True)]
        merged_spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )
        offsets = sizes_to_offsets(np.bincount(starts >> 32))
        return pa.table(
            {"doc_id": doc_ids, "spans": to_list_array(merged_spans, offsets)}
        )

    grouped = spans_df.dropna(subset=["bucket"]).groupBy("bucket")
    return grouped.applyInArrow(
        merge_bucket, "doc_id long, spans array<struct<start: int, stop: int>>"
    )


def _split_at_spans(docs: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at span boundaries, returning the parts, their row indices and a span mask."""
    data, offsets = get_bytes_and_offsets(docs["text"])
    span_counts = pc.fill_null(docs["spans"].value_lengths(), 0).to_numpy()
    row_idx, part_idx = segment_indices(2 * span_counts + 1)
    part_offsets = offsets[row_idx]
    part_offsets[part_idx > 0] += np.column_stack(
        docs["spans"].flatten().flatten()
    ).ravel()
    part_offsets = np.append(np.minimum(part_offsets, offsets[row_idx + 1]), len(data))
    return to_binary_array(data, part_offsets), row_idx, part_idx % 2 == 1


def _extract_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    parts, row_idx, is_span = _split_at_spans(docs)
    columns = {
        "doc_id": docs["doc_id"].take(row_idx[is_span]),
        "start": docs["spans"].flatten().field("start"),
        "text": parts.filter(is_span),
    }
    return pa.record_batch(columns)


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    parts, row_idx, is_span = _split_at_spans(docs)
    kept_bytes, offsets = get_bytes_and_offsets(parts.filter(~is_span))
    span_counts = np.bincount(row_idx[is_span], minlength=len(docs))
    columns = {
        "doc_id": docs["doc_id"],
        "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
        "removed": to_list_array(
            docs["spans"].flatten(), sizes_to_offsets(span_counts)
        ),
        "kept": to_binary_array(kept_bytes, offsets[sizes_to_offsets(span_counts + 1)]),
    }
    return pa.record_batch(columns)
