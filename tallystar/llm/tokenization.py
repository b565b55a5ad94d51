"""Encode documents to token ids and decode them back, using a compiled BPE automaton."""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallystar.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_by_size,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from tallystar.llm.bpe_automaton import BpeAutomaton
from tallystar.llm.tables import select_id_and_text
from tallystar.llm.words import slice_text_batches

_SLICE_BYTES, _SLICE_TOKENS = 4 << 20, 2 << 20
_REMEMBERED_CHUNKS = 1 << 18
_LONGEST_REMEMBERED = 64


def encode_documents(docs: DataFrame, automaton: BpeAutomaton) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id`` and the token ``ids`` of its full text.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, and other columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(automaton)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode(batch["text"])}
            )

    return _sanitize_texts(docs).mapInArrow(
        encode_partition, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, automaton: BpeAutomaton) -> DataFrame:
    """Decode the token ``ids`` in each row of ``encoded``, returning ``doc_id`` and ``text``.

    Special tokens are included in the text. A null array decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _make_decoder(automaton)
        for batch in batches:
            for rows in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), _SLICE_TOKENS
            ):
                texts = decode(batch["ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ids = encoded.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "nvl(ids, array()) AS ids"
    )
    return ids.mapInArrow(decode_partition, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, automaton: BpeAutomaton) -> DataFrame:
    """Encode and decode documents in one pass, for writing round-trip-validated training files.

    Returns ``doc_id``, ``n_tokens``, ``tokens`` (the ids as little-endian unsigned 32-bit integers)
    and ``decoded`` (the text decoded from them). See `encode_documents` and `decode_documents`.
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(automaton)
        decode = _make_decoder(automaton)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = encode(batch["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "tokens": to_binary_array(
                    ids.values.to_numpy().astype("<u4"), 4 * offsets
                ),
                "decoded": decode(ids),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, tokens binary, decoded string"
    return _sanitize_texts(docs).mapInArrow(round_trip_partition, schema)


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )


def _make_encoder(automaton: BpeAutomaton) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that tokenizes each distinct chunk once, with an LRU cache across calls."""

    def encode_chunk(chunk: bytes) -> bytes:
        return array("i", automaton.encode(chunk.decode())).tobytes()

    encode_chunk_cached = lru_cache(_REMEMBERED_CHUNKS)(encode_chunk)

    def encode(texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(_find_whitespace_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = [
            (
                encode_chunk(chunk)
                if len(chunk) > _LONGEST_REMEMBERED
                else encode_chunk_cached(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, starts = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return to_list_array(
            ids.view(np.int32), starts[np.searchsorted(boundaries, offsets)] // 4
        )

    return encode


def _find_whitespace_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of where ASCII whitespace follows non-whitespace. No word spans a boundary.

    All non-ASCII whitespace has the lead byte C2 or E1 to E3, so no boundary is placed after a
    character with one of those lead bytes.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = is_space.copy()
    is_boundary[1:] &= ~is_space[:-1]
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


def _make_decoder(automaton: BpeAutomaton) -> Callable[[pa.Array], pa.Array]:
    vocabulary = pa.array([*automaton.labels, b""], pa.large_binary())
    empty_id = len(automaton.labels)

    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        data, starts = get_bytes_and_offsets(
            vocabulary.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        raw_texts = np.split(
            data, starts[sizes_to_offsets(ids.value_lengths().to_numpy())[1:-1]]
        )
        return pa.array(
            [str(text, "utf-8", "replace") for text in raw_texts], pa.string()
        )

    return decode
