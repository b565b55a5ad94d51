"""Word tokenization and n-gram hashing for text batches. Words split on ASCII whitespace only."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystar.llm.arrays import slice_by_size, splitmix64, sizes_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``n`` word hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, n):
        ngrams = splitmix64(ngrams) + hashes[offset : offset + count]
    return ngrams


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` to keep intermediate arrays small."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]
