"""Tests for the BPE automaton against sequential merging and the `tokenizers` library."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tallystar.llm import queries
from tallystar.llm.bpe_automaton import (
    DEFAULT_TOKENIZER_FILE,
    compile_automaton,
    load_automaton,
)
from tallystar.llm.tokenization import (
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def automaton():
    return load_automaton()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [BYTE_TOKENS[byte] for byte in word]
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
    return tokens


def test_automaton_matches_sequential_merges():
    rng = random.Random(12)
    for _ in range(200):
        tokens, merges = [b"a", b"b"], []
        for _ in range(15):
            left, right = rng.choices(tokens[:7], k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        compiled = compile_automaton([*BYTE_TOKENS, *tokens[2:]], merges)
        for _ in range(20):
            word = bytes(rng.choices(b"aab", k=rng.randrange(25)))
            actual = [compiled.labels[token] for token in compiled.encode_word(word)]
            assert actual == apply_merges_sequentially(word, merges)


def test_edge_case_encoding_matches_library_and_round_trips(
    documents, automaton, library, small_batches
):
    rng = random.Random(13)
    parts = [*" \n\t\r\x1c\x85\xa0\u2003\u3000©é字🙂1²'."]
    parts += ["  ", "the", "'s", "'LL", "<|endoftext|>", "<|"]
    code_points = [
        code_point
        for code_point in range(0x20, 0x40000, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=30)) for _ in range(1000)),
    ]
    texts.append(" ".join(f"{chr(code_point)}'s" for code_point in code_points))

    encoded_df = encode_documents(documents(texts), automaton)
    for doc_id, ids in encoded_df.collect():
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids
    assert_rows(
        decode_documents(encoded_df, automaton), enumerate(text or "" for text in texts)
    )


def test_decoding_arbitrary_ids_matches_library(table, automaton, library):
    rng = random.Random(14)
    id_sequences = [
        rng.choices([*range(94, 260), 50256, 60000], k=12) for _ in range(200)
    ]
    rows = [*enumerate(id_sequences), (None, None), (-1, [None, -7])]
    encoded_df = table("doc_id long, ids array<int>", *rows)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert_rows(
        decode_documents(encoded_df, automaton),
        [*enumerate(expected), (None, ""), (-1, "")],
    )


def test_sample_corpus_matches_library(spark, sample, library):
    expected = []
    for row in queries.read_table(spark, sample).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        contents = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_rows(queries.token_digests(spark, sample), expected)


def test_empty_table(documents, automaton):
    assert encode_and_decode(documents([]), automaton).isEmpty()


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="out of order"):
        compile_automaton([*BYTE_TOKENS, b"ab", b"abc"], [(b"ab", b"c"), (b"a", b"b")])
