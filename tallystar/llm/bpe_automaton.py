"""A byte-level BPE tokenizer compiled to a deterministic automaton.

The construction follows Berglund, Martens and van der Merwe (2024). There is one state per token,
representing the last token in the encoding of the input so far. Initially any token may follow any
other. Each merge ``u + v -> w`` then updates the automaton, in priority order:

- the new state ``w`` starts as a copy of state ``v``, since any token that would have merged with
  ``v`` at a higher priority cannot follow ``w`` either;
- state ``u`` gets a merge arc with input ``v`` and output ``w``, unless it already has an arc on
  ``v`` from an earlier merge.

Encoding reads a word byte by byte. A token with no merge arc becomes the next state. A merge arc
outputs a longer token, which is then looked up in the state preceding that token. Pairs are never
ranked at runtime. The arc into a state is labeled with its token's bytes, so decoding emits the
labels along a path.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import regex
from tokenizers import Regex, pre_tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern. Merges never cross the resulting word boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BpeAutomaton:
    """The transition tables of a compiled tokenizer.

    The merge arcs of state ``s`` are stored at indices ``first_arc[s]:first_arc[s + 1]``, sorted
    by input token.
    """

    labels: Sequence[bytes]
    byte_tokens: Sequence[int]
    first_arc: Sequence[int]
    arc_reads: Sequence[int]
    arc_gives: Sequence[int]
    special_tokens: Mapping[str, int]
    special_splitter: regex.Pattern
    word_splitter: regex.Pattern

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs. Special token strings map directly to their IDs."""
        tokens = []
        for i, part in enumerate(self.special_splitter.split(text)):
            if i % 2:
                tokens.append(self.special_tokens[part])
                continue
            for word in self.word_splitter.findall(part):
                tokens += self.encode_word(word.encode())
        return tokens

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a single word as token IDs in linear time."""
        labels = self.labels
        first_arc = self.first_arc
        arc_inputs = self.arc_reads
        states: list[int] = []
        for pos, byte in enumerate(word):
            token, prev_pos = self.byte_tokens[byte], pos - 1
            while prev_pos >= 0:
                state = states[prev_pos]
                stop = first_arc[state + 1]
                arc = bisect_left(arc_inputs, token, first_arc[state], stop)
                if arc == stop or arc_inputs[arc] != token:
                    break
                token = self.arc_gives[arc]
                prev_pos = pos - len(labels[token])
            states.append(token)

        tokens, pos = [], len(word) - 1
        while pos >= 0:
            tokens.append(states[pos])
            pos -= len(labels[states[pos]])
        return tokens[::-1]


def compile_automaton(
    labels: Sequence[bytes],
    merges: Iterable[tuple[bytes, bytes]],
    special_tokens: Mapping[str, int] | None = None,
) -> BpeAutomaton:
    """Compile an automaton from ``labels`` (indexed by token ID) and priority-ordered ``merges``.

    Every single byte must be a token, and each merge must produce a new token from earlier ones.
    """
    special_tokens = dict(special_tokens or {})
    if any(token_str.split() != [token_str] for token_str in special_tokens):
        raise ValueError("A special token may not be empty or hold white space.")
    token_ids = {label: token for token, label in reversed(list(enumerate(labels)))}
    byte_tokens = [token_ids[bytes([byte])] for byte in range(256)]
    states: dict[int, dict[int, int]] = {token: {} for token in byte_tokens}
    for left, right in merges:
        u = token_ids[left]
        v = token_ids[right]
        w = token_ids[left + right]
        if u not in states or v not in states or w in states:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or redundant."
            )
        states[w] = dict(states[v])
        states[u].setdefault(v, w)

    arcs = [states.get(token, {}) for token in range(len(labels))]
    special_pattern = "|".join(
        map(regex.escape, sorted(special_tokens, key=len, reverse=True))
    )
    char_classes = {name: _character_class(name) for name in "LN"}
    return BpeAutomaton(
        labels=list(labels),
        byte_tokens=byte_tokens,
        first_arc=array("i", accumulate(map(len, arcs), initial=0)),
        arc_reads=array("i", chain.from_iterable(map(sorted, arcs))),
        arc_gives=array(
            "i",
            (state_arcs[token] for state_arcs in arcs for token in sorted(state_arcs)),
        ),
        special_tokens=special_tokens,
        special_splitter=regex.compile(f"({special_pattern or '(?!)'})"),
        word_splitter=regex.compile(
            WORD_PATTERN.format(**char_classes), regex.VERSION1
        ),
    )


def load_automaton(path: str | None = None) -> BpeAutomaton:
    """Compile a ``tokenizer.json``, by default `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

    Truncation, padding and post-processing settings are ignored. Settings that would change how
    words are split or merged raise ``ValueError``.
    """
    config = _read_tokenizer_config(path)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], (pre_tokenizer or {}).get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")

    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    token_bytes = {
        token_str: token_str.translate(byte_decoder).encode("latin-1")
        for token_str in model["vocab"]
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    labels = {
        token: token_bytes[token_str] for token_str, token in model["vocab"].items()
    }
    labels |= {token: token_str.encode() for token_str, token in special_tokens.items()}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return compile_automaton(
        [labels.get(token, b"") for token in range(max(labels) + 1)],
        ((token_bytes[left], token_bytes[right]) for left, right in merge_pairs),
        special_tokens,
    )


def load_vocabulary_words(path: str | None = None) -> list[str]:
    """Return the whole words of a byte-level vocabulary by token ID (roughly most common first)."""
    vocabulary = _read_tokenizer_config(path)["model"]["vocab"]
    whole_word_pattern = regex.compile("Ġ([A-Za-z]{3,})")
    matches = map(whole_word_pattern.fullmatch, sorted(vocabulary, key=vocabulary.get))
    return [match[1] for match in matches if match]


def _read_tokenizer_config(path: str | None) -> dict:
    return json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )


@cache
def _character_class(category: str) -> str:
    """Build a regex character class for a Unicode category as defined by ``tokenizers``.

    That library may use an older Unicode version than ``regex``.
    """
    category_chars = regex.findall(
        rf"\p{{{category}}}", "".join(map(chr, range(0x40000)))
    )
    new_chars = "".join(
        char for char in category_chars if unicodedata.category(char) == "Cn"
    )
    unrecognized = pre_tokenizers.Split(
        Regex(rf"\p{{{category}}}+"), "removed"
    ).pre_tokenize_str(new_chars)
    code_points = {ord(char) for part, _ in unrecognized for char in part}
    starts, ends = (
        sorted(code for code in code_points if code + step not in code_points)
        for step in (-1, 1)
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    if not ranges:
        return rf"\p{{{category}}}"
    # Check the bounding range first so that most characters skip the long list of ranges.
    return rf"[\p{{{category}}}--[{chr(starts[0])}-{chr(ends[-1])}&&[{ranges}]]]"
