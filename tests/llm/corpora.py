"""Small synthetic corpora and reference implementations for computing expected results."""

import random
import re
from collections.abc import Iterable, Sequence

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases that commonly break text processing.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï 🙂 字\u00a0字 \u2003x\x85y\x00z",
    "a\n\na\n \n \na\r\na",
    "la " * 3000,
    "x" * 70_000,
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "group",
    "count",
    "counts",
    "kept",
    "limits",
    "document",
    "dropped",
    "repeated",
    "redacted",
    "rate",
    "key",
    "n",
    "copy",
    "spans",
    "start",
    "label",
    "hash",
    "payload",
    "n_words",
    "score",
    "ids",
    "shard",
    "_key",
    "_probe",
    "odd name.with dot",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
