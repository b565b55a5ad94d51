"""Tests for secret detection and guess cost estimation. All keys and passwords are synthetic."""

import hashlib
import random
import re
from functools import cache

import pytest

from tallystar.llm import queries
from tallystar.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, character_bits
from tallystar.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

GUESSER = GuessCostEstimator(["the", "incorrect", "required", "summer", "horse"])
SCANNER = SecretScanner(GUESSER)


def summarize_pattern_spans(text: str) -> tuple:
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda s: s[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_pattern_spans_match_reference_on_edge_cases(spark, documents, tmp_path):
    rng = random.Random(6)
    parts = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
    ]
    parts += ["AKIA", "ABCD1234", "0123456789ab", "abc"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=40)) for _ in range(600))]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (n, *summarize_pattern_spans(text or "")) for n, text in enumerate(texts)
    ]
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    assert_rows(queries.secret_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_assignment_span_includes_key_name(spark, documents, tmp_path):
    documents([f"🙂 token = '{'0a' * 12}'"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)), [(0, 1, 0, 1, digest, spans)]
    )


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("Summer1987", ["word", "date"]),
        ("h0r$e24.12.1999", ["word", "date"]),
        ("remmus", ["word"]),
        ("xk7xk7xk7", ["repeat"]),
        ("asdfghjkl", ["walk"]),
        ("q9%Lv2zhorse", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation_selects_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.segments(value)] == patterns


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(7)
    parts = ["the", "1999", "a", "aa", "sd", "12", "Q", "é", "3.4."]
    for _ in range(300):
        value = "".join(rng.choices(parts, k=5))
        runs = {}
        matches = [
            list(GUESSER.matches(value, start, runs)) for start in range(len(value))
        ] + [[]]

        @cache
        def compute_min_cost(start: int) -> float:
            candidates = [(match.stop, match.bits) for match in matches[start]]
            for stop in range(start + 1, len(value) + 1):
                candidates.append((stop, sum(map(character_bits, value[start:stop]))))
            return min(
                (
                    bits + SEGMENT_BITS + compute_min_cost(stop)
                    for stop, bits in candidates
                ),
                default=0,
            )

        assert GUESSER.bits(value) == pytest.approx(compute_min_cost(0))


@pytest.mark.parametrize(
    "text, found",
    [
        ("My password is Summer1987!x.", [("guessable", "Summer1987!x")]),
        ("DB_PASS='k8 #Vq0z!mW4'", [("random", "k8 #Vq0z!mW4")]),
        ("db://ann:u7Xq!p0Zr4vm@host/x", [("random", "u7Xq!p0Zr4vm")]),
        ("passwd=Tr0ubxq&3k!z", [("assign", "Tr0ubxq"), ("random", "Tr0ubxq&3k!z")]),
        ("The password is incorrect. A pwd is required, see compass: north-east", []),
        ("pwd: " + "*" * 500 + " pwd=${DB_PASSWORD} pwd = <your-password>", []),
    ],
)
def test_classifies_contextual_candidates_by_guess_cost(text, found):
    assert [(s.kind, text[s.start : s.stop]) for s in SCANNER.find(text)] == found


def test_redaction_changes_only_secrets(documents):
    secret_text = (
        "é " * 40_000 + f'token = "{"0123456789abcdef" * 2}" and pwd: k8#Vq0z!mW4.'
    )
    redacted_text = "é " * 40_000 + 'token = "<redacted>" and pwd: <redacted>.'
    ids = [None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) + 2)]
    redacted_df = redact_secrets(
        documents([*[secret_text] * 3, *EDGE_CASE_TEXTS], doc_id=ids), SCANNER
    )
    assert_rows(
        redacted_df,
        documents([*[redacted_text] * 3, *EDGE_CASE_TEXTS], doc_id=ids).collect(),
    )
    assert find_secrets(redacted_df, SCANNER).filter("size(secrets) <> 0").isEmpty()


def test_empty_table(documents):
    assert (
        find_secrets(documents([])).isEmpty()
        and redact_secrets(documents([])).isEmpty()
    )
