"""Password strength estimation by minimum-cost segmentation, based on zxcvbn (Wheeler, 2016).

An attacker tries dictionary words, dates, repeats and keyboard walks before brute force. Each
substring that matches one of these patterns has a cost in bits, the log2 of the guesses needed.
Dynamic programming finds the lowest-cost segmentation of the whole value.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Common weak passwords and placeholder values, roughly in the order an attacker would try them.
COMMON_PASSWORDS = (
    "123456",
    "password",
    "12345678",
    "qwerty",
    "123456789",
    "12345",
    "1234",
    "abc123",
    "admin",
    "letmein",
    "welcome",
    "monkey",
    "dragon",
    "iloveyou",
    "football",
    "baseball",
    "master",
    "sunshine",
    "princess",
    "shadow",
    "superman",
    "trustno1",
    "login",
    "secret",
    "changeme",
    "default",
    "root",
    "guest",
    "test",
    "example",
    "redacted",
    "none",
    "null",
)

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)

# Per-segment penalty, since the attacker also has to guess each segment's pattern type.
SEGMENT_BITS = 2.0
MAX_REPEAT_UNIT, MAX_WALK = 16, 24

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_TRANSLATION = str.maketrans("@4301!$57", "aaeoiisst")
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_YEAR_PATTERN = re.compile(_YEAR, re.ASCII)
_DATE_PATTERN = re.compile(
    rf"(?:{_DAY}([-/._]?){_MONTH}\1|{_MONTH}([-/._]?){_DAY}\2)(?:{_YEAR}|\d\d)"
    rf"|{_YEAR}([-/._]?){_MONTH}\3{_DAY}",
    re.ASCII,
)


class Segment(NamedTuple):
    """A substring matched as a 'word', 'date', 'repeat', 'walk' or 'brute_force' pattern."""

    pattern: str
    start: int
    stop: int
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary of `COMMON_PASSWORDS` followed by ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        vocabulary = dict.fromkeys(
            word.lower() for word in chain(COMMON_PASSWORDS, words)
        )
        self._ranks = {word: rank for rank, word in enumerate(vocabulary, 1)}
        self._longest = max(map(len, vocabulary))

    def bits(self, value: str) -> float:
        """Return the log2 of the number of guesses needed for ``value``, or 0 if it is empty."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, computed in linear time."""
        # For each prefix, the cost and last segment of its best segmentation.
        best: list[tuple[float, Segment | None]] = [(0.0, None)] + [(inf, None)] * len(
            value
        )
        brute_force = Segment("brute_force", 0, 0, 0.0)
        repeat_stops = {}
        for start, character in enumerate(value):
            # Brute-force cost is additive per character, so only its best start so far is tracked.
            if best[start][0] < best[brute_force.start][0] + brute_force.bits:
                brute_force = Segment("brute_force", start, start, 0.0)
            brute_force = brute_force._replace(
                stop=start + 1, bits=brute_force.bits + character_bits(character)
            )
            for segment in chain(
                [brute_force], self.matches(value, start, repeat_stops)
            ):
                cost = best[segment.start][0] + segment.bits + SEGMENT_BITS
                if cost < best[segment.stop][0]:
                    best[segment.stop] = cost, segment
        segmentation, stop = [], len(value)
        while stop:
            segmentation.append(best[stop][1])
            stop = segmentation[-1].start
        return segmentation[::-1]

    def matches(
        self, value: str, start: int, repeat_stops: dict[str, int]
    ) -> Iterator[Segment]:
        """Yield the pattern matches that begin at ``start``.

        ``repeat_stops`` maps each repeated unit seen so far to the end of its run, and is updated
        in place.
        """
        yield from self._words(value, start)
        yield from _match_dates(value, start)
        yield from self._repeats(value, start, repeat_stops)
        yield from _match_keyboard_walks(value, start)

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        for stop in range(start + 3, min(start + self._longest, len(value)) + 1):
            token = value[start:stop]
            lowered = token.lower()
            # Reversing a word adds one bit, and leetspeak substitution adds two.
            for variant_bits, word in enumerate(
                (lowered, lowered[::-1], lowered.translate(_LEET_TRANSLATION))
            ):
                if rank := self._ranks.get(word):
                    yield Segment(
                        "word",
                        start,
                        stop,
                        log2(rank) + variant_bits + _case_bits(token),
                    )

    def _repeats(
        self, value: str, start: int, repeat_stops: dict[str, int]
    ) -> Iterator[Segment]:
        for size in range(1, min(MAX_REPEAT_UNIT, (len(value) - start) // 2) + 1):
            unit = value[start : start + size]
            stop = start + size
            if not value.startswith(unit, stop) or unit in (unit + unit)[1:-1]:
                continue
            unit_bits = self.bits(unit) - SEGMENT_BITS
            # At the start of a run, yield every length; inside a run, only the full remainder.
            stop = max(stop, repeat_stops.get(unit, 0) - size)
            while value.startswith(unit, stop):
                repeat_stops[unit] = stop = stop + size
                yield Segment(
                    "repeat", start, stop, unit_bits + log2((stop - start) // size)
                )


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _case_bits(word: str) -> float:
    if word == word.lower():
        return 0
    return (
        1 if word in (word.upper(), word.capitalize()) else sum(map(str.isalpha, word))
    )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if not value[start].isdigit():
        return
    if _YEAR_PATTERN.match(value, start):
        yield Segment("date", start, start + 4, log2(200))
    for stop in range(start + 6, min(start + 10, len(value)) + 1):
        if _DATE_PATTERN.fullmatch(value, start, stop):
            separator_choices = 1 if value[start:stop].isdigit() else 4
            yield Segment("date", start, stop, log2(200 * 365 * separator_choices))


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    turns, direction = 0, None
    for stop in range(start + 2, min(start + MAX_WALK, len(value)) + 1):
        prev_pos = _KEY_POSITIONS.get(value[stop - 2])
        curr_pos = _KEY_POSITIONS.get(value[stop - 1])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            return
        turns = turns + (offset != direction)
        direction = offset
        if (length := stop - start) >= 3:
            shifted_count = sum(key in _SHIFTED_KEYS for key in value[start:stop])
            shift_bits = min(shifted_count, length - shifted_count + 1)
            guesses = (
                len(_KEY_POSITIONS) / 2 * length * len(_ADJACENT_KEY_OFFSETS) ** turns
            )
            yield Segment("walk", start, stop, log2(guesses) + shift_bits)
