"""Estimate the guesses needed to crack a value using common password patterns.

The value is segmented into words, dates, repeats, keyboard walks and brute-force spans to minimise
the product of their guess counts (based on Wheeler, "zxcvbn: low-budget password strength
estimation", USENIX Security 2016). Costs are log10 guess counts, so they are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import comb, inf, log10
from typing import NamedTuple

# Common placeholders for real secrets. These rank ahead of all other words.
COMMON_VALUES = (
    "password changeme secret admin test example default letmein welcome dummy placeholder "
    "redacted hidden required none null true false token passwd your here key api"
).split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}

# Map leetspeak characters back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
# Date formats, each paired with the number of dates it can represent.
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), 200),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./_]?[0-9]{{2}}))"), 2 * 366 * 100),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./_]?{_YEAR}))"), 2 * 366 * 200),
    (re.compile(f"(?=({_YEAR}[-./_]?{_DAY_AND_MONTH}))"), 2 * 366 * 200),
)
_REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1+", re.DOTALL)

_MIN_PATTERN_LENGTH = 3
# Penalty per additional segment, since the attacker must also guess its pattern type.
SEGMENT_COST = log10(5)


class Segment(NamedTuple):
    """A span of a value and its cost in log10 guesses."""

    kind: str
    start: int
    end: int
    cost: float


class GuessEstimator:
    """Estimates guess counts using an attacker's wordlist, ordered most likely first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked = dict.fromkeys([*COMMON_VALUES, *words])
        self._ranks = {word: rank for rank, word in enumerate(ranked, 1)}
        self._longest = defaultdict(int)
        for word in sorted(ranked, key=len):
            self._longest[word[:_MIN_PATTERN_LENGTH]] = len(word)

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return a value's minimum cost and the corresponding segmentation, in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        # Track each prefix's minimum cost and final segment. The first segment has no penalty.
        costs, backpointers = [-SEGMENT_COST], [None]
        brute = Segment("brute", 0, 0, inf)
        for end, character in enumerate(value, 1):
            if costs[end - 1] < costs[brute.start] + brute.cost:
                brute = Segment("brute", end - 1, end - 1, 0.0)
            brute = Segment(
                "brute", brute.start, end, brute.cost + brute_force_cost(character)
            )
            best = min(
                [brute, *segments_by_end.get(end, ())],
                key=lambda s: costs[s.start] + s.cost,
            )
            costs.append(costs[best.start] + SEGMENT_COST + best.cost)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return max(costs[-1], 0.0), segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield the words, repeats, dates and keyboard walks in a value. Matches may overlap."""
        yield from self._words(value)
        for repeat in _REPEAT_PATTERN.finditer(value):
            n_repeats = len(repeat[0]) // len(repeat[1])
            yield Segment(
                "repeat", *repeat.span(), self.cheapest(repeat[1])[0] + log10(n_repeats)
            )
        for pattern, n_dates in _DATE_PATTERNS:
            for date in pattern.finditer(value):
                yield Segment("date", *date.span(1), log10(n_dates))
        yield from _find_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys([lowered, lowered.translate(_LEET_SUBSTITUTIONS)]):
            for start in range(len(value)):
                max_length = self._longest.get(
                    variant[start : start + _MIN_PATTERN_LENGTH], 0
                )
                for end in range(
                    start + _MIN_PATTERN_LENGTH, min(start + max_length, len(value)) + 1
                ):
                    if rank := self._ranks.get(variant[start:end]):
                        n_substitutions = sum(
                            map(str.__ne__, variant[start:end], lowered[start:end])
                        )
                        guesses = (
                            rank
                            * _count_case_variants(value[start:end])
                            * 2**n_substitutions
                        )
                        yield Segment("word", start, end, log10(guesses))


def brute_force_cost(character: str) -> float:
    """Return log10 of the size of the character's class."""
    if not character.isascii():
        return 2.0
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _count_case_variants(word: str) -> int:
    n_upper = sum(map(str.isupper, word))
    if word.istitle() or word.isupper():
        return 2
    return sum(comb(len(word), k) for k in range(min(n_upper, len(word) - n_upper) + 1))


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the start key, length and turn directions."""
    start, turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        prev_pos = _KEY_POSITIONS.get(value[end - 2])
        curr_pos = _KEY_POSITIONS.get(value[end - 1])
        step = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = end - 1, 0, None
            continue
        turns = turns + (step != direction)
        direction = step
        if end - start >= _MIN_PATTERN_LENGTH:
            cost = log10(len(_KEY_POSITIONS) * (end - start)) + turns * log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield Segment("walk", start, end, cost)
