"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel decoder.

Each character in a suspicious span has a few candidate decodings, each with a channel cost in
bits. Viterbi search finds the path through this lattice that minimizes the sum of the channel cost
and the character language model cost. The unchanged character is always a candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from cohortsmith.llm.arrays import sizes_to_offsets
from cohortsmith.llm.char_model import (
    CharModel,
    code_points,
    normalize_char,
    map_code_points,
)

# The letters that digits and symbols commonly stand for.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = "._-*"

SUBSTITUTION_BITS = 2.0
DELETION_BITS = 1.0
# The model treats punctuation as a space, so punctuation left inside a word needs its own penalty.
INNER_PUNCTUATION_BITS = 6.0
# Doubled letters, numbers and lone symbols are usually intended; a rewrite must save more than this.
ORDINARY_BITS = 6.0

MAX_CACHE_ENTRIES = 200_000
MAX_CACHE_KEY_CHARS = 64

_LETTER = 1
_LEET = 2
_SEPARATOR = 4
_SPACE = 8
_SHOUT = 16


def _classify_char(char: str) -> int:
    """Pack a character's class flags into the low byte and its normalized code point above it."""
    flags = (
        normalize_char(char) != " ",
        char in LEET,
        char in SEPARATORS,
        char == " ",
        char == "!",
    )
    return ord(normalize_char(char)) << 8 | sum(
        is_set << bit for bit, is_set in enumerate(flags)
    )


def _is_ordinary_token(token: str) -> bool:
    """Return whether a token is a word with no tripled letter, a number or a short symbol run."""
    is_letter = [normalize_char(char) != " " for char in token]
    if any(is_letter):
        return all(is_letter) and not re.search(r"(.)\1\1", token)
    return len(token) < 3 or all(char.isdigit() or char not in LEET for char in token)


def find_suspicious_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find the spans of words that contain a leet symbol, a separator or a doubled letter,
    and of runs of three or more single letters separated by spaces.
    """
    char_info = map_code_points(code_points(f"{text}\n\n"), _classify_char, np.uint32)
    codes = char_info >> 8
    flags = char_info.astype(np.uint8)
    is_letter, is_leet, is_separator, is_space, is_exclamation = (
        flags & flag > 0 for flag in (_LETTER, _LEET, _SEPARATOR, _SPACE, _SHOUT)
    )

    def both_neighbours(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    def either_neighbour(mask: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(mask, distance) | np.roll(mask, -distance)

    is_leet &= ~is_exclamation | np.roll(is_letter | is_leet & ~is_exclamation, -1)
    is_word_char = is_letter | is_leet
    is_gap = is_space & both_neighbours(is_word_char & ~either_neighbour(is_word_char))
    is_joiner = is_gap & either_neighbour(is_gap, 2) | is_separator & both_neighbours(
        is_word_char
    )
    is_repeat = is_letter & (codes == np.roll(codes, 1))
    suspicious_positions = np.flatnonzero(is_leet | is_joiner | is_repeat)
    boundaries = np.flatnonzero(np.diff(is_word_char | is_joiner, prepend=False))
    end_indices = np.unique(np.searchsorted(boundaries, suspicious_positions, "right"))
    return zip(boundaries[end_indices - 1].tolist(), boundaries[end_indices].tolist())


def _cache_put(cache: dict, key: str, value: object) -> None:
    if len(cache) >= MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value


class Decoder:
    """Deobfuscates texts with a character language model, caching decoded tokens."""

    def __init__(self, model: CharModel):
        self._model = model
        self._bits = {}
        self._decoded = {}

    def _step(self, context: str, char: str) -> tuple[str, float]:
        """Return the context after a normalized character, and that character's cost in bits."""
        if char == " " == context[-1]:
            return context, 0.0
        ngram = context + char
        if ngram not in self._bits:
            _cache_put(
                self._bits, ngram, float(self._model.bits(code_points(ngram)[None])[0])
            )
        return ngram[1 - self._model.order :], self._bits[ngram]

    def decode(self, token: str) -> str:
        """Return a token's lowest-cost decoding. Paths are (last output, previous path) pairs."""
        paths = {" ": (0.0, None)}
        baseline_context, baseline_cost = " ", 0.0
        last_alpha = max(
            (i for i, char in enumerate(token) if char.isalpha()), default=len(token)
        )
        for i, char in enumerate(token):
            normalized = normalize_char(char)
            is_penalized = normalized == " " != char and (
                i < last_alpha or char.isdigit()
            )
            candidates = [(char, normalized, INNER_PUNCTUATION_BITS * is_penalized)]
            baseline_context, bits = self._step(baseline_context, normalized)
            baseline_cost += INNER_PUNCTUATION_BITS * is_penalized + bits
            candidates += [
                (letter, letter, SUBSTITUTION_BITS) for letter in LEET.get(char, "")
            ]
            is_repeat = i and char.lower() == token[i - 1].lower()
            if char == " " or char in SEPARATORS or is_repeat:
                candidates.append(("", "", DELETION_BITS))
            next_paths = {}
            for context, (cost, path) in paths.items():
                for output, symbol, channel_cost in candidates:
                    state, bits = (
                        self._step(context, symbol) if symbol else (context, 0.0)
                    )
                    if (
                        state not in next_paths
                        or cost + channel_cost + bits < next_paths[state][0]
                    ):
                        next_paths[state] = cost + channel_cost + bits, (output, path)
            paths = next_paths
        costs = {
            context: paths[context][0] + self._step(context, " ")[1]
            for context in paths
        }
        best_state = min(costs, key=costs.get)
        gain = baseline_cost + self._step(baseline_context, " ")[1] - costs[best_state]
        if gain <= ORDINARY_BITS and _is_ordinary_token(token):
            return token
        outputs, path = [], paths[best_state][1]
        while path:
            output, path = path
            outputs.append(output)
        decoded = "".join(reversed(outputs))
        # Rewrite a letterless token only if it spells a word, so numbers keep their digits and dots.
        return decoded if last_alpha < len(token) or decoded.isalpha() else token

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the texts with each suspicious span replaced by its lowest-cost decoding."""
        joined = "\n".join(texts)
        sizes = np.array([len(text) + 1 for text in texts])
        offsets, segments, cursor = sizes_to_offsets(sizes), [], 0
        for start, end in find_suspicious_spans(joined):
            token = joined[start:end]
            if (decoded := self._decoded.get(token)) is None:
                decoded = self.decode(token)
                if len(token) <= MAX_CACHE_KEY_CHARS:
                    _cache_put(self._decoded, token, decoded)
            if decoded != token:
                segments += joined[cursor:start], decoded
                sizes[offsets.searchsorted(start, "right") - 1] += len(decoded) - len(
                    token
                )
                cursor = end
        restored, offsets = (
            "".join([*segments, joined[cursor:]]),
            sizes_to_offsets(sizes).tolist(),
        )
        return [restored[start : end - 1] for start, end in zip(offsets, offsets[1:])]
