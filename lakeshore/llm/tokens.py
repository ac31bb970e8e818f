"""Hashed words, shingles and byte n-grams of a text, computed with numpy.

Texts are handled as UTF-8 bytes: every byte above 0x7F belongs to a word, so
splitting on ASCII separators never cuts a character. Words become 64-bit
hashes, so that comparing sequences of words is comparing arrays of integers.
"""

from __future__ import annotations

import re

import numpy as np

# Longer texts are hashed in parts of about this many bytes, cut between words.
PART_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordRule:
    """Which bytes separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, lower: bool):
        self.separators = separators
        self.boundary = re.compile(b"[" + re.escape(separators) + b"]")
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
        if lower:
            self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.values[list(separators)] = 0


WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

SPACED = WordRule(WHITE_SPACE, lower=False)
SPACED_LOWER = WordRule(WHITE_SPACE, lower=True)
ALPHANUMERIC_LOWER = WordRule(NOT_ALPHANUMERIC, lower=True)

_powers = np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.size < n:
        factors = np.full(max(n, 2 * _powers.size), _ODD, dtype=np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def word_hashes(raw: bytes | None, rule: WordRule) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    if not raw:
        return np.empty(0, dtype=np.uint64)
    parts, start = [], 0
    while start < len(raw):
        found = rule.boundary.search(raw, start + PART_BYTES)
        stop = found.start() if found else len(raw)
        parts.append(_hash_part(np.frombuffer(raw, np.uint8, stop - start, start), rule.values))
        start = stop
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _hash_part(chars: np.ndarray, values: np.ndarray) -> np.ndarray:
    value = values[chars]
    inside = value != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        starts = np.concatenate(([0], starts))
    if not starts.size:
        return np.empty(0, dtype=np.uint64)
    first = starts[0]
    value, starts = value[first:], starts - first
    lengths = np.diff(starts, append=value.size)
    place = np.arange(value.size) - np.repeat(starts, lengths)
    value = value * _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(value, starts))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of `n` consecutive words; none if there are fewer."""
    count = words.size - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total, factor = np.zeros(count, dtype=np.uint64), 1
    for i in range(n):
        total += words[i : i + count] * np.uint64(factor)
        factor = factor * _NEXT_WORD % 2**64
    return mix(total + np.uint64(n))


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash as a feature number below 2**bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def byte_grams(raw: bytes, n: int, bits: int) -> np.ndarray:
    """Feature numbers below 2**bits of the text's runs of `n` bytes, n up to 4."""
    chars = np.frombuffer(raw, np.uint8).astype(np.uint32)
    count = chars.size - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    code = np.full(count, n, dtype=np.uint32)
    for i in range(n):
        code = code * np.uint32(0x01000193) ^ chars[i : i + count]
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)).astype(np.int64)
