"""Hashes of all words, word prefixes and word sequences of a text at once.

Every hash is a difference of one running sum of byte (or word) values times
powers of an odd number, scaled back to position 0 and then mixed, so equal
strings hash alike wherever they stand."""

from __future__ import annotations

import numpy as np

from tidemark.llm.perfect_hash import mix

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, as far as needed."""

    def __init__(self, base: int):
        self._base, self._inverse, self._up, self._down = base, pow(base, -1, 2**64), np.ones(1, "u8"), np.ones(1, "u8")

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up), 1 << 16)
            for name, base in (("_up", self._base), ("_down", self._inverse)):
                steps = np.full(size, base, "u8")
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype="u8"))
        return self._up, self._down


_byte_powers, _word_powers = _Powers(BYTE_BASE), _Powers(WORD_BASE)


class Words:
    """The words of a UTF-8 text, split at ASCII white space: first and end byte of each."""

    def __init__(self, raw: bytes):
        self.bytes = np.frombuffer(raw, np.uint8)
        inside = np.concatenate([[False], ~SPACE[self.bytes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self._sums = np.zeros(len(raw) + 1, "u8")
        np.cumsum((self.bytes + np.uint64(1)) * _byte_powers(len(raw) + 1)[0][:len(raw)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _byte_powers(1)[1][starts], seed)

    def hashes(self) -> np.ndarray:
        return self._hash(self.starts, self.ends, 0) if len(self) else np.zeros(0, "u8")

    def prefixes(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of the words that have them."""
        starts = self.starts[self.ends - self.starts >= length]
        return self._hash(starts, starts + length, length) if len(starts) else np.zeros(0, "u8")


def sequence_hashes(words: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the sequences of ``length`` words at ``starts``, by default all, from the words' hashes."""
    if len(words) < length:
        return np.zeros(0, "u8")
    up, down = _word_powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, "u8")
    np.cumsum(words * up[:len(words)], out=sums[1:])
    starts = np.arange(len(words) - length + 1) if starts is None else starts
    return mix((sums[starts + length] - sums[starts]) * down[starts], length)
