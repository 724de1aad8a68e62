"""A minimal perfect hash over distinct 64-bit keys.

Each level hashes the keys left over into a bit array of twice their number;
keys that have a bit to themselves settle there, the others go on.  A key's
slot is the rank of its bit, so n keys fill slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

WORD = 64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread one-to-one map of unsigned 64-bit keys for each seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The hash of distinct unsigned 64-bit keys, as arrays that can be stored."""
    levels, sizes, left = [], [], keys
    while len(left):
        size = -(-2 * len(left) // WORD) * WORD
        slot = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone[slot]]
    words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
    rank = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    return {"sizes": np.array(sizes, np.int64), "words": words, "rank": rank}


def find(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key that the hash was built from; any slot or -1 for others."""
    out, first = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(table["sizes"]):
        left = np.flatnonzero(out < 0)
        if not len(left):
            break
        bit = (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
        word, inside = first + bit // WORD, (bit % WORD).astype(np.uint64)
        value = table["words"][word]
        hit = (value >> inside) & np.uint64(1) == 1
        below = np.bitwise_count(value & ((np.uint64(1) << inside) - np.uint64(1)))
        out[left[hit]] = (table["rank"][word] + below)[hit]
        first += size // WORD
    return out
