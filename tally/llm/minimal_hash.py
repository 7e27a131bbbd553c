"""Sharded minimal perfect hash: a compact map from 64-bit keys to slots 0..n-1.

Each shard marks, level by level, the keys that have a bit of that level's array for
themselves; keys that collide go on to the next level. A key's slot is the number of
bits set before its own. A key outside the map gets any slot or none, so callers compare
a stored fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tally.llm.textbatch import mix

LEVELS = 64


def _spots(keys: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys + salt) >> np.uint64(16)) % np.asarray(bits, np.uint64)


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bits of each level, all bits packed into bytes, the keys' slots) for distinct keys."""
    sizes, levels, slots, base = [], [], np.zeros(len(keys), np.int64), 0
    left = np.arange(len(keys))
    for level in range(LEVELS):
        if not len(left):
            break
        bits = -(-2 * len(left) // 8) * 8
        spots = _spots(keys[left], level, bits).astype(np.int64)
        alone = np.bincount(spots, minlength=bits) == 1
        rank = np.cumsum(alone) - 1
        done = alone[spots]
        slots[left[done]] = base + rank[spots[done]]
        base += int(alone.sum())
        sizes.append(bits)
        levels.append(np.packbits(alone, bitorder="little"))
        left = left[~done]
    if len(left):
        raise ValueError("keys must be distinct")
    return np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint8), slots


@dataclass
class ShardedIndex:
    """Shards side by side in flat arrays; slots count on from shard to shard."""

    sizes: np.ndarray    # bits by (shard, level), 0 where a shard has fewer levels
    begins: np.ndarray   # first bit of each (shard, level)
    bits: np.ndarray     # packed bits
    ranks: np.ndarray    # set bits before each byte

    @classmethod
    def join(cls, shards: list[tuple[np.ndarray, np.ndarray]]) -> ShardedIndex:
        """An index of (sizes, bits) of every shard, in order of their numbers."""
        depth = max([len(sizes) for sizes, _ in shards], default=0)
        sizes = np.array([np.pad(sizes, (0, depth - len(sizes))) for sizes, _ in shards], np.int64).reshape(len(shards), depth)
        begins = np.cumsum(sizes.ravel()).reshape(sizes.shape) - sizes
        bits = np.concatenate([np.zeros(0, np.uint8), *[bits for _, bits in shards]])
        return cls(sizes, begins, bits, np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for some of the keys that aren't in the map."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.sizes):
            return out
        left, shard = np.arange(len(keys)), (keys % np.uint64(len(self.sizes))).astype(np.int64)
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard, level]
            left, shard, size = left[size > 0], shard[size > 0], size[size > 0]
            spot = self.begins[shard, level] + _spots(keys[left], level, size).astype(np.int64)
            byte, bit = spot >> 3, (spot & 7).astype(np.uint8)
            hit = self.bits[byte] >> bit & 1 == 1
            below = self.bits[byte[hit]] & ((np.uint8(1) << bit[hit]) - np.uint8(1))
            out[left[hit]] = self.ranks[byte[hit]] + np.bitwise_count(below)
            left, shard = left[~hit], shard[~hit]
        return out
