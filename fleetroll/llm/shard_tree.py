"""Weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential score from a hash of the key and its name, divided by its weight. The
lowest score wins (CRUSH straw selection; Weil et al., 2006). A child's score is independent of its siblings, so
reweighting moves rows only into, out of or within the subtrees whose weights change.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from fleetroll.llm.arrays import mix_hash64


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A vacant shard reserves its weight, and its rows are redistributed across the active shards.

    Activating or vacating a shard leaves its ancestors' weights unchanged, so only that shard's rows move.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


@dataclass(frozen=True)
class _Node:
    salt: np.uint64
    weight: float
    children: Sequence[_Node]
    shard: Shard | None


class ShardTree:
    """Assigns keys to active shards in proportion to their weights."""

    def __init__(self, shards: Iterable[Shard]):
        shards = list(shards)
        self.numbers = sorted(shard.number for shard in shards if not shard.vacant)
        if not self.numbers or len({shard.number for shard in shards}) < len(shards):
            raise ValueError(
                "A tree needs a shard in service, and a different number for each shard."
            )
        if not all(
            shard.number >= 0 and 0 < shard.weight < math.inf for shard in shards
        ):
            raise ValueError("Shards need positive weights and numbers from 0.")
        self._regions = _build_subtree(
            shards, (), ("region", "rack", "number")
        ).children

    @classmethod
    def even(
        cls, num_shards: int, rack_size: int = 4, racks_per_region: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards 0 to ``num_shards`` - 1. Adding a shard moves rows only into it."""
        region_size = rack_size * racks_per_region
        return cls(
            Shard(
                number,
                f"region-{number // region_size}",
                f"rack-{number // rack_size}",
                vacant=number >= num_shards,
            )
            for number in range(math.ceil(num_shards / region_size) * region_size)
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key.

        If a key maps to a vacant shard, a new sample is added to that region's score and the key is retried in the
        lowest-scoring region. Other scores are unchanged, so adding a region never moves rows between existing ones.
        """
        scores = np.stack(
            [_rendezvous_scores(keys, region) for region in self._regions], axis=1
        )
        attempts = np.zeros(scores.shape, np.uint64)
        assignments = np.full(len(keys), -1, np.int32)
        while len(unassigned := np.flatnonzero(assignments < 0)):
            best_regions = scores[unassigned].argmin(axis=1)
            for index in np.unique(best_regions):
                rows, region = unassigned[best_regions == index], self._regions[index]
                attempts[rows, index] += 1
                attempt_keys = mix_hash64(keys[rows]) + attempts[rows, index]
                assignments[rows] = _descend(attempt_keys, region)
                scores[rows, index] += _rendezvous_scores(attempt_keys, region)
        return assignments


def _build_subtree(shards: list[Shard], path: tuple, levels: tuple[str, ...]) -> _Node:
    salt = np.uint64(xxhash.xxh64_intdigest(repr(path).encode()))
    weight = math.fsum(shard.weight for shard in shards)
    if not levels:
        return _Node(salt, weight, [], shards[0])
    groups = {}
    for shard in shards:
        groups.setdefault(getattr(shard, levels[0]), []).append(shard)
    return _Node(
        salt,
        weight,
        [
            _build_subtree(groups[name], (*path, name), levels[1:])
            for name in sorted(groups)
        ],
        None,
    )


def _rendezvous_scores(keys: np.ndarray, node: _Node) -> np.ndarray:
    uniform = ((mix_hash64(keys ^ node.salt) >> np.uint64(12)) + 0.5) / 2.0**52
    return -np.log(uniform) / node.weight


def _descend(keys: np.ndarray, node: _Node) -> np.ndarray:
    """Return each key's shard number within the subtree, or -1 if that shard is vacant."""
    if node.shard is not None:
        return np.full(len(keys), -1 if node.shard.vacant else node.shard.number)
    best_children = np.argmin(
        [_rendezvous_scores(keys, child) for child in node.children], axis=0
    )
    assignments = np.empty(len(keys), np.int32)
    for index in np.unique(best_children):
        assignments[best_children == index] = _descend(
            keys[best_children == index], node.children[index]
        )
    return assignments
