"""Locality-sensitive hashing with 2-stable projections (Datar et al., 2004) and multi-probe queries (Lv et al., 2007).

Euclidean neighbours tend to collide. An extra coordinate, which is 0 for queries, maps all rows onto the unit sphere
and reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from rackledger.llm.arrays import mix64

# Projections of unit vectors are standard normal. At this slot width, orthogonal vectors collide at the rate below.
_SLOT_WIDTH = 3.0
_RANDOM_COLLISION_RATE = 0.63
_MAX_PROBES = 128


@dataclass(frozen=True)
class StableHashes:
    """LSH ``tables``, each with ``hashes`` functions and ``probes`` probes per query. ``hashes=0`` is exact search."""

    dimensions: int
    largest_norm: float
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    seed: int = 0

    def _slots(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's key per table, its offset within each slot (0 to 1), and each hash's key multiplier."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal(
            (self.dimensions + 1, self.tables * self.hashes)
        )
        positions = (points @ directions).reshape(
            len(points), *shape
        ) / _SLOT_WIDTH + rng.random(shape)
        multipliers = rng.integers(1 << 64, size=shape, dtype=np.uint64)
        slots = np.floor(positions)
        keys = (slots.astype(np.int64).view(np.uint64) * multipliers).sum(
            axis=2
        ) + np.arange(self.tables, dtype=np.uint64)
        return keys, positions - slots, multipliers

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True))
        )
        return mix64(self._slots(np.hstack([scaled, extra_coordinate]))[0])

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, starting with the most likely to hold a neighbour.

        A neighbour's projection is normally distributed around the query's, so its log-probability of falling in an
        adjacent slot decreases with the squared distance to that boundary. These costs are additive across hashes,
        so keeping the lowest-cost perturbations after each hash yields the lowest-cost ones overall.
        """
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        keys, slot_offsets, multipliers = self._slots(
            np.pad(unit_queries, ((0, 0), (0, 1)))
        )
        keys, costs = keys[..., None], np.zeros((*keys.shape, 1))
        for hash_idx in range(self.hashes):
            multiplier = multipliers[:, hash_idx, None]
            offset = slot_offsets[..., hash_idx, None]
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=2)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            best_idx = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best_idx, 2)
            costs = np.take_along_axis(costs, best_idx, 2)
        return mix64(keys)

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        num_buckets: float,
        target_recall: float,
    ) -> tuple["StableHashes", float]:
        """Tune for about ``num_buckets`` buckets, using the fewest probes that reach ``target_recall``.

        Uses fewer hashes if no probe count reaches the target. Returns the tuned configuration and its measured recall.
        """
        for num_hashes in range(
            int(math.log(max(num_buckets, 1), 1 / _RANDOM_COLLISION_RATE)), 0, -1
        ):
            candidate = replace(self, hashes=num_hashes, probes=_MAX_PROBES)
            hits = (
                candidate.probed_buckets(queries)[query_idx]
                == candidate.buckets(neighbours)[..., None]
            ).any(axis=1)
            recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recalls[-1] >= target_recall:
                last_probe = int(np.argmax(recalls >= target_recall))
                return replace(candidate, probes=last_probe + 1), float(
                    recalls[last_probe]
                )
        return replace(self, tables=1, hashes=0, probes=1), 1.0
