"""Shingling and MinHash signatures for an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a shingle set a signature of MinHash values and is stored as a sorted list of those
signatures. A signature is two integers: ``root`` is a hash of the levels that candidates must share,
and ``path`` holds one byte for each deeper level.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

from moodmill.functions.draws import DEFAULT_SEED

PATH_LEVELS = 8
SHINGLES_PER_STEP = 256
# 2**64 and 2**32 divided by the golden ratio, the standard odd multipliers for Fibonacci hashing.
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B9)

NEIGHBOUR_SCHEMA = "node bigint, partner bigint, shared_levels int, crowded_root bigint"


@dataclass(frozen=True)
class Resemblance:
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text shorter than ``shingle_words`` is one shingle."""
        word_hashes = np.frombuffer(
            b"".join(map(xxh3_64_digest, text.lower().split())), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * HASH_MULTIPLIER_64 + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class LshForestSettings:
    """LSH forest parameters, including the tree count and the maximum sets per region before it is split.

    Roots use the greatest depth at which a pair exactly at the similarity threshold still shares a root in
    some tree with probability at least ``1 - miss_odds``. More similar pairs are missed far less often.
    """

    trees: int = 32
    region_size: int = 4
    miss_odds: float = 1e-5
    seed: int = DEFAULT_SEED

    def root_levels(self, threshold: Resemblance) -> int:
        """Return the number of MinHash values in a root."""
        collision_probability = 1 - self.miss_odds ** (1 / self.trees)
        levels = int(
            math.log(collision_probability) / math.log(min(threshold.percent, 95) / 100)
        )
        if levels < 1:
            raise ValueError(
                f"{self.trees} trees are too few to find pairs at {threshold.percent}%"
            )
        return levels


class MinHasher:
    """Computes a shingle set's MinHash signature for every tree."""

    def __init__(self, settings: LshForestSettings, threshold: Resemblance):
        rng = np.random.default_rng(settings.seed)
        levels = settings.root_levels(threshold)
        self._permutations = (
            rng.integers(
                2**32, size=(settings.trees, levels + PATH_LEVELS), dtype=np.uint32
            )
            | 1
        )
        self._root_factors = (
            rng.integers(2**64, size=(settings.trees, levels), dtype=np.uint64) | 1
        )

    def labels(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the root and path for each tree."""
        hashes = (shingles >> 32).astype(np.uint32) | 1
        multipliers = self._permutations.ravel()
        minima = np.full_like(multipliers, 2**32 - 1)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            np.minimum(
                minima,
                (hashes[start : start + SHINGLES_PER_STEP, None] * multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        minima = minima.reshape(self._permutations.shape)
        roots = (minima[:, :-PATH_LEVELS] * self._root_factors).sum(axis=1)
        paths = ((minima[:, -PATH_LEVELS:] * HASH_MULTIPLIER_32) >> 24).astype(np.uint8)
        return roots.view(np.int64), paths.view(">i8").ravel().astype(np.int64)


def find_prefix_neighbours(entries: pa.RecordBatch, region_size: int) -> pa.RecordBatch:
    """Return candidate pairs from a sorted batch of ``root, path, node`` entries, as ``NEIGHBOUR_SCHEMA``.

    An entry's region is the shortest prefix of its signature shared by at most ``region_size`` entries,
    so regions are deeper where the tree is dense. Its candidates are the other entries in that region and
    the adjacent entries under the same root, which include the one with the longest common prefix.

    If pairs that share a root may be missed, because the root was split or may extend beyond the batch,
    the root is reported in ``crowded_root`` and each of its entries gets an extra row with a null ``partner``.
    """
    roots, paths, nodes = (
        entries[name].to_numpy() for name in ("root", "path", "node")
    )
    level_limits = np.uint64(256) ** np.arange(PATH_LEVELS, dtype=np.uint64)

    def count_shared_levels(lag: int) -> np.ndarray:
        suffix_lengths = np.searchsorted(
            level_limits, (paths[lag:] ^ paths[:-lag]).view(np.uint64), side="right"
        )
        return np.where(
            roots[lag:] == roots[:-lag], 1 + PATH_LEVELS - suffix_lengths, 0
        ).astype(np.int32)

    split_depths = np.zeros(len(nodes), np.int32)
    window_depths = count_shared_levels(region_size)
    for offset in range(region_size + 1):
        depths_view = split_depths[offset : offset + len(window_depths)]
        np.maximum(depths_view, window_depths, out=depths_view)

    needs_exact_search = (
        (split_depths > 0) | (roots == roots[:1]) | (roots == roots[-1:])
    )
    dense_roots = pa.array(roots, mask=~needs_exact_search)
    tables = []
    for lag in range(1, max(2, region_size)):
        shared_levels = count_shared_levels(lag)
        indices = np.flatnonzero(
            shared_levels > (split_depths[:-lag] if lag > 1 else 0)
        )
        endpoints = np.sort([nodes[indices], nodes[indices + lag]], axis=0)
        pairs = {
            "node": endpoints[1],
            "partner": endpoints[0],
            "shared_levels": shared_levels[indices],
        }
        tables.append(pa.table(pairs | {"crowded_root": dense_roots.take(indices)}))
    tables.append(
        pa.table(
            {
                "node": nodes[needs_exact_search],
                "crowded_root": roots[needs_exact_search],
            }
        )
    )
    candidates = pa.concat_tables(tables, promote_options="default")
    return pa.record_batch(
        [column.combine_chunks() for column in candidates.columns], candidates.schema
    )
