"""Top-k search of a batch of queries against a batch of vectors, with block-wise pruning.

After a random rotation, the fraction of a squared distance contributed by the first d of D
dimensions follows a Beta(d/2, (D-d)/2) distribution. A candidate is pruned as soon as its partial
distance is too large for it to be a nearest neighbour, at a given significance level (Gao and Long,
"High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations", 2023).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchcast.llm.batches import positions_in_runs

PACK_SCHEMA = "ids binary, vectors binary, blocks binary"

# Squared distances of unit vectors are summed in float32. This margin prevents pruning ties.
_ROUNDING_MARGIN = 1e-4
_TILE_VECTORS = 128
_SPARSE_DENSITY_THRESHOLD = 0.25
_ELEMENTS_PER_TILE = 2_000_000


class Pack(NamedTuple):
    """A batch of ids, vectors and rotated unit vectors indexed by (block, vector, dimension)."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Pack":
        """Select the vectors at the given indices."""
        return Pack(self.ids[indices], self.vectors[indices], self.blocks[:, indices])

    def to_row(self) -> dict[str, bytes]:
        """Serialise the pack to a single row of binary columns."""
        return {name: array.tobytes() for name, array in self._asdict().items()}


class Hits(NamedTuple):
    """Search results as scored (query, vector) pairs."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls) -> "Hits":
        """Return an empty result set."""
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def take(self, indices: np.ndarray) -> "Hits":
        """Select hits by index array or boolean mask."""
        return Hits(*(array[indices] for array in self))

    def best(self, k: int) -> "Hits":
        """Return the top `k` hits per query by descending score, breaking ties by smaller id."""
        order = np.lexsort((self.vec_id, -self.score, self.query_id))
        return self.take(order[positions_in_runs(self.query_id[order]) < k])

    def to_batch(self) -> pa.RecordBatch:
        """Convert the hits to an Arrow record batch."""
        return pa.record_batch(self._asdict())


@dataclass(frozen=True)
class Rotation:
    """A random rotation whose output dimension is padded to a multiple of `block_dims`."""

    matrix: np.ndarray
    block_dims: int

    @classmethod
    def random(cls, dims: int, block_dims: int, seed: int) -> "Rotation":
        """Sample a rotation uniformly at random."""
        padded_dims = -(-dims // block_dims) * block_dims
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(padded_dims, dims))
        )
        return cls((q * np.sign(np.diag(r))).T, block_dims)

    def pack(self, ids: np.ndarray, vectors: np.ndarray) -> Pack:
        """Normalise and rotate the vectors, then split them into blocks of dimensions."""
        rotated = (normalise_vectors(vectors) @ self.matrix).astype(np.float32)
        return Pack(
            ids, vectors, rotated.reshape(len(ids), -1, self.block_dims).swapaxes(0, 1)
        )

    def unpack(self, batch: pa.RecordBatch, prefix: str = "") -> Pack:
        """Deserialise a pack from the first row of a record batch."""
        ids, vectors, blocks = (
            batch[prefix + name][0].as_buffer() for name in Pack._fields
        )
        ids = np.frombuffer(ids, np.int64)
        return Pack(
            ids,
            np.frombuffer(vectors).reshape(len(ids), -1),
            np.frombuffer(blocks, np.float32).reshape(-1, len(ids), self.block_dims),
        )

    def critical_shares(self, significance: float) -> list[float]:
        """Return each block's critical value for the cumulative fraction of a squared distance."""
        dims = self.matrix.shape[1]
        grid = np.linspace(0, 1, 10_001)[1:-1]
        critical_values = []
        for d in range(self.block_dims, dims, self.block_dims):
            log_density = (d / 2 - 1) * np.log(grid) + ((dims - d) / 2 - 1) * np.log1p(
                -grid
            )
            cdf = np.cumsum(np.exp(log_density - log_density.max()))
            critical_values.append(
                float(grid[np.searchsorted(cdf, (1 - significance) * cdf[-1])])
            )
        return [*critical_values, 1.0]


def scan_top_k(
    queries: Pack,
    min_scores: np.ndarray,
    inverted_lists: Iterable[tuple[np.ndarray, Pack]],
    critical_values: list[float],
    k: int,
) -> Hits:
    """Return the top `k` vectors per query among those that reach its minimum score.

    Each item of `inverted_lists` holds the indices of the queries probing a list, and its vectors.
    """
    # Running top-k scores per query, in ascending order. The first is the pruning threshold.
    top_scores = np.repeat(min_scores[:, None], k, axis=1)
    tile_hits = []
    for probe_indices, candidates in inverted_lists:
        for query_indices, tile in _iter_tiles(probe_indices, candidates):
            query_pack = queries.take(query_indices)
            thresholds = top_scores[query_indices, 0]
            rows, columns = prune_candidates(
                query_pack, thresholds, tile, critical_values
            )
            scores = inner_products(query_pack.vectors[rows], tile.vectors[columns])
            is_hit = (scores >= thresholds[rows]) & (
                query_pack.ids[rows] != tile.ids[columns]
            )
            rows = rows[is_hit]
            columns = columns[is_hit]
            scores = scores[is_hit]
            tile_hits.append(Hits(query_indices[rows], tile.ids[columns], scores))
            merged = np.full((len(query_indices), len(tile.ids) + k), -np.inf)
            merged[rows, columns], merged[:, -k:] = scores, top_scores[query_indices]
            top_scores[query_indices] = np.sort(merged)[:, -k:]
    hits = Hits(*map(np.concatenate, zip(Hits.none(), *tile_hits, strict=True)))
    hits = hits.take(hits.score >= top_scores[hits.query_id, 0])
    return hits._replace(query_id=queries.ids[hits.query_id]).best(k)


def prune_candidates(
    queries: Pack, min_scores: np.ndarray, tile: Pack, critical_values: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and tile indices of pairs that pass the distance test after every block."""
    # Convert each minimum score to the equivalent bound on the unit vectors' squared distance.
    min_cosines = (
        min_scores[:, None] / norms(queries.vectors)[:, None] / norms(tile.vectors)
    )
    bounds = (2 - 2 * min_cosines.clip(-1e6, 1e6) + _ROUNDING_MARGIN).astype(np.float32)
    blocks = zip(queries.blocks, tile.blocks, critical_values, strict=True)
    sq_dists = np.zeros_like(bounds)
    active = np.ones(bounds.shape, bool)
    # While many pairs remain, a dense matrix product is cheaper than gathering individual pairs.
    for left, right, critical_value in blocks:
        sq_dists += (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        active &= sq_dists <= critical_value * bounds
        if np.count_nonzero(active) <= _SPARSE_DENSITY_THRESHOLD * active.size:
            break
    rows, columns = np.nonzero(active)
    sq_dists = sq_dists[rows, columns]
    bounds = bounds[rows, columns]
    for left, right, critical_value in blocks:
        diffs = left.take(rows, axis=0) - right.take(columns, axis=0)
        sq_dists += np.einsum("ij,ij->i", diffs, diffs)
        active = np.flatnonzero(sq_dists <= critical_value * bounds)
        rows = rows[active]
        columns = columns[active]
        sq_dists = sq_dists[active]
        bounds = bounds[active]
    return rows, columns


def brute_force_top_k(queries: Pack, candidates: Pack, k: int) -> Hits:
    """Return the exact top `k` candidates per query by computing all inner products."""
    products = queries.vectors @ candidates.vectors.T
    not_self = queries.ids[:, None] != candidates.ids
    thresholds = np.sort(np.where(not_self, products, -np.inf))[
        :, -min(k, len(candidates.ids)), None
    ]
    margins = 1e-12 * np.outer(norms(queries.vectors), norms(candidates.vectors))
    rows, columns = np.nonzero(not_self & (products + margins >= thresholds))
    scores = inner_products(queries.vectors[rows], candidates.vectors[columns])
    return Hits(queries.ids[rows], candidates.ids[columns], scores).best(k)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing sequentially so that equal vectors tie exactly."""
    return np.cumsum(left * right, axis=1)[:, -1]


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, avoiding overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    return vectors / norms(vectors)[:, None]


def _iter_tiles(
    query_indices: np.ndarray, candidates: Pack
) -> Iterator[tuple[np.ndarray, Pack]]:
    """Yield tiles of query indices and vectors, each small enough to score all of its pairs."""
    step = max(1, _ELEMENTS_PER_TILE // (_TILE_VECTORS * candidates.vectors.shape[1]))
    for i in range(0, len(candidates.ids), _TILE_VECTORS):
        for j in range(0, len(query_indices), step):
            yield query_indices[j : j + step], candidates.take(
                slice(i, i + _TILE_VECTORS)
            )
