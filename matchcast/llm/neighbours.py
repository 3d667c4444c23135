"""Approximate nearest neighbour search by inner product, using an IVF index of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into equal-sized cells. A query is sent once to each cell containing a list it probes, where
`vector_scan` prunes most candidates using only some of their dimensions. The probe count is tuned
by brute-force search on a sample of the queries, so recall holds for any data distribution.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.batches import (
    Batches,
    list_sizes,
    map_batches,
    map_groups,
    sizes_to_offsets,
)
from matchcast.llm.sampling import bounded_sample
from matchcast.llm.vector_scan import (
    PACK_SCHEMA,
    Pack,
    Rotation,
    brute_force_top_k,
    normalise_vectors,
    scan_top_k,
)
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.session import get_shuffle_partitions
from matchcast.settings import SEED
from matchcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)
_PROBE_SCHEMA = (
    "cell int, first long, query_ids binary, query_vectors binary, query_blocks binary, "
    "floors binary, probed binary"
)
_ELEMENTS_PER_CHUNK = 2_000_000
_ROWS_PER_CHUNK = 1_024
_KMEANS_ITERATIONS = 10
_INITIAL_PROBE_FRACTION = 1 / 32


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index.

    Centroids are fitted on `sample_rows` vectors. There are sqrt(n) lists, capped at `max_lists`.
    """

    sample_rows: int = 32_768
    max_lists: int = 4_096
    cell_rows: int = 4_096
    block_dims: int = 16
    seed: int = SEED


@dataclass(frozen=True)
class SearchSettings:
    """Settings for searching the index.

    The probe count is tuned to reach `target_recall` on a sample of `sample_queries` queries.
    `significance` is the probability that a single pruning test wrongly discards a candidate.
    """

    target_recall: float = 0.98
    sample_queries: int = 256
    significance: float = 0.001


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index stored as a table of `cells`, each with `cell_rows` slots.

    Inverted list `i` begins at offset `starts[i]`.
    """

    cells: DataFrame
    centroids: np.ndarray
    starts: np.ndarray
    cell_rows: int
    rotation: Rotation

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: IndexSettings = IndexSettings(),
        key_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "VectorIndex":
        """Build an index over all valid rows.

        Rows are skipped if the key is null or the vector is null, all zeros, or has a null or
        non-finite component. Shorter vectors are zero-padded. Duplicate rows are all indexed.
        """
        vectors = _filter_valid_vectors(df, key_col, vector_col)
        num_vectors, dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        dims = dims or 1
        rotation = Rotation.random(dims, settings.block_dims, settings.seed)
        sample = bounded_sample(vectors.select("vector"), settings.sample_rows)
        centroids = _fit_centroids(
            _to_matrix(sample.orderBy(F.xxhash64("vector")).toArrow()["vector"], dims),
            min(math.isqrt(num_vectors), settings.max_lists),
        )
        centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

        def assign_lists(batches: Batches) -> Batches:
            for chunk, matrix in _iter_vector_chunks(batches, centroids_bc.value.shape):
                nearest = (matrix @ centroids_bc.value.T).argmax(axis=1)
                yield chunk.append_column("list", pa.array(nearest))

        schema = "id long, vector array<double>, list long"
        assigned = materialize(map_batches(vectors, assign_lists, schema))
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, count in assigned.groupBy("list").count().collect():
            sizes[list_id] = count
        list_offsets = sizes_to_offsets(sizes)

        def pack_cell(table: pa.Table) -> pa.Table:
            table = table.sort_by([("list", "ascending"), ("id", "ascending")])
            packed = rotation.pack(
                table["id"].to_numpy(), _to_matrix(table["vector"], dims)
            )
            metadata = {"cell": table["cell"][0], "lists": table["list"].to_numpy()}
            return pa.Table.from_pylist([metadata | packed.to_row()])

        with_cell = assigned.withColumn(
            "cell", _assign_cell(list_offsets, settings.cell_rows)
        )
        cells = map_groups(
            with_cell, "cell", pack_cell, f"cell int, lists array<long>, {PACK_SCHEMA}"
        )
        return cls(
            materialize(cells), centroids, list_offsets, settings.cell_rows, rotation
        )

    def search(
        self,
        df: DataFrame,
        k: int,
        settings: SearchSettings = SearchSettings(),
        key_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate top `k` indexed vectors by inner product for each query row.

        The result has `query_id`, a 1-based `rank`, `vec_id`, the exact `score`, and
        `sample_recall`, the recall measured against brute force on the sampled queries. Ties are
        broken by the smaller id, and a query never matches its own key. Invalid queries produce no
        rows. Queries with the same key are deduplicated to the lexicographically greatest vector.
        """
        spark = df.sparkSession
        deduplicated = (
            _filter_valid_vectors(df, key_col, vector_col)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        truncated = F.slice("vector", 1, self.centroids.shape[1])
        queries = materialize(
            _filter_valid_vectors(
                deduplicated.withColumn("vector", truncated), "id", "vector"
            )
        )
        ground_truth = self._exact_neighbours(
            bounded_sample(queries, settings.sample_queries), k
        )
        if not ground_truth:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        num_probes = (
            int(
                np.quantile(
                    ground_truth["probe"], settings.target_recall, method="higher"
                )
            )
            + 1
        )
        # Each non-empty list has at least one vector, so k + 1 probes are enough for k results.
        num_probes = max(num_probes, k + 1)

        # Probe the nearest lists first to get a score lower bound for pruning the remaining scans.
        initial_probes = math.ceil(num_probes * _INITIAL_PROBE_FRACTION)
        unbounded = queries.withColumn("floor", F.lit(None).cast("double"))
        initial_hits = materialize(
            _top_k_hits(self._probe(unbounded, slice(initial_probes), k, settings), k)
        )
        lower_bounds = initial_hits.filter(F.col("place") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded = queries.join(lower_bounds, "id", "left")
        remaining_hits = self._probe(
            bounded, slice(initial_probes, num_probes), k, settings
        )
        top_hits = materialize(
            _top_k_hits(initial_hits.drop("place").unionByName(remaining_hits), k)
        )

        expected = spark.createDataFrame(
            ground_truth.select(["query_id", "vec_id", "score"])
        )
        recall = top_hits.join(
            F.broadcast(expected), expected.columns, "semi"
        ).count() / len(ground_truth)
        logger.info(
            "probed %d of %d lists, recall %.3f",
            num_probes,
            len(self.centroids),
            recall,
        )
        return top_hits.select(
            "query_id",
            F.col("place").alias("rank"),
            "vec_id",
            "score",
            F.lit(min(recall, 1.0)).alias("sample_recall"),
        )

    def _exact_neighbours(self, sample: DataFrame, k: int) -> pa.Table | None:
        """Compute the exact top `k` neighbours of a small query sample by brute force.

        The `probe` column is the position of the neighbour's list in the query's probe order.
        """
        collected = sample.orderBy("id").toArrow()
        if not collected or not len(self.centroids):
            return None
        rotation = self.rotation
        matrix = _to_matrix(collected["vector"], self.centroids.shape[1])
        queries = rotation.pack(collected["id"].to_numpy(), matrix)

        def brute_force_search(batches: Batches) -> Batches:
            for row in _iter_single_rows(batches):
                cell = rotation.unpack(row)
                list_ids = row["lists"].flatten()
                chunk_size = max(1, _ELEMENTS_PER_CHUNK // cell.vectors.size)
                for start in range(0, len(queries.ids), chunk_size):
                    hits = brute_force_top_k(
                        queries.take(slice(start, start + chunk_size)), cell, k
                    ).to_batch()
                    indices = pc.index_in(hits["vec_id"], pa.array(cell.ids))
                    yield hits.append_column("list", list_ids.take(indices))

        ground_truth = _top_k_hits(
            map_batches(self.cells, brute_force_search, f"{_HIT_SCHEMA}, list long"), k
        ).toArrow()
        probe_ranks = _probe_order(matrix, self.centroids, self.starts).argsort(axis=1)
        query_indices = np.searchsorted(
            queries.ids, ground_truth["query_id"].to_numpy()
        )
        return ground_truth.append_column(
            "probe",
            pa.array(probe_ranks[query_indices, ground_truth["list"].to_numpy()]),
        )

    def _probe(
        self, queries: DataFrame, probe_range: slice, k: int, settings: SearchSettings
    ) -> DataFrame:
        """Return each query's hits from the lists in `probe_range` of its probe order."""
        spark = queries.sparkSession
        rotation = self.rotation
        cell_rows = self.cell_rows
        critical_shares = rotation.critical_shares(settings.significance)
        index_bc = spark.sparkContext.broadcast((self.centroids, self.starts))

        def route_queries(batches: Batches) -> Batches:
            centroids, list_offsets = index_bc.value
            for chunk, matrix in _iter_vector_chunks(batches, centroids.shape):
                packed = rotation.pack(chunk["id"].to_numpy(), matrix)
                lower_bounds = chunk["floor"].fill_null(-np.inf).to_numpy()
                probe_mask = np.zeros((len(matrix), len(centroids)), bool)
                selected_lists = _probe_order(matrix, centroids, list_offsets)[
                    :, probe_range
                ]
                np.put_along_axis(probe_mask, selected_lists, True, axis=1)
                for cell, first_list, cell_mask in _cells_with_columns(
                    probe_mask, list_offsets, cell_rows
                ):
                    if (query_mask := cell_mask.any(axis=1)).any():
                        row = _serialize_probes(
                            packed.take(query_mask),
                            lower_bounds[query_mask],
                            cell_mask[query_mask],
                        )
                        row = {"cell": np.int32(cell), "first": first_list, **row}
                        yield pa.RecordBatch.from_pylist([row])

        def scan_cells(batches: Batches) -> Batches:
            for row in _iter_single_rows(batches):
                cell_queries, cell = rotation.unpack(row, "query_"), rotation.unpack(
                    row
                )
                lower_bounds = np.frombuffer(row["floors"][0].as_buffer())
                probe_mask = np.frombuffer(row["probed"][0].as_buffer(), bool).reshape(
                    len(lower_bounds), -1
                )
                local_list_ids = (
                    row["lists"].flatten().to_numpy() - row["first"][0].as_py()
                )
                lists = (
                    (
                        np.flatnonzero(probe_mask[:, list_id]),
                        cell.take(local_list_ids == list_id),
                    )
                    for list_id in np.unique(local_list_ids)
                )
                yield scan_top_k(
                    cell_queries, lower_bounds, lists, critical_shares, k
                ).to_batch()

        probes = map_batches(queries, route_queries, _PROBE_SCHEMA)
        # Scans are CPU-heavy for their data size, so spread cells round-robin over all partitions.
        probes, cells = (
            side.repartitionById(get_shuffle_partitions(spark), "cell")
            for side in (probes, self.cells)
        )
        return map_batches(
            probes.join(cells.hint("merge"), "cell"), scan_cells, _HIT_SCHEMA
        )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(key_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, so the min and max are enough to detect non-finite components.
    low = F.array_min("vector")
    high = F.array_max("vector")
    has_no_nulls = F.array_contains("vector", math.inf).isNotNull()
    is_finite = (low > -math.inf) & (high < math.inf)
    return typed.filter(
        F.col("id").isNotNull() & has_no_nulls & is_finite & ((low != 0) | (high != 0))
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def _assign_cell(list_offsets: np.ndarray, cell_rows: int) -> Column:
    """Hash each row to a slot within its list and return the cell containing that slot.

    The hash includes the file row index so that duplicate rows are spread out too.
    """
    offsets = F.lit(list_offsets)
    start = F.get(offsets, F.col("list"))
    end = F.get(offsets, F.col("list") + 1)
    slot = start + F.pmod(F.xxhash64("id", "_metadata.row_index"), end - start)
    return F.floor(slot / cell_rows).cast("int")


def _cells_with_columns(
    probe_mask: np.ndarray, list_offsets: np.ndarray, cell_rows: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each cell's id, its first list id and the `probe_mask` columns for its lists."""
    cell_offsets = np.arange(0, list_offsets[-1], cell_rows)
    starts = np.searchsorted(list_offsets, cell_offsets, side="right") - 1
    ends = np.searchsorted(list_offsets, cell_offsets + cell_rows)
    for cell, (start, end) in enumerate(
        zip(starts.tolist(), ends.tolist(), strict=True)
    ):
        yield cell, start, probe_mask[:, start:end]


def _probe_order(
    matrix: np.ndarray, centroids: np.ndarray, list_offsets: np.ndarray
) -> np.ndarray:
    """Return each query's list ids by descending centroid score, with empty lists last."""
    scores = np.where(np.diff(list_offsets) > 0, matrix @ centroids.T, -np.inf)
    return np.argsort(-scores, axis=1, kind="stable")


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialised with the first vectors of the shuffled sample."""
    points = normalise_vectors(sample).astype(np.float32)
    centroids = points[:num_lists].copy()
    chunks = np.array_split(points, 1 + len(points) * num_lists // _ELEMENTS_PER_CHUNK)
    for _ in range(_KMEANS_ITERATIONS if len(points) else 0):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = normalise_vectors(sums[update_mask])
    return centroids


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dims))
    matrix[np.arange(dims) < list_sizes(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _iter_vector_chunks(
    batches: Batches, centroid_shape: tuple[int, int]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = min(
        max(1, _ELEMENTS_PER_CHUNK // max(centroid_shape)), _ROWS_PER_CHUNK
    )
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _to_matrix(chunk["vector"], centroid_shape[1])


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _serialize_probes(
    queries: Pack, lower_bounds: np.ndarray, probe_mask: np.ndarray
) -> dict[str, bytes]:
    query_fields = {f"query_{name}": value for name, value in queries.to_row().items()}
    return query_fields | {
        "floors": lower_bounds.tobytes(),
        "probed": probe_mask.tobytes(),
    }
