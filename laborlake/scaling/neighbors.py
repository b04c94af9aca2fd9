"""Nearest-neighbor search over short numeric series without an all-pairs comparison.

A k-d tree uses median splits to partition the space into cells of a few hundred points. Each point
first searches its own cell to get an upper bound on its neighbor distances, then probes the other
cells within that radius. Pruning uses distance only; there is no cap on probed cells or candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.scaling.partial_sums import as_matrix
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join
from laborlake.session import get_shuffle_partitions

CELL_ROWS = 512
# At this depth the broadcast tree takes 64 MB. Larger inputs get larger cells instead of a deeper tree.
MAX_DEPTH = 22
_LEVELS_PER_PASS = 10
_SAMPLE_PER_CELL = 32
_DISTANCES_PER_BLOCK = 1 << 18
_FLOAT_TOLERANCE = 1e-9


def _apply_cosine_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply a discrete cosine transform, which preserves distances and concentrates level and trend in a few axes."""
    size = vectors.shape[1]
    basis = np.cos(np.outer(np.arange(size) + 0.5, np.arange(size)) * np.pi / size)
    return vectors @ (basis / np.linalg.norm(basis, axis=0))


class _KDTree(NamedTuple):
    """A k-d tree rooted at cell 1. Cell ``n`` splits on ``axes[n]`` at ``places[n]`` into ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    places: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.axes).bit_length() - 1

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        cells = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            cells = 2 * cells + (
                points[np.arange(len(points)), self.axes[cells]] > self.places[cells]
            )
        return cells

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell IDs for every cell within a point's search radius."""
        point_indices = np.arange(len(points))
        cells = np.ones(len(points), np.int64)
        cell_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[cells]
            split_offsets = points[point_indices, axes] - self.places[cells]
            far_cell_offsets = cell_offsets.copy()
            far_cell_offsets[np.arange(len(cells)), axes] = split_offsets
            crosses_split = (
                np.linalg.norm(far_cell_offsets, axis=1)
                <= radii[point_indices] + _FLOAT_TOLERANCE
            )
            near_cells = 2 * cells + (split_offsets > 0)
            point_indices = np.concatenate(
                [point_indices, point_indices[crosses_split]]
            )
            cells = np.concatenate([near_cells, near_cells[crosses_split] ^ 1])
            cell_offsets = np.concatenate(
                [cell_offsets, far_cell_offsets[crosses_split]]
            )
        return point_indices, cells


def _with_cell(points: DataFrame, broadcast_tree: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    _KDTree(*broadcast_tree.value).cell_of(
                        _apply_cosine_transform(as_matrix(batch["vector"]))
                    )
                ),
            )

    return points.mapInArrow(
        assign_cells, "id string, vector array<double>, cell bigint"
    )


def _split_cell(points: np.ndarray, cell: int, levels: int) -> Iterator[dict]:
    if levels and len(points):
        axis = int(points.var(axis=0).argmax())
        values = points[:, axis]
        # Fall back to the mean when the median equals the maximum, which would leave one child empty.
        threshold = (
            np.median(values) if np.median(values) < values.max() else values.mean()
        )
        yield {"cell": cell, "axis": axis, "place": float(threshold)}
        yield from _split_cell(points[values <= threshold], 2 * cell, levels - 1)
        yield from _split_cell(points[values > threshold], 2 * cell + 1, levels - 1)


def _deepen_tree(
    points: DataFrame, point_count: int, broadcast_tree: Broadcast, levels: int
) -> _KDTree:
    """Split every cell ``levels`` more times. Each cell is split by one task using a bounded sample."""

    def compute_splits(sample: pa.Table) -> pa.Table:
        sample_points = _apply_cosine_transform(as_matrix(sample["vector"]))
        cell = sample["cell"][0].as_py()
        return pa.Table.from_pylist(list(_split_cell(sample_points, cell, levels)))

    tree = _KDTree(*broadcast_tree.value)
    cell_count = len(tree.axes) << levels
    sample = points.sample(
        min(1.0, _SAMPLE_PER_CELL * cell_count / point_count), seed=0
    )
    splits = (
        _with_cell(sample, broadcast_tree)
        .groupBy("cell")
        .applyInArrow(compute_splits, "cell bigint, axis bigint, place double")
    )
    cells, new_axes, new_thresholds = (
        column.to_numpy() for column in splits.toArrow().columns
    )
    axes, thresholds = (
        np.pad(values, (0, cell_count - len(values)))
        for values in (tree.axes, tree.places)
    )
    axes[cells], thresholds[cells] = new_axes, new_thresholds
    return _KDTree(axes, thresholds)


def _build_kd_tree(points: DataFrame, cell_rows: int) -> Broadcast:
    sc = points.sparkSession.sparkContext
    point_count = points.count()
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(1.0, point_count / cell_rows))))
    # Broadcast plain tuples because executors cannot unpickle _KDTree without this package installed.
    broadcast_tree = sc.broadcast((np.zeros(1, np.int64), np.zeros(1)))
    for current_depth in range(0, depth, _LEVELS_PER_PASS):
        broadcast_tree = sc.broadcast(
            tuple(
                _deepen_tree(
                    points,
                    point_count,
                    broadcast_tree,
                    min(_LEVELS_PER_PASS, depth - current_depth),
                )
            )
        )
    return broadcast_tree


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, or of all if there are fewer."""
    k = min(k, len(candidates))
    half_squared_norms = (candidates**2).sum(axis=1) / 2
    blocks = np.array_split(
        queries, math.ceil(len(queries) * len(candidates) / _DISTANCES_PER_BLOCK)
    )
    indices = np.concatenate(
        [
            np.argpartition(half_squared_norms - block @ candidates.T, k - 1)[
                :, :k
            ].copy()
            for block in blocks
        ]
    )
    return indices, np.linalg.norm(candidates[indices] - queries[:, None], axis=2)


def _find_candidates(
    points: DataFrame, k: int, radius_factor: float, cell_rows: int
) -> DataFrame:
    """Return candidates for each point's ``k`` nearest neighbors, counting the point itself as one."""
    broadcast_tree = _build_kd_tree(points, cell_rows)

    def build_probes(cell_points: pa.Table) -> pa.Table:
        vectors = as_matrix(cell_points["vector"])
        radii = (
            _find_k_nearest(vectors, vectors, k)[1].max(axis=1)
            if len(vectors) >= k
            else np.full(len(vectors), np.inf)
        )
        point_indices, cells = _KDTree(*broadcast_tree.value).cells_within(
            _apply_cosine_transform(vectors), radii * radius_factor
        )
        queries = cell_points.select(["id", "vector"]).take(point_indices)
        return queries.append_column("cell", pa.array(cells)).append_column(
            "radius", pa.array(radii[point_indices])
        )

    def search_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        query_indices = neighbor_indices = np.zeros(0, np.int64)
        neighbor_distances = np.zeros(0)
        if queries.num_rows and cell_points.num_rows:
            indices, distances = _find_k_nearest(
                as_matrix(queries["vector"]), as_matrix(cell_points["vector"]), k
            )
            within_radius = (
                distances <= queries["radius"].to_numpy()[:, None] + _FLOAT_TOLERANCE
            )
            query_indices = np.nonzero(within_radius)[0]
            neighbor_indices = indices[within_radius]
            neighbor_distances = distances[within_radius]
        return pa.table(
            {
                "id": queries["id"].take(query_indices),
                "neighbor": cell_points["id"].take(neighbor_indices),
                "distance": neighbor_distances,
            }
        )

    num_partitions = get_shuffle_partitions(points.sparkSession)
    points_by_cell = (
        _with_cell(points, broadcast_tree)
        .repartition(num_partitions, "cell")
        .groupBy("cell")
    )
    probes = points_by_cell.applyInArrow(
        build_probes, "id string, vector array<double>, cell bigint, radius double"
    )
    cogrouped = (
        probes.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(points_by_cell)
    )
    return cogrouped.applyInArrow(
        search_cell, "id string, neighbor string, distance double"
    )


def find_nearest_neighbors(
    points: DataFrame, k: int, radius_factor: float = 1.0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each ``id`` by ``vector``, excluding the point itself.

    Returns each ``neighbor`` with its rank (``place``) and Euclidean ``distance``. With a ``radius_factor``
    of 1 the result is exact. Smaller values search fewer cells, and each neighbor is at most
    ``1 / radius_factor`` times as far away as the true neighbor of the same rank.
    """
    if not 0 < radius_factor <= 1:
        raise ValueError(
            f"the reach must lie above 0 and not above 1, not {radius_factor}"
        )
    # No split can separate duplicate vectors, and keeping k + 1 of each is enough for the search.
    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed_points = materialize(
        points.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k + 1)
    )
    candidates = _find_candidates(
        indexed_points.select("id", "vector"), k + 1, radius_factor, cell_rows
    ).filter("id != neighbor")

    duplicate_groups = (
        indexed_points.filter("copy_no > 1")
        .groupBy("vector")
        .agg(F.collect_list("id").alias("twins"))
    )
    excess_duplicates = salted_join(
        points, duplicate_groups.filter(F.size("twins") == k), ["vector"]
    ).filter("id > array_max(twins)")
    duplicate_neighbors = excess_duplicates.select(
        "id", F.explode("twins").alias("neighbor"), F.lit(0.0).alias("distance")
    )

    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    ranked = candidates.unionByName(duplicate_neighbors).select(
        "id", rank.alias("place"), "neighbor", "distance"
    )
    return ranked.filter(F.col("place") <= k)
