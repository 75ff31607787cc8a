"""Low-dimensional k-nearest-neighbor search by Euclidean distance.

Space is partitioned at quantiles, one axis at a time, into cells with about the same number of points.
Each point is first compared with the points in its own cell. The k-th neighbor found there sets the search
radius, and the point is then replicated to only those other cells within that radius. Candidates are not
capped, so no nearer neighbor is missed. Points, split boundaries and cells are all DataFrames.
"""

from collections.abc import Mapping, Sequence
from math import ceil, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.sources.scratch import materialize, materialize_with_metrics

# Maximum offset applied to coordinates during cell assignment, so that a split can separate equal values.
JITTER = 1e-11
PROBE_BATCH_SIZE = 512


def nearest_neighbors(
    points_df: DataFrame, dimensions: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each point, as rows of ``id``, ``rank``, ``neighbor`` and ``distance``.

    ``points_df`` must have a unique string ``id`` and a ``vector`` of standardized coordinates.
    A point is never its own neighbor.
    """
    deciles = [
        F.percentile_approx(F.col("vector")[axis], [0.1, 0.9], 100)
        for axis in range(dimensions)
    ]
    # Materialize the root cell ID, since Spark would plan a join on a constant as a nested loop join.
    root = F.lit(0).cast("bigint")
    spreads = F.array(*[bounds[1] - bounds[0] for bounds in deciles])
    unassigned_df = points_df.select("id", "vector", root.alias("cell"))
    splits = {}
    assigned_df, metrics = materialize_with_metrics(
        unassigned_df, count=F.count("*"), spreads=spreads
    )
    for axis, num_slabs in _choose_slabs_per_axis(
        ceil(metrics["count"] / cell_size), metrics["spreads"]
    ).items():
        position = F.col("vector")[axis] + F.hash("id", F.lit(axis)) * (JITTER / 2**31)
        quantiles = F.percentile_approx(
            position,
            [slab / num_slabs for slab in range(1, num_slabs)],
            100 * num_slabs,
        )
        splits[axis] = materialize(
            assigned_df.groupBy("cell").agg(quantiles.alias("cuts"))
        )
        assigned_df = (
            lookup_join(assigned_df, splits[axis], "cell")
            .withColumn("cell", _subcell_id(_slab_index(position)))
            .drop("cuts")
        )

    local_neighbors_df = materialize(
        _search_cells(assigned_df, assigned_df, k).withColumn("root", root)
    )
    candidates_df = local_neighbors_df.drop("root")
    if splits:
        candidates_df = candidates_df.unionByName(
            _search_cells(
                _find_candidate_cells(local_neighbors_df, splits, k), assigned_df, k
            )
        )
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbor")
    return (
        candidates_df.select("id", F.inline(F.arrays_zip("neighbor", "distance")))
        .select(
            "id",
            F.row_number().over(distance_window).alias("rank"),
            "neighbor",
            "distance",
        )
        .where(F.col("rank") <= k)
    )


def _choose_slabs_per_axis(min_cells: int, spreads: Sequence[float]) -> dict[int, int]:
    """Choose the number of slabs per axis to get at least ``min_cells`` cells with roughly equal sides.

    An axis with little spread is not split, since a search would cross all of its boundaries.
    """
    slab_counts = dict.fromkeys(range(len(spreads)), 1)
    while prod(slab_counts.values()) < min_cells:
        slab_counts[
            max(
                slab_counts,
                key=lambda axis: (spreads[axis] + JITTER) / slab_counts[axis],
            )
        ] += 1
    return {axis: count for axis, count in slab_counts.items() if count > 1}


def _slab_index(position: Column) -> Column:
    return F.size(F.filter("cuts", lambda boundary: boundary < position))


def _subcell_id(slab: Column) -> Column:
    return F.col("cell") * (F.size("cuts") + 1) + slab


def _find_candidate_cells(
    local_neighbors_df: DataFrame, splits: Mapping[int, DataFrame], k: int
) -> DataFrame:
    """Pair each point with every other cell that is closer than the k-th neighbor in its own cell."""
    radius = F.coalesce(F.get("distance", k - 1), F.lit(float("inf")))
    probes_df = local_neighbors_df.select(
        "id",
        "vector",
        F.col("cell").alias("home"),
        F.col("root").alias("cell"),
        (radius * radius).alias("reach"),
    )
    slab = F.col("slab")
    for axis, splits_df in splits.items():
        position = F.col("vector")[axis]
        gap = F.greatest(
            F.get("cuts", slab - 1) - position,
            position - F.get("cuts", slab),
            F.lit(0.0),
        )
        probes_df = (
            lookup_join(probes_df, splits_df, "cell", "inner")
            .withColumn("slab", F.explode(F.sequence(F.lit(0), F.size("cuts"))))
            .withColumns(
                {"cell": _subcell_id(slab), "reach": F.col("reach") - gap * gap}
            )
            .where("reach > 0")
            .drop("slab", "cuts")
        )
    return probes_df.where("cell != home")


def _search_cells(probes_df: DataFrame, assigned_df: DataFrame, k: int) -> DataFrame:
    """Find each probe's nearest points within its cell, as the arrays ``neighbor`` and ``distance``."""

    def select_k_smallest(distance_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of each row's ``k`` smallest entries, breaking ties by lowest index."""
        rows = np.arange(len(distance_matrix))
        columns = []
        values = []
        for _ in range(k):
            columns.append(distance_matrix.argmin(axis=1))
            values.append(distance_matrix[rows, columns[-1]])
            distance_matrix[rows, columns[-1]] = np.inf
        return np.transpose(columns), np.transpose(values)

    def search_cell(probes_pdf: pd.DataFrame, points_pdf: pd.DataFrame) -> pd.DataFrame:
        if probes_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        points_pdf = points_pdf.sort_values("point")
        ids = pd.Index(points_pdf["point"])
        coordinates = np.stack(points_pdf["coordinates"])
        neighbors, distances = [], []
        for start in range(0, len(probes_pdf), PROBE_BATCH_SIZE):
            batch = probes_pdf.iloc[start : start + PROBE_BATCH_SIZE]
            axes = zip(np.stack(batch["vector"]).T, coordinates.T)
            distance_matrix = np.sqrt(
                sum(
                    np.subtract.outer(probe_coords, point_coords) ** 2
                    for probe_coords, point_coords in axes
                )
            )
            is_self_match = np.equal.outer(
                ids.get_indexer(batch["id"]), np.arange(len(ids))
            )
            nearest_indices, nearest_distances = select_k_smallest(
                np.where(is_self_match, np.inf, distance_matrix)
            )
            # A cell may hold fewer than k other points.
            is_valid = np.isfinite(nearest_distances)
            neighbors += [
                row[mask]
                for row, mask in zip(ids.to_numpy()[nearest_indices], is_valid)
            ]
            distances += [row[mask] for row, mask in zip(nearest_distances, is_valid)]
        return probes_pdf.assign(neighbor=neighbors, distance=distances)

    points_by_cell = assigned_df.selectExpr(
        "cell AS cell", "id AS point", "vector AS coordinates"
    ).groupBy("cell")
    schema = "cell bigint, id string, vector array<double>, neighbor array<string>, distance array<double>"
    return (
        probes_df.select("cell", "id", "vector")
        .groupBy("cell")
        .cogroup(points_by_cell)
        .applyInPandas(search_cell, schema)
    )
