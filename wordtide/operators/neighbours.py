"""Exact and recall-calibrated approximate nearest-neighbour search over unit vectors.

A few iterations of spherical k-means partition the candidates into cells, as in an inverted file
(IVF) index. Each query is compared with the members of the cells with the nearest centroids. The
exact search then probes every other cell that could contain a closer neighbour, which is nearly all
of them unless the vectors are tightly clustered. The calibrated search instead measures how many
probes a target recall requires. Only the cells' centroids, radii and sizes are collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from wordtide.functions.expressions import collection_literal
from wordtide.operators.lookup import lookup
from wordtide.operators.matrices import (
    matrix_to_list_array,
    sum_matrices,
    to_matrix,
    normalize_rows,
)
from wordtide.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SIZE = 1000
PROBES = 12
TARGET_RECALL = 0.95

# One in this many queries is compared with all candidates to measure recall.
CALIBRATION_STRIDE = 50

_PASSES = 3
_ASKERS_PER_TASK = 20_000
_ROWS_PER_PRODUCT = 1024
_ASSIGNED_SCHEMA = "name string, vector array<float>, cells array<bigint>"
_SIMILARITY_SENTINEL = -2.0
# Tolerance that exceeds the error in a cosine from single precision and rounding.
_MARGIN = 1e-5


class CalibratedSearch(NamedTuple):
    """Neighbours found by probing ``probes`` out of ``cells`` cells, with the measured recall."""

    neighbours: DataFrame
    probes: int
    cells: int
    recall: float


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int,
    cell_size: int = CELL_SIZE,
    probes: int = PROBES,
) -> DataFrame:
    """Return ``(name, place, neighbour, similarity)`` from two DataFrames of ``(name, vector)``.

    Finds each query's exact top ``limit`` candidates by cosine similarity, excluding itself. The
    search starts with the ``probes`` nearest cells of about ``cell_size`` candidates each; these
    two parameters only affect cost and tie-breaking. Both inputs are read several times.
    """
    num_candidates, centres, members = _index(candidates, cell_size)
    assigned_queries = _assign_nearest_cells(
        queries.where(lit(num_candidates > 0)), centres, probes
    ).drop("angle")
    search = partial(
        _search_cells, members.drop("angle"), len(centres), cell_size, limit
    )
    top_neighbours = _merge_top_neighbours(
        search(assigned_queries.withColumn("floor", lit(_SIMILARITY_SENTINEL))), limit
    )
    if probes < len(centres):
        top_neighbours = materialize(top_neighbours)
        thresholds = top_neighbours.select(
            "name", (-get("nearest", limit - 1)["distance"]).alias("floor")
        )
        assigned_queries = assigned_queries.join(thresholds, "name", "left").fillna(
            _SIMILARITY_SENTINEL, "floor"
        )
        reassigned_queries = _assign_candidate_cells(
            assigned_queries, centres, _compute_cell_radii(members, len(centres))
        )
        top_neighbours = _merge_top_neighbours(
            top_neighbours.union(search(reassigned_queries)), limit
        )
    return _explode_ranked_neighbours(top_neighbours)


def find_calibrated_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int,
    target_recall: float = TARGET_RECALL,
    cell_size: int = CELL_SIZE,
) -> CalibratedSearch:
    """Like :func:`find_nearest_neighbours`, but probe only enough cells for ``target_recall``.

    One in ``CALIBRATION_STRIDE`` queries, sampled by name hash, is searched exhaustively as ground
    truth. The ranks of its true neighbours' cells in its probe order give the recall for every
    probe count at once. If the sample is too small to confirm the target, all cells are probed.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must be above 0 and at most 1")
    num_candidates, centres, members = _index(candidates, cell_size)
    queries = queries.where(lit(num_candidates > 0))
    num_cells = len(centres)

    def search(askers: DataFrame) -> DataFrame:
        askers = askers.drop("angle").withColumn("floor", lit(_SIMILARITY_SENTINEL))
        cell_results = _search_cells(
            members.drop("angle"), num_cells, cell_size, limit, askers
        )
        return _explode_ranked_neighbours(_merge_top_neighbours(cell_results, limit))

    probes, recall = num_cells, 1.0
    if num_cells > 1:
        sample = queries.where(xxhash64("name") % CALIBRATION_STRIDE == 0)
        assigned_sample = _assign_nearest_cells(sample, centres, num_cells)
        neighbour_cells = members.select(col("name").alias("neighbour"), "cell")
        ground_truth = lookup(
            search(assigned_sample), neighbour_cells, "neighbour"
        ).groupBy("name")
        ground_truth = ground_truth.agg(collect_list("cell").alias("homes")).join(
            assigned_sample, "name"
        )
        probe_ranks = transform("homes", lambda cell: array_position("cells", cell))
        hits_by_rank = dict(
            ground_truth.select(explode(probe_ranks)).groupBy("col").count().collect()
        )
        cumulative_hits = np.cumsum(
            [hits_by_rank.get(rank, 0) for rank in range(num_cells + 1)]
        )
        # Count one extra query with zero recall, so a small sample can't meet the target by chance.
        [sufficient_probes] = np.nonzero(
            cumulative_hits >= target_recall * (cumulative_hits[-1] + limit)
        )
        if len(sufficient_probes):
            probes = int(sufficient_probes[0])
            recall = float(cumulative_hits[sufficient_probes[0]] / cumulative_hits[-1])
    return CalibratedSearch(
        search(_assign_nearest_cells(queries, centres, probes)),
        probes,
        num_cells,
        recall,
    )


def _index(candidates: DataFrame, cell_size: int) -> tuple[int, np.ndarray, DataFrame]:
    """Return the candidate count, the centroids, and the candidates with their ``cell``."""
    [(num_candidates, dimension)] = candidates.agg(
        count("*"), F.max(F.size("vector"))
    ).collect()
    centres = _fit_centroids(
        candidates.select("vector"),
        math.ceil(num_candidates / cell_size),
        dimension or 1,
    )
    return (
        num_candidates,
        centres,
        _explode_cells(_assign_nearest_cells(candidates, centres, 1)),
    )


def _explode_ranked_neighbours(top_neighbours: DataFrame) -> DataFrame:
    exploded = top_neighbours.select("name", posexplode("nearest"))
    similarity = (-col("col.distance")).alias("similarity")
    return exploded.select(
        "name", (col("pos") + 1).alias("place"), "col.neighbour", similarity
    )


def _search_cells(
    members: DataFrame, cells: int, cell_size: int, limit: int, askers: DataFrame
) -> DataFrame:
    """Return ``(name, nearest)`` for each of a query's ``cells`` whose best hit meets ``floor``."""
    askers = _explode_cells(askers)

    # Tile oversized cells to limit skew: every member split is paired with every query split.
    member_splits = _num_splits_per_cell(members, 2 * cell_size, cells)
    query_splits = _num_splits_per_cell(askers, _ASKERS_PER_TASK, cells)

    def assign_tiles(
        rows: DataFrame, num_splits: Column, num_replicas: Column
    ) -> DataFrame:
        replicated = rows.withColumn(
            "other", explode(sequence(lit(0), num_replicas - 1))
        )
        return replicated.withColumn("own", pmod(F.hash("name"), num_splits))

    tiles = assign_tiles(askers, query_splits, member_splits).groupBy(
        "cell", "own", "other"
    )
    tiles = tiles.cogroup(
        assign_tiles(members, member_splits, query_splits).groupBy(
            "cell", "other", "own"
        )
    )
    return tiles.applyInArrow(
        lambda tile_queries, tile_members: _find_nearest_neighbours(
            tile_queries, tile_members, limit + 1
        ),
        "name string, nearest array<struct<distance: double, neighbour: string>>",
    )


def _merge_top_neighbours(partial_results: DataFrame, limit: int) -> DataFrame:
    ranked = sort_array(flatten(collect_list("nearest")))
    top_neighbours = F.slice(
        F.filter(ranked, lambda hit: hit["neighbour"] != col("name")), 1, limit
    )
    return partial_results.groupBy("name").agg(top_neighbours.alias("nearest"))


def _fit_centroids(vectors: DataFrame, cells: int, width: int) -> np.ndarray:
    centres = normalize_rows(
        np.random.default_rng(0).normal(size=(max(cells, 1), width))
    )
    for _ in range(_PASSES if cells > 1 else 0):
        sums = (
            sum_matrices(vectors, partial(_sum_vectors_by_cell, centres))
            .toArrow()
            .sort_by("cell")
        )
        means = normalize_rows(sums["value"].to_numpy().reshape(centres.shape))
        centres = np.where(means.any(axis=1, keepdims=True), means, centres)
    return centres


def _sum_vectors_by_cell(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(centres)
    np.add.at(sums, _top_k_dot_products(vectors, centres, 1)[0][:, 0], vectors)
    return sums


def _assign_nearest_cells(rows: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Add the ``k`` nearest ``cells``, nearest first, and the ``angle`` to the nearest centroid."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, cosines = _top_k_dot_products(_to_unit_vectors(batch), centres, k)
            cells = np.take_along_axis(cells, np.argsort(-cosines, axis=1), axis=1)
            angles = pa.array(_cosines_to_angles(cosines.max(axis=1)))
            yield batch.append_column(
                "cells", matrix_to_list_array(cells)
            ).append_column("angle", angles)

    float_vectors = rows.select("name", col("vector").cast("array<float>"))
    return materialize(
        float_vectors.mapInArrow(assign_partition, f"{_ASSIGNED_SCHEMA}, angle double")
    )


def _assign_candidate_cells(
    askers: DataFrame, centres: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Replace each query's ``cells`` with the unprobed cells where a cosine could exceed ``floor``.

    By the triangle inequality, the angle from a query to any member of a cell is at least the angle
    to the cell's centroid minus the cell's radius.
    """

    def reassign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _to_unit_vectors(batch)
        upper_bounds = (
            np.cos(np.maximum(_cosines_to_angles(unit_vectors @ centres.T) - radii, 0))
            + _MARGIN
        )
        upper_bounds[~unit_vectors.any(axis=1)] = 0
        probe_mask = upper_bounds > batch["floor"].to_numpy()[:, None]
        np.put_along_axis(probe_mask, to_matrix(batch["cells"]), False, axis=1)
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        cells = pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1])
        return batch.set_column(batch.schema.get_field_index("cells"), "cells", cells)

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                yield reassign_batch(batch.slice(start, _ROWS_PER_PRODUCT))

    return materialize(
        askers.mapInArrow(reassign_partition, f"{_ASSIGNED_SCHEMA}, floor double")
    )


def _compute_cell_radii(members: DataFrame, cells: int) -> np.ndarray:
    max_angles = dict(members.groupBy("cell").agg(F.max("angle")).collect())
    return np.array([max_angles.get(cell, 0.0) for cell in range(cells)])


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_matrix(batch["vector"]).astype(float))


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _explode_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", explode("cells")).drop("cells")


def _num_splits_per_cell(rows: DataFrame, size: int, cells: int) -> Column:
    row_counts = dict(rows.groupBy("cell").count().collect())
    num_splits = [math.ceil(row_counts.get(cell, 1) / size) for cell in range(cells)]
    return collection_literal(num_splits, "array<int>")[col("cell")]


def _find_nearest_neighbours(askers: pa.Table, members: pa.Table, k: int) -> pa.Table:
    if not (askers and members):
        return pa.table({})
    members = members.sort_by("name")
    matrices = (
        to_matrix(table["vector"].combine_chunks()) for table in (askers, members)
    )
    indices, cosines = _top_k_dot_products(
        *(matrix.astype(float) for matrix in matrices), k
    )
    fields = [
        -cosines.ravel().round(6),
        members["name"].combine_chunks().take(indices.ravel()),
    ]
    nearest = pa.StructArray.from_arrays(fields, ["distance", "neighbour"])
    neighbour_lists = pa.ListArray.from_arrays(
        matrix_to_list_array(indices).offsets, nearest
    )
    meets_threshold = cosines.max(axis=1) + _MARGIN > askers["floor"].to_numpy()
    return pa.table({"name": askers["name"], "nearest": neighbour_lists}).filter(
        meets_threshold
    )


def _top_k_dot_products(
    rows: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate indices and values of each row's top ``k`` dot products, unsorted."""
    k = min(k, len(candidates))
    indices = []
    products = []
    for start in range(0, len(rows), _ROWS_PER_PRODUCT):
        block = rows[start : start + _ROWS_PER_PRODUCT] @ candidates.T
        indices.append(np.argpartition(block, -k, axis=1)[:, -k:].copy())
        products.append(np.take_along_axis(block, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(products)
