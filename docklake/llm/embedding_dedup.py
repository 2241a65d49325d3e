"""Near-duplicate detection for embeddings, using an exact range join.

On the unit sphere, a cosine threshold is equivalent to a distance threshold. Each vector is assigned to the cell of
its nearest pivot (its home cell) and replicated to the other cells that the triangle inequality cannot prune. Cells
are then joined independently, with large cells split into tiles. The pivots affect only performance, never which
pairs are found. High-dimensional vectors with no cluster structure are replicated to most cells, so their cost is
quadratic, as with any exact method.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import flatten_list_array
from docklake.llm.graph import (
    connected_components,
    local_connected_components,
    with_canonical_ids,
)
from docklake.llm.scratch import working_tables
from docklake.llm.tiles import (
    TILE_COLUMNS,
    assign_tiles,
    build_pair_mask,
    split_tile_sides,
)
from docklake.operators.skew import balanced_join, greatest_per_key
from docklake.sources.storage import materialise

# Ensures that rounding errors can only add a candidate cell, never drop one.
_TOLERANCE = 1e-6
# Per-vector overhead added to the dimension when sizing tiles. Caps the number of low-dimensional vectors per tile.
_VECTOR_WEIGHT = 64
_ROW_BATCH_SIZE = 128


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    max_pivots: int = 4096,
    block_numbers: int = 1 << 20,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of direct neighbours), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether the vector has that id). The pivot count grows with
    the square root of the vector count, up to ``max_pivots``. Each task compares two blocks of about
    ``block_numbers`` values.

    Vectors of different dimensions are not compared. A vector that is null, empty or zero, contains a null or
    non-finite value, or has no label is never linked. Neither is one with a null id, which is kept and has no
    component. Rows with the same id are deduplicated to the greatest valid row. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    input_df = embeddings.selectExpr(
        "bigint(vec_id) AS id", "label", "CAST(embedding AS array<double>) AS vector"
    )
    with working_tables(embeddings.sparkSession) as checkpoint:
        vectors = checkpoint(with_canonical_ids(checkpoint(_prepare_vectors(input_df))))
        unique_vectors = vectors.filter("id = original").select(
            "id", "space", "vector", "copies"
        )
        pivots = _sample_pivots(
            unique_vectors, min(max_pivots, math.isqrt(unique_vectors.count()) // 4)
        )
        cell_assignments = checkpoint(
            _assign_cells(unique_vectors, pivots, radius=math.sqrt(2 - 2 * min_cosine))
        )
        tiled_vectors = assign_tiles(cell_assignments, block_numbers).join(
            unique_vectors.drop("space"), "id"
        )
        edges = checkpoint(_join_tiles(tiled_vectors, min_cosine))

        components = connected_components(edges, checkpoint).withColumnRenamed(
            "id", "original"
        )
        degrees = edges.groupBy(F.col("id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        linked_vectors = balanced_join(
            vectors.select("id", "original", "copies"),
            degrees.join(components, "original", "left"),
            ["original"],
            dealt_by=F.xxhash64("id"),
            how="left",
        )
        result = input_df.join(linked_vectors, "id", "left").selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, original, id) AS component_id",
        )
        return materialise(result.withColumn("kept", F.expr("vec_id <=> component_id")))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one valid vector per id, with its comparison ``space`` (dimension and label) and a 128-bit digest."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return greatest_per_key(valid_df, ["id"]).selectExpr(
        "id",
        "vector",
        "concat(size(vector), ':', string(label)) AS space",
        "array(xxhash64(0, label, vector), xxhash64(1, label, vector)) AS digest",
    )


def _sample_pivots(vectors: DataFrame, num_pivots: int) -> dict[str, np.ndarray]:
    """Sample pivots deterministically, roughly in proportion to each space's size. A space with none is one cell."""
    samples_by_space = defaultdict(list)
    for space, vector in (
        vectors.orderBy(F.xxhash64("id")).select("space", "vector").take(num_pivots)
    ):
        samples_by_space[space].append(vector)
    return {
        space: _l2_normalize(np.array(samples))
        for space, samples in samples_by_space.items()
    }


def _assign_cells(
    vectors: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> DataFrame:
    """Assign each vector to its home cell (``host`` is true) and replicate it to its other candidate cells."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch.sort_by("space")).to_batches(max_chunksize=512):
                spaces, starts, counts = np.unique(
                    chunk["space"].to_pylist(), return_index=True, return_counts=True
                )
                for space, group in zip(spaces, map(chunk.slice, starts, counts)):
                    row, cell, is_home = find_candidate_cells(
                        _to_unit_matrix(group["vector"]), pivots[space], radius
                    )
                    yield group.select(["space", "id"]).take(row).append_column(
                        "cell", cell
                    ).append_column("host", is_home)

    has_pivots = F.col("space").isin(list(pivots))
    partitioned = vectors.filter(has_pivots).mapInArrow(
        assign_batches, "space string, id bigint, cell bigint, host boolean"
    )
    cell_assignments = partitioned.union(
        vectors.filter(~has_pivots).selectExpr("space", "id", "0", "true")
    )
    weight_expr = f"int(substring_index(space, ':', 1)) + {_VECTOR_WEIGHT} AS weight"
    return cell_assignments.selectExpr(
        "concat(cell, ':', space) AS group", "id", "host", weight_expr
    )


def find_candidate_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the candidate cells of each unit vector as parallel arrays: row index, cell and home-cell flag.

    If x has a neighbour in the cell of pivot q, the triangle inequality gives d(x, q) <= d(x, home) + 2 * radius.
    The segment to that neighbour also crosses the hyperplane bisecting the two pivots, so x is within ``radius`` of
    that hyperplane. Replication between two cells goes in one direction only, so no pair is compared twice.
    """
    sq_dists = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home_cell = sq_dists.argmin(axis=1)[:, None]
    home_sq_dist = sq_dists.min(axis=1)[:, None]
    pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots[home_cell[:, 0]] @ pivots.T, 0))
    in_range = np.sqrt(sq_dists) <= np.sqrt(home_sq_dist) + 2 * radius + _TOLERANCE
    near_boundary = sq_dists - home_sq_dist <= 2 * radius * pivot_dists + _TOLERANCE
    cells = np.arange(len(pivots))
    can_replicate = (cells > home_cell) == ((cells + home_cell) % 2 == 1)
    row, cell = np.nonzero(
        (cells == home_cell) | (in_range & near_boundary & can_replicate)
    )
    return row, pa.array(cell), pa.array(cell == home_cell[row, 0])


def _join_tiles(tiled_vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked vector's degree (``links``) and minimum connected id (``lower``) within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _to_unit_matrix(tile["vector"])
        all_left, right = split_tile_sides(tile)
        right_matrix = vectors[right].T
        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left in np.split(
            all_left, range(_ROW_BATCH_SIZE, len(all_left), _ROW_BATCH_SIZE)
        ):
            a, b = np.nonzero(
                build_pair_mask(tile, left, right)
                & (vectors[left] @ right_matrix >= min_cosine)
            )
            a, b = left[a], right[b]
            degrees += (
                np.bincount(a, copies[b], len(ids))
                + np.bincount(b, copies[a], len(ids))
            ).astype(np.int64)
            roots = local_connected_components(len(ids), roots[a], roots[b])[roots]
        return pa.table({"id": ids, "lower": ids[roots], "links": degrees}).filter(
            degrees > 0
        )

    return tiled_vectors.groupBy(*TILE_COLUMNS).applyInArrow(
        join_tile, "id bigint, lower bigint, links bigint"
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(
        flatten_list_array(vectors)[0].to_numpy().reshape(len(vectors), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first so that squaring very large or very small values does not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
