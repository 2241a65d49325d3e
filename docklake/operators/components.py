"""Connected components of a graph whose nodes are grid cells and whose links connect nearby cells.

Such a graph has very long paths, so label propagation would need as many iterations as a component's
diameter. Instead, the grid is partitioned into tiles and components are contracted within each tile. The
remaining cross-tile links are contracted recursively in tiles sixteen times as wide. Four passes span
65,536 cells, and a task only processes the links that cross the internal boundaries of one tile.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.sources.storage import materialise

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_PASS = 4


def _contract_tile(links: pa.Table) -> pa.Table:
    """Label each cell with the minimum cell reachable through ``links``."""
    endpoints = pa.concat_arrays(
        [*links["a"].chunks, *links["b"].cast(links["a"].type).chunks]
    )
    coordinates = endpoints.flatten().to_numpy().reshape(len(endpoints), -1)
    _, first_indices, node_ids = np.unique(
        coordinates, axis=0, return_index=True, return_inverse=True
    )
    a, b = node_ids.reshape(2, -1)
    root = np.arange(len(first_indices))
    # Union-find: attach each link's higher root to its lower root, then apply path compression.
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {
            "cell": endpoints.take(first_indices),
            "component": endpoints.take(first_indices[root]),
        }
    )


def _contract_components(links: DataFrame, tile_bits: int) -> DataFrame:
    """Contract links within tiles ``2 ** tile_bits`` cells wide, then recurse on cross-tile links with wider tiles."""
    tile_a, tile_b = (
        f"transform({endpoint}, coordinate -> shiftright(coordinate, {tile_bits}))"
        for endpoint in "ab"
    )
    cross_tile_links = links.filter(f"{tile_a} != {tile_b}")
    # Add a self-loop at each endpoint of a cross-tile link so that both cells get a label.
    self_loops = cross_tile_links.selectExpr("stack(2, a, a, b, b) AS (a, b)")
    local_links = (
        links.filter(f"{tile_a} = {tile_b}")
        .union(self_loops)
        .withColumn("tile", F.expr(tile_a))
    )
    labels = materialise(
        local_links.groupBy("tile").applyInArrow(
            _contract_tile, "cell array<bigint>, component array<bigint>"
        )
    )
    if cross_tile_links.isEmpty():
        return labels
    component_links = (
        cross_tile_links.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .selectExpr("label_a AS a", "label_b AS b")
        .distinct()
    )
    parent_labels = _contract_components(
        materialise(component_links), tile_bits + _BITS_PER_PASS
    ).toDF("component", "wider")
    # The join key is a tile-local label, so even a component containing most cells does not cause skew.
    return labels.join(parent_labels, "component", "left").selectExpr(
        "cell", "coalesce(wider, component) AS component"
    )


def label_connected_cells(links: DataFrame) -> DataFrame:
    """Label each ``cell`` in ``links`` with its ``component``, identified by the component's minimum cell.

    ``links`` has the endpoint cells ``a`` and ``b``, each an array of non-negative coordinates.
    """
    return _contract_components(
        materialise(links.select("a", "b").distinct()), _BITS_PER_PASS
    )
