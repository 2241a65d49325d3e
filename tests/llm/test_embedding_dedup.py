import math

import numpy as np
import pytest

from docklake.llm.embedding_dedup import find_candidate_cells, group_similar_embeddings
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_unit_vectors(seed, count, dimensions):
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("max_pivots", [0, 4096])
def test_groups_match_brute_force_regardless_of_pivot_count(spark, max_pivots):
    uniform = generate_unit_vectors(1, 900, 6)
    cluster = uniform[0] + 0.25 * generate_unit_vectors(2, 300, 6)
    vectors = [*uniform.tolist(), *cluster.tolist(), *[uniform[1].tolist()] * 600]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0],
        [2.0, -0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(vector, int(i % 3 == 0)) for i, vector in enumerate(vectors)]
    rows += [(vector, label) for vector in edge_cases * 2 for label in (0, None)]
    rows = [(i * 7 % 1999, *row) for i, row in enumerate(rows)]
    result_df = group_similar_embeddings(
        make_dataframe(spark, rows, SCHEMA).repartition(3),
        max_pivots=max_pivots,
        block_numbers=10_000,
    )
    expected = {
        vec_id: (*row, row[1] == vec_id)
        for vec_id, row in brute_force.find_embedding_groups(rows).items()
    }
    assert (
        collect_by_id(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


def test_candidate_cells_are_limited_by_radius():
    row_indices, _, is_primary = find_candidate_cells(
        generate_unit_vectors(3, 1000, 3), generate_unit_vectors(4, 100, 3), radius=0.1
    )
    assert sum(is_primary.to_pylist()) == 1000 and 1000 < len(row_indices) < 2500


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_extra_columns(spark):
    rows = [
        (2, [1e200, 1e200], 0),
        (2, [1e200, 1e200], 0),
        (1, [1e-200, 1e-200], 0),
        (None, [1.0, 1.0], 0),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    )
    assert_same_rows(
        result_df, [(2, 1, 1, False)] * 2 + [(1, 1, 1, True), (None, 0, None, True)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(make_dataframe(spark, [], SCHEMA)).count() == 0
