import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm.arrays import RollingHash, mix64
from docklake.llm.graph import connected_components
from docklake.llm.scratch import working_tables
from docklake.llm.text import TokenizedTexts, iter_batch_slices
from docklake.llm.tiles import (
    TILE_COLUMNS,
    assign_tiles,
    build_pair_mask,
    split_tile_sides,
)
from docklake.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import make_dataframe, collect_records, rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\0é😀 \n\t", max_size=60), min_size=1, max_size=8)
)
def test_words_and_hashes_match_regex_tokenization(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in brute_force.words(text)]
    _, unique_indices, vocab_ids = tokenized.vocabulary()
    assert tokenized.strings(unique_indices[vocab_ids]) == expected
    assert tokenized.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes())))
        == len(set(expected))
        == len(set(tokenized.hashes()))
    )


def test_rolling_hashes_match_iff_ngrams_are_equal():
    values = np.random.default_rng(0).integers(3, size=2000)
    hashes = RollingHash(mix64(values)).of(np.arange(1994), 7)
    ngrams = brute_force.ngrams(values.tolist(), 7)
    assert (
        len(set(zip(ngrams, hashes)))
        == len(set(ngrams))
        == len(set(hashes))
        < len(ngrams)
    )


def test_batch_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["ab", None, "x" * 50, "", "cd", "ef"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in iter_batch_slices(texts, 10)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()


def test_each_pair_with_a_host_is_compared_in_exactly_one_bounded_tile(spark):
    group_sizes = {1: (40, 70), 2: (1, 50), 3: (3, 0), 4: (0, 9)}
    members = [
        (group, n, n < n_hosts, 1)
        for group, (n_hosts, n_others) in group_sizes.items()
        for n in range(n_hosts + n_others)
    ]
    tiles, pair_counts = defaultdict(list), Counter()
    for row in collect_records(
        assign_tiles(
            make_dataframe(
                spark, members, "group int, id int, host boolean, weight int"
            ),
            10,
        )
    ):
        tiles[tuple(map(row.get, TILE_COLUMNS))].append(row)
    for (group, *_), tile_rows in tiles.items():
        left, right = split_tile_sides(tile := pa.Table.from_pylist(tile_rows))
        pair_mask = build_pair_mask(tile, left, right)
        pair_counts.update(
            (group, *sorted([tile_rows[left[a]]["id"], tile_rows[right[b]]["id"]]))
            for a, b in np.argwhere(pair_mask)
        )
    pairs = [
        (group, *pair)
        for group, sizes in group_sizes.items()
        for pair in combinations(range(sum(sizes)), 2)
    ]
    assert pair_counts == Counter(
        pair for pair in pairs if pair[1] < group_sizes[pair[0]][0]
    )
    assert max(map(len, tiles.values())) < 45


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *pairwise(path),
        *((9000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
        (7001, 7002),
        (7001, 7002),
    ]
    with working_tables(spark) as materialize:
        actual = rows(
            connected_components(
                make_dataframe(
                    spark,
                    [(max(edge), min(edge)) for edge in edges],
                    "id int, lower int",
                ),
                materialize,
            )
        )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_working_tables_use_checkpoint_dir_and_clean_up_on_exit(spark):
    conf_before = spark.conf.getAll
    with working_tables(spark) as materialize:
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists() and spark.conf.getAll == conf_before


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, None), (2, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        *((n, 1) for n in range(50, 99)),
    ]
    labels = make_dataframe(spark, label_rows, "doc_id bigint, good int")
    assert rows(
        sample_labelled_documents(docs, labels, "good", 2).select("text", "label")
    ) == [("", 1), ("b", 0)]
    assert sample_labelled_documents(docs, labels, "good", 1).count() == 1


def test_logistic_fit_recovers_coefficients_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(0)
    values = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(2 * values - 1)).astype(int)
    assert fit_logistic(values, labels) == pytest.approx([-1, 2], abs=0.1)
    assert np.isfinite(fit_logistic(values, (values > 0).astype(int))).all()
