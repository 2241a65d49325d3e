from collections import Counter

import numpy as np
import pytest

from docklake.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import counts, collect_records, rows

WEIGHTS = {"hot": 1, "small": 5, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 12 + [None] * 6 + ["small", "unweighted"]
    return documents(
        spark,
        [(n, generate_text(n, n % 23), None, sources[n % 20]) for n in range(2000)],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_source_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert mixing.allocate_source_targets(sizes, {"b": 3, "c": 1}, 200, 3) == {
        "a": 0,
        "b": 150,
        "c": 50,
        "d": 0,
    }
    assert mixing.allocate_source_targets(sizes, weights, 10_000, 1) == sizes
    with pytest.raises(ValueError, match="weights"):
        mixing.allocate_source_targets(sizes, {"a": -1}, 1, 1)


def test_deep_allocation_tree_assigns_each_draw_once_with_random_shuffle_variance(
    spark,
):
    quotas, n_shards = [20_000, 0, 39_999, 7], 600
    allocations = collect_records(
        mixing.allocate_shard_quotas(spark, quotas, n_shards, seed=1)
    )
    shard_counts = np.zeros((n_shards, len(quotas)), int)
    for allocation in sorted(allocations, key=lambda allocation: allocation["shard"]):
        assert allocation["start"] == shard_counts[:, allocation["number"]].sum()
        shard_counts[allocation["shard"], allocation["number"]] = allocation["count"]
    assert shard_counts.sum(axis=0).tolist() == quotas and set(
        shard_counts.sum(axis=1)
    ) == {100, 101}
    assert shard_counts[:, 0].var() == pytest.approx(100 * 1 / 3 * 2 / 3, rel=0.2)


def test_sources_meet_targets_regardless_of_partitioning(docs, monkeypatch):
    def build_plan(df, seed=0):
        return mixing.plan_mix(
            mixing.compute_corpus_stats(df),
            WEIGHTS,
            block_words=50,
            shard_blocks=40,
            seed=seed,
        )

    mix = build_plan(docs)
    draws = collect_records(mix.draws)
    for source, size, target in rows(mix.sources):
        source_draws = [draw for draw in draws if draw["source"] == source]
        assert abs(sum(draw["size"] for draw in source_draws) - target) <= 11
        assert set(Counter(draw["doc_id"] for draw in source_draws).values()) <= {
            target // size,
            -(-target // size),
        }
    assert len({(draw["doc_id"], draw["epoch"]) for draw in draws}) == len(draws)
    assert (
        len({(draw["shard"], draw["source"]) for draw in draws})
        == 3 * len({draw["shard"] for draw in draws})
        > 30
    )
    monkeypatch.setattr(mixing, "_partitions", lambda _: 3)
    assert (
        rows(build_plan(docs.repartition(7)).draws)
        == rows(mix.draws)
        != rows(build_plan(docs, seed=1).draws)
    )


def test_mixed_documents_are_shuffled_within_shards(docs):
    mix = mixing.plan_mix(
        mixing.compute_corpus_stats(docs), WEIGHTS, block_words=50, shard_blocks=200
    )
    mixed_rows = collect_records(mixing.apply_mix(with_conflicting_columns(docs), mix))
    assert Counter(row["doc_id"] for row in mixed_rows) == counts(mix.draws, "doc_id")
    first_shard = [
        (row["position"], row["doc_id"]) for row in mixed_rows if row["shard"] == 0
    ]
    assert (
        first_shard
        == sorted(first_shard)
        != sorted(first_shard, key=lambda row: row[1])
    )
    assert all(
        row["text"] == generate_text(row["doc_id"], row["doc_id"] % 23)
        and row["size"] == "mine"
        for row in mixed_rows
    )


def test_edge_case_rows_are_sampled_intact_unless_they_have_no_words(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (20, "twice"), (20, "twice"), (None, "no id")]
    )
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(mixing.compute_corpus_stats(docs), {None: 1})
    )
    assert rows(mixed_df.select(docs.columns)) == rows(
        docs.filter("doc_id IS NULL OR doc_id > 2")
    )


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_input_returns_no_draws(spark, texts):
    assert (
        mixing.plan_mix(
            mixing.compute_corpus_stats(documents(spark, texts)), {None: 1}
        ).draws.count()
        == 0
    )
