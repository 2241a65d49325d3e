import numpy as np
import pytest

from docklake.llm import crowds, near_dedup
from docklake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def assert_matches_brute_force(spark, texts, config=NearDedupConfig()):
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, texts), config),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = brute_force.find_near_duplicate_groups(dict(enumerate(texts)))
    assert actual == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }
    return [row[1] for _, row in sorted(actual.items())]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each verification pass."""
    pair_counts = []

    def count_pairs(members, *args, original_confirm=near_dedup._confirm):
        group_sizes = (
            members.groupBy("group")
            .agg({"*": "count"})
            .join(members.filter("host"), "group")
        )
        pair_counts.append(group_sizes.groupBy().sum("count(1)").first()[0] or 0)
        return original_confirm(members, *args)

    monkeypatch.setattr(near_dedup, "_confirm", count_pairs)
    return pair_counts


def test_groups_match_brute_force_at_threshold_and_on_edge_cases(spark):
    at_threshold = [make_numbered_words("a", 0, 104), make_numbered_words("a", 0, 79)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    chain = [make_numbered_words("c", start, start + 104) for start in (30, 0, 20, 10)]
    short_texts = ["Two Words", " two\n\twords ", "two words more", "É", "é"]
    near_threshold = [
        apply_random_edits(generate_text(seed), seed + n_edits, n_edits)
        for seed in range(150)
        for n_edits in (0, 2, 3)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
        *near_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    assert assert_matches_brute_force(spark, texts)[:13] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
    ]


def test_oversized_nodes_split_and_large_groups_avoid_all_pairs_comparison(
    spark, monkeypatch, compared
):
    passage = generate_text("passage", 60)
    original = generate_text("original", 300)
    overlapping = [f"{passage} {generate_text(seed, 40)}" for seed in range(300)]
    templated = [
        f"{generate_text('template', 80)} {generate_text(seed, 12 + seed % 5)}"
        for seed in range(60)
    ]
    duplicates = [apply_random_edits(original, seed, 2) for seed in range(600)] + [
        original
    ] * 300
    child_calls = []
    monkeypatch.setattr(
        near_dedup,
        "_child",
        lambda branch, original_child=near_dedup._child: child_calls.append(1)
        or original_child(branch),
    )
    texts = [
        *overlapping,
        *(apply_random_edits(text, 0, 2) for text in overlapping[:40]),
        *templated,
        *duplicates,
    ]
    assert_matches_brute_force(
        spark,
        texts,
        NearDedupConfig(leaf_documents=30, task_documents=150, block_shingles=20_000),
    )
    assert child_calls and sum(compared) < NearDedupConfig().trees * 600**2 / 10


def test_spare_tokens_are_sampled_independently_for_each_tree(spark):
    texts = make_dataframe(
        spark,
        [(0, make_numbered_words("a", 0, 104)), (1, make_numbered_words("a", 0, 79))],
        "id bigint, text string",
    )
    members = make_dataframe(
        spark,
        [(group, n) for group in range(2000) for n in (0, 1)],
        "group bigint, id bigint",
    )
    tokens_df = near_dedup._with_spare_tokens(members, texts, NearDedupConfig())
    left_tokens, right_tokens = (
        collect_by_id(tokens_df.filter(f"id = {n}"), "tokens", key="group")
        for n in (0, 1)
    )
    match_counts = [
        np.equal(left_tokens[group], right_tokens[group]).sum() for group in range(2000)
    ]
    assert np.mean(match_counts) == pytest.approx(32 * 0.75, abs=0.3)
    assert np.var(match_counts) == pytest.approx(32 * 0.75 * 0.25, rel=0.15)


def test_trees_reach_target_recall_despite_token_reuse_across_levels():
    match_rates = np.random.default_rng(0).binomial(32, 0.6, 100_000) / 32
    miss_prob = 0
    for _ in range(32):
        miss_prob = (1 - match_rates * (1 - miss_prob)) ** 2
    config = NearDedupConfig(min_percent=60)
    assert (1 - 0.6**2 * (1 - miss_prob.mean())) ** config.trees <= 1 - config.recall


def test_finds_all_matches_in_templated_documents_without_all_pairs_comparison(
    spark, compared
):
    templated = [
        f"{generate_text('form', 94)} {generate_text(seed, 22)}" for seed in range(400)
    ]
    near_duplicates = [f"{text} more" for text in templated[:100]]
    # Two of these are near-duplicates if their unique suffixes total at most 30 words.
    varying_suffix = [
        f"{generate_text('letter', 94)} {make_numbered_words(f'own{seed}x', 0, 4 + seed % 40)}"
        for seed in range(400)
    ]
    texts = [*templated, *near_duplicates, *varying_suffix]
    component_ids = assert_matches_brute_force(
        spark, texts, NearDedupConfig(crowd_documents=20)
    )
    assert len(set(component_ids)) == 400 + 1 + 17 * 10 and sum(compared) < 10 * len(
        texts
    )


def test_documents_with_many_unique_shingles_are_compared_only_to_those_with_few(spark):
    # With 90 shared shingles, a matching pair has at most 30 unique ones. Documents 6 and 7 form the largest cluster.
    unique_counts = {1: 2, 2: 15, 3: 16, 4: 28, 5: 29, 6: 20, 7: 20}
    members = make_dataframe(
        spark,
        [(-1, n, min(n, 6)) for n in range(1, 8)],
        "group bigint, id bigint, clan bigint",
    )
    overlap = make_dataframe(
        spark,
        [(n, 90, count) for n, count in unique_counts.items()],
        "id bigint, shared bigint, own bigint",
    )
    cluster_ids = collect_by_id(
        crowds.prune_members(members, overlap, 75, lambda df: df), "clan", key="id"
    )
    assert cluster_ids == {1: 1, 2: 2, 3: -1, 4: -1, 6: 6, 7: 6}


def test_overlap_counts_only_cross_cluster_shingles_and_uses_best_text_per_id(spark):
    rows = [
        (1, 1, 0, [1, 2, 3, 4]),
        (2, 1, 0, [3, 4, 5]),
        (3, 3, 0, [1, 2, 6, 7, 8]),
        (3, 3, 1, [1, 9]),
    ]
    schema = "id bigint, clan bigint, checksum int, shingles array<bigint>, size bigint"
    shingle_sets = make_dataframe(spark, [(*row, len(row[-1])) for row in rows], schema)
    assert_same_rows(
        crowds.count_shingle_overlaps(shingle_sets), [(1, 2, 2), (3, 2, 1)]
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    docs = documents(
        spark,
        [
            (5, text),
            (5, text),
            (7, text),
            (7, other_text),
            (9, other_text),
            (None, text),
            (3, None),
        ],
    )
    docs = with_conflicting_columns(docs)
    expected = (
        [(5, 5, True)] * 2
        + [(7, 5, False)] * 2
        + [(9, 5, False), (None, None, True), (3, 3, True)]
    )
    assert_same_rows(near_duplicate_groups(docs).drop("n_shingles"), expected)
    assert_same_rows(
        drop_near_duplicates(docs),
        docs.filter("doc_id IS NULL OR doc_id < 7").distinct(),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        NearDedupConfig(recall=0.9).trees
        < NearDedupConfig().trees
        < NearDedupConfig(min_percent=60).trees
    )
    with pytest.raises(ValueError, match="min_percent"):
        NearDedupConfig(min_percent=50)
