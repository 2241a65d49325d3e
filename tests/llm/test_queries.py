"""Validate the corpus queries on the sample tables against brute-force results and held-out labels."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from docklake.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id
from tests.support import collect_records


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(larger_sample_dir):
    return column(larger_sample_dir, "documents", "text")


def test_source_mix_samples_each_source_by_weight(spark, larger_sample_dir, texts):
    actual = collect_records(queries.source_mix(spark, larger_sample_dir))
    sampled_words = Counter()
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        assert row["size"] == len(brute_force.words(texts[row["doc_id"]]))
        assert row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in actual}
    assert sampled_words == pytest.approx(targets, rel=0.1)
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in actual))
    first, second, third, fourth, *_ = map(targets.get, sorted(targets))
    assert [first, second, fourth] == pytest.approx([5 * third, 2 * third, 5 * third])


def test_embedding_groups_match_brute_force(spark, larger_sample_dir):
    vectors = [
        tuple(row.values())
        for row in pq.read_table(f"{larger_sample_dir}/embeddings.parquet").to_pylist()
    ]
    actual = collect_by_id(
        queries.embedding_duplicates(spark, larger_sample_dir),
        "n_links",
        "component_id",
        key="vec_id",
    )
    assert actual == brute_force.find_embedding_groups(vectors)


def test_near_duplicates_match_brute_force(spark, larger_sample_dir, texts):
    actual = collect_by_id(
        queries.near_duplicates(spark, larger_sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_near_duplicate_groups(texts)


def test_repeated_passages_match_brute_force(spark, larger_sample_dir, texts):
    actual = collect_by_id(queries.repeated_passages(spark, larger_sample_dir), "text")
    assert {
        doc_id: brute_force.words(text) for doc_id, text in actual.items()
    } == brute_force.remove_duplicate_spans(texts)


def test_repetition_rules_match_brute_force(spark, larger_sample_dir, texts):
    result_df = queries.repetition_rules(spark, larger_sample_dir)
    actual = collect_by_id(result_df, *result_df.columns[1:])
    for doc_id, text in texts.items():
        n_words, *_, n_repeated_words = text_counts = brute_force.compute_text_counts(
            text
        )
        fails_basic_checks = n_words < 10 or 100 * n_repeated_words > 20 * n_words
        failed_rules = actual[doc_id][-1]
        assert actual[doc_id] == (
            *text_counts,
            fails_basic_checks,
            not fails_basic_checks and not failed_rules,
            failed_rules,
        )


def test_license_scan_matches_brute_force_and_adds_labels(
    spark, larger_sample_dir, texts
):
    result_df = queries.license_scan(spark, larger_sample_dir)
    actual = collect_by_id(result_df, *result_df.columns[1:])
    for doc_id, text in texts.items():
        n_words, matches = brute_force.find_licence_names(text)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        *base_fields, all_labels, score = actual[doc_id]
        assert base_fields == [
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        ]
        assert labels <= set(all_labels.split(",")) and (
            0 < score <= 1 if all_labels else score == 0
        )
    assert "apache,apache-2.0" in {row[-2] for row in actual.values()}


def test_piece_checksums_match_document_tokens(spark, larger_sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    pieces = collect_records(queries.packed_pieces(spark, larger_sample_dir))
    assert all(
        zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        == row["ids_crc32"]
        for row in pieces
    )
    total_tokens = sum(row["length"] for row in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len({row["sequence_id"] for row in pieces})
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "fold", "least_recall"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.85),
        (queries.languages, "documents", "lang", "lang_pred", (3, 1), 0.99),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_models_meet_minimum_per_class_recall_on_held_out_fold(
    spark, query, table, truth, guess, fold, least_recall
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = collect_by_id(query(spark, data_dir), "held_out", guess, "score")
    labels = column(data_dir, table, truth)
    assert all(
        row[0] == (zlib.crc32(b"%d" % n) % fold[0] == fold[1]) and 0 <= row[2] <= 1
        for n, row in predictions.items()
    )
    for label in set(labels.values()):
        assert (
            np.mean(
                [
                    predictions[n][1] == label
                    for n in labels
                    if predictions[n][0] and labels[n] == label
                ]
            )
            >= least_recall
        )
