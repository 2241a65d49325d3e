from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docklake.llm.queries import DOCUMENTS, LABELS
from tests.awkward import write_tables
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import collect_records, rows


def test_each_stage_processes_previous_stage_output(spark, larger_sample_dir, tmp_path):
    stage_dfs = [DOCUMENTS.read(spark, larger_sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], larger_sample_dir).write.parquet(
            str(tmp_path / name)
        )
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    *text_dfs, mixed_df, pieces = stage_dfs
    assert all(df.dtypes == mixed_df.dtypes for df in text_dfs)
    raw, filtered, deduped, span_deduped = (
        collect_by_id(df, "text") for df in text_dfs
    )

    labels = pq.read_table(LABELS.path(larger_sample_dir)).to_pylist()
    assert (
        filtered.items() < raw.items()
        and sum(row["quality"] != (row["doc_id"] in filtered) for row in labels) <= 4
    )
    assert deduped == {
        n: filtered[n]
        for _, n in brute_force.find_near_duplicate_groups(filtered).values()
    }
    expected_words = {
        doc_id: words
        for doc_id, words in brute_force.remove_duplicate_spans(deduped).items()
        if words
    }
    assert {
        doc_id: brute_force.words(text) for doc_id, text in span_deduped.items()
    } == expected_words

    mixed_rows = collect_records(mixed_df)
    assert all(
        row["text"] == span_deduped[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed_rows
    )
    assert sum(
        len(expected_words[row["doc_id"]]) for row in mixed_rows
    ) == pytest.approx(sum(map(len, expected_words.values())), rel=0.03)
    sample_counts = Counter(row["doc_id"] for row in mixed_rows)
    token_totals = pieces.groupBy("doc_id", "doc_tokens").sum("length")
    assert (
        max(sample_counts.values()) > 1
        and {
            doc_id: total / doc_tokens
            for doc_id, doc_tokens, total in rows(token_totals)
        }
        == sample_counts
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    texts = [*(generate_text(seed) for seed in range(10)), *EDGE_CASE_TEXTS]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (99, texts[1]),
        (None, generate_text("no id")),
    ]
    pieces = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, {DOCUMENTS: docs, LABELS: [(n, 1) for n in range(18)]}),
    )
    assert {doc_id for (doc_id,) in rows(pieces.select("doc_id"))} == {
        *range(10),
        *range(13, 18),
        None,
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {DOCUMENTS: [], LABELS: []})
        ).count()
        == 0
    )
