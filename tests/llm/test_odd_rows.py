"""Tests for how the per-document operators handle edge-case input during fitting and scoring."""

import pytest

from docklake.llm.language_id import fit_languages, with_language
from docklake.llm.licenses import build_license_index, with_licenses
from docklake.llm.quality_classifier import fit_quality_model, with_quality
from docklake.llm.repetition import with_repetition
from docklake.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_records, rows


def with_labels(docs):
    return docs.selectExpr(
        "*", "nullif(doc_id % 3, 2) AS quality", "nullif(doc_id % 3, 2) AS toxic"
    )


FILTERS = {
    "quality_score": lambda docs: with_quality(
        docs, fit_quality_model(docs, with_labels(docs))
    ),
    "toxicity": lambda docs: with_toxicity(
        docs, fit_toxicity_model(docs, with_labels(docs))
    ),
    "language_score": lambda docs: with_language(docs, fit_languages(docs)),
    "licenses": lambda docs: with_licenses(docs, build_license_index(docs)),
    "failed_rules": with_repetition,
}


@pytest.mark.parametrize("verdict", FILTERS)
def test_scores_every_row_without_shuffle_and_preserves_other_columns(
    spark, tmp_path, capsys, verdict
):
    edge_cases = [
        (doc_id, text, "ab"[doc_id % 2], None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    with_conflicting_columns(
        documents(spark, [*edge_cases, *edge_cases, (None, "one", None, None)])
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    scored_df = FILTERS[verdict](docs)
    passthrough_columns = [name for name in docs.columns if name != "n_words"]
    assert rows(scored_df.select(passthrough_columns)) == rows(
        docs.select(passthrough_columns)
    )
    assert len(set(scored_df.columns)) == len(scored_df.columns)

    results_by_text = {}
    for row in collect_records(scored_df):
        assert results_by_text.setdefault(
            (row["text"] or "").strip(), row[verdict]
        ) == pytest.approx(row[verdict])
        assert isinstance(row[verdict], list) or 0 <= row[verdict] <= 1
    scored_df.filter(f"{verdict} IS NOT NULL").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("verdict", FILTERS)
def test_empty_input_returns_no_rows(spark, verdict):
    assert collect_records(FILTERS[verdict](documents(spark, [])).select(verdict)) == []
