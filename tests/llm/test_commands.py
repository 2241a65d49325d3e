"""Tests for the CLI commands and model persistence. The toxic terms and low-quality texts are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from docklake.llm import cli, stored_models
from docklake.llm.language_id import fit_languages, with_language
from docklake.llm.quality_classifier import fit_quality_model, with_quality
from docklake.llm.queries import DOCUMENTS, LABELS
from docklake.llm.toxicity import Context, ToxicityModel
from tests.awkward import write_tables
from tests.llm.corpus import collect_by_id, generate_text
from tests.support import make_arrow_table, counts


def run_command(command, **options):
    return cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def run_and_read_output(command, output_dir, **options):
    assert run_command(command, output=output_dir / command, **options) == 0
    return pq.read_table(output_dir / command)


def write_documents(data_dir, rows):
    return DOCUMENTS.path(write_tables(data_dir, {DOCUMENTS: rows}))


def test_saved_models_filter_corpus_and_match_freshly_trained_scores(spark, tmp_path):
    low_quality_ids = range(0, 90, 3)
    toxic_ids = range(1, 90, 6)
    texts = [
        (
            generate_text(n, 40, ["$$$", "BUY", "###"])
            if n in low_quality_ids
            else generate_text(n)
        )
        for n in range(90)
    ]
    rows = [
        (
            n,
            text + " blorfhead" * (n in toxic_ids),
            "zz" if n in low_quality_ids else "ka",
        )
        for n, text in enumerate(texts)
    ]
    label_rows = [
        (n, int(n not in low_quality_ids), int(n in toxic_ids)) for n in range(75)
    ]
    data_dir = write_tables(tmp_path, {DOCUMENTS: rows, LABELS: label_rows})
    docs_path = DOCUMENTS.path(data_dir)
    labels_path = LABELS.path(data_dir)
    model_paths = {
        f"{kind}_model": tmp_path / kind for kind in ("quality", "toxicity", "language")
    }
    assert (
        run_command(
            "train-quality",
            documents=docs_path,
            labels=labels_path,
            output=model_paths["quality_model"],
        )
        == 0
    )
    assert (
        run_command(
            "train-toxicity",
            documents=docs_path,
            labels=labels_path,
            output=model_paths["toxicity_model"],
        )
        == 0
    )
    assert (
        run_command(
            "train-languages", documents=docs_path, output=model_paths["language_model"]
        )
        == 0
    )

    filtered = run_and_read_output(
        "annotate",
        tmp_path,
        documents=docs_path,
        keep="quality_score > 0.7 AND toxicity < 0.5",
        **model_paths,
    )
    docs = DOCUMENTS.read(spark, data_dir)
    score_columns = ["quality_score", "language", "language_score"]
    scored_df = with_quality(
        docs, fit_quality_model(docs, LABELS.read(spark, data_dir))
    )
    expected = collect_by_id(
        with_language(scored_df, fit_languages(docs)), *score_columns
    )
    actual = {
        row["doc_id"]: tuple(map(row.get, score_columns))
        for row in filtered.to_pylist()
    }
    assert actual == {
        n: expected[n]
        for n in range(90)
        if n not in low_quality_ids and n not in toxic_ids
    }
    assert {"text", "licenses", "failed_rules"} < set(filtered.column_names)


def test_handwritten_and_empty_models_round_trip(spark, tmp_path):
    model = ToxicityModel(
        {"blorf*": 1},
        ordinary=frozenset({"blurf"}),
        curve=(-4, 7, 0),
        context=Context(3, quoted=0),
    )
    stored_models.save_toxicity_model(spark, model, str(tmp_path / "toxicity"))
    stored_models.save_languages(spark, {}, str(tmp_path / "languages"))
    assert stored_models.load_toxicity_model(spark, str(tmp_path / "toxicity")) == model
    assert stored_models.load_languages(spark, str(tmp_path / "languages")) == {}


def test_each_command_reads_previous_command_output(spark, tmp_path):
    texts = [
        generate_text(1),
        generate_text(1),
        f"{generate_text(2)}\n{generate_text(1, 20)}",
        generate_text(3),
    ]
    docs_path = write_documents(
        tmp_path, [(n, text, "ka", "ab"[n // 3]) for n, text in enumerate(texts)]
    )
    assert counts(
        run_and_read_output("drop-copies", tmp_path, documents=docs_path), "doc_id"
    ) == {0: 1, 2: 1, 3: 1}
    span_deduped = run_and_read_output(
        "cut-repeats", tmp_path, documents=tmp_path / "drop-copies", passage_words=20
    )
    assert counts(span_deduped, "text") == {
        generate_text(seed): 1 for seed in (1, 2, 3)
    }
    mixed = run_and_read_output(
        "mix", tmp_path, documents=tmp_path / "cut-repeats", weights='{"a": 1, "b": 2}'
    )
    assert counts(mixed, "source") == {"a": 1, "b": 2}
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = run_and_read_output(
        "pack",
        tmp_path,
        documents=tmp_path / "mix",
        tokenizer=tokenizer_path,
        end_id=1,
        capacity=64,
    )
    assert len(packed) > 4 and all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * 64
        for row in packed.to_pylist()
    )


def test_embeddings_are_grouped_at_given_cosine_threshold(spark, tmp_path):
    vectors = [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (3, [-1.0, 0.0], 0)]
    pq.write_table(
        make_arrow_table(vectors, "vec_id bigint, embedding array<float>, label int"),
        tmp_path / "vectors",
    )
    groups = run_and_read_output(
        "group-embeddings", tmp_path, embeddings=tmp_path / "vectors", min_cosine=0.7
    )
    assert counts(groups, "component_id") == {1: 2, 3: 1}


def test_invalid_arguments_are_reported_without_overwriting_data(
    spark, tmp_path, capsys
):
    docs_path = write_documents(tmp_path, [(1, generate_text(1), None, "web")])
    assert (
        run_command(
            "annotate",
            documents=docs_path,
            quality_model=docs_path,
            output=tmp_path / "scored",
        )
        == 1
    )
    assert (
        run_command(
            "mix", documents=docs_path, weights='{"wbe": 1}', output=tmp_path / "mixed"
        )
        == 1
    )
    assert run_command("train-languages", documents=docs_path, output=docs_path) == 1
    errors = capsys.readouterr().err
    assert (
        "no quality model" in errors
        and "source wbe" in errors
        and "already exists" in errors
    )
    assert counts(pq.read_table(docs_path), "doc_id") == {1: 1}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_each_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
