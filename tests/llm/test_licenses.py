import random

import pytest

from docklake.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from docklake.llm.licenses import build_license_index, with_licenses
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def scan(spark, texts, templates=NAME_TEMPLATES + NOTICE_TEMPLATES):
    docs = documents(spark, texts)
    results = collect_by_id(
        with_licenses(docs, build_license_index(docs, templates)), "n_words", "licenses"
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def test_license_name_detection_matches_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "GNU general ",
        "gnu ",
        "Public\n",
        "public license.",
        "License ",
        "mit_",
        "apache ",
        "CC-",
        "by ",
        "é",
    ]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " MIT license"]
    texts += ["".join(rng.choices(fragments, k=length % 30)) for length in range(400)]
    actual = [
        (n_words, [(m["position"], m["label"]) for m in matches])
        for n_words, matches in scan(spark, texts, NAME_TEMPLATES)
    ]
    assert actual == [brute_force.find_licence_names(text) for text in texts]


def test_each_notice_matches_its_template_with_full_score(spark):
    for template, (_, matches) in zip(
        NOTICE_TEMPLATES,
        scan(
            spark, [f"{generate_text(1)} {notice.text}" for notice in NOTICE_TEMPLATES]
        ),
    ):
        assert [
            match["score"] for match in matches if match["template"] == template.text
        ] == [1.0]


def test_requires_all_key_phrases_near_expected_offsets_and_weights_rare_words_higher(
    spark,
):
    # Synthetic license template.
    template = Template(
        "teapot", "the [teapot may be shared] with any thirsty guest [free of charge]"
    )
    texts = [
        "teapot may be shared with any very thirsty guest, free of charge",
        "the teapot may be shared with any guest free of charge",
        "the teapot may be shared with any thirsty guest for a charge",
        "the teapot may not be shared with any thirsty guest free of charge",
        f"the teapot may be shared {generate_text(1, 30)} free of charge",
        "the teapot may be shared",
        "free of charge",
        *["the end"] * 30,
    ]
    scores = [
        [match["score"] for match in matches]
        for _, matches in scan(spark, texts, [template])
    ]
    assert [1] > scores[0] > scores[1] > [0.8] and not any(scores[2:])


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        build_license_index(documents(spark, []), [Template("vague", "anything goes")])
