"""Tests for toxicity scoring. All insults are fictional."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm.fuzzy import Trie, allowed_edits
from docklake.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import make_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    transposition_costs = (
        [1 + distance(a[2:], b[2:])] if len(a) > 1 and a[:2] == b[1::-1] else []
    )
    return min(
        1 + distance(a[1:], b),
        1 + distance(a, b[1:]),
        (a[0] != b[0]) + distance(a[1:], b[1:]),
        *transposition_costs,
    )


def compute_min_edit_distance(term, word):
    prefix_lengths = range(len(word) + 1) if term.endswith("*") else [len(word)]
    return min(
        distance(term.removesuffix("*"), word[:length]) for length in prefix_lengths
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.from_regex(r"[abé]{1,10}\*?", fullmatch=True), unique=True, max_size=6),
    st.lists(st.text("abéx", min_size=1, max_size=16), max_size=12),
)
def test_trie_finds_closest_term_within_allowed_edit_distance(terms, words):
    words += [term[1] + term[0] + term[2:-1] for term in terms if len(term) > 2]
    term_indices, edit_counts = Trie(terms).closest(words)
    for word, term_index, edit_count in zip(words, term_indices, edit_counts):
        distances = [
            (compute_min_edit_distance(term, word), index)
            for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, index)
            for edits, index in distances
            if edits <= allowed_edits(terms[index])
        ]
        assert (
            (edit_count, term_index) == min(candidates)
            if candidates
            else term_index == -1
        )


def test_flags_misspelled_insults_but_not_quotations(spark):
    toxic_texts = [
        "What a blorfhead.",
        "You BLORFHAED!",
        "bl0rfhe4d—go away",
        "such a blorrfhed",
        'A 5" nail, and then a long way on, what a blorfhead',
        '"Hello" to this blorfhead, and "goodbye"',
        generate_text(1, 100_000) + " snarglers",
    ]
    benign_texts = [
        'The note read "you blorfhead" and was taken down.',
        "Dans le titre, « blorfhead » a choqué.",
        "The word blorfhead is banned here.",
        "A snuggle, a snaggle and a bulkhead.",
    ]
    model = ToxicityModel(
        {"blorfhead": 1.3, "snargle*": 1.0}, ordinary=frozenset({"snaggle"})
    )
    actual = collect_by_id(
        with_toxicity(documents(spark, toxic_texts + benign_texts), model),
        "toxicity",
        "toxic_hits",
    )
    assert [actual[doc_id][0] >= 0.5 for doc_id in sorted(actual)] == [True] * len(
        toxic_texts
    ) + [False] * len(benign_texts)
    assert [tuple(hit.values()) for hit in actual[1][1]] == [
        (1, "blorfhaed", "blorfhead", 1, 1.5, pytest.approx(1.56))
    ]


def test_learned_lexicon_is_not_inflated_by_duplicate_documents(spark):
    def make_text(seed):
        insults = [
            "blorfhead zwunk",
            f"snargle{'abcdefg'[seed % 7]} zwunk",
            "blorfhead snarglez",
        ][seed % 3]
        return f"{generate_text(seed, 60)} {'' if seed % 5 else insults} {'zwank' if seed % 9 == 1 else ''}"

    rare_words = " ".join(
        f"{first}{second}x" for first in "bcdfg" for second in "hjqvw"
    )
    texts = [*map(make_text, range(400)), *[f"{rare_words} blorfhead zwunk"] * 12]
    docs_df = documents(
        spark,
        [
            *texts,
            f"{generate_text(7)} blorfheed blorfhad",
            f"{generate_text(8)} {rare_words[-40:]}",
        ],
    )
    labels_df = make_dataframe(
        spark,
        [(n, int(n % 5 == 0 or n >= 400)) for n in range(100, len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs_df, labels_df)
    assert {"blorfhead", "zwunk", "snargle*"} <= set(model.weights) and len(
        model.weights
    ) < 8
    flagged_ids = {
        doc_id
        for doc_id, score in collect_by_id(
            with_toxicity(docs_df, model), "toxicity"
        ).items()
        if score >= 0.5
    }
    assert flagged_ids == {*range(0, 400, 5), *range(400, len(texts) + 1)}


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, label, low, high):
    docs_df = documents(spark, [generate_text(seed) for seed in range(30)])
    model = fit_toxicity_model(
        docs_df,
        make_dataframe(spark, [(seed, label) for seed in range(20)], LABELS_SCHEMA),
    )
    assert all(
        low <= score <= high
        for score in collect_by_id(with_toxicity(docs_df, model), "toxicity").values()
    )
