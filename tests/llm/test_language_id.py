from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm.arrays import sum_per_row
from docklake.llm.language_id import (
    CHUNK_BYTES,
    Automaton,
    count_phrases,
    fit_languages,
    letters,
    to_padded_chunks,
    with_language,
)
from tests.llm.corpus import collect_by_id, documents, generate_text

# Synthetic test languages. The first two share an alphabet.
SYLLABLES = {
    "open": ["ka", "lo", "mi", "tu"],
    "closed": ["ak", "olt", "im", "ulk"],
    "greek": ["κα", "λο", "μι"],
}


def generate_text_in_language(lang, seed, length):
    return generate_text(
        seed,
        length,
        ["".join(syllables) for syllables in product(SYLLABLES[lang], repeat=3)],
    )


def count_greedy_phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", max_size=80),
    st.lists(st.text("abéx .", max_size=40), min_size=1, max_size=4),
)
def test_automaton_matches_greedy_longest_substring_parse(sample, texts):
    data, offsets = letters(pa.array([*texts, texts[0] * 40]))
    chunks, chunk_offsets = to_padded_chunks(data, offsets)
    phrase_counts = sum_per_row(
        count_phrases(chunks, *Automaton.of(sample.encode()).table()), chunk_offsets
    )
    for count, text_start, text_end in zip(phrase_counts, offsets, offsets[1:]):
        text_chunks = (
            data[start : min(start + CHUNK_BYTES, text_end)]
            for start in range(text_start, text_end, CHUNK_BYTES)
        )
        assert count == sum(
            count_greedy_phrases(chunk.tobytes(), sample.encode())
            for chunk in text_chunks
        )


def test_identifies_language_of_unseen_texts_despite_class_imbalance(spark):
    class_sizes = {"open": 600, "closed": 8, "greek": 8}
    train_rows = [
        (seed, generate_text_in_language(lang, seed, 40), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    automata = fit_languages(
        documents(
            spark,
            [
                *train_rows,
                (1, "unlabelled", None),
                (2, None, "none"),
                (3, "42", "none"),
            ],
        )
    )
    assert set(automata) == set(class_sizes)
    cases = [
        (generate_text_in_language(lang, -seed, 4).upper(), lang)
        for lang in class_sizes
        for seed in range(1000, 1020)
    ]
    cases.append(
        (
            f"{generate_text_in_language('open', 1, 2000)} {generate_text_in_language('closed', 2, 50_000)}",
            "closed",
        )
    )
    cases += [(text, "und") for text in (None, "", "12 !? 😀")]
    actual = collect_by_id(
        with_language(documents(spark, [text for text, _ in cases]), automata),
        "language",
        "language_score",
    )
    assert [actual[doc_id][0] for doc_id in range(len(cases))] == [
        lang for _, lang in cases
    ]
    assert all(
        score == 0 if lang == "und" else score > 0.5 for lang, score in actual.values()
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    for train_df, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0))):
        actual = collect_by_id(
            with_language(docs, fit_languages(train_df)), "language", "language_score"
        )
        assert actual == {1: expected, 2: expected}
