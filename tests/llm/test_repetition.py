import random

from docklake.llm.repetition import NGRAM_LIMITS, RepetitionLimits, with_repetition
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import collect_records


def test_repetition_metrics_match_brute_force(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "é😀 ",
        "#| ",
        "A\n",
        "A\n",
        "A\r\n",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length % 80)) for length in range(400)),
    ]
    for row in collect_records(with_repetition(documents(spark, texts))):
        words = brute_force.words(row["text"])
        text_counts = tuple(
            map(
                row.get,
                [
                    "n_words",
                    "word_chars",
                    "n_symbols",
                    "n_dup_lines",
                    "dup_5gram_words",
                ],
            )
        )
        assert text_counts == brute_force.compute_text_counts(row["text"])
        dup_line_words = brute_force.words(
            " ".join(brute_force.find_repeated_lines(row["text"]))
        )
        assert row["dup_line_chars"] == sum(map(len, dup_line_words))
        for length in NGRAM_LIMITS:
            word_lengths = [
                len(words[position])
                for position in brute_force.find_repeated_ngram_positions(words, length)
            ]
            assert (row[f"dup_{length}gram_words"], row[f"dup_{length}gram_chars"]) == (
                len(word_lengths),
                sum(word_lengths),
            )


def test_repetition_limits_are_inclusive(spark):
    texts = [
        "ab\nab\ncdefgh",
        "ab\nab\ncdefg",
        "a b c a b c defghi",
        "a b c a b c defgh",
        None,
    ]
    scored_df = with_repetition(
        documents(spark, texts), RepetitionLimits({3: 0.5}, lines=0.2)
    )
    assert collect_by_id(scored_df, "failed_rules") == {
        0: [],
        1: ["dup_line"],
        2: [],
        3: ["dup_3gram"],
        4: [],
    }


def test_prose_passes_and_repetitive_text_fails(spark):
    docs = documents(
        spark, [generate_text(1, 3000), generate_text(2, 60) + " click here" * 20]
    )
    failed_rules = collect_by_id(with_repetition(docs), "failed_rules")
    assert not failed_rules[0] and "dup_10gram" in failed_rules[1]
