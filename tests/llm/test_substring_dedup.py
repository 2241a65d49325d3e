import random

import pytest

from docklake.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LINE = "Subscribe to our made-up lettér"
PASSAGE = generate_text("passage", 50)


def assert_matches_brute_force(spark, texts, config):
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), config),
        "text",
        "removed",
        "removed_words",
    )
    expected = brute_force.remove_duplicate_spans(
        dict(enumerate(texts)), config.min_line_words, config.passage_words
    )
    assert {
        doc_id: brute_force.words(text) for doc_id, (text, *_) in actual.items()
    } == expected
    for doc_id, (text, removed_spans, removed_words) in actual.items():
        remaining_text = texts[doc_id]
        for span in reversed(removed_spans):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
        assert text == remaining_text and removed_words == len(
            brute_force.words(texts[doc_id])
        ) - len(expected[doc_id])
    return [text for _, (text, *_) in sorted(actual.items())]


def test_removes_duplicate_lines_and_passages_and_preserves_layout(spark):
    truncated_passage = PASSAGE.split(" ", 1)[1]
    cases = {
        f"Yes.\n{LINE}\nfirst {PASSAGE} end": f"Yes.\n{LINE}\nfirst {PASSAGE} end",
        f"Yes.\n  {LINE.upper().replace(' ', '  ')}\r\n\né😀": "Yes.\r\n\né😀",
        f"é😀 {PASSAGE} after": "é😀 after",
        f"before {PASSAGE}\nbelow": "before\nbelow",
        f"above\n{PASSAGE.replace(' ', chr(10))} beside\n{LINE}": "above\nbeside",
        f"one word short: {truncated_passage}": f"one word short: {truncated_passage}",
        f" {PASSAGE}\n": "",
        "its very own line twice\nits very own line twice": "its very own line twice",
    }
    assert assert_matches_brute_force(
        spark, [*cases, *EDGE_CASE_TEXTS], SubstringDedupConfig()
    ) == [*cases.values(), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("tasks", [1, 7])
def test_deduplicates_short_lines_by_corpus_frequency(spark, tasks):
    footers = ["All rights reserved."] * 40 + ["Home"] * 5 + ["Yes."] * 4
    rows = [(doc_id, f"own{doc_id}\n{footer}") for doc_id, footer in enumerate(footers)]
    # Duplicate rows must not increase a line's frequency.
    rows += [rows[-1]] * 6
    deduplicated_df = remove_repeats(
        documents(spark, [*rows, (99, "more\n" * 5)]).repartition(tasks)
    )
    expected = [
        (doc_id, text if doc_id in (0, 40) or doc_id >= 45 else f"own{doc_id}")
        for doc_id, text in rows
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [*expected, (99, "more\n")]
    )


def test_duplicate_documents_are_emptied_regardless_of_length(spark):
    texts = ["Two words", "three\nshort\nlines", f"{LINE}\nThe end."]
    assert assert_matches_brute_force(
        spark, [*texts, *texts, "the END."], SubstringDedupConfig()
    ) == [*texts, "", "", "", ""]


@pytest.mark.parametrize(
    "rule", [SubstringDedupConfig(4, 12), SubstringDedupConfig(1, 3)], ids=str
)
def test_overlapping_duplicates_match_brute_force(spark, rule):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "B ", "b\n", "é  "], k=rng.randrange(90)))
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, [*texts, "to " * 200, *[texts[7]] * 150], rule)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(4, LINE), (4, LINE), (None, LINE), (6, LINE), (6, "own")])
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "removed_words"]
    expected = [(4, LINE), (4, LINE), (None, ""), (6, ""), (6, "own")]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "rank", "spans"),
        [(*row, "mine", "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
