"""Small test corpora. All words, sources and offensive terms are synthetic."""

import random
from itertools import product

from tests.support import make_dataframe, collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string"
VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "nu", "pe", "ro", "si", "té"], repeat=3)
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "score",
    "label",
    "group",
    "rank",
    "spans",
    "found",
    "lot",
    "shard",
    "n_words",
    "removed",
]


def generate_text(seed, num_words=100, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a b c",
    "nul\0byte 😀 İß",
    "12 34 !?",
    generate_text("long", 150_000),
]


def documents(spark, rows):
    """Build a documents DataFrame from texts, using their index as the ID, or from tuples of the leading columns."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_dataframe(spark, records, SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df, *columns, key="doc_id"):
    """Map each ID to one column's value, or to a tuple for several columns. Assert that IDs are unique."""
    records = collect_records(df.select(key, *columns))
    values_by_id = {
        row[key]: row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in records
    }
    assert len(values_by_id) == len(records)
    return values_by_id
