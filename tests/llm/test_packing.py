import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docklake.llm.packing import (
    Encoder,
    PackingConfig,
    assign_to_sequences,
    pack_documents,
    build_training_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import counts, collect_records, rows

END = 1


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str(), END)


FRAGMENTS = [
    *"aZ1 \n\t\v.,'!\0\x1c\x85 ́ΣİßÉ中😀",
    "'s",
    "'LL",
    "Word",
    "\x01",
    "<|endoftext|>",
    "<|Endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=32, quadratic_cost=0.25)
    remaining = list(lengths)
    sequences = [[] for _ in range(math.ceil(sum(lengths) / 32))]
    for doc_index, start, length, sequence_id, offset in assign_to_sequences(
        lengths, config
    ):
        assert (
            remaining[doc_index] == max(remaining)
            and start == lengths[doc_index] - remaining[doc_index]
            and offset == sum(sequences[sequence_id])
        )
        costs = [
            sum(map(config.cost, piece_lengths))
            for piece_lengths in sequences
            if sum(piece_lengths) + remaining[doc_index] <= 32
        ]
        if costs:
            assert length == remaining[doc_index] and sum(
                map(config.cost, sequences[sequence_id])
            ) == min(costs)
        remaining[doc_index] -= length
        sequences[sequence_id].append(length)
    assert not any(remaining) and all(
        0 < sum(piece_lengths) <= 32 for piece_lengths in sequences
    )


def test_costs_are_more_balanced_than_sequential_packing():
    lengths = random.Random(3).choices([16, 32, 64, 512], [8, 4, 4, 1], k=3000)
    config = PackingConfig(quadratic_cost=1)
    _, _, piece_lengths, sequence_ids, _ = np.array(
        assign_to_sequences(lengths, config)
    ).T
    sequential_costs = np.bincount(np.cumsum(lengths) // 2048, np.square(lengths))[:-1]
    assert (
        np.bincount(sequence_ids, piece_lengths**2).std() < sequential_costs.std() / 2
    )


def test_pieces_reconstruct_every_document_and_fill_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 90) for seed in range(400))]
    config = PackingConfig(capacity=128, pool_sequences=800)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, texts)),
        get_tokenizer_path(),
        END,
        config,
    )
    piece_rows = collect_records(pieces)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for tokens_by_key, key_column, offset_column in (
        (by_document, "doc_id", "start"),
        (by_sequence, "sequence_id", "offset"),
    ):
        for piece in sorted(piece_rows, key=lambda piece: piece[offset_column]):
            assert (
                piece[offset_column] == len(tokens_by_key[piece[key_column]])
                and len(piece["ids"]) == 4 * piece["length"] > 0
            )
            tokens_by_key[piece[key_column]] += np.frombuffer(
                piece["ids"], "<u4"
            ).tolist()
    assert by_document == {
        doc_id: encode_text(tokenizer, text) for doc_id, text in enumerate(texts)
    }
    assert all(
        piece["doc_tokens"] == len(by_document[piece["doc_id"]]) for piece in piece_rows
    )
    padding = [128 - len(ids) for ids in by_sequence.values()]
    pools = {sequence_id >> 32 for sequence_id in by_sequence}
    assert len(pools) > 1 and min(padding) >= 0 and sum(padding) < 128 * len(pools)
    sequence_rows = collect_records(build_training_sequences(pieces))
    assert {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequence_rows
    } == by_sequence
    assert rows(
        pack_documents(
            documents(spark, texts).repartition(5), get_tokenizer_path(), END, config
        )
    ) == rows(pieces)


def test_duplicate_rows_and_null_ids_are_packed_without_pool_skew(spark):
    docs = documents(spark, [(7, "a")] * 600 + [(None, None)] * 600).repartition(12)
    pieces = pack_documents(
        docs, get_tokenizer_path(), END, PackingConfig(capacity=16, pool_sequences=10)
    )
    assert rows(pieces.groupBy("doc_id").sum("length")) == [(7, 1200), (None, 600)]
    assert (
        max(
            counts(
                pieces.selectExpr("shiftright(sequence_id, 32) AS pool"), "pool"
            ).values()
        )
        < 300
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), END).count() == 0
