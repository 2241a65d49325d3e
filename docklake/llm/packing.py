"""Pack documents into training sequences with balanced attention cost.

Attention does not cross document boundaries, so a sequence's cost is the sum of a linear and a quadratic term for
each of its pieces, and the most expensive sequence determines the duration of a training step. Pieces are
hash-partitioned into pools of bounded size, giving each pool a similar length distribution. Within a pool, the
longest remaining piece is greedily assigned to the lowest-cost sequence with enough capacity.
"""

import heapq
import math
from array import array
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docklake.llm.arrays import to_list_array, flatten_list_array
from docklake.llm.text import (
    WHITESPACE,
    WordCache,
    TokenizedTexts,
    byte_mask,
    encode_utf8_lines,
    with_text_columns,
)
from docklake.operators.skew import compute_salt_counts

# Covers every kind of whitespace, adjacent to letters, digits, combining marks and punctuation.
_TOKENIZER_PROBE_TEXT = (
    " It's  a\tTest, one.two.) x:\n\n1 2 \N{COMBINING ACUTE ACCENT}e\r\n-\v- É\f. "
)
# Word separator that is very unlikely to occur in real text.
_SEPARATOR = "\x01"
_SLICE_BYTES = 1 << 21
_ENCODED_SCHEMA = "chunks array<binary>, id_bytes tinyint, doc_tokens bigint"
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``capacity`` tokens per sequence, with about ``pool_sequences`` packed at a time per task.

    ``quadratic_cost`` is the cost of one token attending to another, relative to a per-token cost of 1. For a
    transformer with hidden size d, it is about 1 / (12 d).
    """

    capacity: int = 2048
    quadratic_cost: float = 1 / (12 * 1024)
    pool_sequences: int = 1024

    def cost(self, length: int) -> float:
        """Return the cost that a piece of the given length adds to its sequence."""
        return length + self.quadratic_cost * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack all tokens. ``tokenizer_path`` is a ``tokenizers`` JSON file.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``offset`` in sequence ``sequence_id``, and its ``ids`` as little-endian 32-bit integers. A document is split when
    it exceeds the capacity or fits in no sequence, so the total padding per pool is less than one sequence.

    A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows with a null id.
    The result is independent of row order and partitioning unless an id is a hot key. Other columns are ignored.
    """
    # Send the JSON in the closure so executors do not need the file. The tokenizer is built lazily in each task.
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cache = []
    doc_texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Estimate the pool count before tokenizing, assuming three bytes per token plus one end token per document.
    estimated_tokens = (
        doc_texts.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 3 + 1)
        ).first()[0]
        or 1
    )
    n_pools = math.ceil(estimated_tokens / (config.capacity * config.pool_sequences))

    def encode_batch(texts: pa.Array) -> dict:
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, end_id))
        encoded = encoder_cache[0].encode(texts)
        chunk_size = config.capacity
        return {
            "chunks": [
                [
                    ids[start : start + chunk_size].tobytes()
                    for start in range(0, len(ids), chunk_size)
                ]
                for ids in encoded
            ],
            "id_bytes": [ids.itemsize for ids in encoded],
            "doc_tokens": list(map(len, encoded)),
        }

    # Heavily duplicated rows would all hash to one pool, so salt them with their input partition id to avoid skew.
    salt_counts = compute_salt_counts(doc_texts, ["doc_id"])
    salted_docs = doc_texts.withColumn(
        "salt",
        (
            F.lit(0)
            if salt_counts is None
            else (salt_counts > 1).cast("int") * F.spark_partition_id()
        ),
    )
    pooled_chunks = (
        with_text_columns(
            salted_docs, _ENCODED_SCHEMA, encode_batch, slice_bytes=_SLICE_BYTES
        )
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "id_bytes",
            "salt",
            "posexplode(chunks) AS (chunk, ids)",
        )
        .withColumn(
            "pool",
            F.expr(
                f"(pmod(xxhash64(doc_id, chunk, ids), {n_pools}) + salt) % {n_pools}"
            ),
        )
        .drop("salt")
    )
    return pooled_chunks.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, config), _PIECES_SCHEMA
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and the piece ``lengths`` for attention masking."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (a, b) -> concat(a, b)) AS ids",
        "pieces.length AS lengths",
    )


def assign_to_sequences(
    lengths: list[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Pack items into the minimum number of sequences. No item may be longer than the capacity.

    Returns (item, start within item, length, sequence, offset) for each piece. Ties are broken by lowest index.
    """
    n_sequences = math.ceil(sum(lengths) / config.capacity)
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
    # Each sequence is in one of two heaps: keyed by cost while it may have room, or by usage once an item did not fit.
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    usage_heap = []
    pieces = []
    while pending:
        negative_length, item, start = heapq.heappop(pending)
        length, max_used_tokens = -negative_length, config.capacity + negative_length
        while usage_heap and usage_heap[0][0] <= max_used_tokens:
            sequence = heapq.heappop(usage_heap)[1]
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        while cost_heap and used_tokens[cost_heap[0][1]] > max_used_tokens:
            sequence = heapq.heappop(cost_heap)[1]
            heapq.heappush(usage_heap, (used_tokens[sequence], sequence))
        sequence = heapq.heappop(cost_heap or usage_heap)[1]
        piece_length = min(length, config.capacity - used_tokens[sequence])
        if piece_length < length:
            heapq.heappush(pending, (piece_length - length, item, start + piece_length))
        pieces.append((item, start, piece_length, sequence, used_tokens[sequence]))
        used_tokens[sequence] += piece_length
        costs[sequence] += config.cost(piece_length)
        heapq.heappush(cost_heap, (costs[sequence], sequence))
    return pieces


def _pack_pool(pool: pa.Table, config: PackingConfig) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "chunk", "doc_tokens", "ids")]
    )
    dtype = np.dtype(f"u{pool['id_bytes'][0]}")
    chunks = [np.frombuffer(ids, dtype) for ids in pool["ids"].to_pylist()]
    pieces = sorted(
        assign_to_sequences([len(ids) for ids in chunks], config),
        key=lambda piece: piece[3:],
    )
    row_indices, starts, lengths, sequence_indices, offsets = np.array(
        pieces, np.int64
    ).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": pool["chunk"].to_numpy().astype(np.int64)[row_indices]
            * config.capacity
            + starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(row_indices),
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_indices,
            "offset": offsets,
            "ids": [
                chunks[row][start : start + length].astype("<u4").tobytes()
                for row, start, length, _, _ in pieces
            ],
        }
    )


class Encoder:
    """Encode texts as token ids, using the smallest dtype that fits them to reduce shuffle size.

    If the tokenizer ignores whitespace and case, a text's ids are the concatenation of its words' ids. Each distinct
    word is then tokenized once per task and cached, which is several times faster. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.dtype = np.dtype(
            np.uint16
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        probe_words = _pretokenize(pa.array([_TOKENIZER_PROBE_TEXT]))
        text_ids, separator_ids, *word_ids = self._tokenize(
            [
                _TOKENIZER_PROBE_TEXT,
                _SEPARATOR,
                *probe_words.strings(np.arange(len(probe_words))),
            ]
        ).to_pylist()
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._of_words = (
            WordCache(self._tokenize_words) if text_ids == sum(word_ids, []) else None
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, with the end id appended."""
        if self._of_words:
            words = _pretokenize(texts)
            cached_ids, cache_indices = self._of_words(words)
            ids, offsets = flatten_list_array(cached_ids.take(cache_indices))
            offsets = offsets[words.bounds]
        else:
            ids, offsets = flatten_list_array(
                self._tokenize(texts.fill_null("").to_pylist())
            )
        return np.split(
            np.insert(ids.to_numpy(), offsets[1:], self._end_id),
            offsets[1:-1] + np.arange(1, len(texts)),
        )

    def _tokenize_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in separator-delimited batches of 100, since each call's overhead costs as much as a word."""
        lines = [f" {_SEPARATOR} ".join((*batch, "")) for batch in batched(words, 100)]
        ids = self._tokenize(lines).flatten().to_numpy()
        separator_positions = np.flatnonzero(ids == self._divider_id)
        if len(separator_positions) != len(words):
            return self._tokenize(words)
        return to_list_array(
            np.delete(ids, separator_positions),
            np.append(0, separator_positions - np.arange(len(words))),
        )

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        ids, offsets = array(self.dtype.char), [0]
        # Encode one text at a time: larger batches run multithreaded and would compete with other tasks for cores.
        for text in texts:
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.array(offsets))


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, lowercasing initial capitals and separating trailing periods and commas."""
    data, offsets = encode_utf8_lines(texts)
    is_lowercase = byte_mask(data, ascii_lowercase.encode())
    uppercase_positions = np.flatnonzero(byte_mask(data, ascii_uppercase.encode()))
    punctuation_positions = (
        np.flatnonzero(byte_mask(data[1:], b".,") & is_lowercase[:-1]) + 1
    )
    data = data.copy()
    data[
        uppercase_positions[
            is_lowercase[uppercase_positions + 1]
            & byte_mask(data[uppercase_positions - 1], WHITESPACE)
        ]
    ] += ord("a") - ord("A")
    buffers = offsets + np.searchsorted(punctuation_positions, offsets), np.insert(
        data, punctuation_positions, ord(" ")
    )
    return TokenizedTexts(
        pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )
