"""Utilities for applying NumPy functions to a text column in size-bounded slices and tokenizing those slices."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from docklake.llm.arrays import offsets_to_row_indices, concat_ranges, hash_spans

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Intermediate arrays are about 30x the size of the text, and processing is fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 19
_MAX_CACHED_WORDS = 2_000_000


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``slice_bytes``. Oversized texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def with_text_columns(
    docs: DataFrame,
    schema: str,
    analyse: Callable[..., Mapping[str, Any]],
    also: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``analyse`` to slices of ``text`` and the ``also`` columns.

    Existing columns with the same names are replaced. All other columns are unchanged and never leave the JVM.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def analyse_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(
                analyse(*(column[row_slice] for column in columns)), arrow_schema
            ).to_struct_array()
            for row_slice in iter_batch_slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    result_column = unique_column_name(docs, "found")
    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and re-evaluate every text.
    analysed_df = docs.withColumn(
        result_column,
        analyse_batch.asNondeterministic()(F.col("text").cast("string"), *also),
    )
    return analysed_df.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def encode_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, each newline-terminated. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in byte_values for code in range(256))),
        bool,
    )


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, which must include the newline.

    Words are indexed across the whole batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has
    ``counts[t]`` words starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        self.data, self.byte_bounds = encode_utf8_lines(texts)
        self._edges = np.flatnonzero(
            np.diff(byte_mask(self.data, separators), prepend=True)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.byte_bounds) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Return the start indices of all sliding windows of ``length`` words that fit within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted unique hashes, a representative word index for each, and each word's vocabulary index."""
        hashes, inverse = np.unique(self.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        return hashes, word_indices, inverse

    def strings(self, indices: np.ndarray) -> list[str]:
        """Return the words at the given indices as Python strings."""
        if not len(indices):
            return []
        buffers = pa.py_buffer(self._edges), pa.py_buffer(self.data)
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, *buffers
        )
        return (
            words_and_separators.take(2 * indices)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


class WordCache:
    """Task-local cache for the per-word results of an expensive batch function. The cache is cleared when full.

    Words are looked up by hash, so only cache misses are converted to Python strings.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def __call__(self, words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
        """Compute any missing entries, then return all cached values and each word's index into them."""
        if len(self._values) > _MAX_CACHED_WORDS:
            self._forget()
        hashes, word_indices, inverse = words.vocabulary()
        slots = np.searchsorted(self._hashes, hashes)
        value_indices = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        value_indices[misses] = len(self._values) + np.arange(len(misses))
        self._values = pa.concat_arrays(
            [self._values, self._compute(words.strings(word_indices[misses]))]
        )
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], value_indices[misses])
        return self._values, value_indices[inverse]

    def _forget(self) -> None:
        # The sorted hashes end with a max-uint64 sentinel, so searchsorted always returns a valid index.
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._values = self._compute([])
