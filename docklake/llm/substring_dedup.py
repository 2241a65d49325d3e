"""Hash-based substring deduplication of lines and passages.

The unit of deduplication is a line or a sliding window of words, since copied passages rarely align with line
boundaries. Units are normalised and grouped by digest across the corpus, and only the first occurrence in each group
is kept. A text shorter than a window is also a unit of its own. Short lines can repeat by chance, so they are only
deduplicated once they reach a frequency threshold.

Digests for the windows at every word position would be larger than the text itself, so the first pass shuffles only
lines and anchors. A window's anchor is its minimizer: the short n-gram with the lowest hash. Adjacent windows usually
share an anchor, and identical windows always do. The second pass hashes only windows whose anchor occurs more than once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    covered,
    flatten_list_array,
    offsets_to_row_indices,
    concat_ranges,
    flag_run_starts,
    hash_spans,
)
from docklake.llm.scratch import working_tables
from docklake.llm.text import (
    TokenizedTexts,
    iter_batch_slices,
    unique_column_name,
    with_text_columns,
)
from docklake.sources.storage import materialise

_LINE, _SHORT_LINE, _ANCHOR, _WINDOW = range(4)
_ROW_KEY_COLUMNS = ["rank", "checksum"]
_ORDER_COLUMNS = [*_ROW_KEY_COLUMNS, "first"]
_UNITS_SCHEMA = "rank bigint, checksum int, first int, length int, kind tinyint, digest bigint, later boolean, shared boolean"
# Number of units a task buffers and deduplicates locally before the shuffle.
_LOCAL_DEDUP_BATCH_SIZE = 500_000

# A batch of units: (kind, start word indices, lengths, digests).
_Units = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Thresholds for substring deduplication.

    A passage of ``passage_words`` words, a line of at least ``min_line_words`` words, or a whole text of any length
    is a duplicate after one earlier occurrence. Shorter lines can repeat by chance, so their later occurrences are
    removed only if the line appears at least ``common_line_count`` times in the corpus.
    """

    min_line_words: int = 5
    passage_words: int = 50
    common_line_count: int = 5

    def __post_init__(self) -> None:
        if self.min_line_words < 1 or self.passage_words < 3:
            raise ValueError("a line needs at least one word, and a passage three")
        if self.common_line_count < 2:
            raise ValueError("a common line occurs at least twice")


def remove_repeats(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove lines and passages from ``text`` that occur earlier in the same text or under a lower ``doc_id``.

    Units are compared by 64-bit digest, ignoring case and whitespace. Windows fully covered by duplicate lines are
    skipped. Each removed span includes the whitespace on one side. Adds ``removed``, the spans as ``start`` and
    ``end`` code point offsets into the original text, and ``removed_words``.

    Every row is returned, even if its text becomes empty. Null and empty texts are unchanged. Rows with a null id
    rank last, and different texts with the same id are ordered by checksum. Rows with the same id and text tie:
    they have the same spans removed and do not count as duplicates of each other.
    """
    texts = docs.select(*_row_key(), "text")
    with working_tables(docs.sparkSession) as checkpoint:
        units_df = _find_duplicate_units(
            texts, config, lambda words, _: _extract_lines_and_anchors(words, config)
        )
        kind = F.col("kind")
        is_duplicate_line = F.col("later") & (
            (kind == _LINE) | (kind == _SHORT_LINE) & F.col("common")
        )
        flagged_df = checkpoint(
            _collect_spans_per_row(
                units_df,
                lines=is_duplicate_line,
                windows=(kind == _ANCHOR) & F.col("shared"),
            )
        )

        candidates_df = texts.join(
            flagged_df.filter("size(windows) > 0"), _ROW_KEY_COLUMNS
        )
        windows_df = _find_duplicate_units(
            candidates_df,
            config,
            lambda words, batch: _extract_candidate_windows(words, batch, config),
        )
        removals_df = flagged_df.join(
            _collect_spans_per_row(windows_df, passages=F.col("later")),
            _ROW_KEY_COLUMNS,
            "left",
        )
        spans = F.concat(
            "lines",
            F.coalesce(_merge_consecutive_windows(F.col("passages")), F.array()),
        )
        removals_df = materialise(
            checkpoint(
                removals_df.select(*_ROW_KEY_COLUMNS, spans.alias("spans")).filter(
                    "size(spans) > 0"
                )
            )
        )

    rank, checksum, spans = (
        unique_column_name(docs, name) for name in removals_df.columns
    )
    join_condition = [
        key == F.col(name) for key, name in zip(_row_key(), (rank, checksum))
    ]
    joined_df = docs.join(
        removals_df.toDF(rank, checksum, spans), join_condition, "left"
    )
    schema = "text string, removed array<struct<start: bigint, end: bigint>>, removed_words bigint"
    return with_text_columns(joined_df, schema, _remove_spans, also=[spans]).drop(
        rank, checksum, spans
    )


def _row_key() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return [rank.alias("rank"), F.hash("text").alias("checksum")]


def _find_duplicate_units(
    texts: DataFrame,
    config: SubstringDedupConfig,
    extract_units: Callable[[TokenizedTexts, pa.RecordBatch], Iterator[_Units]],
) -> DataFrame:
    """Extract units and flag those that have an earlier duplicate (``later``) or any duplicate (``shared``).

    For short lines, ``common`` indicates whether the count across all texts reaches ``config.common_line_count``.
    """

    def extract_partition_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = TokenizedTexts(pc.utf8_lower(chunk["text"]))
            buffer += [
                _build_unit_batch(chunk, words, *units)
                for units in extract_units(words, chunk)
            ]
            if sum(map(len, buffer)) >= _LOCAL_DEDUP_BATCH_SIZE:
                yield _deduplicate_unit_batch(pa.concat_batches(buffer), config)
                buffer = []
        if buffer:
            yield _deduplicate_unit_batch(pa.concat_batches(buffer), config)

    units_df = texts.mapInArrow(extract_partition_units, _UNITS_SCHEMA)
    # Re-key units already flagged as duplicates, so a very frequent line does not skew its window partition.
    units_df = units_df.withColumn(
        "digest",
        F.when(F.col("later"), F.xxhash64(*_ORDER_COLUMNS, "kind")).otherwise(
            F.col("digest")
        ),
    )
    digest_window = Window.partitionBy("digest").orderBy(*_ORDER_COLUMNS)
    units_df = units_df.withColumns(
        {
            "place": F.dense_rank().over(digest_window),
            "leads": F.lead("first").over(digest_window).isNotNull(),
        }
    )
    is_local_duplicate = F.col("later")
    is_global_duplicate = F.col("place") > 1
    is_common = is_local_duplicate | (
        F.max("place").over(Window.partitionBy("digest")) >= config.common_line_count
    )
    flags = {
        "later": is_local_duplicate | is_global_duplicate,
        "shared": F.col("shared") | is_global_duplicate | F.col("leads"),
        "common": is_common,
    }
    return units_df.withColumns(flags).drop("place", "leads")


def _collect_spans_per_row(units_df: DataFrame, **conditions: Column) -> DataFrame:
    """Collect one array of word spans per condition for each text. Array size is bounded by the text's word count."""
    aggregations = [
        F.collect_set(F.when(condition, F.struct("first", "length"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        units_df.filter(F.array_contains(F.array(*conditions.values()), True))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(*aggregations)
    )


def _merge_consecutive_windows(windows: Column) -> Column:
    """Merge each run of windows with consecutive start positions into a single span."""
    starts = F.array_sort(windows["first"])
    run_starts = F.array_except(starts, F.transform(starts, lambda start: start + 1))
    run_ends = F.array_except(starts, F.transform(starts, lambda start: start - 1))
    length = F.get(windows, 0)["length"]
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("first"), (b - a + length).alias("length")),
    )


def _extract_lines_and_anchors(
    words: TokenizedTexts, config: SubstringDedupConfig
) -> Iterator[_Units]:
    """Yield lines, short texts as additional lines, and anchors with the range of their windows' start positions."""
    hashes = words.hashes()
    line_bounds = np.append(
        0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    lines = np.flatnonzero(np.diff(line_bounds))
    starts = line_bounds[lines]
    lengths = np.diff(line_bounds)[lines]
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    is_partial_text = lengths < words.counts[text_indices]
    is_short = is_partial_text & (lengths < config.min_line_words)
    digests = hash_spans(hashes, starts, starts + lengths)
    for kind, mask in ((_LINE, ~is_short), (_SHORT_LINE, is_short)):
        yield kind, starts[mask], lengths[mask], digests[mask]

    short_texts = np.unique(
        text_indices[
            is_partial_text & (words.counts[text_indices] < config.passage_words)
        ]
    )
    starts = words.bounds[short_texts]
    ends = words.bounds[short_texts + 1]
    yield _LINE, starts, ends - starts, hash_spans(hashes, starts, ends)

    ngram_size = config.passage_words // 3
    positions = np.arange(len(words) - ngram_size + 1)
    ngram_hashes = RollingHash(hashes).of(positions, ngram_size)
    # Pack the position into the low bits so the sliding minimum also gives the argmin. Each step doubles its width.
    minima = ngram_hashes << 32 | positions.astype(np.uint64)
    width = 1
    ngrams_per_window = config.passage_words - ngram_size + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    windows = words.windows(config.passage_words)
    anchors = minima[windows].astype(np.uint32)
    run_starts = np.flatnonzero(flag_run_starts(anchors))
    yield _ANCHOR, windows[run_starts], np.diff(
        run_starts, append=len(windows)
    ), ngram_hashes[anchors[run_starts]]


def _extract_candidate_windows(
    words: TokenizedTexts, batch: pa.RecordBatch, config: SubstringDedupConfig
) -> Iterator[_Units]:
    """Yield the windows that have a shared anchor and at least one word outside the duplicate lines."""
    starts = concat_ranges(*_flatten_word_spans(words, batch["windows"]))
    retained_offsets = lengths_to_offsets(
        ~covered(len(words), *_flatten_word_spans(words, batch["lines"]))
    )
    starts = starts[
        retained_offsets[starts + config.passage_words] > retained_offsets[starts]
    ]
    digests = RollingHash(words.hashes()).of(starts, config.passage_words)
    yield _WINDOW, starts, np.full(len(starts), config.passage_words), digests


def _flatten_word_spans(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text spans into batch-wide start word indices and lengths."""
    values, bounds = flatten_list_array(spans)
    return (
        words.bounds[offsets_to_row_indices(bounds)] + values.field("first").to_numpy(),
        values.field("length").to_numpy(),
    )


def _build_unit_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    kind: int,
    starts: np.ndarray,
    lengths: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(text_indices) for name in _ROW_KEY_COLUMNS},
            "first": (starts - words.bounds[text_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "kind": np.full(len(starts), kind, np.int8),
            "digest": digests.view(np.int64),
        }
    )


def _deduplicate_unit_batch(
    units: pa.RecordBatch, config: SubstringDedupConfig
) -> pa.RecordBatch:
    """Set ``later`` and ``shared`` within one batch, keeping one unit per digest, row key and position.

    The first ``common_line_count`` occurrences of a short line are not flagged as ``later``, so they can be counted
    together with occurrences from other tasks.
    """
    _, inverse, counts = np.unique(
        units["digest"].to_numpy(), return_inverse=True, return_counts=True
    )
    singletons = units.filter(counts[inverse] == 1)
    duplicates = units.filter(counts[inverse] > 1).sort_by(
        [(name, "ascending") for name in ("digest", *_ORDER_COLUMNS)]
    )
    duplicates = duplicates.filter(
        np.any(
            [
                flag_run_starts(duplicates[name].to_numpy())
                for name in ("digest", *_ORDER_COLUMNS)
            ],
            axis=0,
        )
    )
    ranks = concat_ranges(
        0, np.unique(duplicates["digest"].to_numpy(), return_counts=True)[1]
    )
    is_short = (duplicates["kind"].to_numpy() <= _SHORT_LINE) & (
        duplicates["length"].to_numpy() < config.min_line_words
    )
    is_later = np.append(
        np.zeros(len(singletons), bool),
        ranks >= np.where(is_short, config.common_line_count, 1),
    )
    flagged = pa.concat_batches([singletons, duplicates]).append_column(
        "later", pa.array(is_later)
    )
    return flagged.append_column(
        "shared", pa.array(np.arange(len(is_later)) >= len(singletons))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove the given word spans from the texts."""
    words = TokenizedTexts(texts)
    removed_words = np.flatnonzero(
        covered(len(words), *_flatten_word_spans(words, spans))
    )
    text_indices = np.searchsorted(words.bounds, removed_words, side="right") - 1
    run_starts = np.flatnonzero(
        flag_run_starts(removed_words - np.arange(len(removed_words)))
        | flag_run_starts(text_indices)
    )
    start_words = removed_words[run_starts]
    end_words = removed_words[run_starts] + np.diff(
        run_starts, append=len(removed_words)
    )
    data = words.data.tobytes()
    keep_mask = np.ones(len(words.data), bool)
    sizes = np.diff(words.byte_bounds) - 1
    removed = [[] for _ in range(len(texts))]
    byte_offset = 0
    for text_index, start_word, end_word in zip(
        text_indices[run_starts].tolist(), start_words.tolist(), end_words.tolist()
    ):
        start, stop = _byte_range_to_remove(
            data, words, text_index, start_word, end_word
        )
        keep_mask[start:stop] = False
        sizes[text_index] -= stop - start
        byte_offset, char_offset = (
            (byte_offset, removed[text_index][-1][1])
            if removed[text_index]
            else (words.byte_bounds[text_index], 0)
        )
        char_offset += len(data[byte_offset:start].decode())
        removed[text_index].append(
            (char_offset, char_offset + len(data[start:stop].decode()))
        )
        byte_offset = stop
    keep_mask[words.byte_bounds[1:] - 1] = False
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts),
        *map(pa.py_buffer, (lengths_to_offsets(sizes), words.data[keep_mask])),
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "removed": removed,
        "removed_words": np.bincount(text_indices, minlength=len(texts)),
    }


def _byte_range_to_remove(
    data: bytes, words: TokenizedTexts, text_index: int, start_word: int, end_word: int
) -> tuple[int, int]:
    """Return the byte range of a word span plus the whitespace on one side.

    For a span in the middle of a text, the whitespace with more line breaks is preserved.
    """
    start = words.starts[start_word]
    stop = words.ends[end_word - 1]
    at_text_start = start_word == words.bounds[text_index]
    at_text_end = end_word == words.bounds[text_index + 1]
    padded_start = (
        words.byte_bounds[text_index] if at_text_start else words.ends[start_word - 1]
    )
    padded_stop = (
        words.byte_bounds[text_index + 1] - 1 if at_text_end else words.starts[end_word]
    )
    if at_text_start:
        return padded_start, padded_stop
    if at_text_end or data.count(b"\n", stop, padded_stop) > data.count(
        b"\n", padded_start, start
    ):
        return padded_start, stop
    return start, padded_stop
