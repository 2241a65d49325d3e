"""Repetition quality filters based on the fraction of characters in duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
    hash_spans,
)
from docklake.llm.text import TokenizedTexts, byte_mask, with_text_columns

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of characters in repeated n-grams, keyed by n. The thresholds for n >= 5 come from
# Rae et al. (2021). Bigrams and trigrams recur in any long prose, so their thresholds only catch extreme repetition.
NGRAM_LIMITS = {
    2: 0.80,
    3: 0.60,
    4: 0.40,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}


@dataclass(frozen=True)
class RepetitionLimits:
    """Maximum allowed fractions of a text's word characters in repeated n-grams and in repeated lines."""

    ngrams: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    lines: float = 0.20


def with_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics over each full text, without a shuffle. Words are split on ASCII whitespace.

    Adds ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``dup_line_chars`` counts their word characters. For each n in ``limits``,
    ``dup_<n>gram_words`` and ``dup_<n>gram_chars`` count the words and characters covered by repeated n-grams,
    including the first occurrence. ``failed_rules`` lists the limits that the text strictly exceeds.

    Null and empty texts get 0 for every metric and fail no rules. Duplicate rows get identical metrics.
    """
    ngram_sizes = sorted(limits.ngrams)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "dup_line_chars",
    ]
    metric_columns += [
        f"dup_{n}gram_{unit}" for n in ngram_sizes for unit in ("words", "chars")
    ]
    schema = ", ".join(f"{name} bigint" for name in metric_columns)
    metrics_df = with_text_columns(
        docs, schema, lambda texts: _compute_repetition_metrics(texts, ngram_sizes)
    )
    rules = {"dup_line": limits.lines} | {
        f"dup_{n}gram": limits.ngrams[n] for n in ngram_sizes
    }
    failures = [
        F.when(F.try_divide(f"{rule}_chars", "word_chars") > limit, rule)
        for rule, limit in rules.items()
    ]
    return metrics_df.withColumn("failed_rules", F.array_compact(F.array(*failures)))


def _compute_repetition_metrics(
    texts: pa.Array, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    text_indices = words.text_numbers()
    continuations = np.searchsorted(
        words.ends, np.flatnonzero(words.data & 0xC0 == 0x80), side="right"
    )
    char_offsets = lengths_to_offsets(
        words.ends - words.starts - np.bincount(continuations, minlength=len(words))
    )

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[word_indices], weights, len(texts)).astype(
            np.int64
        )

    starts, ends = _find_repeated_lines(words, text_indices)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(words.data, SYMBOLS)), words.byte_bounds
            )
        ),
        "n_dup_lines": sum_per_text(starts),
        "dup_line_chars": sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ),
    }
    for n, starts in _find_repeated_ngrams(words, ngram_sizes):
        # Truncate each n-gram at the start of the next one to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        metrics[f"dup_{n}gram_words"] = sum_per_text(starts, ends - starts)
        metrics[f"dup_{n}gram_chars"] = sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        )
    return metrics


def _find_repeated_lines(
    words: TokenizedTexts, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of lines that duplicate an earlier line in the same text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    word_bounds = np.append(0, np.searchsorted(words.starts, ends))
    lines = np.flatnonzero(np.diff(word_bounds))
    keys = hash_spans(words.data, starts[lines], ends[lines]) ^ mix64(
        text_indices[word_bounds[lines]]
    )
    repeated = np.delete(lines, np.unique(keys, return_index=True)[1])
    return word_bounds[repeated], word_bounds[repeated + 1]


def _find_repeated_ngrams(
    words: TokenizedTexts, ngram_sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the start indices of the n-grams that repeat within their text.

    An n-gram can repeat only if its prefix does, so each size only checks the matches from the previous size.
    """
    rolling_hash = RollingHash(words.hashes())
    text_keys = mix64(np.arange(len(words.counts)))
    starts = np.arange(len(words))
    text_indices = offsets_to_row_indices(words.bounds)
    for n in ngram_sizes:
        in_bounds = starts + n <= words.bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        _, inverse, counts = np.unique(
            rolling_hash.of(starts, n) ^ text_keys[text_indices], False, True, True
        )
        starts = starts[counts[inverse] > 1]
        text_indices = text_indices[counts[inverse] > 1]
        yield n, starts
