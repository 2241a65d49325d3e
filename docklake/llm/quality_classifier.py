"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between good and bad texts.
A linear model with hinge loss is fitted to these features by dual coordinate descent (Hsieh et al., 2008). Both word
and word-shape n-grams are used. Shapes generalize to words and languages not seen in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docklake.llm.arrays import (
    RollingHash,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    flag_run_starts,
    mix64,
)
from docklake.llm.text import TokenizedTexts, with_text_columns
from docklake.llm.training import fit_logistic, sample_labelled_documents, sigmoid

_FEATURE_BITS = 20
# The fitted model is sent to every executor, and three significant digits per weight are sufficient.
_STORAGE_DTYPE = np.float16
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3)
# The log-count ratio of a rarer n-gram would only leak the labels of the texts that contain it.
_MIN_DOC_FREQUENCY = 3
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 30, 0.01


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus the intercept and slope that map the weighted sum to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float = 1.0

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log odds that each text is good, given flat feature indices and per-text offsets."""
        contributions = (
            _scale_and_normalize_rows(self.ratios, features, offsets)
            * self.weights[features]
        )
        return self.intercept + self.slope * np.bincount(
            offsets_to_row_indices(offsets), contributions, len(offsets) - 1
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_nonzeros: int = 8_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the documents and their ``labels`` (``doc_id``, ``quality``: 1 for good, 0 for bad).

    Coordinate descent is sequential, so it runs in a single task on a deterministic random sample. The sample holds
    up to ``max_examples`` full texts and is cut off once they total ``max_nonzeros`` features. ``cost`` is the SVM's
    C parameter, which trades off hinge loss against regularization. Null labels are ignored. With no labels, every
    text scores 0.5; with a single class, every text scores close to that class.
    """

    def extract_features(texts: pa.Array) -> dict:
        return {"features": to_list_array(*ngram_features(texts))}

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        example_labels = []
        remaining_nonzeros = max_nonzeros
        for batch in batches:
            features, offsets = flatten_list_array(batch["features"])
            n_examples = np.searchsorted(offsets[:-1], remaining_nonzeros)
            examples += np.split(features.to_numpy(), offsets[1:])[:n_examples]
            example_labels += batch["label"].to_pylist()[:n_examples]
            remaining_nonzeros -= offsets[-1]
        model = _fit_calibrated(examples, np.array(example_labels, np.int64), cost)
        serialized_arrays = {
            name: [getattr(model, name).astype(_STORAGE_DTYPE).tobytes()]
            for name in ("ratios", "weights")
        }
        yield pa.record_batch(
            serialized_arrays | {"intercept": [model.intercept], "slope": [model.slope]}
        )

    sample = with_text_columns(
        sample_labelled_documents(docs, labels, "quality", max_examples),
        "features array<int>",
        extract_features,
    )
    sorted_sample = sample.drop("text").repartition(1).sortWithinPartitions("lot")
    model_rows = sorted_sample.mapInArrow(
        fit_partition, "ratios binary, weights binary, intercept double, slope double"
    ).collect()
    if not model_rows:
        return _fit_calibrated([], np.zeros(0, np.int64), cost)
    ratios, weights, intercept, slope = model_rows[0]
    return QualityModel(
        np.frombuffer(ratios, _STORAGE_DTYPE),
        np.frombuffer(weights, _STORAGE_DTYPE),
        intercept,
        slope,
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, without a shuffle.

    A null or empty text has no features, so its score depends only on the intercept. Duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"quality_score": sigmoid(model.log_odds(*ngram_features(texts)))}

    return with_text_columns(docs, "quality_score double", score_batch)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_keys = words.text_numbers() << _FEATURE_BITS
    keys = []
    for tokens, ngram_sizes in (
        (hashes, _WORD_NGRAMS),
        (_hash_word_shapes(words, hashes), _SHAPE_NGRAMS),
    ):
        rolling_hash = RollingHash(tokens)
        for ngram_size in ngram_sizes:
            starts = words.windows(ngram_size)
            keys.append(
                text_keys[starts]
                | (rolling_hash.of(starts, ngram_size) >> (64 - _FEATURE_BITS)).view(
                    np.int64
                )
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[flag_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32), offsets


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character class, length bucket, and whether it repeats the previous word."""
    char_classes = np.arange(256)
    char_classes[ord("a") : ord("z") + 1] = char_classes[128:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = ord(
        "A"
    ), ord("0")
    is_repeat = ~flag_run_starts(hashes) & ~flag_run_starts(words.text_numbers())
    length_bucket = np.minimum((words.ends - words.starts) // 4, 3)
    first_class = char_classes[words.data[words.starts]]
    last_class = char_classes[words.data[words.ends - 1]]
    return mix64(first_class << 16 | last_class << 8 | length_bucket << 1 | is_repeat)


def _scale_and_normalize_rows(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scale features by their log-count ratios and L2-normalize each row so long texts do not outweigh short ones."""
    values = ratios[features].astype(np.float32)
    norms = np.sqrt(
        np.bincount(offsets_to_row_indices(offsets), values * values, len(offsets) - 1)
    ).astype(np.float32)
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))


def _fit_calibrated(
    examples: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit on all examples and calibrate with Platt scaling on out-of-fold margins."""
    margins = np.zeros(len(labels))
    folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
    for fold in np.unique(folds):
        model = fit_uncalibrated(
            [examples[row] for row in np.flatnonzero(folds != fold)],
            labels[folds != fold],
            cost,
        )
        for row in np.flatnonzero(folds == fold):
            (margins[row],) = model.log_odds(
                examples[row], lengths_to_offsets([len(examples[row])])
            )
    intercept, slope = fit_logistic(margins, labels).tolist()
    model = fit_uncalibrated(examples, labels, cost)
    return QualityModel(
        model.ratios, model.weights, intercept + slope * model.intercept, slope
    )


def fit_uncalibrated(
    examples: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit an uncalibrated model, whose ``log_odds`` returns raw SVM margins."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
    # Smooth in proportion to class size so that rare n-grams are not biased toward the minority class.
    class_totals = counts[:, is_frequent].sum(axis=1, keepdims=True) + 1
    bad_freqs, good_freqs = counts / class_totals + 2 / class_totals.sum()
    ratios = np.log(good_freqs / bad_freqs) * is_frequent
    rows = [
        (
            features,
            _scale_and_normalize_rows(
                ratios, features, lengths_to_offsets([len(features)])
            ),
        )
        for features in examples
    ]
    return QualityModel(
        ratios, *dual_coordinate_descent(rows, 2.0 * labels - 1, cost, len(ratios))
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    cost: float,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each row is a sparse vector of (feature indices, values). Each step solves exactly for one row's dual variable.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diagonal = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = signed_labels[row] * (weights[features] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * signed_labels[row] * values
                bias += step * signed_labels[row]
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights.astype(np.float32), float(bias)
