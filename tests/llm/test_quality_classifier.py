import numpy as np
import pytest

from docklake.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_uncalibrated,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


def spoilt(seed):
    """Generate synthetic low-quality text: all caps, a pipe-separated menu, or repeated words."""
    words = generate_text(seed, 40).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:6] * 7)),
    ][seed % 3]


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2)) / 2
    labels = np.where(points @ [2, -1] + rng.normal(size=60) / 2 > 0.2, 1.0, -1.0)

    def objective(params):
        margins = labels[:, None] * (points @ params[:2] + params[2])
        return (params**2).sum(axis=0) / 2 + np.maximum(1 - margins, 0).sum(axis=0)

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, 1.0, 2
    )
    param_grid = np.mgrid[-3:3:41j, -3:3:41j, -3:3:41j].reshape(3, -1)
    assert (
        objective(np.array([*weights, bias])[:, None])[0]
        <= 1.01 * objective(param_grid).min()
    )


def test_log_count_ratios_favor_class_with_higher_feature_frequency():
    examples = [np.array([0, 2])] * 9 + [np.array([1, 2])] * 3 + [np.array([3])]
    positive, negative, shared, rare = fit_uncalibrated(
        examples, np.array([1] * 9 + [0] * 4), 1.0
    ).ratios[:4]
    assert positive > 1 and negative < -1 and abs(shared) < 0.2 and rare == 0


def test_rejects_held_out_low_quality_documents_and_scores_full_text(spark):
    texts = [
        spoilt(seed) if seed % 4 == 0 else generate_text(seed, 20 + seed)
        for seed in range(400)
    ]
    docs = documents(
        spark, [*texts, " ".join([generate_text(0, 5), *map(spoilt, range(500, 800))])]
    )
    labels = make_dataframe(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(300)], LABELS_SCHEMA
    )
    scores = collect_by_id(
        with_quality(docs, fit_quality_model(docs, labels, max_examples=250)),
        "quality_score",
    )
    assert [seed for seed in range(300, 401) if scores[seed] < 0.7] == list(
        range(300, 401, 4)
    )
    refit_model = fit_quality_model(docs.repartition(5), labels, max_examples=250)
    assert collect_by_id(
        with_quality(docs, refit_model), "quality_score"
    ) == pytest.approx(scores)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, label, low, high):
    docs = documents(spark, [generate_text(seed) for seed in range(30)])
    model = fit_quality_model(
        docs,
        make_dataframe(spark, [(seed, label) for seed in range(20)], LABELS_SCHEMA),
    )
    assert all(
        low <= score <= high
        for score in collect_by_id(with_quality(docs, model), "quality_score").values()
    )
