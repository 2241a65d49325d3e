"""Save and load fitted models as small Parquet tables, so a model can be trained once and score any corpus.

Saving requires a new folder and never overwrites an existing model. A reloaded model produces identical scores.
"""

from dataclasses import astuple

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from docklake.llm.language_id import Automaton
from docklake.llm.quality_classifier import QualityModel
from docklake.llm.toxicity import Context, ToxicityModel

_SCHEMAS = {
    "quality": "ratios binary, weights binary, intercept double, slope double",
    "toxicity": """weights map<string, double>, trust map<string, double>, ordinary array<string>, curve array<double>,
        context struct<window: int, quoted: double, reported: double, addressed: double>""",
    "language": "lang string, length bigint, edges binary",
}


class ModelTypeMismatchError(ValueError):
    """Raised when the stored table does not match the requested model type."""


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a quality model."""
    arrays = (
        values.astype("<f4").tobytes() for values in (model.ratios, model.weights)
    )
    _write(
        spark, "quality", [(*arrays, float(model.intercept), float(model.slope))], path
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model saved by :func:`save_quality_model`."""
    ((ratios, weights, intercept, slope),) = _read_model_rows(spark, "quality", path)
    return QualityModel(
        np.frombuffer(ratios, "<f4"), np.frombuffer(weights, "<f4"), intercept, slope
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a fitted or manually defined toxicity model. The saved lexicon can be inspected with SQL."""
    weights, trust = (
        {term: float(value) for term, value in terms.items()}
        for terms in (model.weights, model.trust)
    )
    window, *factors = astuple(model.context)
    row = (
        weights,
        trust,
        sorted(model.ordinary),
        list(map(float, model.curve)),
        (window, *map(float, factors)),
    )
    _write(spark, "toxicity", [row], path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by :func:`save_toxicity_model`."""
    ((weights, trust, allowlist, coefficients, context),) = _read_model_rows(
        spark, "toxicity", path
    )
    return ToxicityModel(
        weights, trust, frozenset(allowlist), tuple(coefficients), Context(*context)
    )


def save_languages(
    spark: SparkSession, automata: dict[str, Automaton], path: str
) -> None:
    """Save the language identification automata, one row per language."""
    rows = [
        (lang, automaton.length, automaton.edges.astype("<i4").tobytes())
        for lang, automaton in automata.items()
    ]
    _write(spark, "language", rows, path)


def load_languages(spark: SparkSession, path: str) -> dict[str, Automaton]:
    """Load the automata saved by :func:`save_languages`."""
    rows = _read_model_rows(spark, "language", path)
    return {
        lang: Automaton(length, np.frombuffer(edges, "<i4").reshape(3, -1))
        for lang, length, edges in rows
    }


def _write(spark: SparkSession, model_type: str, rows: list[tuple], path: str) -> None:
    spark.createDataFrame(rows, _SCHEMAS[model_type]).repartition(1).write.parquet(path)


def _read_model_rows(spark: SparkSession, model_type: str, path: str) -> list[Row]:
    model_df = spark.read.parquet(path)
    if model_df.columns != StructType.fromDDL(_SCHEMAS[model_type]).names:
        raise ModelTypeMismatchError(f"{path} holds no {model_type} model")
    return model_df.collect()
