"""Run each corpus operator with production settings on the full tables of a data directory and summarize its output."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.llm import mixing
from docklake.llm.embedding_dedup import group_similar_embeddings
from docklake.llm.language_id import fit_languages, with_language
from docklake.llm.license_templates import NAME_TEMPLATES
from docklake.llm.licenses import build_license_index, with_licenses
from docklake.llm.near_dedup import near_duplicate_groups
from docklake.llm.packing import pack_documents
from docklake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality,
)
from docklake.llm.repetition import with_repetition
from docklake.llm.substring_dedup import remove_repeats
from docklake.llm.toxicity import fit_toxicity_model, with_toxicity
from docklake.llm.training import in_fold
from docklake.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")

MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
# Each model is evaluated on a fold excluded from training: (number of folds, held-out fold index).
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (3, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words and ``copies`` sampled from each document for a mix the same size as the corpus."""
    corpus_stats = mixing.compute_corpus_stats(DOCUMENTS.read(spark, data_dir))
    mix_plan = plan_weighted_mix(corpus_stats)
    # Add a zero-count row for every document so that unsampled documents still appear in the result.
    samples = mix_plan.draws.selectExpr(
        "doc_id", "source", "size", "1 AS copies"
    ).union(corpus_stats.documents.selectExpr("doc_id", "source", "size", "0"))
    copy_counts = samples.groupBy("doc_id", "source", "size").agg(
        F.sum("copies").alias("copies")
    )
    return mixing.join_sources(copy_counts, mix_plan.sources).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's duplicate group and its number of near duplicates with the same label."""
    # Infer the schema, since embeddings may be stored in single or double precision.
    return group_similar_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good and whether it meets the quality threshold."""
    docs = DOCUMENTS.read(spark, data_dir)
    scored_docs = with_quality(docs, quality_model(docs, data_dir))
    return _select_predictions(
        scored_docs, F.col("quality_score"), MIN_QUALITY, QUALITY_FOLD
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes both the minimum length and repetition filters."""
    doc_metrics = with_repetition(DOCUMENTS.read(spark, data_dir))
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * dup_5gram_words > {MAX_REPEATED_PERCENT} * n_words"
    return doc_metrics.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "dup_5gram_words AS n_repeat_words",
        f"{fails_base_rules} AS base_failed",
        f"NOT ({fails_base_rules}) AND size(failed_rules) = 0 AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic and whether it is flagged."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(~in_fold(*TOXICITY_FOLD))
    )
    return _select_predictions(
        with_toxicity(docs, model), F.col("toxicity"), MIN_TOXICITY, TOXICITY_FOLD
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and passages removed, along with their positions."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its tokens."""
    return pack_with_checksums(DOCUMENTS.read(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates and whether the document is kept."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document. The base columns cover only the four best-known license names."""
    docs = DOCUMENTS.read(spark, data_dir)
    scanned_docs = with_licenses(docs, build_license_index(docs))
    name_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin(
            [template.text for template in NAME_TEMPLATES]
        ),
    )
    return scanned_docs.withColumn("base", name_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.position) AS first_word",
        "array_max(base.position) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_FOLD)
    predictions = with_language(
        docs, fit_languages(docs.filter(~is_held_out))
    ).withColumn("held_out", is_held_out)
    return predictions.selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "language_score AS score"
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the documents using the labels in ``data_dir``, excluding the held-out fold."""
    return fit_quality_model(
        docs, LABELS.read(docs.sparkSession, data_dir).filter(~in_fold(*QUALITY_FOLD))
    )


def plan_weighted_mix(corpus_stats: mixing.CorpusStats) -> mixing.MixPlan:
    """Plan the source mix using the production weights."""
    return mixing.plan_mix(
        corpus_stats, dict(zip(corpus_stats.sources, cycle(SOURCE_WEIGHTS)))
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add ``ids_crc32``. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _select_predictions(
    scored_docs: DataFrame, score: Column, threshold: float, fold: tuple[int, int]
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
