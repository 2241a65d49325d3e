"""Prepare a text corpus step by step. Each command reads Parquet tables and writes a new one."""

import json
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from docklake.llm import mixing, stored_models
from docklake.llm.embedding_dedup import group_similar_embeddings
from docklake.llm.language_id import fit_languages, with_language
from docklake.llm.licenses import build_license_index, with_licenses
from docklake.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from docklake.llm.packing import PackingConfig, pack_documents, build_training_sequences
from docklake.llm.quality_classifier import fit_quality_model, with_quality
from docklake.llm.repetition import with_repetition
from docklake.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from docklake.llm.toxicity import fit_toxicity_model, with_toxicity
from docklake.options import add_options, get_command_metadata
from docklake.session import build_session

_OPTIONS = {
    "documents": {"help": "Parquet table with doc_id and text"},
    "labels": {"help": "Parquet table with doc_id, and quality or toxic as 0 or 1"},
    "embeddings": {"help": "Parquet table with vec_id, embedding and label"},
    "output": {"help": "folder to write to, which must not exist yet"},
    "quality_model": {"help": "folder that train-quality wrote"},
    "toxicity_model": {"help": "folder that train-toxicity wrote"},
    "language_model": {"help": "folder that train-languages wrote"},
    "keep": {
        "help": 'SQL condition on the rows to write, such as "toxicity < 0.5"; all by default'
    },
    "min_percent": {
        "type": int,
        "help": "how much of their shingles near copies share; %(default)s by default",
    },
    "crowd_documents": {
        "type": int,
        "help": "thin out groups of more half-alike pages than this; try 2000",
    },
    "min_cosine": {
        "type": float,
        "help": "cosine from which vectors are linked; %(default)s by default",
    },
    "passage_words": {
        "type": int,
        "help": "length from which a repeated passage is cut; %(default)s by default",
    },
    "weights": {
        "type": json.loads,
        "help": 'by source, such as {"books": 3, "web": 1}; others are left out',
    },
    "total_words": {
        "type": int,
        "help": "size of the mix; that of the corpus by default",
    },
    "seed": {"type": int, "help": "another seed gives another mix"},
    "tokenizer": {"help": "JSON file for the tokenizers library"},
    "end_id": {"type": int, "help": "token id that ends each document"},
    "capacity": {"type": int, "help": "tokens per sequence; %(default)s by default"},
}


def train_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train and save a document quality classifier."""
    model = fit_quality_model(spark.read.parquet(documents), spark.read.parquet(labels))
    stored_models.save_quality_model(spark, model, output)


def train_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train and save a lexicon-based toxicity model."""
    model = fit_toxicity_model(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    stored_models.save_toxicity_model(spark, model, output)


def train_languages(spark: SparkSession, documents: str, output: str) -> None:
    """Train and save a language identification model, using the lang column as the label."""
    stored_models.save_languages(
        spark, fit_languages(spark.read.parquet(documents)), output
    )


def annotate(
    spark: SparkSession,
    documents: str,
    output: str,
    quality_model: str | None = None,
    toxicity_model: str | None = None,
    language_model: str | None = None,
    keep: str = "true",
) -> None:
    """Annotate each document with licences, repetition metrics and scores from the given models."""
    docs = spark.read.parquet(documents)
    annotated = docs
    for model_path, load_model, add_scores in (
        (quality_model, stored_models.load_quality_model, with_quality),
        (toxicity_model, stored_models.load_toxicity_model, with_toxicity),
        (language_model, stored_models.load_languages, with_language),
    ):
        if model_path:
            annotated = add_scores(annotated, load_model(spark, model_path))
    # Operators count words differently. Repetition runs last, so n_words is the whitespace-delimited count.
    with_repetition(with_licenses(annotated, build_license_index(docs))).filter(
        keep
    ).write.parquet(output)


def drop_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    min_percent: int = NearDedupConfig.min_percent,
    crowd_documents: int | None = None,
) -> None:
    """Drop exact and near duplicates, keeping the lowest id in each group."""
    config = NearDedupConfig(min_percent=min_percent, crowd_documents=crowd_documents)
    drop_near_duplicates(spark.read.parquet(documents), config).write.parquet(output)


def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, min_cosine: float = 0.93
) -> None:
    """Group near-duplicate embeddings and flag the one to keep in each group."""
    group_similar_embeddings(spark.read.parquet(embeddings), min_cosine).write.parquet(
        output
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    passage_words: int = SubstringDedupConfig.passage_words,
) -> None:
    """Remove duplicate lines and passages after their first occurrence, and record the removed spans."""
    remove_repeats(
        spark.read.parquet(documents), SubstringDedupConfig(passage_words=passage_words)
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: dict[str, float],
    total_words: int | None = None,
    seed: int = 0,
) -> None:
    """Sample documents to match the source weights, and write them in shuffled shards."""
    docs = spark.read.parquet(documents)
    corpus_stats = mixing.compute_corpus_stats(docs)
    if unknown_sources := sorted(weights.keys() - corpus_stats.words.keys()):
        raise ValueError(f"no document has the source {', '.join(unknown_sources)}")
    mixing.apply_mix(
        docs, mixing.plan_mix(corpus_stats, weights, total_words, seed=seed)
    ).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    end_id: int,
    capacity: int = PackingConfig.capacity,
) -> None:
    """Tokenize the documents and write one row per training sequence."""
    segments = pack_documents(
        spark.read.parquet(documents), tokenizer, end_id, PackingConfig(capacity)
    )
    build_training_sequences(segments).write.parquet(output)


COMMANDS = (
    train_quality,
    train_toxicity,
    train_languages,
    annotate,
    drop_copies,
    group_embeddings,
    cut_repeats,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for an invalid path, column or value."""
    parser = ArgumentParser(prog="python -m docklake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(**get_command_metadata(command))
        subparser.set_defaults(command=command)
        add_options(subparser, command, _OPTIONS)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    try:
        command(build_session(), **options)
    except (AnalysisException, ValueError) as error:
        print(f"docklake.llm: {error}", file=sys.stderr)
        return 1
    return 0
