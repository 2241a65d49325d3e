"""Build packed training sequences from raw documents: filter, deduplicate documents and substrings, mix and pack.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.llm import mixing, queries
from docklake.llm.near_dedup import drop_near_duplicates
from docklake.llm.quality_classifier import with_quality
from docklake.llm.scratch import working_tables
from docklake.llm.substring_dedup import remove_repeats
from docklake.sources.storage import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = with_quality(docs, queries.quality_model(docs, sf_dir))
    return scored.filter(F.col("quality_score") >= queries.MIN_QUALITY).select(
        docs.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages after their first occurrence, and drop documents that become empty."""
    deduplicated = remove_repeats(docs).filter("removed_words = 0 OR text != ''")
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents are repeated with their original id."""
    return mixing.apply_mix(
        docs, queries.plan_weighted_mix(mixing.compute_corpus_stats(docs))
    ).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its token ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is retained in the shared folder."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = queries.DOCUMENTS.read(spark, sf_dir)
    output_path = new_scratch_path(spark, "packed-corpus")
    with working_tables(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
