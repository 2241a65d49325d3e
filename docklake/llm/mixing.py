"""Weighted source mixing using a multivariate-hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order and repeated over epochs up to the source's target.
That stream is split into blocks, and the block count is the source's quota. The tree recursively bisects the output
shards, dividing the quotas between the halves with a hypergeometric draw. Each shard therefore gets the mix that a
global shuffle of the blocks would produce, while the quotas stay exact. A shard then takes its own range of each
source's permuted blocks and shuffles their documents locally. There is no global sort, and planning moves no text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docklake.llm.text import TokenizedTexts, with_text_columns
from docklake.sources.storage import materialise

Source = str | None
# Weights are configured manually per source, so the source list is small enough to broadcast.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 900_000_000
_LEVELS_PER_PASS = 8
_NODE_SCHEMA = (
    "first_shard bigint, shards bigint, starts array<bigint>, counts array<bigint>"
)


@dataclass(frozen=True)
class CorpusStats:
    """The word count (``size``) per document (``doc_id``, ``source``), plus word and document counts per source."""

    documents: DataFrame
    words: dict[Source, int]
    counts: dict[Source, int]

    @property
    def sources(self) -> list[Source]:
        """The sources sorted by code point, with null last."""
        return sorted(self.words, key=lambda source: (source is None, source))


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for a source mix.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target`` in words. ``draws`` has one row for each
    time a document is sampled: ``doc_id``, ``source``, ``size``, ``epoch``, ``block``, ``shard`` and ``position``
    (the sort key within the shard).
    """

    sources: DataFrame
    draws: DataFrame


def compute_corpus_stats(docs: DataFrame) -> CorpusStats:
    """Compute word counts per document and totals per source.

    A null text has zero words, and a null source is treated as a regular source. Rows with the same id (including
    null) and source count as one document and are sampled together. Other columns are ignored.
    """
    input_df = docs.select("doc_id", F.col("source").cast("string"), "text")
    word_counts = with_text_columns(
        input_df, "size bigint", lambda texts: {"size": TokenizedTexts(texts).counts}
    )
    documents = materialise(
        word_counts.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    totals = (
        documents.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return CorpusStats(
        documents,
        {row[0]: row[1] for row in totals},
        {row[0]: row[2] for row in totals},
    )


def allocate_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. A source without a weight gets a target of zero. If every source
    is capped, the targets sum to less than ``total``.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_sources = sorted(
        filter(weights.get, sizes),
        key=lambda source: (sizes[source] / weights[source], str(source)),
    )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for source in active_sources:
        fraction = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(max_epochs * sizes[source], total * fraction))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(
    corpus: CorpusStats,
    weights: Mapping[Source, float],
    total_words: float | None = None,
    max_epochs: float = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_words`` words (default: the corpus size), in shards of up to ``shard_blocks`` blocks.

    Documents are sampled whole and assigned to the block containing their midpoint, so each source is within half a
    document of its target. Documents with no words are never sampled. The plan depends on the seed, not on row order
    or partitioning. The block size is increased if the block count would approach one billion.
    """
    spark = corpus.documents.sparkSession
    total_words = sum(corpus.words.values()) if total_words is None else total_words
    targets = allocate_source_targets(corpus.words, weights, total_words, max_epochs)
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = [math.ceil(targets[source] / block_words) for source in corpus.sources]
    sources = F.broadcast(
        spark.createDataFrame(_build_source_table(corpus, targets, quotas, seed))
    )

    shard_quotas = allocate_shard_quotas(
        spark, quotas, math.ceil(sum(quotas) / shard_blocks), seed
    )
    blocks = (
        shard_quotas.selectExpr(
            "number", "shard", "explode(sequence(start, start + count - 1)) AS draw"
        )
        .join(sources, "number")
        .selectExpr("number", "shard", "(draw * stride + shift) % quota AS block")
    )
    sampled_docs = (
        _with_midpoint_offsets(corpus.documents, sources, seed)
        .filter("middle < target")
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0, ceil((target - middle) / source_size) - 1))"),
        )
        .withColumn(
            "block",
            F.expr(
                f"least(floor((epoch * source_size + middle) / {block_words}), quota - 1)"
            ),
        )
    )
    position = F.xxhash64("lot", "number", "epoch").alias("position")
    # Force a sort-merge join: Spark underestimates the blocks from the tree's single root row and would broadcast them.
    sharded_docs = sampled_docs.join(blocks.hint("merge"), ["number", "block"])
    draws = sharded_docs.select(
        "doc_id", "source", "size", "epoch", "block", "shard", position
    )
    return MixPlan(sources.select("source", "source_size", "target"), draws)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` once per draw in the plan, partitioned by shard and sorted by position.

    Adds the columns ``epoch``, ``shard`` and ``position``, replacing any existing columns with those names.
    """
    plan_columns = ["epoch", "shard", "position"]
    rows = docs.drop(*plan_columns).alias("rows")
    draws = plan.draws.alias("draws")
    joined = rows.join(
        draws, F.expr("rows.doc_id <=> draws.doc_id AND rows.source <=> draws.source")
    )
    return (
        joined.select("rows.*", *plan_columns)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its metadata in ``sources``. The join key is the source hash, which makes the join null-safe."""
    hashed_sources = sources.withColumn("source_hash", F.xxhash64("source")).drop(
        "source"
    )
    return df.join(hashed_sources, F.xxhash64("source") == F.col("source_hash")).drop(
        "source_hash"
    )


def allocate_shard_quotas(
    spark: SparkSession, quotas: list[int], shards: int, seed: int
) -> DataFrame:
    """Split the quotas across shards whose sizes differ by at most one.

    Each ``shard`` gets ``count`` draws from source ``number``, beginning at ``start``. A node's draws depend only on
    the seed and its position in the tree, so subtrees can be expanded in separate tasks and retries are deterministic.
    """
    total = sum(quotas)

    def split_node(
        first_shard: int,
        num_shards: int,
        starts: np.ndarray,
        counts: np.ndarray,
        levels: int,
    ) -> Iterator[dict]:
        if num_shards <= 1 or levels == 0:
            yield {
                "first_shard": [first_shard],
                "shards": [num_shards],
                "starts": [starts],
                "counts": [counts],
            }
            return
        half = num_shards // 2
        left_size = (
            total * (first_shard + half) // shards - total * first_shard // shards
        )
        left_counts = np.random.default_rng(
            [seed, first_shard, num_shards]
        ).multivariate_hypergeometric(counts, left_size)
        yield from split_node(first_shard, half, starts, left_counts, levels - 1)
        yield from split_node(
            first_shard + half,
            num_shards - half,
            starts + left_counts,
            counts - left_counts,
            levels - 1,
        )

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_shard, num_shards, starts, counts in zip(*batch.columns):
                arrays = starts.values.to_numpy(), counts.values.to_numpy()
                for node in split_node(
                    first_shard.as_py(), num_shards.as_py(), *arrays, _LEVELS_PER_PASS
                ):
                    yield pa.RecordBatch.from_pydict(node, batch.schema)

    root = {
        "first_shard": [0],
        "shards": [shards],
        "starts": [[0] * len(quotas)],
        "counts": [quotas],
    }
    nodes = spark.createDataFrame(pa.table(root), _NODE_SCHEMA)
    for _ in range(0, (max(shards, 1) - 1).bit_length(), _LEVELS_PER_PASS):
        # Nodes are small but expensive to expand, so set the partition count explicitly rather than by data size.
        nodes = nodes.mapInArrow(expand_nodes, _NODE_SCHEMA).repartition(
            min(shards, _partitions(spark)), "first_shard"
        )
    shard_quotas = nodes.selectExpr(
        "first_shard AS shard",
        "posexplode(arrays_zip(starts, counts)) AS (number, share)",
    )
    return shard_quotas.selectExpr(
        "shard", "number", "share.starts AS start", "share.counts AS count"
    ).filter("count > 0")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _build_source_table(
    corpus: CorpusStats, targets: Mapping[Source, float], quotas: list[int], seed: int
) -> pa.Table:
    """Build the source metadata table. A stride coprime to the quota and a shift define each block permutation."""
    sources = corpus.sources
    rng = np.random.default_rng(seed)
    doc_counts = np.array([corpus.counts[source] for source in sources], np.int64)
    moduli = np.maximum(np.array(quotas, np.int64), 1)
    strides = rng.integers(1, moduli + 1)
    while (not_coprime := np.gcd(strides, moduli) > 1).any():
        strides += not_coprime
    return pa.table(
        {
            "number": np.arange(len(sources), dtype=np.int32),
            "source": pa.array(sources, pa.string()),
            "source_size": np.array(
                [corpus.words[source] for source in sources], np.int64
            ),
            "target": np.array([targets[source] for source in sources], np.float64),
            "stripes": 2
            * _partitions(corpus.documents.sparkSession)
            * doc_counts
            // max(doc_counts.sum(), 1)
            + 1,
            "quota": moduli,
            "stride": strides,
            "shift": rng.integers(moduli),
        }
    )


def _with_midpoint_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in its source's stream.

    Each source is split into buckets (``stripe``), two per shuffle partition it would fill, and running totals are
    computed per bucket. Buckets are contiguous ranges of the random order, so their count does not affect the result.
    """
    bucketed_docs = (
        join_sources(documents.filter("size > 0"), sources)
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("stripe", F.expr("floor(lot / pow(2, 64) * stripes)"))
    )
    bucket_sizes = bucketed_docs.groupBy("number", "stripe").agg(
        F.sum("size").alias("words")
    )
    offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("stripe")
    ) - F.col("words")
    running_total = F.sum("size").over(
        Window.partitionBy("number", "stripe").orderBy("lot", "doc_id")
    )
    joined = bucketed_docs.join(
        bucket_sizes.select("number", "stripe", offset.alias("before")),
        ["number", "stripe"],
    )
    return joined.withColumn(
        "middle", F.col("before") + running_total - F.col("size") / 2
    )
