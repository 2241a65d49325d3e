"""Joins and deduplication for data with skewed keys."""

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.sources.storage import materialise

MAX_HOT_KEYS = 100
ROWS_PER_TASK = 500_000
BUCKET_COLUMN = "_share"
_SKEW_ROW_THRESHOLD = 250
# Salted keys hash to arbitrary partitions, so smaller salt buckets balance the load better.
_SALTS_PER_TASK = 2
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 32
# With four bits set per key, the Bloom filter's false positive rate is about 1 in 200.
_KEYS_PER_WORD, _WORD_BYTES = 4, 16


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table to a smaller lookup table, which is eagerly materialised and measured.

    A lookup within the session's broadcast threshold is broadcast, so the facts are not shuffled.
    Spark would otherwise estimate an aggregate of the raw table to be nearly as large as that table, and
    shuffle the facts before the actual size is known.

    A larger lookup uses :func:`balanced_join`, with the facts salted by source partition id.
    Unlike a row hash, this also distributes exact duplicates.
    """
    lookup = materialise(lookup)
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return balanced_join(facts, lookup.hint("merge"), on, F.spark_partition_id(), how)


def screened(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all facts matching ``lookup`` and a few false positives, without shuffling the facts.

    The keys are broadcast as a Bloom filter of 64-bit words, capped at the session's broadcast threshold: more keys
    only raise the false positive rate. ``lookup`` is read twice, so materialise it first.
    """
    num_words = min(
        lookup.count() // _KEYS_PER_WORD + 1,
        get_broadcast_threshold(facts.sparkSession) // _WORD_BYTES,
    )
    if num_words < 1:
        return facts.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType.simpleString()) for name in on)
    )
    word_index = F.expr(f"pmod(shiftright(_key, 24), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    keys, probes = (
        rows.withColumn("_key", key_hash).withColumn("_word", word_index)
        for rows in (lookup, facts)
    )
    bloom_filter = keys.groupBy("_word").agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    might_match = F.expr(f"(({bitmask}) & ~nvl(_bits, 0L)) = 0")
    return probes.join(F.broadcast(bloom_filter), "_word", "left").select(
        *facts.columns, might_match.alias(flag_col)
    )


def balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    dealt_by: Column,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join with each key salted in proportion to its frequency in ``facts``, which is counted eagerly."""
    return salted_join(
        facts, lookup, on, compute_salt_counts(facts, on, tasks), dealt_by, how, tasks
    )


def estimate_num_partitions(
    rows: DataFrame, fan_out: int = 1, weight: str | None = None
) -> int:
    """Count the rows and return the partitions needed to stay within ``ROWS_PER_TASK`` after ``fan_out`` expansion.

    Spark sizes tasks by compressed bytes, a poor predictor of the memory used by a sort or a hash table.
    If given, the ``weight`` column holds the number of rows that each row represents.
    """
    row_count = (rows.agg(F.sum(weight)).first()[0] or 0) if weight else rows.count()
    min_partitions = math.ceil(row_count * fan_out / ROWS_PER_TASK)
    return (
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def compute_salt_counts(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int | None = None,
    weight: str | None = None,
) -> Column | None:
    """Return each key's salt count based on its frequency, including null keys, or None if no key needs salting.

    A key is hot if it exceeds half the average shuffle partition size. There are at most two hot keys per
    partition regardless of table size, so all of them can be inlined in the expression.
    If given, the ``weight`` column holds the number of rows that each row represents.
    """
    num_partitions = tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_count = F.sum(weight) if weight else F.count("*")
    counts = rows.groupBy(F.xxhash64(*keys).alias("key")).agg(row_count.alias("count"))
    threshold = F.greatest(
        counts.agg(F.sum("count")).scalar() / (2 * num_partitions),
        F.lit(_SKEW_ROW_THRESHOLD),
    )
    hot_keys = (
        counts.select("key", (F.col("count") / threshold).alias("shares"))
        .filter("shares > 1")
        .collect()
    )
    if not hot_keys:
        return None
    entries = ", ".join(
        f"{key}L, {math.ceil(skew_ratio * _SALTS_PER_TASK)}"
        for key, skew_ratio in sorted(hot_keys)
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*keys)), F.lit(1)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salts: Column | None,
    dealt_by: Column,
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join by salting the facts and replicating lookup rows per salt. ``salts`` comes from :func:`compute_salt_counts`.

    ``dealt_by`` is the integer expression that selects each row's salt. It must be deterministic so that a retried
    task assigns the same salts. If ``tasks`` is omitted, Spark chooses the partition count.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"a {how} join would repeat the lookup's unmatched rows once per salt"
        )

    def maybe_repartition(rows: DataFrame, *salt_cols: str) -> DataFrame:
        return rows.repartition(tasks, *on, *salt_cols) if tasks else rows

    if salts is None:
        return maybe_repartition(facts).join(maybe_repartition(lookup), list(on), how)
    salted = facts.withColumn("_salt", F.pmod(dealt_by, salts))
    # Join keys must have the same type on both sides to hash identically.
    typed_lookup = lookup.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType.simpleString()) for key in on}
    )
    replicated = typed_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    # Spark's size estimate ignores the replication, so force a merge join to prevent a broadcast.
    return (
        maybe_repartition(salted, "_salt")
        .join(maybe_repartition(replicated, "_salt").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(rows: DataFrame, key: str, threshold: int) -> dict[object, int]:
    """Return the non-null values of ``key`` with more than ``threshold`` rows, mapped to their counts.

    Only the 100 most frequent are returned. Any key beyond that limit has less than 1% of the rows.
    """
    hot_keys = (
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .filter(F.col("count") > threshold)
    )
    return dict(hot_keys.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS))


def greatest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the other columns from left to right. Nulls sort lowest.

    Uses an aggregate rather than a ranking window, so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("_best"))
        .select(*keys, "_best.*")
    )


def reduce_by_key_bucketed(
    rows: DataFrame,
    group: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    tasks: int | None = None,
    split: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by a high-cardinality key, keeping per-task memory independent of table size.

    The key is every column not in ``aggregations``, whose functions must be able to merge their own partial results,
    like sum or max. Map-side aggregation on such a key holds a whole input split in memory for little reduction, so
    rows are first repartitioned by ``group``, a subset of the key. Only hot groups are pre-aggregated to combine
    duplicates, then split across several ``BUCKET_COLUMN`` values. Grouping the result by ``group`` and
    ``BUCKET_COLUMN`` needs no further shuffle. Disable ``split`` if no group can have many keys.

    Estimating the partition count and detecting hot groups each scan the input. To skip both scans, pass ``sizes``,
    a materialised row ``count`` by ``group`` or by a finer key.
    """
    key_cols = [name for name in rows.columns if name not in aggregations]
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    count_source, weight = (rows, None) if sizes is None else (sizes, "count")
    tasks = tasks or estimate_num_partitions(count_source, weight=weight)
    if tasks == 1:
        return (
            rows.groupBy(*key_cols).agg(*agg_exprs).withColumn(BUCKET_COLUMN, F.lit(0))
        )
    salts = compute_salt_counts(count_source, group, tasks, weight)
    if salts is None:
        return (
            rows.repartition(tasks, *group)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
            .withColumn(BUCKET_COLUMN, F.lit(0))
        )
    preaggregated = rows.filter(salts == 1).unionByName(
        rows.filter(salts > 1).groupBy(*key_cols).agg(*agg_exprs)
    )
    if not split:
        return (
            preaggregated.repartition(tasks, *group)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
            .withColumn(BUCKET_COLUMN, F.lit(0))
        )
    bucketed = preaggregated.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(*key_cols), salts)
    ).repartition(tasks, *group, BUCKET_COLUMN)
    return bucketed.groupBy(*key_cols, BUCKET_COLUMN).agg(*agg_exprs)


def greatest_per_key_bucketed(
    rows: DataFrame,
    group: str,
    within: str,
    tasks: int | None = None,
    split: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`greatest_per_key` via :func:`reduce_by_key_bucketed`, for a full history with few duplicates."""
    value_cols = [name for name in rows.columns if name not in (group, within)]
    packed = rows.select(group, within, F.struct(*value_cols).alias("_best"))
    return reduce_by_key_bucketed(
        packed, [group], {"_best": F.max}, tasks, split, sizes
    ).select(group, within, "_best.*")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the in-memory size, estimated from a full scan, is within the session's broadcast threshold."""
    row_bytes = (
        F.octet_length(F.struct(*rows.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        rows.sparkSession
    )
