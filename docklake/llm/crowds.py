"""Prune similarity tree nodes that are oversized because their documents share a template.

Pages built from one template are too similar for the tree to split, yet mostly too different to match. Comparing
all pairs would be quadratic. However, a shingle found in no other cluster adds to every union and to no intersection,
so counting these exclusive (``own``) shingles gives an upper bound on Jaccard similarity in linear time. At a
threshold t, two documents from different clusters match only if

    t * (own(a) + own(b)) <= (1 - t) * min(shared(a), shared(b)).

The bound is exact, so pruning adds no false negatives. A member row has a ``group`` (its node), an ``id``, a
``weight`` and a ``clan`` (its cluster). Members of the same cluster need not be compared with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.scratch import CheckpointFn
from docklake.operators.skew import balanced_join, lookup_join


def find_oversized_nodes(members: DataFrame, max_documents: int) -> DataFrame:
    """Return the nodes with over ``max_documents`` documents outside their largest cluster, flagged ``is_crowd``."""
    cluster_sizes = members.groupBy("group", "clan").count()
    nodes = cluster_sizes.groupBy("group").agg(
        (F.sum("count") - F.max("count") > max_documents).alias("is_crowd")
    )
    return nodes.filter("is_crowd")


def find_candidate_matches(members: DataFrame, oversized_nodes: DataFrame) -> DataFrame:
    """Return one or two candidates to compare first for each document in an oversized node, with their ids in ``group``.

    A document that matches any other on the template alone also matches the node's shortest document. A true
    duplicate also shares its rare shingles, and therefore its smallest node. Matching these candidates first leaves
    few documents that pass the similarity bound.
    """
    node_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min_by("id", F.struct("weight", "id")).alias("shortest"),
    )
    memberships = balanced_join(
        members,
        node_stats.join(oversized_nodes, "group", "left"),
        ["group"],
        dealt_by=F.xxhash64("id"),
    )
    candidate_ids = F.array(
        F.mode(F.when(F.col("is_crowd"), F.col("shortest")), deterministic=True),
        F.min_by("shortest", F.struct("size", "group")),
    )
    candidates = (
        memberships.filter("shortest != id")
        .groupBy("id")
        .agg(
            F.bool_or("is_crowd").alias("is_crowd"),
            candidate_ids.alias("partners"),
            F.max("weight").alias("weight"),
        )
    )
    return candidates.filter("is_crowd").select(
        F.explode(F.array_distinct("partners")).alias("group"), "id", "weight"
    )


def count_shingle_overlaps(shingle_sets: DataFrame) -> DataFrame:
    """Count, per ``id``, the shingles ``shared`` with other clusters and those exclusive to its cluster (``own``).

    ``shingle_sets`` has the ``id``, ``clan``, ``checksum``, ``size`` and ``shingles`` of each text, and is read several
    times. Ids with no shared shingles are omitted. An id with several texts gets their maximum ``shared`` and
    minimum ``own``.
    """
    occurrences = shingle_sets.select(
        "id", "clan", "checksum", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("clan") < F.max("clan")).alias("is_shared")
    )
    shared = lookup_join(
        occurrences,
        shingle_flags.filter("is_shared").select("shingle"),
        ["shingle"],
        "left_semi",
    )
    per_text = shared.groupBy("id", "checksum", "size").count()
    return per_text.groupBy("id").agg(
        F.expr("max(count) AS shared"), F.expr("greatest(min(size - count), 0) AS own")
    )


def prune_members(
    members: DataFrame,
    overlap_counts: DataFrame,
    min_percent: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Keep the members that could match the member of their node with the fewest exclusive shingles.

    In a matching pair, at least one document has at most half the exclusive shingles that the bound allows the pair.
    Members above that limit need not be compared with each other, so those outside the node's largest cluster are
    merged into one cluster that takes the node's id.
    """
    with_overlap = checkpoint(members.join(overlap_counts, "id"))
    cluster_stats = with_overlap.groupBy("group", "clan").agg(
        F.count("*").alias("size"), F.min("own").alias("own")
    )
    node_stats = cluster_stats.groupBy("group").agg(
        F.min("own").alias("fewest_own"),
        F.max_by("clan", F.struct("size", "clan")).alias("main_clan"),
    )
    bound = (100 - min_percent) * F.col("shared")
    exclusive_count = F.col("own")
    should_merge = (min_percent * 2 * exclusive_count > bound) & (
        F.col("clan") != F.col("main_clan")
    )
    return (
        balanced_join(with_overlap, node_stats, ["group"], dealt_by=F.xxhash64("id"))
        .filter(min_percent * (exclusive_count + F.col("fewest_own")) <= bound)
        .withColumn(
            "clan", F.when(should_merge, F.col("group")).otherwise(F.col("clan"))
        )
        .select(members.columns)
    )
