"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree partitions documents by their MinHash values, so two documents take the same branch with a probability
equal to their Jaccard similarity. A node is split until it is small, or until its documents are too similar for
further splits to separate them. Its documents are then compared pairwise on their full shingle sets. Enough
independent trees are built for a pair at the similarity threshold to share a leaf with the target probability.

Duplicate clusters are processed in linear time. Identical shingle sets are deduplicated before building the trees.
Each document is also first compared with the most frequent representative of its nodes. These matches form
connected components, within which no further comparisons are needed. Nodes that are oversized because of a common
template can be pruned first, using the exact bound in :mod:`docklake.llm.crowds`.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import (
    RollingHash,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    concat_ranges,
    flag_run_starts,
    mix64,
    sum_per_row,
)
from docklake.llm.crowds import (
    find_oversized_nodes,
    find_candidate_matches,
    count_shingle_overlaps,
    prune_members,
)
from docklake.llm.graph import (
    connected_components,
    local_connected_components,
    with_canonical_ids,
)
from docklake.llm.scratch import CheckpointFn, working_tables
from docklake.llm.text import TokenizedTexts, with_text_columns
from docklake.llm.tiles import (
    TILE_COLUMNS,
    assign_tiles,
    build_pair_mask,
    split_tile_sides,
)
from docklake.operators.skew import balanced_join
from docklake.sources.storage import materialise

# Number of splits in each tree before node sizes are first counted. Shallower nodes are skewed by common phrases.
_TRUNK_DEPTH = 2
# Number of MinHash positions used to split a large node. Each document goes to one child per position.
_BRANCHING_FACTOR = 2
# Number of MinHash values available for splitting large nodes, generated independently for each tree. One bit of
# each is also used to estimate the similarity of a node's documents.
_SPARE_TOKENS = 32
# The MinHash values are exhausted by this depth, so a node becomes a leaf regardless of its size.
_MAX_DEPTH = 32
# Per-document overhead added to the shingle count, which limits the number of short documents in a tile.
_DOCUMENT_WEIGHT = 200
_MAX_MATRIX_CELLS = 1 << 22
_LEAF_MEMBERS_SCHEMA = "group bigint, id bigint, host boolean, weight bigint"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles, after ASCII lowercasing, have a Jaccard
    similarity of at least ``min_percent`` percent. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. A node is a leaf if it has at most ``leaf_documents``
    documents outside its largest component. A single task splits a node of up to ``task_documents`` documents, or
    compares two blocks of about ``block_shingles`` shingles each.

    If many pages in the corpus share a template, set ``crowd_documents`` to a few thousand. Larger nodes are then
    pruned without losing any matches, at the cost of shuffling their shingles instead of comparing all their pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    recall: float = 0.9999
    leaf_documents: int = 250
    task_documents: int = 50_000
    block_shingles: int = 250_000
    seed: int = 0
    crowd_documents: int | None = None

    def __post_init__(self) -> None:
        if not (
            100 / _BRANCHING_FACTOR < self.min_percent < 100 and 0 < self.recall < 1
        ):
            raise ValueError(
                "min_percent must lie between 50 and 100, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall, regardless of tree depth."""
        similarity = self.min_percent / 100
        # Below the trunk, the nodes shared by a pair form a branching process with two trials per node. The success
        # probability depends on how many of the tree's spare MinHash values the pair has in common.
        extinction_prob = 0.0
        for matches in range(_SPARE_TOKENS + 1):
            mismatches = _SPARE_TOKENS - matches
            probability = (
                math.comb(_SPARE_TOKENS, matches)
                * similarity**matches
                * (1 - similarity) ** mismatches
            )
            extinction_prob += (
                probability * (mismatches / max(matches, mismatches)) ** 2
            )
        return math.ceil(
            math.log(1 - self.recall)
            / math.log(1 - similarity**_TRUNK_DEPTH * (1 - extinction_prob))
        )


def near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the lowest id in the connected component, and that document is kept. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words have no shingles and never match.
    Rows with a null id also never match; they are kept and have a null component. Rows that share an id are treated
    as one document, which can match on any of its texts. Full texts are compared using 64-bit shingle hashes. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    schema = "n_shingles bigint, digest array<bigint>, tokens array<int>, sketch int"
    with working_tables(docs.sparkSession) as checkpoint:
        signatures = checkpoint(
            with_text_columns(
                texts, schema, lambda batch: _compute_signatures(batch, rule)
            ).drop("text")
        )
        eligible_docs = checkpoint(
            with_canonical_ids(
                signatures.filter("id IS NOT NULL AND n_shingles > 0")
            ).drop("digest")
        )
        near_duplicate_edges = _find_chosen_path_edges(
            eligible_docs.filter("id = original"), texts, rule, checkpoint
        )
        components = connected_components(
            near_duplicate_edges.union(eligible_docs.select("id", "original")),
            checkpoint,
        )
        return materialise(
            signatures.join(components, "id", "left").selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all columns. Repeated rows are deduplicated."""
    duplicate_ids = (
        near_duplicate_groups(docs, rule).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _find_chosen_path_edges(
    canonical_docs: DataFrame,
    texts: DataFrame,
    rule: NearDedupConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return verified edges that connect all similar pairs found by the trees."""
    members = checkpoint(_find_shared_trunk_nodes(canonical_docs, rule))
    candidate_ids = members.select("id").distinct()
    # This is the only shuffle of the full corpus text.
    texts = checkpoint(texts.join(candidate_ids, "id", "left_semi").distinct())
    assignments = _assign_representatives(members)
    components = connected_components(
        _match_to_representatives(
            assignments.filter("group IS NOT NULL"),
            assignments,
            texts,
            rule,
            checkpoint,
        ),
        checkpoint,
    )
    component_members = _with_components(members, components)
    if (
        rule.crowd_documents is not None
        and not (
            oversized_nodes := checkpoint(
                find_oversized_nodes(component_members, rule.crowd_documents)
            )
        ).isEmpty()
    ):
        extra_edges = _match_to_representatives(
            find_candidate_matches(members, oversized_nodes),
            assignments,
            texts,
            rule,
            checkpoint,
        )
        components = connected_components(extra_edges.union(components), checkpoint)
        component_members = _prune_oversized_nodes(
            checkpoint(_with_components(members, components)),
            oversized_nodes,
            texts,
            rule,
            checkpoint,
        )
    component_members = checkpoint(
        component_members.join(canonical_docs.select("id", "sketch"), "id")
    )
    return _confirm(
        _split_into_leaves(component_members, texts, rule, checkpoint), texts, rule
    ).union(components)


def _find_shared_trunk_nodes(
    canonical_docs: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return each document's trunk node (``group``) per tree and its lowest id (``leader``), excluding singletons."""
    path_hashes = [
        F.xxhash64(
            F.lit(tree), F.slice("tokens", tree * _TRUNK_DEPTH + 1, _TRUNK_DEPTH)
        )
        for tree in range(rule.trees)
    ]
    weight = F.col("n_shingles") + _DOCUMENT_WEIGHT
    members = canonical_docs.select(
        F.explode(F.array(*path_hashes)).alias("group"), "id", weight.alias("weight")
    )
    node_id_ranges = members.groupBy("group").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return balanced_join(
        members,
        node_id_ranges.filter("leader < last").drop("last"),
        ["group"],
        dealt_by=F.xxhash64("id"),
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    """Set each document's ``group`` to its most frequent ``leader`` other than itself, or null if there is none."""
    return members.groupBy("id").agg(
        F.mode(F.nullif("leader", "id"), deterministic=True).alias("group"),
        F.max("weight").alias("weight"),
    )


def _match_to_representatives(
    assignments: DataFrame,
    weights: DataFrame,
    texts: DataFrame,
    rule: NearDedupConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Compare each document only with its representative, whose id is in ``group``."""
    candidates = assignments.selectExpr("group", "id", "false AS host", "weight")
    representatives = weights.join(
        assignments.selectExpr("group AS id").distinct(), "id", "left_semi"
    )
    return _confirm(
        checkpoint(
            candidates.union(
                representatives.selectExpr(
                    "id AS group", "id", "true AS host", "weight"
                )
            )
        ),
        texts,
        rule,
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "id", "left").selectExpr(
        "group", "id", "weight", "coalesce(component, id) AS clan"
    )


def _prune_oversized_nodes(
    members: DataFrame,
    oversized_nodes: DataFrame,
    texts: DataFrame,
    rule: NearDedupConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Drop members that cannot match anything in their oversized node. Shingles are counted only for those nodes."""

    def extract_shingles(batch: pa.Array) -> dict:
        shingles, offsets = shingle_sets(batch, rule.shingle_words)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    flagged_members = checkpoint(
        balanced_join(
            members, oversized_nodes, ["group"], dealt_by=F.xxhash64("id"), how="left"
        )
    )
    oversized_members, other_members = (
        flagged_members.filter(condition).drop("is_crowd")
        for condition in ("is_crowd", "is_crowd IS NULL")
    )
    member_texts = texts.join(
        oversized_members.select("id", "clan").distinct(), "id"
    ).withColumn("checksum", F.hash("text"))
    doc_shingles = checkpoint(
        with_text_columns(
            member_texts, "size bigint, shingles array<bigint>", extract_shingles
        ).drop("text")
    )
    return other_members.unionByName(
        prune_members(
            oversized_members,
            count_shingle_overlaps(doc_shingles),
            rule.min_percent,
            checkpoint,
        )
    )


def _split_into_leaves(
    members: DataFrame,
    texts: DataFrame,
    rule: NearDedupConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Split large nodes into leaves, setting ``host`` for members outside each leaf's largest component.

    Nodes too large for one task are split with one shuffle per level. All others are split locally within a task.
    """
    leaves = []
    for depth in range(_MAX_DEPTH + 1):
        level_members = checkpoint(
            balanced_join(
                members,
                _find_multi_component_nodes(members, rule),
                ["group"],
                dealt_by=F.xxhash64("id"),
            )
        )
        is_leaf = F.col("is_leaf") | (depth == _MAX_DEPTH)
        fits_task = F.col("documents") <= rule.task_documents
        leaves.append(
            level_members.filter(is_leaf).selectExpr(
                "group", "id", "clan != main_clan AS host", "weight"
            )
        )
        non_leaf_members = level_members.filter(~is_leaf).select(
            *members.columns, "documents"
        )
        if non_leaf_members.isEmpty():
            break
        if depth == 0:
            non_leaf_members = checkpoint(
                _with_spare_tokens(non_leaf_members, texts, rule)
            )
        subtrees = non_leaf_members.filter(fits_task).groupBy("group")
        leaves.append(
            checkpoint(
                subtrees.applyInArrow(
                    lambda node: _split_node_locally(node, rule), _LEAF_MEMBERS_SCHEMA
                )
            )
        )
        large_node_members = non_leaf_members.filter(~fits_task).drop("documents")
        if large_node_members.isEmpty():
            break
        members = checkpoint(
            large_node_members.withColumn(
                "group", F.explode(F.array(*map(_child, range(_BRANCHING_FACTOR))))
            )
        )
    return reduce(DataFrame.union, leaves)


def _with_spare_tokens(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Add MinHash ``tokens`` and a ``sketch`` to trunk node members, seeded per node and therefore per tree."""

    def compute_node_minhashes(batch: pa.Array, groups: pa.Array) -> dict:
        shingles, offsets = shingle_sets(batch, rule.shingle_words)
        seeds, group_offsets = flatten_list_array(groups)
        text_indices = offsets_to_row_indices(group_offsets)
        sizes = np.diff(offsets)[text_indices]
        seeded_shingles = mix64(
            shingles[concat_ranges(offsets[text_indices], sizes)]
            ^ np.repeat(seeds.to_numpy().view(np.uint64), sizes)
        )
        tokens = _compute_minhashes(
            seeded_shingles, lengths_to_offsets(sizes), _SPARE_TOKENS, rule.seed
        )
        token_lists = to_list_array(
            tokens.view(np.int32).ravel(),
            _SPARE_TOKENS * np.arange(len(text_indices) + 1),
        )
        return {
            "tokens": to_list_array(token_lists, group_offsets),
            "sketch": to_list_array(_pack_bit_sketches(tokens), group_offsets),
        }

    membership = F.struct(*members.drop("id", "sketch").columns)
    doc_memberships = (
        members.groupBy("id")
        .agg(F.collect_set(membership).alias("seat"))
        .join(texts, "id")
    )
    signatures = with_text_columns(
        doc_memberships,
        "tokens array<array<int>>, sketch array<int>",
        compute_node_minhashes,
        also=["seat.group"],
    )
    return signatures.selectExpr(
        "id", "inline(arrays_zip(seat, tokens, sketch))"
    ).select("id", "seat.*", "tokens", "sketch")


def _split_node_locally(node: pa.Table, rule: NearDedupConfig) -> pa.Table:
    """Split a node into leaves within one task, using the same criteria as :func:`_find_multi_component_nodes`."""
    node = node.sort_by("id")
    components = node["clan"].to_numpy()
    sketches = node["sketch"].to_numpy()
    tokens = flatten_list_array(node["tokens"])[0].to_numpy().reshape(len(node), -1)
    rng = np.random.default_rng(abs(node["group"][0].as_py()))
    leaves = [np.zeros((3, 0), np.int64)]

    def split_recursively(rows: np.ndarray, depth: int) -> None:
        component_ids, first_indices, sizes = np.unique(
            components[rows], return_index=True, return_counts=True
        )
        if (n_components := len(component_ids)) == 1:
            return
        signs = (
            2 * (sketches[rows[first_indices], None] >> np.arange(_SPARE_TOKENS) & 1)
            - 1
        )
        mean_similarity = (np.mean(signs.sum(axis=0) ** 2) - n_components) / (
            n_components * (n_components - 1)
        )
        if (
            len(rows) - sizes.max() <= rule.leaf_documents
            or mean_similarity >= 1 / _BRANCHING_FACTOR
            or depth == _MAX_DEPTH
        ):
            leaves.append(
                [
                    np.full(len(rows), rng.integers(2**63)),
                    rows,
                    components[rows] != component_ids[sizes.argmax()],
                ]
            )
            return
        for token_index in rng.choice(_SPARE_TOKENS, _BRANCHING_FACTOR, replace=False):
            _, child_indices, child_sizes = np.unique(
                tokens[rows, token_index], return_inverse=True, return_counts=True
            )
            for child in np.flatnonzero(child_sizes > 1):
                split_recursively(rows[child_indices == child], depth + 1)

    split_recursively(np.arange(len(node)), 0)
    leaf_ids, rows, host_flags = np.concatenate(leaves, axis=1)
    members = node.select(["id", "weight"]).take(rows)
    return pa.table(
        {
            "group": leaf_ids,
            "id": members["id"],
            "host": host_flags > 0,
            "weight": members["weight"],
        }
    )


def _child(branch: int) -> Column:
    """Return a document's child node id for a branch. The path so far determines which MinHash value is used."""
    branch_hash = F.xxhash64("group", F.lit(branch))
    token_index = (
        F.pmod(branch_hash, F.lit(_SPARE_TOKENS // _BRANCHING_FACTOR)).cast("int")
        * _BRANCHING_FACTOR
        + branch
    )
    return F.xxhash64(branch_hash, F.get("tokens", token_index))


def _find_multi_component_nodes(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return nodes with more than one component, with their size, largest component and ``is_leaf`` flag."""
    components = members.groupBy("group", "clan").agg(
        F.count("*").alias("size"), F.min("sketch").alias("sketch")
    )
    n_components = F.count("*")
    # With bits mapped to +1 and -1, the mean product of two sketches estimates the Jaccard similarity of their sets.
    sum_of_squares = sum(
        F.pow(F.sum(2 * F.getbit("sketch", F.lit(bit)) - 1), 2)
        for bit in range(_SPARE_TOKENS)
    )
    mean_similarity = F.try_divide(
        sum_of_squares / _SPARE_TOKENS - n_components,
        n_components * (n_components - 1.0),
    )
    is_small = F.sum("size") - F.max("size") <= rule.leaf_documents
    nodes = components.groupBy("group").agg(
        n_components.alias("clans"),
        F.sum("size").alias("documents"),
        F.max_by("clan", F.struct("size", "clan")).alias("main_clan"),
        # At or above this similarity, a node's children contain more pairs than the node itself.
        (is_small | (mean_similarity >= 1 / _BRANCHING_FACTOR)).alias("is_leaf"),
    )
    return nodes.filter("clans > 1").drop("clans")


def _confirm(members: DataFrame, texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Compare each group's ``host`` rows with all its members. Each tile emits at most one edge per document."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        left, right = split_tile_sides(tile)
        shingles, offsets = shingle_sets(
            tile["text"].combine_chunks(), rule.shingle_words
        )
        overlaps = _count_shared_shingles(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        left_matches, right_matches = np.nonzero(
            build_pair_mask(tile, left, right)
            & (overlaps > 0)
            & (100 * overlaps >= rule.min_percent * union_sizes)
        )
        ids = tile["id"].to_numpy()
        component_ids = ids[
            local_connected_components(
                len(ids), left[left_matches], right[right_matches]
            )
        ]
        return pa.table(
            {
                "id": ids[component_ids != ids],
                "lower": component_ids[component_ids != ids],
            }
        )

    tiled_members = assign_tiles(members, rule.block_shingles).join(texts, "id")
    return tiled_members.groupBy(*TILE_COLUMNS).applyInArrow(
        find_tile_edges, "id bigint, lower bigint"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = RollingHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = flag_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_signatures(texts: pa.Array, rule: NearDedupConfig) -> dict:
    """Compute each shingle set's size, 128-bit digest, trunk MinHash values and sketch for trunk node similarity."""
    shingles, offsets = shingle_sets(texts, rule.shingle_words)
    n_trunk_hashes = rule.trees * _TRUNK_DEPTH
    row_offsets = np.arange(len(texts) + 1)
    tokens = _compute_minhashes(
        shingles, offsets, _SPARE_TOKENS + n_trunk_hashes, rule.seed
    )
    digests = np.column_stack(
        [sum_per_row(shingles, offsets), sum_per_row(mix64(shingles), offsets)]
    )
    return {
        "n_shingles": np.diff(offsets),
        "digest": to_list_array(digests.view(np.int64).ravel(), 2 * row_offsets),
        "tokens": to_list_array(
            tokens[:, _SPARE_TOKENS:].ravel().view(np.int32),
            n_trunk_hashes * row_offsets,
        ),
        "sketch": _pack_bit_sketches(tokens[:, :_SPARE_TOKENS]),
    }


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Return one MinHash signature per shingle set, using ``n_hashes`` random permutations."""
    is_nonempty = np.diff(offsets) > 0
    # Multiplying by an odd number permutes the odd numbers modulo 2**32.
    odd_hashes = shingles.astype(np.uint32) | 1
    tokens = np.zeros((len(is_nonempty), n_hashes), np.uint32)
    for column, multiplier in enumerate(
        mix64(np.arange(n_hashes) + seed * n_hashes).astype(np.uint32) | 1
    ):
        tokens[is_nonempty, column] = np.minimum.reduceat(
            odd_hashes * multiplier, offsets[:-1][is_nonempty]
        )
    return tokens


def _pack_bit_sketches(tokens: np.ndarray) -> np.ndarray:
    """Pack one bit of each MinHash value into a single integer per row."""
    return np.packbits(mix64(tokens) & 1 == 1).view(np.int32)


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying binary matrices of bounded size."""
    order = np.argsort(shingles)
    is_first = flag_run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    block_width = max(1, _MAX_MATRIX_CELLS // len(offsets))
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(offsets) - 1, columns[block][-1] - block_start + 1), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
