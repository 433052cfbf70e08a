"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021. A *token* is the 64-bit hash of a
shingle. Identical token sets collapse into one *node*, and every later step only prunes pairs that can't be similar:

1. Sets with too many tokens that occur in no other set can't reach the threshold and are filtered out.
2. The rest are partitioned into bounded-size *groups* of similar sets, and each group stores its token union.
3. The sparse token-group matrix yields the candidate pairs: groups that share a rare token.
4. To verify a pair, each set of one group is used as a query. Its overlap with the other group's union is an upper
   bound for its overlap with any member, so only queries that pass this bound are compared with the members.

Verification returns a spanning forest and link counts instead of individual links, so a large cluster of
near-duplicates is never expanded into pairs. Counting its links still requires comparing every pair of its groups.
Deduplication needs no counts, so it skips comparisons within a cluster that is already known to be connected.

In the intermediate tables, ``family`` is the cluster ID and ``is_crowd`` marks a large cluster known to be connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.set_groups import SetGroup, find_component_roots, find_similar_pairs
from tillroll.llm.texts import (
    Words,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    sorted_unique,
    apply_text_udf,
    sanitize_text,
)
from tillroll.operators.combine import broadcast_if_small, join_summary
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import (
    materialize,
    drop_scratch_tables,
    materialize_and_clean_up,
)

# Broadcast lookup tables of up to this many rows, so that joining them to the corpus doesn't shuffle the text.
_MAX_BROADCAST_ROWS = 1_000_000
# If no cluster has more partitions than this, comparing them all is cheaper than first finding connected clusters.
_SMALL_CLUSTER_PARTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their ``shingle_words``-word shingle sets reach a Jaccard similarity of ``min_percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words forms a single shingle.
    ``group_sets`` and ``group_tokens`` are approximate limits on the size of a group and don't affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    group_sets: int = 1024
    group_tokens: int = 2**18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, distinct shingle count ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. ``n_links`` counts the other rows it
    is directly linked to, including exact duplicates. Null texts and texts without words have no links.
    """
    output_columns = ["doc_id", "n_shingles", "component_id", "n_links"]
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: _assign_components(docs, similarity, _find_all_links).select(
            output_columns
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component. Rows without words are all kept."""

    def find_duplicate_keys() -> DataFrame:
        linked = _assign_components(docs, similarity, _find_spanning_links).filter(
            F.col("n_links") > 0
        )
        by_key = linked.groupBy("row_key").agg(
            F.max("is_first").alias("is_first"), F.count("*").alias("repeats")
        )
        return by_key.filter(~F.col("is_first") | (F.col("repeats") > 1)).select(
            "row_key", "is_first"
        )

    duplicate_keys = materialize_and_clean_up(docs.sparkSession, find_duplicate_keys)
    rows = docs.select(_row_key(), F.struct("*").alias("doc"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys, _MAX_BROADCAST_ROWS), "row_key", "left_anti"
    )
    if not (repeated_first_keys := duplicate_keys.filter("is_first")).isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_first_keys, _MAX_BROADCAST_ROWS),
            "row_key",
            "left_semi",
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["row_key"]))
    return deduplicated.select("doc.*")


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Assign each row to a component. ``n_links`` counts its exact duplicates plus the matches from ``find_links``."""
    texts = docs.select("doc_id", "text", _row_key())
    rows = materialize(
        _with_shingle_sets(texts, similarity, share=0).select(
            "doc_id", "row_key", "fingerprint", "size"
        )
    )
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias(
        "first"
    )
    sets = (
        rows.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(first_row, F.count("*").alias("copies"))
    )
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))

    forest = find_links(
        _sort_tokens_by_frequency(
            texts, _filter_candidates(texts, sets, similarity), similarity
        ),
        similarity,
    )
    link_counts = forest.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked = materialize(
        sets.join(_compute_components(forest), "node").join(link_counts, "node")
    )
    representatives = join_summary(
        linked,
        linked.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    labelled_sets = sets.join(
        representatives.select("node", "leader", "partners"), "node", "left"
    ).drop("size")
    representative = F.coalesce("leader", "first")
    return rows.join(labelled_sets, "fingerprint", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(representative["doc_id"], "doc_id").alias("component_id"),
        F.coalesce(
            F.col("copies") - 1 + F.coalesce("partners", F.lit(0)), F.lit(0)
        ).alias("n_links"),
        "row_key",
        (representative["row_key"] == F.col("row_key")).alias("is_first"),
    )


def _row_key() -> Column:
    return F.unhex(
        F.md5(
            F.concat_ws(":", F.col("doc_id").cast("string"), F.lit(""), sanitize_text())
        )
    ).alias("row_key")


def _with_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, share: float
) -> DataFrame:
    """Add each set's ``fingerprint``, ``size`` and the ``tokens`` in the lowest ``share`` of the hash range."""
    compute_shingles = partial(
        _compute_shingle_sets, width=similarity.shingle_words, share=share
    )
    shingle_set = apply_text_udf(
        texts.sparkSession,
        "fingerprint binary, size long, tokens array<long>",
        compute_shingles,
    )
    return texts.withColumn("set", shingle_set).select("*", "set.*").drop("set", "text")


def _compute_shingle_sets(texts: pa.Array, width: int, share: float) -> pa.Array:
    hashes, offsets = Words.of(pc.ascii_lower(texts)).shingles(width)
    sets = [sorted_unique(tokens) for tokens in np.split(hashes, offsets[1:-1])]
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    sampled_indices = np.flatnonzero(tokens >> np.uint64(48) < share * 2**16)
    columns = {
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "size": sizes,
        "tokens": to_list_array(
            tokens[sampled_indices].view(np.int64),
            np.searchsorted(sampled_indices, lengths_to_offsets(sizes)),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _min_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of tokens that a set of the row's ``size`` must share with any similar set."""
    return F.ceil(F.col("size") * similarity.min_percent / 100)


def _filter_candidates(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out sets that provably have too many unique tokens to match any other set.

    Pruning a set takes only slightly more unique tokens than the fraction allowed to differ, so only a hash range of
    twice that fraction is shuffled. Sets that this sample can't rule out remain candidates.
    """
    shingled = _with_shingle_sets(
        texts, similarity, share=2 * (101 - similarity.min_percent) / 100
    )
    set_hash = F.xxhash64("fingerprint").alias("owner")
    by_token = shingled.select(set_hash, F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    with_counts = (
        sets.select("*", set_hash)
        .join(unique_tokens.groupBy("owner").count(), "owner", "left")
        .fillna(0, "count")
    )
    candidates = with_counts.filter(
        F.col("size") - F.col("count") >= _min_overlap(similarity)
    )
    return candidates.select("first.row_key", "node", "copies")


def _sort_tokens_by_frequency(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's shared ``tokens``, rarest first, and its cluster ID (``family``).

    The cluster ID is the smallest token whose frequency is close to the set's median. This excludes both a document's
    own edits and boilerplate shared by many texts, so near-duplicates get the same ID.
    """
    candidate_texts = texts.join(
        broadcast_if_small(candidates, _MAX_BROADCAST_ROWS), "row_key"
    )
    sets = materialize(
        _with_shingle_sets(candidate_texts, similarity, share=1).select(
            "node", "size", "copies", "tokens"
        )
    )
    postings = sets.select("node", F.explode("tokens").alias("token"))
    shared_postings = join_summary(
        postings, postings.groupBy("token").count().filter("count > 1"), "token"
    )
    ranked = shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_set(F.struct("count", "token"))).alias("ranked")
    )
    ranked = ranked.join(sets.drop("tokens").distinct(), "node").filter(
        F.size("ranked") >= _min_overlap(similarity)
    )

    median_count = F.col("ranked")[(F.size("ranked") / 2).cast("int")]["count"]
    cluster_id = F.array_min(
        F.filter(
            "ranked",
            lambda token: token["count"].between(median_count / 2, median_count * 2),
        )["token"]
    )
    columns = {
        "tokens": F.col("ranked.token"),
        "shared": F.size("ranked"),
        "family": cluster_id,
        "is_crowd": F.lit(False),
    }
    result = materialize(ranked.withColumns(columns).drop("ranked"))
    drop_scratch_tables(sets)
    return result


def _find_all_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the spanning forests of all group comparisons, counting every link once."""
    groups = _build_groups(_assign_partitions(sets, similarity), similarity)
    drop_scratch_tables(sets)
    return _meet(groups, _find_candidate_pairs(groups, groups), similarity)


def _find_spanning_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return forests with the same components as ``_find_all_links``, avoiding quadratic work in connected clusters.

    First, the partitions of each large cluster are compared along a binary tree, and the tree roots are compared with
    each other. Each resulting component that is too large for one group becomes a cluster marked ``is_crowd``. The full
    search that follows skips only the comparisons within such a cluster, since they can't connect anything new.
    """
    if (
        _find_oversized_clusters(sets, similarity)
        .filter(F.col("parts") > _SMALL_CLUSTER_PARTS)
        .isEmpty()
    ):
        return _find_all_links(sets, similarity)
    partitions = _build_groups(
        _assign_partitions(sets, similarity).filter("parts > 1"), similarity
    )
    roots = partitions.filter("part = 0")
    children = partitions.filter("part > 0").selectExpr(
        "family", "part div 2 AS part", "group AS guest"
    )
    tree_edges = children.join(
        partitions.select("family", "part", "group"), ["family", "part"]
    ).select("guest", "group")
    initial_forest = _meet(
        partitions, tree_edges.union(_find_candidate_pairs(roots, roots)), similarity
    )
    drop_scratch_tables(partitions)

    groups = _build_groups(
        _assign_partitions(
            _reassign_large_components(
                sets, _compute_components(initial_forest), similarity
            ),
            similarity,
        ),
        similarity,
    )
    drop_scratch_tables(sets)
    pairs = _find_candidate_pairs(groups.filter("NOT is_crowd"), groups).union(
        _find_cross_cluster_pairs(groups.filter("is_crowd"))
    )
    return initial_forest.union(_meet(groups, pairs, similarity))


def _compute_components(forest: DataFrame) -> DataFrame:
    edges = forest.select(
        F.least("node", "root").alias("low"), F.greatest("node", "root").alias("high")
    )
    return connected_components(edges.filter(F.col("low") < F.col("high")).distinct())


def _reassign_large_components(
    sets: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Move each component that is too large for one group into its own cluster, marked ``is_crowd``."""
    connected = sets.select("node", "shared").join(
        components.withColumnRenamed("component", "family"), "node"
    )
    reassignments = join_summary(
        connected, _find_oversized_clusters(connected, similarity), "family"
    ).selectExpr("node", "family AS crowd")
    joined = sets.join(
        broadcast_if_small(reassignments, _MAX_BROADCAST_ROWS), "node", "left"
    )
    return joined.withColumns(
        {
            "family": F.coalesce("crowd", "family"),
            "is_crowd": F.col("crowd").isNotNull(),
        }
    )


def _find_oversized_clusters(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the clusters that are too large for one group, with the number of partitions (``parts``) each needs."""
    load_factor = F.greatest(
        F.count("*") / similarity.group_sets, F.sum("shared") / similarity.group_tokens
    )
    return (
        sets.groupBy("family")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter("parts > 1")
    )


def _assign_partitions(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the partition count of each set's cluster (``parts``) and the set's hash partition (``part``)."""
    with_counts = sets.join(
        broadcast_if_small(
            _find_oversized_clusters(sets, similarity), _MAX_BROADCAST_ROWS
        ),
        "family",
        "left",
    )
    return with_counts.fillna(1, "parts").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )


def _build_groups(
    partitioned_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one group per cluster partition, with its ``members``, their token ``union`` and their ``rare`` tokens.

    This is prefix filtering: the first token that two similar sets share must occur while at least the minimum overlap
    remains in both. The tokens up to that position are a set's rare tokens.
    """
    groups = partitioned_sets.groupBy("family", "is_crowd", "part").agg(
        F.min("node").alias("group"),
        F.collect_list(F.struct("node", "size", "copies", "tokens")).alias("members"),
    )

    def get_prefix_tokens(member: Column) -> Column:
        slack = F.size(member["tokens"]) - F.ceil(
            member["size"] * similarity.min_percent / 100
        )
        return F.slice(member["tokens"], 1, slack.cast("int") + 1)

    token_union = F.sort_array(F.array_distinct(F.flatten("members.tokens"))).alias(
        "union"
    )
    rare_tokens = F.array_distinct(
        F.flatten(F.transform("members", get_prefix_tokens))
    ).alias("rare")
    return materialize(
        groups.select("*", token_union, rare_tokens, F.size("members").alias("sets"))
    )


def _find_candidate_pairs(
    query_groups: DataFrame, target_groups: DataFrame
) -> DataFrame:
    """Pair each query group (``guest``) with each higher-ranked target ``group`` that shares a rare token with it.

    Groups are ranked by ``is_crowd``, then number of sets, then ID.
    """
    posting_columns = [
        F.explode("rare").alias("token"),
        F.struct("is_crowd", "sets", "group").alias("rank"),
    ]
    matrix = target_groups.select(*posting_columns).toDF("token", "host")
    matches = (
        query_groups.select(*posting_columns)
        .toDF("token", "guest")
        .join(matrix.hint("merge"), "token")
    )
    return (
        matches.filter("guest < host")
        .select("guest.group", "host.group")
        .toDF("guest", "group")
        .distinct()
    )


def _find_cross_cluster_pairs(groups: DataFrame) -> DataFrame:
    """Pair groups from different clusters that share a rare token, with no intermediate same-cluster group pairs."""
    matrix = groups.select(F.explode("rare").alias("token"), "family", "group")
    cluster_matches = join_summary(
        matrix.toDF("token", "own", "guest"),
        matrix.select("token", "family").distinct(),
        "token",
    )
    group_matches = cluster_matches.filter("own < family").join(
        matrix.hint("merge"), ["token", "family"]
    )
    return group_matches.select("guest", "group").distinct()


def _meet(
    groups: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the group ``pairs``, and each group with itself unless ``is_crowd``, and return the spanning forests."""
    query_groups = groups.select(
        F.col("group").alias("guest"), F.col("members").alias("queries")
    )
    target_groups = groups.select("group", "members", "union")
    joined_pairs = pairs.join(query_groups.hint("merge"), "guest").join(
        target_groups.hint("merge"), "group"
    )
    self_pairs = groups.filter("sets > 1 AND NOT is_crowd").select("members", "union")
    comparisons = joined_pairs.select("members", "union", "queries").unionByName(
        self_pairs, allowMissingColumns=True
    )
    verify_pairs = partial(_verify_group_pairs, min_percent=similarity.min_percent)
    return materialize(
        map_batches(comparisons, "node long, root long, partners long", verify_pairs)
    )


def _verify_group_pairs(meetings: pa.RecordBatch, min_percent: int) -> Iterator[dict]:
    """For each group pair, yield every linked ``node``, its local component ``root`` and its matching row count."""
    results = [np.zeros((0, 3), np.int64)]
    for members, token_union, query_members in zip(*meetings.columns):
        group = SetGroup.of(members.values)
        queries = SetGroup.of(query_members.values) if query_members.is_valid else group
        links = find_similar_pairs(
            queries, group, token_union.values.to_numpy(), min_percent
        )
        if queries is group:
            np.fill_diagonal(links, False)
        link_counts = [links @ group.copies, queries.copies @ links]
        if queries is group:
            np.fill_diagonal(links, link_counts[0] > 0)
        sides = [queries] if queries is group else [queries, group]
        for side, roots, counts in zip(sides, find_component_roots(links), link_counts):
            results.append(
                np.column_stack([side.nodes, queries.nodes[roots], counts])[roots >= 0]
            )
    yield dict(zip(("node", "root", "partners"), np.concatenate(results).T))
