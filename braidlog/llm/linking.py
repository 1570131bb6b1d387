"""Compare sets that share a signature without materializing the candidate pairs.

Thousands of near duplicates of one text share signatures, and their pairs would outnumber the
corpus. Instead, each set is assigned to a bounded-size *chunk* along with its likely matches. Pairs
are only enumerated inside a task, which skips those that are already connected.

1. Within each chunk, compare the sets with each other and with their *anchors* (``home``), the sets
   they were grouped by. This pass is linear and finds nearly all connections.
2. If a signature still spans several components and chunks, the sets outside its largest component
   probe the other chunks, unless set sizes and unshared shingles rule out a match. Every missing
   link has such a set as an endpoint, so this pass makes the components exact.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog import settings
from braidlog.llm.arrays import (
    flatten_list_column,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from braidlog.llm.components import find_component_roots
from braidlog.llm.frames import hash_bucket
from braidlog.llm.partenum import Sets
from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage

_LINK_SCHEMA = "node long, partner long, similarity double, hub long"
# Chunks shrink by up to this factor when there would be fewer chunks than tasks.
_MAX_SHRINK_FACTOR = 8


def link_nodes(
    nodes: DataFrame, least: Fraction, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return links spanning each connected component of similar sets, and the component roots.

    ``nodes`` is a materialized table of ``node``, ``id``, ``size``, ``signatures`` and
    ``shingles``. ``least`` is the minimum Jaccard similarity. A task holds about ``chunk_size``
    shingles on the build side (the chunk's own sets) and as many on the probe side.
    """
    members = stage(_get_signature_members(nodes))
    assignments = stage(_assign_chunks(members, chunk_size))
    anchors = assignments.select(F.col("home").alias("node"), "chunk").distinct()
    default_salt = {"lane": F.lit(0)}
    links = stage(
        _compare_candidates(
            nodes,
            assignments.withColumns(default_salt),
            anchors.withColumns(default_salt),
            least,
        )
    )
    roots = find_component_roots(_to_star_edges(links))

    unresolved = stage(_find_unresolved_members(members, assignments, roots))
    if unresolved.isEmpty():
        return links, roots
    build_side, probe_side = _plan_comparisons(
        _with_shared_size(unresolved, nodes), least, chunk_size
    )
    cross_links = stage(_compare_candidates(nodes, build_side, probe_side, least))
    if cross_links.isEmpty():
        return links, roots
    return _deduplicate_links(links.union(cross_links)), find_component_roots(
        roots.union(_to_star_edges(cross_links))
    )


def all_links(
    nodes: DataFrame, least: Fraction, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`link_nodes`, but return every similar pair, even if already connected."""
    members = stage(_get_signature_members(nodes))
    assignments = stage(_assign_chunks(members, chunk_size)).withColumn(
        "lane", F.lit(0)
    )
    singleton_roots = assignments.select("node", F.col("node").alias("root"))
    unresolved = _with_shared_size(
        stage(_find_unresolved_members(members, assignments, singleton_roots)), nodes
    )
    local_links = _compare_candidates(
        nodes, assignments, assignments.limit(0), least, merging=False
    )
    cross_links = _compare_candidates(
        nodes, *_plan_comparisons(unresolved, least, chunk_size), least, merging=False
    )
    links = stage(_deduplicate_links(local_links.union(cross_links)))
    return links, find_component_roots(links.select("node", "partner"))


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate undirected links, which appear twice when two sets probe each other's chunks."""
    endpoints = {
        "node": F.greatest("node", "partner"),
        "partner": F.least("node", "partner"),
    }
    return links.withColumns(endpoints).dropDuplicates(list(endpoints))


def _get_signature_members(nodes: DataFrame) -> DataFrame:
    """Return the member sets of each shared signature, and its smallest-id member as ``oldest``.

    Near duplicates share dozens of signatures, so those with identical members are deduplicated.
    """
    members = nodes.select(
        "id", "node", "size", F.explode("signatures").alias("signature")
    )
    signature_stats = members.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("who"),
        F.min("id").alias("oldest_id"),
        F.min_by("node", "id").alias("oldest"),
    )
    shared = signature_stats.where("holders > 1").groupBy(
        "holders", "who", "oldest_id", "oldest"
    )
    shared = stage(
        shared.agg(F.min("signature").alias("signature")).drop("holders", "who")
    )
    return lookup_join(members.drop("id"), shared, ["signature"], spread_by=["node"])


def _assign_chunks(members: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each set an anchor (``home``) and a chunk.

    The anchor is the smallest-id member of any of the set's signatures. Large anchor groups are
    split across several chunks.
    """
    spark = members.sparkSession
    anchor = F.min(F.struct("oldest_id", "oldest"))["oldest"]
    sets = stage(members.groupBy("node", "size").agg(anchor.alias("home")))
    total_size = sets.agg(F.sum("size")).first()[0] or 0
    partition_size = total_size // settings.shuffle_partitions(spark)
    target_size = min(
        max(partition_size, chunk_size // _MAX_SHRINK_FACTOR, 1), chunk_size
    )
    num_chunks = 2 * total_size // target_size + 1
    chunk_counts = sets.groupBy("home").agg(
        F.ceil(F.sum("size") / target_size).alias("rooms")
    )
    chunk = (
        hash_bucket(num_chunks, "home") + hash_bucket(F.col("rooms"), "node")
    ) % num_chunks
    joined = lookup_join(sets, chunk_counts, ["home"], spread_by=["node"])
    return joined.select(
        "node", "home", chunk.alias("chunk"), F.col("node").alias("label")
    )


def _to_star_edges(links: DataFrame) -> DataFrame:
    """Convert links to equivalent star edges, so connected components converge in fewer steps."""
    return links.select(F.explode(F.array("node", "partner")), "hub")


def _find_unresolved_members(
    members: DataFrame, assignments: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return members of signatures that span multiple chunks and multiple components (``label``).

    ``leader`` is the component that contains the most members of the signature.
    """
    labelled = assignments.join(roots, "node", "left")
    labelled = labelled.select(
        "node", "chunk", F.coalesce("root", "node").alias("label")
    )
    labelled_members = members.select("signature", "node", "size").join(
        labelled, "node"
    )
    component_stats = labelled_members.groupBy("signature", "label").agg(
        F.count("*").alias("holders"),
        F.min("chunk").alias("low"),
        F.max("chunk").alias("high"),
    )
    signatures = component_stats.groupBy("signature").agg(
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("divided"),
        F.max_by("label", "holders").alias("leader"),
    )
    unresolved_signatures = stage(signatures.where("divided").drop("divided"))
    return lookup_join(
        labelled_members, unresolved_signatures, ["signature"], spread_by=["node"]
    )


def _with_shared_size(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``shared``, the number of a set's shingles that also occur in another unresolved set."""
    sets = nodes.join(unresolved.select("node").distinct(), "node", "left_semi")
    shingle_counts = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
    )
    unshared_counts = shingle_counts.where("holders = 1").groupBy("node").count()
    shared_size = F.col("size") - F.zeroifnull("count")
    return stage(
        unresolved.join(unshared_counts, "node", "left").withColumn(
            "shared", shared_size
        )
    )


def _plan_comparisons(
    unresolved: DataFrame, least: Fraction, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the build and probe sides of the cross-chunk pass, keyed by chunk and salt (``lane``).

    Heavily probed chunks are salted: probes are split across salts and the build side is replicated.
    """
    in_leader = F.col("label") == F.col("leader")
    target_chunk = F.col("host")
    source_chunk = F.col("chunk")
    chunk_stats = unresolved.groupBy("signature", F.col("chunk").alias("host")).agg(
        F.min("size").alias("host_size"),
        F.max("shared").alias("host_shared"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("host_label"),
        F.bool_or(in_leader).alias("host_leads"),
    )
    max_overlap = F.least("shared", "host_shared")
    should_probe = (
        (
            (target_chunk < source_chunk)
            | ((target_chunk > source_chunk) & F.col("host_leads"))
        )
        & ~F.col("label").eqNullSafe(F.col("host_label"))
        & _is_similar(max_overlap, F.col("size") + F.col("host_size"), least)
    )
    non_leader_members = unresolved.where(~in_leader)
    probes = lookup_join(
        non_leader_members,
        stage(chunk_stats),
        ["signature"],
        spread_by=["node"],
        where=should_probe,
    )
    probes = stage(
        probes.select("node", "size", "label", F.col("host").alias("chunk")).distinct()
    )

    salt_counts = stage(
        probes.groupBy("chunk").agg(F.ceil(F.sum("size") / chunk_size).alias("lanes"))
    )
    build_side = (
        unresolved.select("node", "label", "chunk")
        .distinct()
        .join(salt_counts, "chunk")
    )
    probe_side = lookup_join(probes, salt_counts, ["chunk"], spread_by=["node"])
    return (
        build_side.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        ),
        probe_side.withColumn("lane", hash_bucket(F.col("lanes"), "node")),
    )


def _compare_candidates(
    nodes: DataFrame,
    build_side: DataFrame,
    probe_side: DataFrame,
    least: Fraction,
    merging: bool = True,
) -> DataFrame:
    """Link similar build-build and build-probe pairs within each (``chunk``, ``lane``) group."""
    candidates = build_side.withColumn("is_host", F.lit(True)).unionByName(
        probe_side.withColumn("is_host", F.lit(False)), allowMissingColumns=True
    )
    candidates = candidates.withColumn("label", F.coalesce("label", "node"))
    sets = nodes.select("node", "signatures", "shingles")
    groups = candidates.join(sets, "node").groupBy("chunk", "lane")
    return groups.applyInArrow(
        lambda group: _link_group(group, least, merging), _LINK_SCHEMA
    )


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    return overlap * least.denominator >= (size_sum - overlap) * least.numerator


class _OverlapCounter:
    """Compute intersection sizes between lists, skipping values that occur in only one list."""

    def __init__(self, column: pa.ChunkedArray):
        values, offsets = flatten_list_column(column)
        _, codes, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._lists = Sets(codes, offsets).where(frequencies[codes] > 1)
        self._marks = np.zeros(len(frequencies), bool)
        self.sizes, self.shared = np.diff(offsets), self._lists.sizes

    def between(self, index: int, candidates: np.ndarray) -> np.ndarray:
        codes, offsets = self._lists
        query_codes = codes[offsets[index] : offsets[index + 1]]
        counts = self.shared[candidates]
        self._marks[query_codes] = True
        hits = self._marks[codes[concat_ranges(offsets[candidates], counts)]]
        self._marks[query_codes] = False
        return segment_sums(hits, lengths_to_offsets(counts))


def _link_group(group: pa.Table, least: Fraction, merging: bool) -> pa.Table:
    """Link each set to similar earlier build-side sets, only one per component if ``merging``."""
    group = group.sort_by([("is_host", "descending"), ("node", "ascending")])
    nodes = group["node"].to_numpy()
    labels = group["label"].to_numpy().copy()
    num_build_rows = np.count_nonzero(group["is_host"].to_numpy())
    shingles = _OverlapCounter(group["shingles"])
    signatures = _OverlapCounter(group["signatures"])
    sizes = shingles.sizes
    shared_sizes = shingles.shared

    sources, targets, similarities = [], [], []
    for i in range(len(nodes)):
        candidates = np.flatnonzero(labels[: min(i, num_build_rows)] != labels[i])
        max_overlap = np.minimum(shared_sizes[i], shared_sizes[candidates])
        candidates = candidates[
            _is_similar(max_overlap, sizes[i] + sizes[candidates], least)
        ]
        candidates = candidates[signatures.between(i, candidates) > 0]
        overlap = shingles.between(i, candidates)
        size_sum = sizes[i] + sizes[candidates]
        matches = np.flatnonzero(_is_similar(overlap, size_sum, least))
        matched_labels, first_indices = np.unique(
            labels[candidates[matches]], return_index=True
        )
        if len(matched_labels):
            selected = matches[first_indices]
            merged_labels = np.append(matched_labels, labels[i])
            if merging:
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
            sources += [i] * len(selected)
            targets += candidates[selected].tolist()
            similarities += (overlap / (size_sum - overlap))[selected].tolist()
    columns = [
        nodes[sources],
        nodes[targets],
        np.array(similarities, float),
        labels[sources],
    ]
    return pa.table(columns, names=["node", "partner", "similarity", "hub"])
