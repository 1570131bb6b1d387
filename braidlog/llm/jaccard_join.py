"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute PartEnum signatures for each document and count them across the corpus. Most documents
   share too few signatures to have a match and are pruned here.
2. Collapse documents with identical shingle sets into one node, so duplicates add no further work.
3. Compare the sets of nodes that share a signature, and build connected components from the links.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.llm.arrays import to_list_array, mix64, segment_sums
from braidlog.llm.blocks import (
    BLOCK_BYTES,
    MAX_ID,
    Block,
    BlockedDocuments,
    document_key_columns,
)
from braidlog.llm.frames import (
    nest_row,
    isolate_columns,
    short_lived_shuffles,
    unnest_row,
)
from braidlog.llm.linking import all_links, link_nodes
from braidlog.llm.partenum import PartEnum, build_shingle_sets
from braidlog.llm.repeats import ApproximateHashCounter
from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_PROFILE_SCHEMA = """id long, tiebreak long, size long, digest_1 long, digest_2 long,
    is_candidate boolean, signatures array<long>, shingles array<long>"""
_BYTES_PER_SHINGLE = 16


class SimilarDocuments(NamedTuple):
    """The result of :func:`jaccard_join`.

    ``documents`` is the input plus ``n_shingles``, ``set_id`` (the smallest id with an identical
    shingle set), ``component_id`` and ``is_first`` (true for each component's representative).
    ``links`` holds pairs of distinct sets as ``set_id``, ``partner_id`` and ``similarity``.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    every_link: bool = False,
) -> SimilarDocuments:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    A shingle is ``words`` consecutive words. Texts are split on ASCII whitespace, A to Z are
    lowercased, and nothing is truncated. A text with fewer words forms a single shingle; a text
    with no words is never linked. ``component_id`` is the smallest ``doc_id`` in the connected
    component. Different texts with the same id are separate documents. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. The result is exact at any
    ``similarity``, but signatures prune few pairs at thresholds well below 0.8.

    By default, only enough links to connect each component are guaranteed. ``every_link`` returns
    all links, which is quadratic in the size of a near-duplicate group. The components are the
    same either way.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if words < 1 or not Fraction(1, 10) <= threshold <= 1:
        raise ValueError(
            "words must be positive, and similarity must lie between 0.1 and 1"
        )
    with short_lived_shuffles(docs.sparkSession):
        blocks = BlockedDocuments.of(docs.select("doc_id", "text"), block_bytes)
        profiles = stage(_build_profiles(blocks, words, PartEnum(threshold)))
        nodes = stage(_build_nodes(profiles))
        link_fn = all_links if every_link else link_nodes
        links, roots = link_fn(
            nodes, threshold, max(block_bytes // _BYTES_PER_SHINGLE, 1)
        )
        representatives = stage(_get_component_representatives(nodes, roots))
    return SimilarDocuments(
        _label_documents(docs, profiles, representatives),
        _resolve_document_links(links, nodes),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per :func:`jaccard_join` component: the one with the smallest id."""
    joined = jaccard_join(isolate_columns(docs, "doc_id", "text"), words, similarity)
    representatives = joined.documents.where("is_first")
    return unnest_row(
        representatives.withColumns(document_key_columns()).dropDuplicates(
            list(document_key_columns())
        )
    )


def _build_profiles(
    blocks: BlockedDocuments, words: int, scheme: PartEnum
) -> DataFrame:
    """Build one profile row per document. Only match candidates retain signatures and shingles."""
    counter = ApproximateHashCounter(blocks.count)

    def compute_signatures(block: Block) -> np.ndarray:
        return scheme.signatures(build_shingle_sets(block.texts, words)).values

    def profile_block(block: Block, counts: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block.texts, words)
        signatures = scheme.signatures(sets)
        rarest = scheme.rarest(
            sets.sizes, signatures, counter.counts(signatures.values, counts)
        )
        candidate_sets = sets.where(np.repeat(rarest.sizes > 0, sets.sizes))
        return pa.table(
            {
                "id": block.ids,
                "tiebreak": block.tiebreaks,
                "size": sets.sizes,
                "digest_1": segment_sums(sets.values, sets.offsets).view(np.int64),
                "digest_2": segment_sums(mix64(sets.values), sets.offsets).view(
                    np.int64
                ),
                "is_candidate": rarest.sizes > 0,
                "signatures": to_list_array(
                    rarest.values.view(np.int64), rarest.offsets
                ),
                "shingles": to_list_array(
                    candidate_sets.values.view(np.int64), candidate_sets.offsets
                ),
            }
        )

    return blocks.apply_with(
        counter.take(blocks, compute_signatures), profile_block, _PROFILE_SCHEMA
    )


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Deduplicate candidates by shingle set, keeping the first, and assign unique node ids."""
    candidates = profiles.where("is_candidate").withColumn(
        "first", F.struct("id", "tiebreak")
    )
    first_keys = (
        candidates.groupBy(_DIGEST_COLUMNS)
        .agg(F.min("first").alias("first"))
        .select("first")
    )
    nodes = candidates.join(first_keys.hint("shuffle_hash"), "first", "left_semi")
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _get_component_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each node's digest to its ``set_id`` and the ``first`` document of its component."""
    node_roots = nodes.join(roots, "node", "left")
    node_roots = stage(
        node_roots.select(
            *_DIGEST_COLUMNS, "first", F.coalesce("root", "node").alias("root")
        )
    )
    representatives = node_roots.groupBy("root").agg(F.min("first").alias("first"))
    sets = node_roots.withColumn("set_id", F.col("first.id")).drop("first")
    return lookup_join(sets, representatives, ["root"], spread_by=_DIGEST_COLUMNS).drop(
        "root"
    )


def _label_documents(
    docs: DataFrame, profiles: DataFrame, representatives: DataFrame
) -> DataFrame:
    key_cols = list(document_key_columns())
    labels = lookup_join(
        profiles.select(*key_cols, "size", *_DIGEST_COLUMNS),
        representatives,
        _DIGEST_COLUMNS,
        "left",
        spread_by=key_cols,
    )
    representative = F.coalesce("first", F.struct(*key_cols))
    return unnest_row(
        nest_row(docs, **document_key_columns()).join(labels, key_cols),
        n_shingles=F.col("size"),
        set_id=F.nullif(F.coalesce("set_id", "id"), F.lit(MAX_ID)),
        component_id=F.nullif(representative["id"], F.lit(MAX_ID)),
        is_first=representative == F.struct(*key_cols),
    )


def _resolve_document_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    id_lookup = nodes.select("node", F.nullif("id", F.lit(MAX_ID)))
    resolved = links.join(id_lookup.toDF("node", "set_id"), "node")
    resolved = resolved.join(id_lookup.toDF("partner", "partner_id"), "partner")
    return resolved.select("set_id", "partner_id", "similarity")
