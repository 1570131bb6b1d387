"""A quality classifier trained on ordinal ratings.

Texts are hashed into a single feature space. Ordinal regression shares one set of weights across
all grades and separates them with ordered thresholds, so one pass over a corpus yields each
document's expected grade and its probability of reaching any given grade.

Most words are uninformative about the grade, and training on all of them overfits. Spark therefore
first counts each feature's distribution over the grades, and only informative or common features
are selected.

A few insults disqualify a long text as much as many do, which a linear function of word frequencies
cannot express. Features that occur almost exclusively in one grade (markers) are therefore also
pooled into one saturating feature per grade.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.llm.arrays import (
    TextBuffer,
    flatten_list_column,
    to_list_array,
    parent_indices,
    iter_text_chunks,
    run_start_mask,
    hashes_to_buckets,
    segment_sums,
)
from braidlog.llm.frames import (
    nest_row,
    broadcast_model,
    short_lived_shuffles,
    unnest_row,
    text_or_empty,
)
from braidlog.llm.ordinal import (
    SparseRows,
    fit_cumulative_link,
    sigmoid,
    tail_probabilities,
)
from braidlog.sources.scratch import stage, staging_scope

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 20
_NUM_STYLE_FEATURES = 4
_STEM_BYTES = (4, 5)
# A feature is common if it occurs in at least this fraction of the examples.
_COMMON_FRACTION = 0.1
# The relevance bonus for common features, and the minimum relevance for a feature to be selected.
_COMMON_RELEVANCE = 0.01
_MIN_RELEVANCE = 0.003
# A feature is a marker for a grade if the other grades' share of the examples containing it is at
# most this fraction of their overall share.
_MARKER_NOISE = 0.2
# The marker sum at which a grade's pool is half saturated: one full-confidence marker in 100 words.
_HALF_POOL = 0.1


class GradeMarkers(NamedTuple):
    """For each feature, the pool index of the grade it marks and its confidence, which may be 0."""

    pools: np.ndarray
    certainties: np.ndarray

    def with_pools(self, rows: SparseRows) -> SparseRows:
        """Append one feature between 0 and 1 per pool, after the hashed feature columns."""
        marker_rows = rows.only(self.certainties > 0)
        cell_keys = (
            parent_indices(marker_rows.offsets) << _FEATURE_BITS
            | self.pools[marker_rows.columns]
        )
        cell_keys, inverse = np.unique(cell_keys, return_inverse=True)
        totals = np.bincount(
            inverse, marker_rows.values * self.certainties[marker_rows.columns]
        )
        columns = _NUM_FEATURES + cell_keys % _NUM_FEATURES
        return rows.extended(
            cell_keys >> _FEATURE_BITS, columns, totals / (totals + _HALF_POOL)
        )


class GradeModel(NamedTuple):
    """A fitted ordinal model. ``thresholds[k]`` separates ``grades[k]`` and ``grades[k + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    markers: GradeMarkers


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    prior_scale: float = 100.0,
    iterations: int = 200,
) -> GradeModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and a numeric ``grade`` (higher is better).

    At most ``max_examples`` ratings are sampled by hash, and only their features are collected to
    the driver. Duplicate ratings count once, distinct ratings of a document all count, and ratings
    with a null or no matching document are ignored. If several texts share an id, the
    lexicographically greatest is used. With fewer than two distinct grades there is nothing to
    learn, and the model has no thresholds.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    valid_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "grade"]
    sample = F.broadcast(valid_ratings.orderBy(*sort_keys).limit(max_examples))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id")
    texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))

    with staging_scope(), short_lived_shuffles(docs.sparkSession):
        texts = stage(texts)
        relevance, markers = _compute_feature_relevance(texts)
        examples = _with_features(texts, relevance > 0).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    relevance = np.append(relevance, np.ones(len(grades)))
    weights = np.zeros(len(relevance), np.float32)
    selected_features = np.flatnonzero(relevance)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), weights, markers)
    rows = SparseRows(
        flatten_list_column(examples["columns"])[0],
        *flatten_list_column(examples["values"]),
    )
    rows = markers.with_pools(rows)
    rows = rows._replace(columns=np.searchsorted(selected_features, rows.columns))
    prior_scales = prior_scale * relevance[selected_features]
    weights[selected_features], thresholds = fit_cumulative_link(
        rows, ranks, prior_scales, iterations
    )
    return GradeModel(grades, thresholds, weights, markers)


def with_grades(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score the full text of each document, including empty texts.

    Adds ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and
    ``kept`` (whether that probability is at least ``min_probability``). A model fitted on no
    ratings predicts a null grade and keeps every document.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    field_names = ["score", "expected_grade", "tail_probability"]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def predict_grades(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grades, thresholds, weights, markers = model_broadcast.value
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            scores = markers.with_pools(extract_text_features(texts)).times(weights)
            tail_probs = tail_probabilities(scores, cutpoints)
            expected_grades = (
                -np.diff(tail_probs) @ grades
                if len(grades)
                else pa.nulls(len(scores), "double")
            )
            min_grade_probs = tail_probs[:, np.searchsorted(grades, min_grade)]
            yield pa.StructArray.from_arrays(
                [scores, expected_grades, min_grade_probs], field_names
            )

    graded = nest_row(
        docs, graded=predict_grades(text_or_empty().cast("binary"))
    ).select("row", "graded.*")
    return unnest_row(
        graded, *field_names, kept=F.col("tail_probability") >= min_probability
    )


def extract_text_features(texts: TextBuffer) -> SparseRows:
    """Extract sparse features, normalized for text length as sqrt(count / word count).

    Lowercased words, punctuation runs and word prefixes are hashed; prefixes let the inflected
    forms of a word share a weight. The first columns are reserved for style features: all words,
    words that start or end with an uppercase letter, and words that repeat the previous word.
    """
    lowercased = texts.lowered()
    is_upper = texts.within("A", "Z")
    in_word = (
        lowercased.within("a", "z") | texts.within("0", "9") | (texts.data >= 0x80)
    )
    words = texts.runs(in_word)
    punctuation = texts.runs(~in_word & (texts.data > ord(" ")))
    word_hashes = lowercased.hashes(words.starts, words.ends)
    hashed_spans = [
        (words, word_hashes),
        (punctuation, texts.hashes(punctuation.starts, punctuation.ends)),
    ]
    for size in _STEM_BYTES:
        stem_ends = np.minimum(words.ends, words.starts + size)
        hashed_spans.append((words, lowercased.hashes(words.starts, stem_ends)))
    word_counts = np.maximum(np.diff(words.offsets), 1)
    repeats_previous = ~run_start_mask(word_hashes, parent_indices(words.offsets))
    flags = (is_upper[words.starts], is_upper[words.ends - 1], repeats_previous)
    style_counts = np.stack(
        [word_counts, *(segment_sums(flag, words.offsets) for flag in flags)], axis=1
    )

    doc_indices, style_columns = np.nonzero(style_counts)
    cell_keys = [doc_indices << _FEATURE_BITS | style_columns]
    for spans, hashes in hashed_spans:
        columns = _NUM_STYLE_FEATURES + hashes_to_buckets(
            hashes, _NUM_FEATURES - _NUM_STYLE_FEATURES
        )
        cell_keys.append(parent_indices(spans.offsets) << _FEATURE_BITS | columns)
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    rows = cell_keys >> _FEATURE_BITS
    columns = (cell_keys % _NUM_FEATURES).astype(np.int32)
    counts[columns < _NUM_STYLE_FEATURES] = style_counts[doc_indices, style_columns]
    values = np.sqrt(counts / word_counts[rows]).astype(np.float32)
    return SparseRows(
        columns, values, np.searchsorted(rows, np.arange(len(word_counts) + 1))
    )


def _with_features(texts: DataFrame, feature_mask: np.ndarray) -> DataFrame:
    """Replace ``text`` with the ``columns`` and ``values`` of the features in ``feature_mask``."""
    mask_broadcast = broadcast_model(texts.sparkSession, feature_mask)

    @F.arrow_udf("columns array<int>, values array<float>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            rows = extract_text_features(chunk).only(mask_broadcast.value)
            fields = [
                to_list_array(rows.columns, rows.offsets),
                to_list_array(rows.values, rows.offsets),
            ]
            yield pa.StructArray.from_arrays(fields, ["columns", "values"])

    featurized = texts.withColumn("text", featurize(F.col("text").cast("binary")))
    return featurized.select("doc_id", "grade", "text.*")


def _compute_feature_relevance(texts: DataFrame) -> tuple[np.ndarray, GradeMarkers]:
    """Return each feature's relevance (0 if negligible) and the grade markers.

    Both are based on the probability that a feature depends on the grade. The prior odds are one to
    the number of observed features, which limits false positives.
    """
    stats = _compute_feature_grade_stats(texts).toArrow()
    columns, evidence, is_common, grades, is_marker = (
        values.to_numpy() for values in stats.columns
    )
    posterior = sigmoid(evidence - np.log1p(len(stats)))
    relevance = np.zeros(_NUM_FEATURES)
    relevance[columns] = posterior + _COMMON_RELEVANCE * is_common
    relevance[:_NUM_STYLE_FEATURES] = 1

    markers = GradeMarkers(
        np.zeros(_NUM_FEATURES, np.int32), np.zeros(_NUM_FEATURES, np.float32)
    )
    markers.pools[columns] = np.unique(grades, return_inverse=True)[1]
    markers.certainties[columns] = posterior * (
        is_marker & (posterior >= _MIN_RELEVANCE)
    )
    markers.certainties[:_NUM_STYLE_FEATURES] = 0
    return np.where(relevance < _MIN_RELEVANCE, 0, relevance), markers


def _compute_feature_grade_stats(texts: DataFrame) -> DataFrame:
    """Return one row per observed feature, with the most frequent ``grade`` among its examples.

    ``evidence`` is the log-likelihood ratio of a G-test on the examples containing the feature.
    """
    n_examples = texts.count()
    count = F.col("count")
    total = F.sum("count")
    # Safe to broadcast: no larger than the sample, whose size is bounded.
    grade_shares = texts.groupBy("grade").agg(
        (F.count("*") / n_examples).alias("share")
    )
    log_ratio = F.sum(count * F.log(count / F.col("share"))) - total * F.log(total)
    modal_grade = F.max(F.struct("count", "grade", "share"))
    is_marker = 1 - modal_grade["count"] / total <= _MARKER_NOISE * (
        1 - modal_grade["share"]
    )
    return (
        _with_features(texts, np.ones(_NUM_FEATURES, bool))
        .select("grade", F.explode_outer("columns").alias("column"))
        .groupBy("column", "grade")
        .count()
        .join(F.broadcast(grade_shares), "grade")
        .groupBy("column")
        .agg(
            log_ratio.alias("evidence"),
            (total >= _COMMON_FRACTION * n_examples).alias("is_common"),
            modal_grade["grade"].alias("grade"),
            is_marker.alias("is_marker"),
        )
    )
