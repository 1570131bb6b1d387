from collections import Counter
from random import Random

import numpy as np
import pytest

from braidlog.llm.divergence import evaluate_quality, build_language_references
from braidlog.llm.grading import fit_grade_model, with_grades
from braidlog.llm.ordinal import SparseRows, fit_cumulative_link
from tests.llm import brute_force, samples

# Deliberate corruptions: all caps, symbol noise, a navigation menu, and a single repeated word.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join([words[0]] * len(words)),
]


def generate_graded_text(rng, grade):
    """Generate text for a grade: 1 is corrupted, 3 has synthetic toxic words, and 5 is clean."""
    words = samples.generate_prose(rng, rng.randint(150, 300)).split()
    if grade == 3:
        words[::40] = rng.choices(["Zorch,", "blarg", "snerk."], k=len(words[::40]))
    return rng.choice(TEXT_CORRUPTIONS)(words) if grade == 1 else " ".join(words)


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1]
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = SparseRows(
        np.tile([0, 1, 2], 20_000), features.ravel(), np.arange(0, 60_001, 3)
    )
    fitted_params = fit_cumulative_link(rows, ranks, np.full(3, 10.0), iterations=100)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_predicts_grades_of_held_out_documents(spark):
    rng = Random(0)
    grades = rng.choices([1, 3, 5], [1, 1, 3], k=1000)
    rows = [
        (doc_id, generate_graded_text(rng, grade))
        for doc_id, grade in enumerate(grades)
    ]
    edge_case_rows = [
        (None, text)
        for text in [*samples.EDGE_CASE_TEXTS, samples.generate_prose(rng, 400_000)]
    ]
    docs = samples.with_conflicting_columns(
        samples.frame(spark, rows + rows[:9] + edge_case_rows)
    )
    labels = [*enumerate(grades[:600]), (0, grades[0]), (1, None), (None, 4), (5000, 2)]
    model = fit_grade_model(
        docs, spark.createDataFrame(labels, "doc_id long, grade int"), 500
    )
    result = with_grades(docs, model, min_grade=4).collect()

    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    assert len(result) == 1009 + len(edge_case_rows) and result[-1].kept
    assert all(1 <= round(row.expected_grade, 9) <= 5 for row in result)
    samples.assert_conflicting_columns_preserved(result)
    held_out = [(row, grades[row.doc_id]) for row in result if (row.doc_id or 0) >= 600]
    assert (
        np.mean([abs(row.expected_grade - grade) < 1 for row, grade in held_out]) > 0.97
    )
    assert np.mean([row.kept == (grade == 5) for row, grade in held_out]) > 0.99


def test_generalizes_to_unseen_word_variants_and_ignores_noise_words(spark):
    rng = Random(1)

    def make_text(doc_id):
        """Generate text; every fourth document has a synthetic toxic word with a unique suffix."""
        words = [
            *samples.generate_prose(rng, 200).split(),
            *(f"{rng.getrandbits(40):x}" for _ in range(50)),
        ]
        return " ".join(words + [f"zorch{doc_id}"] * (doc_id % 4 == 0))

    docs = samples.frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])
    labels = [(doc_id, min(doc_id % 4, 1)) for doc_id in range(300)]
    model = fit_grade_model(
        docs, spark.createDataFrame(labels, "doc_id long, grade int")
    )
    held_out = with_grades(docs.where("doc_id >= 300"), model, min_grade=1).collect()

    assert all(row.kept == (row.doc_id % 4 > 0) for row in held_out)
    assert np.count_nonzero(model.weights) < 300 * 50 / 5


def test_detects_sparse_toxic_words_in_texts_longer_than_training_texts(spark):
    rng = Random(2)

    def make_text(doc_id):
        """Generate text; every fourth document has synthetic toxic words (3-30 if labelled, else 3)."""
        length, num_toxic_words = (
            (200, rng.randint(3, 30)) if doc_id < 300 else (1500, 3)
        )
        words = samples.generate_prose(rng, length).split()
        if doc_id % 4 == 0:
            words += rng.choices(
                ["zorch", "blarg", "snerk", "fwump", "gribl"], k=num_toxic_words
            )
        return " ".join(words)

    docs = samples.frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = [(doc_id, min(doc_id % 4, 1)) for doc_id in range(300)]
    model = fit_grade_model(
        docs, spark.createDataFrame(labels, "doc_id long, grade int")
    )
    held_out = with_grades(docs.where("doc_id >= 300"), model, min_grade=1).collect()

    assert all(row.kept == (row.doc_id % 4 > 0) for row in held_out)


@pytest.mark.parametrize(
    ("ratings", "verdict"), [([], (None, 1.0, True)), ([(1, 2)], (2.0, 1.0, True))]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, ratings, verdict):
    docs = samples.frame(spark, [(1, "some words"), (2, None)])
    model = fit_grade_model(
        docs, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert {row[-3:] for row in with_grades(docs, model, min_grade=2).collect()} == {
        verdict
    }


def test_metrics_match_brute_force_and_only_outliers_are_rejected(spark, any_scale):
    rng = Random(1)
    clean = [
        samples.generate_prose(rng, num_words)
        for num_words in [20, 49, 50, 60_000, *range(60, 400, 10)]
    ]
    low_quality = [
        corrupt(samples.generate_prose(rng, 300).split())
        for corrupt in TEXT_CORRUPTIONS
    ] + [samples.generate_prose(rng, 19)]
    null_lang_texts = [text for _, text in samples.generate_corpus(seed=1)]
    null_lang_texts += ["x\n \nx\n \nx\r\nx", "a " * 8, "a " * 9]
    texts = [*clean, *low_quality, low_quality[0], low_quality[0], *null_lang_texts]
    langs = (
        ["xx"] * (len(clean) + len(low_quality))
        + [None, "rare"]
        + [None] * len(null_lang_texts)
    )
    docs = samples.frame(spark, [(None, text) for text in texts], lang=langs)
    docs = samples.with_conflicting_columns(docs)
    references = build_language_references(docs)
    scored = evaluate_quality(docs, references)
    result, (reference,) = scored.collect(), references.collect()

    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    assert Counter(row.text for row in result) == Counter(texts)
    samples.assert_conflicting_columns_preserved(result)
    for row in result:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert metrics == brute_force.compute_text_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words
        )
        assert row.kept == (
            row.text in clean if row.lang == "xx" else not row.base_failed
        )
        expected = None
        if row.lang == "xx" and row.n_words >= 50:
            expected = pytest.approx(word_distance(row.text.split(), reference))
        assert row.word_distance == expected


def word_distance(words, reference):
    """Compute the Jensen-Shannon distance as sqrt(mixture entropy - mean component entropy)."""

    def entropy(probs):
        return -sum(p * np.log2(p) for p in probs if p > 0)

    doc_probs = np.array([words.count(word) for word in reference.common_words]) / len(
        words
    )
    doc_probs = np.append(doc_probs, 1 - doc_probs.sum())
    ref_probs = np.array(reference.word_shares)
    return (
        entropy((doc_probs + ref_probs) / 2)
        - (entropy(doc_probs) + entropy(ref_probs)) / 2
    ) ** 0.5
