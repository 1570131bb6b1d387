from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from braidlog.llm.arrays import TextBuffer
from braidlog.llm.components import find_component_roots
from braidlog.llm.jaccard_join import drop_near_duplicates, jaccard_join
from braidlog.llm.partenum import PartEnum, build_shingle_sets
from tests.llm import brute_force, samples


def get_prefix_signatures(sets, threshold):
    texts = TextBuffer.of(pa.array([" ".join(map(str, elements)) for elements in sets]))
    scheme = PartEnum(threshold)
    shingles = build_shingle_sets(texts, 1)
    signatures = scheme.signatures(shingles)
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    rarest = scheme.rarest(shingles.sizes, signatures, counts[inverse])
    return [
        set(prefix.tolist()) for prefix in np.split(rarest.values, rarest.offsets[1:-1])
    ]


@pytest.mark.parametrize(
    "least", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_similar_sets_always_share_a_signature(least):
    # These integer ranges cover all overlap ratios, and their sizes cross many band boundaries.
    sets = [
        set(range(start, end))
        for start in range(0, 12, 2)
        for end in range(start + 1, 75)
    ]
    signatures = get_prefix_signatures(sets, least)
    for a, b in combinations(range(len(sets)), 2):
        assert (
            signatures[a] & signatures[b]
            or brute_force.jaccard(sets[a], sets[b]) < least
        )


@pytest.mark.parametrize("least", [Fraction(4, 5), Fraction(17, 20), Fraction(1)])
def test_disjoint_sets_are_rarely_candidates_at_high_thresholds(least):
    disjoint_sets = [range(1000 * i, 1000 * i + 60) for i in range(100)]
    assert sum(map(bool, get_prefix_signatures(disjoint_sets, least))) < 5


@pytest.mark.parametrize(
    ("words", "similarity", "block_bytes"), [(4, 0.85, 1 << 22), (2, 0.7, 8000)]
)
def test_components_match_brute_force(spark, words, similarity, block_bytes):
    rng, rows = Random(words), samples.generate_corpus(seed=words)
    # A third of the rows are edited copies of one text, both above and below the threshold.
    base_text = chained_text = samples.generate_prose(rng, 80)
    rows += [
        (20_000 + n, samples.apply_random_edits(rng, base_text, rng.randrange(25)))
        for n in range(80)
    ]
    for i in range(30):
        chained_text = samples.apply_random_edits(rng, chained_text, 9 // words)
        rows.append((30_000 + i * 7 % 30, chained_text))
    rows += [
        (40_000, base_text.upper()),
        (40_000, "two words"),
        (40_001, "TWO\nwords"),
        (None, "alone"),
    ]

    docs = samples.with_conflicting_columns(samples.frame(spark, rows))
    joined = jaccard_join(docs, words, similarity, block_bytes)
    threshold = Fraction(str(similarity))
    result = joined.documents.collect()
    expected = [
        (*row, len(brute_force.build_shingles(row[1], words)), component)
        for row, component in zip(
            rows, brute_force.component_ids(rows, words, threshold), strict=True
        )
    ]
    actual = [
        (row.doc_id, row.text, row.n_shingles, row.component_id) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    samples.assert_conflicting_columns_preserved(result)

    sets = {
        doc_id: brute_force.build_shingles(text, words)
        for doc_id, text in reversed(rows)
    }
    links = joined.links.collect()
    assert 0 < len(links) < 3 * len(rows)
    for left_id, right_id, score in links:
        assert (
            similarity
            <= score
            == float(brute_force.jaccard(sets[left_id], sets[right_id]))
        )


def test_every_link_option_returns_each_similar_pair_once(spark):
    rng = Random(3)
    base_text = samples.generate_prose(rng, 90)
    rows = [
        (doc_id, samples.apply_random_edits(rng, base_text, rng.randrange(4)))
        for doc_id in range(60)
    ]
    joined = jaccard_join(
        samples.frame(spark, rows), block_bytes=16_000, every_link=True
    )

    sets = [brute_force.build_shingles(text, 5) for _, text in rows]
    set_ids = list(map(sets.index, sets))
    assert sorted(joined.documents.select("doc_id", "set_id").collect()) == [
        *enumerate(set_ids)
    ]
    assert sorted(tuple(sorted(link[:2])) for link in joined.links.collect()) == [
        (a, b)
        for a, b in combinations(sorted(set(set_ids)), 2)
        if brute_force.jaccard(sets[a], sets[b]) >= Fraction(4, 5)
    ]


def test_keeps_one_row_per_component_with_inclusive_threshold(spark, at_scale):
    def make_text(num_shingles):
        return " ".join(f"w{pos}" for pos in range(num_shingles + 4))

    rows = [
        (3, make_text(100)),
        (2, make_text(80)),
        (2, make_text(80)),
        (4, make_text(63)),
        (5, ""),
        (6, None),
    ]
    docs = samples.with_conflicting_columns(
        samples.frame(spark, rows, is_first=[False] * 6)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:3] for row in deduplicated.collect()) == [
        (*row, False) for row in rows[2:]
    ]


def test_finds_components_of_long_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 130)), (7, 7)]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 999], 100
    )
