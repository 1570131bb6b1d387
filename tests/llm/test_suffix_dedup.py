from random import Random

import numpy as np
import pyarrow as pa
import pytest

from braidlog.llm.blocks import Block
from braidlog.llm.suffix_arrays import SuffixArrayLayout, merge, merge_scan
from braidlog.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes
from tests.llm import brute_force, samples


def assert_matches_brute_force(rows, result, width):
    reference_outputs = brute_force.deduplicate_bytes(rows, width)
    expected = [
        (doc_id, *output)
        for (doc_id, _), output in zip(rows, reference_outputs, strict=True)
    ]
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("width", "batches"), [(100, 3), (9, 2), (40, 1)])
def test_byte_dedup_matches_brute_force(spark, width, batches):
    rng = Random(width)
    rows = samples.generate_corpus(seed=width)
    # A two-letter alphabet produces many suffixes that share a prefix and then diverge.
    rows += [
        (20_000 + n, "".join(rng.choices("ab", [30, 1], k=500))) for n in range(20)
    ]
    docs = samples.with_conflicting_columns(samples.frame(spark, rows))
    result = remove_repeated_bytes(docs, width, batches, block_bytes=5000).collect()
    assert_matches_brute_force(rows, result, width)
    samples.assert_conflicting_columns_preserved(result)


def test_equal_size_levels_merge_and_preserve_matches(spark):
    long_text = samples.generate_prose(Random(1), 40_000)
    rows = sorted(samples.generate_corpus(seed=1, documents=60)[:-2])
    rows += [
        (20_000, long_text),
        (20_001, f"#{long_text[65_000:66_000]}#{long_text[-100:]}"),
    ]
    index, sizes = SuffixIndex(shards=3), []
    for batch in rows[:20], rows[20:40], [], rows[40:-1], rows[-1:]:
        index.add(samples.frame(spark, batch))
        sizes.append(index.level_sizes)
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert_matches_brute_force(rows, index.cut().collect(), 100)
    with pytest.raises(ValueError, match="does not come after"):
        index.add(samples.frame(spark, rows[-1:]))
    index.close()
    with pytest.raises(ValueError, match="closed"):
        index.add(samples.frame(spark, []))


def test_shared_substring_is_kept_once_for_duplicate_ids(spark):
    shared = Random(2).randbytes(50).hex()
    rows = [(7, f"{shared}!"), (7, f"?{shared}"), (8, shared[:99])]
    result = remove_repeated_bytes(samples.frame(spark, rows), batches=1).collect()
    assert sorted(len(row.kept) for row in result) == [1, 99, 101]


def test_suffix_arrays_are_sparse_and_stay_sorted_after_merge():
    def build_suffix_array(block_id, text):
        rows = pa.table(
            {"id": [block_id], "tiebreak": [0], "bytes": [text.encode()], "row": [0]}
        )
        return SuffixArrayLayout(100, shards=1).of_block(Block(block_id, rows))[0]

    first, second = (samples.generate_prose(Random(seed), 2000) for seed in (3, 4))
    older = build_suffix_array(0, first)
    newer, matches = merge_scan(build_suffix_array(1, second + first), older)
    suffixes = merge(older, newer)["suffix"].tolist()
    assert suffixes == sorted(set(suffixes)) and len(older) < len(first) / 25
    assert np.count_nonzero(matches["whole"]) >= len(older) - 5
