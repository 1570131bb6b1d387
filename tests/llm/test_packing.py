from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from braidlog.llm.bin_packing import (
    best_fit_decreasing,
    pack_sizes,
    reduce_by_dominance,
)
from braidlog.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm import samples


@cache
def fewest_bins(sizes, capacity, loads=()):
    """Return the optimal bin count by exhaustive search."""
    if not sizes:
        return len(loads)
    candidates = {
        (*loads[:n], load + sizes[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    feasible = {
        tuple(sorted(candidate))
        for candidate in candidates
        if max(candidate) <= capacity
    }
    return min(fewest_bins(sizes[1:], capacity, candidate) for candidate in feasible)


def expand_bins(patterns):
    return [pattern.sizes for pattern in patterns for _ in range(pattern.bins)]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = Random(0), set()
    for _ in range(1500):
        sizes = [
            rng.randint(rng.choice([1, 5, 6]), rng.choice([12, 20])) for _ in range(8)
        ]
        fixed, remaining = reduce_by_dominance(Counter(sizes), 20)
        items_per_bin |= set(map(len, expand_bins(fixed)))
        assert sum(map(Counter, expand_bins(fixed)), remaining) == Counter(sizes)
        assert all(sum(bin_items) <= 20 for bin_items in expand_bins(fixed))
        optimum = fewest_bins(tuple(sorted(sizes, reverse=True)), 20)
        assert (
            len(expand_bins(fixed))
            + fewest_bins(tuple(sorted(remaining.elements())[::-1]), 20)
            == optimum
        )
    assert items_per_bin == {1, 2, 3}


@pytest.mark.parametrize("seed", range(10))
def test_histogram_best_fit_matches_per_item_best_fit(seed):
    rng, loads = Random(seed), []
    sizes = rng.choices(rng.sample(range(1, 51), 9), k=300)
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bins(best_fit_decreasing(Counter(sizes), 50))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sum(map(Counter, bins), Counter()) == Counter(sizes)


def test_plan_for_trillions_of_items_is_compact_and_near_optimal():
    counts = {size: 10**13 // (size + 300) for size in range(1, 1025)}
    patterns = pack_sizes(counts, 1024)
    total_tokens = sum(size * count for size, count in counts.items())
    assert (
        len(patterns) < 4096
        and sum(p.bins for p in patterns) < 1.001 * total_tokens / 1024
    )


def test_sequences_contain_every_input_token_exactly_once(spark):
    rng = Random(1)
    lengths = [
        0,
        1,
        15,
        16,
        17,
        31,
        32,
        5000,
        *[4] * 60,
        *(rng.randrange(40) for _ in range(90)),
    ]
    tokens = [[rng.randrange(3, 2**32) for _ in range(length)] for length in lengths]
    rows = [*enumerate(tokens), (9, tokens[9]), (None, tokens[5]), (-1, None)]
    token_bytes = [ids and np.array(ids, "<u4").tobytes() or None for _, ids in rows]
    docs = samples.frame(spark, [(doc_id, "") for doc_id, _ in rows], given=token_bytes)
    pieces = split_into_pieces(
        samples.with_conflicting_columns(docs), F.col("given"), 16, end_id=2
    )
    packed = pack_pieces(pieces.drop("given"), 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    expected, actual = Counter(), Counter()
    for doc_id, ids in rows:
        ids = [*(ids or []), 2]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -16))):
            expected[
                doc_id,
                piece_index,
                max(end - 16, 0),
                tuple(ids[max(end - 16, 0) : end]),
            ] += 1
    for row in packed.collect():
        piece_tokens = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(piece_tokens.tolist())] += 1
        assert (row.row, row.id) == ("row", "id")
    total = sum(len(piece[-1]) * count for piece, count in expected.items())
    assert actual == expected and sum(map(len, sequences.values())) == 4 * total
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= total / 16 + 2
    )
    assert max(map(len, sequences.values())) == 4 * 16


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(
            spark.createDataFrame([(1, length)], "doc_id long, length long"), 16
        )
