from random import Random

import pytest

from braidlog.llm import parcels
from braidlog.llm.cover_dedup import build_difference_cover, remove_repeated_passages
from tests.llm import brute_force, samples


def assert_matches_brute_force(rows, result, window):
    def sort_records(records):
        return sorted(records, key=repr)

    expected = [
        (doc_id, remaining, len(brute_force.split_words(text)))
        for (doc_id, text), remaining in zip(
            rows, brute_force.deduplicate_words(rows, window), strict=True
        )
    ]
    actual = [
        (row.doc_id, brute_force.split_words(row.text), row.n_words) for row in result
    ]
    assert sort_records(actual) == sort_records(expected)
    assert all(
        r.n_removed == r.n_words - len(brute_force.split_words(r.text)) for r in result
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 21, 32, 50, 101])
def test_difference_cover_generates_every_residue(period):
    cover = build_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_passage_dedup_matches_brute_force(spark, window):
    rows = samples.generate_corpus(seed=window)
    rows += [(rows[-3][0], f"{rows[-3][1]} under the same id"), (None, rows[-5][1])]
    docs = samples.with_conflicting_columns(samples.frame(spark, rows))
    result = remove_repeated_passages(docs, window, block_bytes=3000).collect()
    assert_matches_brute_force(rows, result, window)
    assert sum(row.text is None for row in result) == 2
    samples.assert_conflicting_columns_preserved(result)


def test_detects_duplicate_window_at_all_offset_pairs_with_low_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    rows = []
    for case in range(49):
        passage = [f"shared{case}-{pos}" for pos in range(13)]
        for offset in divmod(case, 7):
            padding = [f"own{len(rows)}"]
            rows.append((len(rows), " ".join(padding * offset + passage + padding)))
    result = remove_repeated_passages(samples.frame(spark, rows)).collect()
    assert {row.doc_id: row.n_removed for row in result} == {
        n: 13 * (n % 2) for n in range(98)
    }


def test_preserves_whitespace_and_detects_duplicate_at_end_of_long_text(spark):
    long_text = samples.generate_prose(Random(0), 300_000)
    last_words = long_text.split()[-13:]
    rows = [
        (1, long_text),
        (2, "Kept\t line.\n" + "\n".join(last_words) + " \n and  more\n"),
    ]
    result = (
        remove_repeated_passages(samples.frame(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [long_text, "Kept\t line.\nand  more\n"]


def test_input_is_scanned_once_across_all_passes(spark, tmp_path):
    samples.frame(spark, samples.generate_corpus(seed=0)).write.parquet(
        f"{tmp_path}/docs"
    )
    result = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan parquet") == 1
