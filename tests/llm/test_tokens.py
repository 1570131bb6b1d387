import json
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from braidlog.llm import fragments
from braidlog.llm.arrays import TextBuffer, lengths_to_offsets
from braidlog.llm.automaton import TokenAutomaton
from braidlog.llm.bpe import BpeCodec, Encoder
from braidlog.llm.fragments import FragmentCache, resolve_tokenizer_path
from braidlog.llm.prefix_counts import (
    token_count,
    truncate_to_token_budget,
    with_prefix_tokens,
)
from tests.llm import samples


def generate_mixed_texts(count):
    """Return edge-case texts, prose, and `count` random strings drawn from their characters."""
    rng = Random(0)
    chars = sorted(
        {*"".join(filter(None, samples.EDGE_CASE_TEXTS)), *map(chr, range(0x180))}
    )
    alphabets = [chars, "ab ", " \n.a'sé", "etaoin  ", "=-_ "]
    random_texts = [
        "".join(rng.choices(rng.choice(alphabets), k=60)) for _ in range(count)
    ]
    return [
        *samples.EDGE_CASE_TEXTS,
        samples.generate_prose(rng, 200),
        " ".join(chars),
        *random_texts,
    ]


def apply_merges_in_order(word, merges):
    word = list(word)
    for left, right, merged_id in merges:
        for pos in range(len(word)):
            if word[pos : pos + 2] == [left, right]:
                word[pos : pos + 2] = [merged_id]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_automaton_encoding_and_acceptance_match_sequential_merges(seed):
    rng = Random(seed)
    merges = []
    vocab = [(0,), (1,)]
    for merged_id in range(2, 16):
        left, right = (rng.randrange(rng.randint(2, merged_id)) for _ in range(2))
        merges.append((left, right, merged_id))
        vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton([0, 1], merges)

    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = automaton.encode(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [apply_merges_in_order(word, merges) for word in words]
    for a, b in product(set(tokens.tolist()), repeat=2):
        is_valid_pair = apply_merges_in_order(vocab[a] + vocab[b], merges) == [a, b]
        assert automaton.accepts(np.array([a]), np.array([b]))[0] == is_valid_pair


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    codec = BpeCodec(spark, resolve_tokenizer_path(name))
    texts = [
        *generate_mixed_texts(2000),
        samples.generate_prose(Random(1), 100_000),
        "ab" * 10_000,
    ]
    docs = samples.frame(spark, [(None, text) for text in texts])
    ids = codec.encode(F.col("text"))
    # Dropping the first token can split a UTF-8 sequence, and the appended id is out of vocabulary.
    corrupted_ids = F.concat(F.substr(ids, F.lit(5)), F.lit(b"\xff" * 4))
    result = docs.select(
        "text", ids, codec.decode(ids), codec.decode(corrupted_ids)
    ).collect()

    assert [row.text for row in result] == texts
    for text, encoded, decoded, decoded_corrupted in result:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoded, "<u4").tolist() == expected
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)
        assert decoded_corrupted == tokenizer.decode(
            expected[1:], skip_special_tokens=False
        )
        assert decoded == (text or "") or name.startswith("word")


@pytest.mark.parametrize(
    ("part", "setting"),
    [("model", "byte_fallback"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_settings(part, setting):
    spec = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    spec[part][setting] = True
    with pytest.raises(ValueError):
        Encoder(spec)


def test_prefix_token_counts_match_reference_tokenizer(spark):
    model = resolve_tokenizer_path("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=str(model))
    docs = samples.with_conflicting_columns(
        samples.frame(spark, list(enumerate(generate_mixed_texts(500))))
    )
    counts = F.col("prefix_tokens")
    derived_columns = {
        "total": token_count(counts),
        "of_nine": token_count(counts, 9),
        "cut": truncate_to_token_budget(F.col("text"), counts, 7),
    }
    result = with_prefix_tokens(docs, model).withColumns(derived_columns).collect()

    samples.assert_conflicting_columns_preserved(result)
    assert any(np.diff(row.prefix_tokens).min(initial=0) < 0 for row in result)
    for row in result:
        text = row.text or ""
        expected = list(
            map(len, tokenizer.encode([text[:end] for end in range(len(text) + 1)]))
        )
        max_prefix_length = max(end for end, count in enumerate(expected) if count <= 7)
        assert row.prefix_tokens == expected
        assert (row.total, row.of_nine) == (expected[-1], expected[:10][-1])
        assert row.cut == (row.text and text[:max_prefix_length])


def test_counts_all_tokens_in_long_texts_and_invalid_utf8(spark):
    model = resolve_tokenizer_path("piece_bpe_32k.model")
    # The last text is deliberately invalid UTF-8.
    texts = [
        samples.generate_prose(Random(2), 1_000_000).encode(),
        b"a" * 100_000,
        b"cut \xc3",
    ]
    docs = spark.createDataFrame(pa.table({"text": texts})).select(
        F.col("text").cast("string")
    )
    actual = (
        with_prefix_tokens(docs, model)
        .select(token_count(F.col("prefix_tokens")))
        .collect()
    )
    tokenizer = SentencePieceProcessor(model_file=str(model))
    assert actual == [
        (len(tokenizer.encode(text.decode(errors="replace"))),) for text in texts
    ]


def test_fragment_cache_reuses_results_up_to_its_size_limit(monkeypatch):
    monkeypatch.setattr(fragments, "_REMEMBERED", 2)
    calls = []

    def double_fragments(cache_misses):
        calls.append("".join(cache_misses))
        return pa.array([2 * fragment for fragment in cache_misses], pa.binary())

    cache = FragmentCache(double_fragments)
    texts = TextBuffer.of(pa.array(["aba", "", "cb"]))
    for _ in range(2):
        assert cache.apply(texts, np.ones(5, bool)).to_arrow().tolist() == [
            b"aabbaa",
            b"",
            b"ccbb",
        ]
    assert calls == ["abc", "c"]
