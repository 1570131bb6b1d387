"""BPE encoding and decoding of Spark columns using a tokenization automaton.

The vocabulary is a JSON file in the ``tokenizers`` format. That library is used only for
normalization and pre-tokenization; the merges are compiled into a :class:`TokenAutomaton`, which is
broadcast to the executors. Its size depends only on the vocabulary.
"""

import json
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from braidlog.llm.arrays import (
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    iter_slices,
    segment_sums,
)
from braidlog.llm.automaton import TokenAutomaton
from braidlog.llm.fragments import CHUNK_BYTES, FragmentCache
from braidlog.llm.frames import broadcast_model

ID_BYTES = 4

_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_CONTEXT_FLAGS = ("lstrip", "rstrip", "single_word")
_FRAGMENT_BATCH_SIZE = 32_768
# Texts are split before a space that precedes a word, and between a word and these characters.
_WORD_TERMINATORS = "\n,.!?;:"
_ALPHANUMERIC = list((string.ascii_letters + string.digits).encode())
# UTF-8 lead bytes of the two-byte characters from U+00C0 up, none of which is whitespace.
_LETTER_LEAD_BYTES = list(range(0xC3, 0xE0))
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PROBE_TEXT = "Two  words,\n\n thenMore Éé 12.5; it's a:b!? End.\n"


class BpeCodec:
    """BPE column functions for one vocabulary. Token ids are packed as little-endian uint32."""

    def __init__(self, spark: SparkSession, vocab_path: str | Path):
        spec = json.loads(Path(vocab_path).read_text(encoding="utf-8"))
        self._encoder = broadcast_model(spark, Encoder(spec))
        self._decoder = broadcast_model(spark, Decoder(spec))

    def encode(self, text: Column) -> Column:
        """Encode each text as token ids, without truncating it or adding special tokens.

        Null text yields no ids. Special tokens that appear in the text map to their ids. Invalid
        UTF-8 bytes are treated as U+FFFD.
        """
        encoder = self._encoder

        @F.arrow_udf("binary")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(TextBuffer.to_arrow, encoder.value.encode(batches))

        return bpe_encode(_sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids, including special tokens. Unknown ids and null input yield no text."""
        decoder = self._decoder

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(decoder.value.decode, iter_text_chunks(batches, CHUNK_BYTES))

        return bpe_decode(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``decoded`` text, using one Python worker, not two."""
        encoder, decoder = self._encoder, self._decoder

        @F.arrow_udf("ids binary, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encoder.value.encode(batches):
                fields = [ids.to_arrow(), decoder.value.decode(ids)]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return bpe_round_trip(_sanitize_text(text))


class Encoder:
    """Pre-tokenizes texts into words and encodes them with the automaton."""

    def __init__(self, spec: dict):
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        all_literal = not any(
            token[flag] for token in added_tokens for flag in _CONTEXT_FLAGS
        )
        all_literal &= not (
            spec["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not all_literal
        ):
            raise ValueError(
                "Only plain BPE models with literal special tokens are supported"
            )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._splitter = _PreTokenizer(spec)
        # A Python worker keeps its copy of a broadcast, so later tasks start with a warm cache.
        self._memo = FragmentCache(self._encode_fragments)
        self._inner = _build_symbol_table(vocab, "")
        self._final = _build_symbol_table(vocab, suffix)
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        symbols = {
            *self._inner.tolist(),
            *self._final.tolist(),
            *(token["id"] for token in added_tokens),
        }
        self.automaton = TokenAutomaton(
            sorted(symbols - {-1}),
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[TextBuffer]:
        """Yield the token ids of all texts, one chunk at a time."""
        for texts in iter_text_chunks(batches, CHUNK_BYTES):
            yield self._memo.apply(texts, _find_safe_boundaries(texts.data))

    def _encode_fragments(self, texts: list[str]) -> pa.BinaryArray:
        encoded = (
            self._encode(texts[batch])
            for batch in iter_slices(len(texts), _FRAGMENT_BATCH_SIZE)
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *encoded])

    def _encode(self, texts: list[str]) -> pa.BinaryArray:
        words, special_ids, text_offsets = self._splitter.words(texts)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final.take(code_points[last_indices], mode="clip")
        symbols[offsets[list(special_ids)]] = list(special_ids.values())

        in_vocab = symbols >= 0
        ids, offsets = self.automaton.encode(
            symbols[in_vocab], lengths_to_offsets(segment_sums(in_vocab, offsets))
        )
        return TextBuffer(
            ids.astype("<u4").view(np.uint8), ID_BYTES * offsets[text_offsets]
        ).to_arrow()


class _PreTokenizer:
    """Normalizes texts and splits them into words according to the tokenizer spec."""

    def __init__(self, spec: dict):
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(
            json.dumps(
                {
                    **spec,
                    "model": empty_model,
                    "added_tokens": [],
                    "post_processor": None,
                }
            )
        )
        if self._library.pre_tokenizer is None:
            raise ValueError("The vocabulary must say how to split words")
        # Fast path: most fragments are a space followed by Latin letters, which form a single word
        # that can be translated character by character.
        self._is_plain = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        self._respelled = {
            ord(char): "".join(self._split(char)) for char in f" {_LATIN_LETTERS}"
        }
        self._check_shortcuts()

    def words(self, texts: list[str]) -> tuple[list[str], dict[int, int], list[int]]:
        """Return all words, special token ids by word index, and each text's word offset."""
        words, special_ids, offsets = [], {}, [0]
        for text in texts:
            if self._is_plain(text):
                words.append(text.translate(self._respelled))
            else:
                for part in self._specials.split(text):
                    if part in self._special_ids:
                        special_ids[len(words)] = self._special_ids[part]
                    words += [" "] if part in self._special_ids else self._split(part)
            offsets.append(len(words))
        return words, special_ids, offsets

    def _split(self, text: str) -> list[str]:
        if normalizer := self._library.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _check_shortcuts(self) -> None:
        def split_fragments(text):
            data = np.frombuffer(text.encode(), np.uint8)
            return [
                bytes(part).decode()
                for part in np.split(data, _find_safe_boundaries(data).nonzero()[0])
            ]

        specials_intact = all(
            split_fragments(token) == [token] and not token.isalpha()
            for token in self._special_ids
        )
        if not specials_intact or self.words(split_fragments(_PROBE_TEXT))[
            0
        ] != self._split(_PROBE_TEXT):
            raise ValueError(
                "The vocabulary must split words at spaces and punctuation only"
            )


class Decoder:
    """Maps each token id to its raw bytes for a byte-level decoder, or else to its token string."""

    def __init__(self, spec: dict):
        decoder_type = spec["decoder"] and spec["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder_type} is not supported")
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {entry["id"]: entry["content"] for entry in spec["added_tokens"]}
        char_to_byte = _build_byte_alphabet() if decoder_type else {}
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_level = char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._labels = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder_type else b" "

    def decode(self, ids: TextBuffer) -> pa.StringArray:
        tokens = self._labels.take(
            np.minimum(ids.data.view("<u4"), len(self._labels) - 1)
        )
        offsets = ids.offsets // ID_BYTES
        if tokens.null_count:
            offsets = lengths_to_offsets(
                segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
            )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a pre-tokenized word."""

    def is_in(values, *choices):
        return np.isin(np.arange(256), choices).take(values)

    boundary_mask = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    boundary_mask[spaces] = is_in(data[spaces + 1], *_ALPHANUMERIC, *_LETTER_LEAD_BYTES)
    terminators = np.flatnonzero(is_in(data[1:], *_WORD_TERMINATORS.encode())) + 1
    boundary_mask[terminators] = is_in(data[terminators - 1], *_ALPHANUMERIC)
    return boundary_mask


def _build_symbol_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus ``suffix``.

    Unknown characters map to -1, as does the last entry, which handles clipped lookups.
    """
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids) + 2, -1, np.int32)
    table[list(ids)] = list(ids.values())
    return table


def _build_byte_alphabet() -> dict[str, int]:
    """Map the characters of byte-level tokens to byte values.

    Printable bytes use their own code point; the rest are numbered consecutively from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }
