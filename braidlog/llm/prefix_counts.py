"""The exact token count of every prefix of a text, for a SentencePiece BPE model.

Counts do not simply rise along a text: one more character can merge several tokens into one. But
a sequence of tokens is the BPE encoding of its text exactly if each adjacent pair is the encoding
of its own text. So the last token of a prefix is the one token ending there that may follow the
last token of the prefix before it, and ``count[i] = count[i - len(token)] + 1``.

The stored counts answer questions of length, truncation and budget with built-in functions alone.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from braidlog.llm.arrays import (
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from braidlog.llm.fragments import CHUNK_BYTES, FragmentCache
from braidlog.llm.frames import broadcast_model, text_or_empty

# The character that stands for a space in pieces, and one for private use, which is in no piece.
_SPACE_MARK, _STRANGER = "▁", "\U0010fffd"
_MAX_CACHED_PAIRS = 1 << 18
_PROBE_TEXT = "  Ｔwo  ﬁne words,\tthen 12.5 naïve\n\nunderstandings "


def with_prefix_tokens(docs: DataFrame, model: str | Path) -> DataFrame:
    """Add ``prefix_tokens``, whose entry ``i`` is the token count of the first ``i`` characters.

    No begin or end token is counted, and the strings of special tokens are ordinary text. An empty
    or null text gives ``[0]``. Bytes that are not UTF-8 count as U+FFFD. The model must be BPE with
    byte fallback and must leave texts unnormalized.
    """
    counter = PrefixTokenCounter(Path(model).read_bytes())
    counter.check_model()
    shared = broadcast_model(docs.sparkSession, counter)

    @F.arrow_udf("array<int>")
    def prefix_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(shared.value.count, iter_text_chunks(columns, CHUNK_BYTES))

    text = F.replace(F.make_valid_utf8(text_or_empty()), F.lit(_SPACE_MARK), F.lit(" "))
    return docs.withColumn("prefix_tokens", prefix_tokens(F.concat(F.lit(" "), text)))


def token_count(
    prefix_tokens: Column, characters: Column | int | None = None
) -> Column:
    """The tokens of the whole text, or of the text cut after so many characters."""
    if characters is None:
        return F.element_at(prefix_tokens, -1)
    last = F.size(prefix_tokens) - 1
    return F.get(
        prefix_tokens,
        F.greatest(F.least(F.lit(characters), last), F.lit(0)).cast("int"),
    )


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    fitting = F.transform(
        prefix_tokens, lambda count, length: F.when(count <= budget, length)
    )
    return F.zeroifnull(F.array_max(fitting))


def truncate_to_token_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """The longest prefix of the text that has at most ``budget`` tokens when encoded on its own."""
    return F.left(text, max_prefix_length(prefix_tokens, budget))


class PrefixTokenCounter:
    """The dynamic programme for one model, with what one Python worker has learnt so far."""

    def __init__(self, proto: bytes):
        model = self._model = SentencePieceProcessor(model_proto=proto)
        self._ids = {
            model.id_to_piece(number).replace(_SPACE_MARK, " "): number
            for number in range(len(model))
            if not (
                model.is_control(number)
                or model.is_unknown(number)
                or model.is_byte(number)
            )
        }
        # For every ending of a piece, whether it is a piece itself.
        self._endings = {
            piece[start:]: False for piece in self._ids for start in range(len(piece))
        }
        self._endings |= dict.fromkeys(self._ids, True)
        inner_pairs = {
            a << 8 | b for piece in self._ids for a, b in pairwise(piece.encode())
        }
        pairs = np.arange(1 << 16)
        self._separable = ~np.isin(pairs, list(inner_pairs)) & (pairs & 0xC0 != 0x80)
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self._memo = FragmentCache(self._steps)

    def __reduce__(self):
        """Only the model travels. A worker builds the tables once, and keeps them between tasks."""
        return type(self), (self._model.serialized_model_proto(),)

    def count(self, texts: TextBuffer) -> pa.ListArray:
        """The counts of texts that begin with the space which the model puts before every text."""
        cuts = np.ones(len(texts.data), bool)
        cuts[1:] = self._separable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        steps, offsets = self._memo.apply(texts, cuts)
        counts = np.cumsum(steps.view(np.int8), dtype=np.int32)
        firsts = offsets[:-1]
        counts -= np.repeat(counts[firsts] - steps[firsts], np.diff(offsets))
        counts[firsts] = 0
        return to_list_array(counts, offsets)

    def check_model(self) -> None:
        """Refuse a model whose counts the dynamic programme would not give."""
        expected = [
            len(self._model.encode(_PROBE_TEXT[:end]))
            for end in range(len(_PROBE_TEXT) + 1)
        ]
        falls_back = self._model.is_byte(self._model.encode(_STRANGER)[-1])
        if (
            not falls_back
            or self.count(TextBuffer.of(pa.array([f" {_PROBE_TEXT}"])))[0].as_py()
            != expected
        ):
            raise ValueError(
                "The model must be BPE with byte fallback and no normalization"
            )

    def _steps(self, fragments: list[str]) -> pa.BinaryArray:
        """For each character of each fragment, by how much it changes the count, as a signed byte.

        In sorted order, a fragment takes over the table of the prefix it shares with the last one.
        """
        order = sorted(range(len(fragments)), key=fragments.__getitem__)
        lasts, counts, previous, steps = [""], [0], "", []
        for fragment in map(fragments.__getitem__, order):
            shared = 0
            for old, new in zip(previous, fragment, strict=False):
                if old != new:
                    break
                shared += 1
            del lasts[shared + 1 :], counts[shared + 1 :]
            self._extend(fragment, lasts, counts)
            steps += map(sub, counts[1:], counts)
            previous = fragment
        offsets = lengths_to_offsets([len(fragments[number]) for number in order])
        return (
            TextBuffer(np.array(steps, np.int8), offsets)
            .to_arrow()
            .take(np.argsort(order))
        )

    def _extend(self, fragment: str, lasts: list[str], counts: list[int]) -> None:
        """Append the last token and the count of each further prefix of the fragment."""
        endings = self._endings
        may_follow = self._may_follow
        for end in range(len(lasts), len(fragment) + 1):
            start = end - 2
            while start >= 0 and (token := fragment[start:end]) in endings:
                if endings[token] and may_follow(lasts[start], token):
                    lasts.append(token)
                    counts.append(counts[start] + 1)
                    break
                start -= 1
            else:
                # The character stands alone; one that is no piece becomes a token per byte.
                token = fragment[end - 1]
                known = token in self._ids
                lasts.append(token if known else "")
                counts.append(counts[-1] + (1 if known else len(token.encode())))

    def _stay_apart(self, first: str, second: str) -> bool:
        """Whether the model encodes the text of two pieces, the first maybe empty, as these two."""
        expected = [self._ids[piece] for piece in (first, second) if piece]
        return (
            self._model.encode(_STRANGER + first + second)[-len(expected) :] == expected
        )
