"""Caching so that each distinct text fragment in a task is tokenized only once.

Words repeat often. Texts can be split at any boundary the tokenizer never looks across, and
concatenating the results for the fragments gives the result for the full text.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from braidlog.llm.arrays import TextBuffer

# Texts are tokenized in chunks of this size.
CHUNK_BYTES = 4 << 20

_REMEMBERED = 500_000
_MAX_CACHE_BYTES = 8 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory, filename)


class FragmentCache:
    """A bounded cache around a function that maps text fragments to bytes."""

    def __init__(self, compute: Callable[[list[str]], pa.BinaryArray]):
        self._compute = compute
        self._known = self._results = pa.array([], pa.binary())

    def apply(self, texts: TextBuffer, boundary_mask: np.ndarray) -> TextBuffer:
        """Split before each byte set in ``boundary_mask`` and concatenate the results per text."""
        boundary_mask = np.append(boundary_mask, True)
        boundary_mask[texts.offsets] = True
        fragment_offsets = np.flatnonzero(boundary_mask)
        fragments = TextBuffer(texts.data, fragment_offsets).to_arrow()

        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        cache_misses = dict_encoded.dictionary[n_cached:].cast(pa.string()).to_pylist()
        results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        joined = TextBuffer.of(results.take(dict_encoded.indices[n_cached:]))

        n_within_budget = (
            np.searchsorted(
                TextBuffer.of(dict_encoded.dictionary).offsets, _MAX_CACHE_BYTES
            )
            - 1
        )
        cache_size = min(n_within_budget, _REMEMBERED)
        self._known, self._results = (
            dict_encoded.dictionary[:cache_size],
            results[:cache_size],
        )
        return TextBuffer(
            joined.data,
            joined.offsets[np.searchsorted(fragment_offsets, texts.offsets)],
        )
