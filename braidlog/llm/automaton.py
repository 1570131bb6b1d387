"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA". Initially one
state loops on every base symbol. Each merge of ``u`` and ``v`` then adds an arc ``uv`` parallel to
each path ``u``, ``v``, and redirects the arcs ``u`` to a copy of their target state that has no arc
``v``. Every word corresponds to exactly one path, whose labels are its tokens.

All arcs with the same label share a target state, so a transition needs only that state and whether
the arc exists. Labels are indexed so that each merge disallows one contiguous interval, which keeps
the transition table at a few million interval bounds instead of the billions of cells in a dense one.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd

from braidlog.llm.arrays import lengths_to_offsets, segment_sums

_NONE = -1


class TokenAutomaton:
    """A BPE DFA compiled from the ids of the base ``symbols`` and (left, right, result) ``merges``.

    Arrays indexed by token have one extra entry, so that index -1 is a sentinel for no token.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self._slots = max([*symbols, *(merged for _, _, merged in merges)]) + 2
        label_indices, interval_sizes = _number_labels(symbols, merges)
        # Map each label to its target state, stored as the sorted bounds of disallowed intervals.
        targets = dict.fromkeys(symbols, array("I"))
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if left not in targets or right not in targets:
                continue
            if bisect_right(targets[left], label_indices[right]) % 2:
                continue
            targets[merged], token_symbols[merged] = (
                targets[right],
                token_symbols[left] + token_symbols[right],
            )
            targets[left] = _remove_arcs(
                targets[left],
                label_indices[right],
                label_indices[right] + interval_sizes[merged],
            )
        self._store_transitions(targets, label_indices)
        self._store_spellings(token_symbols)

    def accepts(self, previous: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Check whether each label can follow its ``previous`` token (-1 for the start state)."""
        cells = self._rows[previous] + self._columns[labels]
        return np.searchsorted(self._bounds, cells, "right") % 2 == 0

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a batch of words. Input and output are both flat values with offsets.

        All words advance in lockstep, using greedy longest match and backtracking at dead ends.
        Only one path reaches any position, so no position is entered twice.
        """
        symbols = np.insert(symbols, offsets[1:], _NONE)
        offsets = offsets + np.arange(len(offsets))
        longest = self._longest_labels(symbols)
        incoming, outgoing = np.full((2, len(symbols)), _NONE, np.int32)
        positions = offsets[:-1][symbols[offsets[:-1]] != _NONE]
        labels = longest[positions]
        while len(positions):
            previous = incoming[positions]
            backtracking = labels == _NONE
            advancing = ~backtracking & self.accepts(previous, labels)
            outgoing[positions] = labels
            attempted = np.where(backtracking, previous, labels)
            positions = positions + self._lengths[attempted] * (
                advancing.astype(np.int8) - backtracking
            )
            incoming[positions[advancing]] = labels[advancing]
            labels = np.where(advancing, longest[positions], self._shorter[attempted])
            unfinished = symbols[positions] != _NONE
            positions = positions[unfinished]
            labels = labels[unfinished]
        return outgoing[outgoing != _NONE], lengths_to_offsets(
            segment_sums(outgoing != _NONE, offsets)
        )

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        """Find the longest token that starts at each position, using the token trie."""
        longest = symbols.astype(np.int32)
        starts = np.flatnonzero(symbols != _NONE)
        nodes, depth = symbols[starts].astype(np.int64), 1
        while len(starts):
            edges = self._trie_edges.get_indexer(
                nodes * self._slots + symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            labels = self._trie_labels[edges]
            longest[starts[labels != _NONE]] = labels[labels != _NONE]
            nodes, depth = edges + self._slots, depth + 1
        return longest

    def _store_transitions(
        self, targets: dict[int, array], label_indices: dict[int, int]
    ) -> None:
        """Flatten the states into one table. Row 0 is the start state, which allows every label."""
        states = {id(state): state for state in targets.values()}
        row_offsets = {
            key: (index + 1) * self._slots for index, key in enumerate(states)
        }
        dtype = np.promote_types(
            np.min_scalar_type((len(states) + 1) * self._slots), np.uint32
        )
        self._rows, self._columns = np.zeros((2, self._slots), dtype)
        self._rows[list(targets)] = [
            row_offsets[id(state)] for state in targets.values()
        ]
        self._columns[list(label_indices)] = list(label_indices.values())
        sizes = [len(state) for state in states.values()]
        self._bounds = np.repeat(np.array(list(row_offsets.values()), dtype), sizes)
        self._bounds += np.frombuffer(b"".join(states.values()), np.uint32)

    def _store_spellings(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the token trie. First-level nodes use symbol ids; deeper ids start at ``_slots``."""
        self._lengths = np.zeros(self._slots, np.int32)
        self._shorter = np.full(self._slots, _NONE, np.int32)
        edges: dict[int, int] = {}
        labels: dict[int, int] = {}
        for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
            node, *suffix = token_symbols[token]
            prefix_token = _NONE
            for symbol in suffix:
                prefix_token = labels.get(node, prefix_token)
                node = edges.setdefault(
                    node * self._slots + symbol, self._slots + len(edges)
                )
            labels[node], self._lengths[token], self._shorter[token] = (
                token,
                len(suffix) + 1,
                prefix_token,
            )
        self._trie_edges = pd.Index(list(edges), np.int64)
        self._trie_labels = np.array(
            [labels.get(node, _NONE) for node in edges.values()], np.int32
        )


def _number_labels(
    symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's label index and the size of the interval that each merge disallows.

    A state without the arc ``v`` never gains the arcs that later merges derive from ``v``. Tokens
    are therefore indexed in preorder: each is followed by the subtrees that extend it, latest first.
    """
    vocab = set(symbols)
    for left, right, merged in merges:
        if left not in vocab or right not in vocab or merged in vocab:
            raise ValueError("Each merge must make a new token from two earlier ones")
        vocab.add(merged)

    subtree_sizes = dict.fromkeys(vocab, 1)
    relative_offsets = {}
    interval_sizes = {}
    for left, right, merged in reversed(merges):
        relative_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        # When a token merges with itself this includes the result, as the left pair merges first.
        interval_sizes[merged] = subtree_sizes[right]
    root_indices = lengths_to_offsets([subtree_sizes[symbol] for symbol in symbols])[
        :-1
    ]
    label_indices = dict(zip(symbols, root_indices.tolist(), strict=True))
    for left, _, merged in merges:
        label_indices[merged] = label_indices[left] + relative_offsets[merged]
    return label_indices, interval_sizes


def _remove_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` without the arcs whose label indices are in ``[start, end)``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return state[:lo] + array("I", new_bounds) + state[hi:]
