"""Brute-force reference implementations of the operators, over (id, text) rows."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank_of(doc_id):
    return float("inf") if doc_id is None else doc_id


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def deduplicate_words(rows, width):
    """Return each row's words, excluding any window that also occurs under a smaller id."""
    min_ranks = {}
    for doc_id, text in sorted(rows, key=lambda row: rank_of(row[0])):
        for window in sliding_windows(tuple(split_words(text)), width):
            min_ranks.setdefault(window, rank_of(doc_id))
    results = []
    for doc_id, text in rows:
        words, removed_positions = tuple(split_words(text)), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if min_ranks[window] < rank_of(doc_id):
                removed_positions.update(range(start, start + width))
        results.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return results


def deduplicate_bytes(rows, width):
    """Remove previously seen byte windows; return each row's remaining bytes and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank_of(row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        remaining = bytes(
            byte
            for byte, is_dup in zip(data, duplicate_mask, strict=True)
            if not is_dup
        )
        results[doc_id, text] = remaining, [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ]
    return [results[row] for row in rows]


def build_shingles(text, width):
    words = tuple(split_words((text or "").translate(_ASCII_LOWERCASE_TABLE)))
    return frozenset(sliding_windows(words, width) or ([words] if words else []))


def jaccard(left, right):
    overlap = len(left & right)
    return Fraction(overlap, len(left) + len(right) - overlap)


def component_ids(rows, width, threshold):
    """Return the smallest id in each row's connected component of the similarity graph."""
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(
        (i for i, shingles in enumerate(shingle_sets) if shingles), 2
    ):
        if (
            components[a] is not components[b]
            and jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        min((rows[i][0] for i in component), key=rank_of) for component in components
    ]


def compute_text_metrics(text):
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )


def evaluate_url_rules(url, rules, default):
    """Return (host, path, matched rule, verdict) by checking every (host, path, verdict) rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(_ASCII_LOWERCASE_TABLE), slash + path
    matches = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *(max(matches)[3:] if matches else (None, default))
