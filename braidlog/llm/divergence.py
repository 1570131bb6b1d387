"""Quality rules that compare a document with what is usual for its language.

Two histograms describe a text: its classes of characters, and its use of the language's most common
words. Prose stays near the language's reference in both, while menus, shouting and symbol noise do
not. Everything here is made of built-in functions, and judging shuffles no text.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from braidlog.llm.frames import nest_row, unnest_row, text_or_empty
from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage

# The classes of characters besides lower-case or caseless letters, word gaps and "all others".
_MARKED_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}、。，""",
)
# Plain characters go in two passes: Java tests listed ones by a bit set, and categories slowly.
_PLAIN = (f"[{string.ascii_lowercase}]+", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+")
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet.

    A histogram of few items strays from its source by chance. So it is not judged below its
    minimum length, and above that its squared distance may exceed the squared limit by
    ``chance`` times the number of bins per item.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.25
    min_judged_chars: int = 100
    max_word_distance: float = 0.25
    min_judged_words: int = 50
    chance: float = 0.25


def build_language_references(
    docs: DataFrame, common_words: int = 20, min_words: int = 1000
) -> DataFrame:
    """One row per ``lang`` with at least ``min_words`` words in ``docs``, all of which count.

    Columns: ``char_shares``; ``common_words``, the most frequent first and ties by spelling; and
    their ``word_shares``, with one more entry for all other words. Rows without a language are
    left out.
    """
    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    words = texts.dropna().select(
        "lang", F.explode(_split_words(F.col("text"))).alias("word")
    )
    counts = words.groupBy("lang", "word").count()
    # Each distinct word is classified once, and weighted by its count.
    chars = (
        F.sum(F.col("count") * own)
        for own in _count_char_classes(F.length("word"), F.lit(1))
    )
    totals = (
        counts.withColumn("marks", _marks(F.col("word")))
        .groupBy("lang")
        .agg(F.sum("count").alias("n_words"), F.array(*chars).alias("chars"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    common = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
    )
    return (
        totals.where(F.col("n_words") >= min_words)
        .join(common, "lang")
        .select(
            "lang",
            _normalize_counts(F.col("chars")).alias("char_shares"),
            F.col("top.word").alias("common_words"),
            _normalize_counts(
                _append_other_count(F.col("top.count"), F.col("n_words"))
            ).alias("word_shares"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure each whole text, and say in ``kept`` whether it meets the ``limits``.

    Words are separated by ASCII white space. Adds ``n_words``; ``word_chars``; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; ``n_repeat_words``, the words
    in windows that the text has twice; ``base_failed``, for too few words or too many repeated
    ones; and the Jensen-Shannon ``char_distance`` and ``word_distance``, from 0 to 1. A distance is
    null, and rejects nothing, if the text is too short or its ``lang`` is null or has no reference.
    Windows are compared by 64-bit hashes.
    """
    rows = nest_row(
        docs,
        lang=F.col("lang").cast("string"),
        text=text_or_empty(),
        id=F.col("doc_id"),
    )
    references = stage(
        references.withColumn("common", _hash_words(F.col("common_words")))
    )
    most_common = references.agg(F.max(F.size("common"))).first()[0] or 1
    rows = lookup_join(rows, references, ["lang"], "left", spread_by=["id", "text"])
    rows = (
        rows.withColumn("words", _split_words(F.col("text")))
        .withColumns(
            {"words": _hash_words(F.col("words")), "unspaced": F.concat_ws("", "words")}
        )
        .withColumns(
            {"marks": _marks(F.col("unspaced")), "n_word_chars": F.length("unspaced")}
        )
        .transform(_with_window_hashes, limits.repeat_window)
    )
    words, n_words = F.col("words"), F.col("n_words")
    measured = _with_columns_evaluated_once(
        rows,
        n_words=F.size(words).cast("long"),
        word_chars=F.col("n_word_chars").cast("long"),
        n_symbols=F.regexp_count("marks", F.lit(_SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(F.col("text")).cast("long"),
        n_repeat_words=_count_repeated_words(
            F.col("windows"), limits.repeat_window
        ).cast("long"),
        char_counts=F.array(*_count_char_classes(F.col("n_word_chars"), F.size(words))),
        word_counts=_count_occurrences(words, F.col("common"), most_common),
    ).withColumn("word_counts", _append_other_count(F.col("word_counts"), n_words))
    char_distance, chars_stray = _check_divergence(
        "char_counts",
        "char_shares",
        limits.min_judged_chars,
        limits.max_char_distance,
        limits,
    )
    word_distance, words_stray = _check_divergence(
        "word_counts",
        "word_shares",
        limits.min_judged_words,
        limits.max_word_distance,
        limits,
    )
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    return unnest_row(
        measured,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed=base_failed,
        kept=~(base_failed | chars_stray | words_stray),
        char_distance=char_distance,
        word_distance=word_distance,
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The distance between two arrays of shares: 0 if they are equal, 1 if they are disjoint."""

    def both_ways(p: Column, q: Column) -> Column:
        return sum(
            F.when(own > 0, own * F.log2(2 * own / (p + q))).otherwise(0)
            for own in (p, q)
        )

    return F.sqrt(F.abs(_array_sum(F.zip_with(first, second, both_ways))) / 2)


def _check_divergence(
    counts: str,
    shares: str,
    min_items: int,
    max_distance: float,
    limits: QualityThresholds,
) -> tuple[Column, Column]:
    """A histogram's distance from its reference, and whether that is too far."""
    items = _array_sum(F.col(counts))
    distance = jensen_shannon_distance(_normalize_counts(F.col(counts)), F.col(shares))
    distance = F.when(items >= max(min_items, 1), distance)
    allowed = max_distance**2 + limits.chance * F.try_divide(F.size(counts), items)
    return distance, F.coalesce(distance**2 > allowed, F.lit(False))


def _split_words(text: Column) -> Column:
    """Splitting at one fixed character is much faster than splitting at a pattern."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _marks(unspaced: Column) -> Column:
    """All characters but the plain letters."""
    for plain in _PLAIN:
        unspaced = F.regexp_replace(unspaced, plain, "")
    return unspaced


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_window_hashes(rows: DataFrame, width: int) -> DataFrame:
    """Add a hash of each run of ``width`` hashed ``words``, by doubling the width."""
    rows = rows.withColumn("windows", F.col("words"))
    windows = F.col("windows")
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        ahead = F.slice(windows, 1 + step, F.size(windows))
        rows = rows.withColumn(
            "windows", F.zip_with(windows, ahead, lambda a, b: F.xxhash64(a, b))
        )
        reached += step
    whole = F.greatest(F.size("words") - width + 1, F.lit(0))
    return rows.withColumn("windows", F.slice(windows, 1, whole))


def _count_char_classes(in_words: Column, gaps: Column) -> list[Column]:
    """The histogram of classes, for a row with ``marks``. Each word counts for one gap."""
    marks = F.length("marks")
    marked = [
        F.length(F.regexp_replace("marks", f"[^{kind}]+", ""))
        for kind in _MARKED_CLASSES
    ]
    return [in_words - marks, gaps, *marked, marks - sum(marked)]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(windows: Column, width: int) -> Column:
    """Only the texts that have a window twice sort their windows, to find out where."""

    def placed(window: Column, start: Column) -> Column:
        return F.struct(window.alias("window"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["window"] for step in (-1, 1))
            return (own["window"] == before) | (own["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def coverage(firsts: Column) -> Column:
        def added(start: Column, place: Column) -> Column:
            return F.least(start - F.get(firsts, place - 1), F.lit(width))

        return _array_sum(F.transform(firsts, added))

    covered = _let(
        _let(F.sort_array(F.transform(windows, placed)), repeated_starts), coverage
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        covered
    )


def _count_occurrences(words: Column, wanted: Column, most_wanted: int) -> Column:
    """How often each wanted word occurs. Spelled out, the loop stays in generated code."""
    others = (
        F.array_remove(words, F.get(wanted, place)) for place in range(most_wanted)
    )
    counts = F.array(*(F.size(words) - F.size(rest) for rest in others))
    return F.when(wanted.isNotNull(), F.slice(counts, 1, F.size(wanted)))


def _append_other_count(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - _array_sum(counts)))


def _normalize_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if the body uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so that no later filter is pushed below and repeats them."""
    named = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.withColumn("once", F.array(named)).select("*", F.inline_outer("once"))
