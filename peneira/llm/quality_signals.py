"""What the quality rules measure in a text. All of it is computed within the row, by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, let
from peneira.llm.corpus import WORD_PATTERN, text_or_empty, extract_words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A mean word length is measured as a share of this many characters.
_MAX_MEAN_WORD_LENGTH = 25


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """The words covered by windows that occur again. Sorting brings equal windows together in O(n log n)."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (one["hash"] == before["hash"]) | (one["hash"] == after["hash"])

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, n: F.least(start - F.get(starts, n - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, more: total + more)

    placed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + shift] for shift in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(windows, _count_words_in_repeated_windows)
    ).otherwise(0)


def text_counts(text: ColumnOrName) -> Column:
    """The counts of a whole text, as an array of one struct for ``inline``; all are 0 for a null text.

    ``word_chars`` are the code points in words, and ``n_symbols``, ``n_capitals`` and ``n_non_letters`` those of a
    kind. ``n_lines`` have a word, and ``n_dup_lines`` of them equal an earlier line. ``n_repeat_words`` lie in a
    window of five words that the text has more than once, its first occurrence included.
    """
    whole = text_or_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_chars(whole, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": _count_chars(whole, r"\p{Lu}"),
            "n_non_letters": _count_chars(whole, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.zip_with(F.array(extract_words(text)), F.array(lines), counts)


def fails_base_rules() -> Column:
    """Over the columns of ``text_counts``: whether a text is too short or too repetitive for any corpus."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def rule_levels() -> Column:
    """Over the columns of ``text_counts``: a map from each adjustable rule to a level from 0 to 100, high being bad."""
    shares = {
        "symbols": ("n_symbols", F.col("word_chars")),
        "capitals": ("n_capitals", F.col("word_chars")),
        "non_letters": ("n_non_letters", F.col("word_chars")),
        "long_words": ("word_chars", _MAX_MEAN_WORD_LENGTH * F.col("n_words")),
        "repeated_lines": ("n_dup_lines", F.col("n_lines")),
        "repeated_words": ("n_repeat_words", F.col("n_words")),
    }
    levels = [
        F.ceil(100 * F.col(part) / F.greatest(whole, F.lit(1)))
        for part, whole in shares.values()
    ]
    bounded = [F.least(level, F.lit(100)).cast("int") for level in levels]
    return F.map_from_arrays(F.lit(list(shares)), F.array(*bounded))
