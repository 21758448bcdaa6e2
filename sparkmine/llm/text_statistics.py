"""Counts that describe a text's make-up, as built-in expressions over one row at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from sparkmine.llm.expressions import bind_once

REPEAT_WINDOW_WORDS = 3
_WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# A string has under 2**31 bytes, and so under 2**30 words.
_POSITION_BITS = 30


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements whose ``key`` is not unique in the array. Sorting must put equal keys side by side."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda each, at: key(each).isin(
                *(key(get(ordered, at + step)) for step in (-1, 1))
            ),
        )

    return bind_once(sort_array(values), twins)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """The number of words inside windows that occur twice or more.

    Sorting numbers that hold a window's hash above its position finds the suspects quickly.
    Only those are then compared word for word.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + ahead] for ahead in range(REPEAT_WINDOW_WORDS)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    last_words = F.slice(words, REPEAT_WINDOW_WORDS, size(words))
    numbers = transform(
        last_words, lambda _, at: shiftleft(xxhash64(*window(at)), _POSITION_BITS) + at
    )
    suspects = _filter_to_duplicates(
        numbers, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeats = _filter_to_duplicates(
        transform(suspects, spelled), lambda suspect: suspect["words"]
    )
    covered = transform(
        repeats["start"], lambda start: sequence(start, start + REPEAT_WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def compute_text_statistics(rows: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, by its counts.

    Words stand between ASCII white space, and lines are the parts between line feeds that have a word.
    ``word_chars`` are the code points in words, ``n_non_letters`` those that are no letters, ``n_symbols`` those of
    ``#*$%&|<>`` and ``n_capitals`` the upper-case letters. ``n_dup_lines`` equal an earlier line.
    ``n_repeat_words`` lie in a window of three words that occurs twice or more, the first time included.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = {
        "words": array_remove(split(text, f"[{_WHITESPACE_CHAR_CLASS}]+"), ""),
        "lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHAR_CLASS}]")
        ),
    }
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_non_letters": length(
            regexp_replace(text, rf"[\p{{L}}{_WHITESPACE_CHAR_CLASS}\p{{M}}]+", "")
        ),
        "n_symbols": _count_matching_chars(text, _SYMBOL_PATTERN),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(words, _count_words_in_repeated_windows),
    }
    counted = rows.withColumns(parts).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return counted.drop("text", *parts)
