"""Counts of words, symbols, lines and repetition in whole texts, in DataFrame code alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelhouse.llm.frames import let, split_on_whitespace
from reelhouse.llm.words import NON_SPACE

REPEAT_WINDOW = 8

# Articles, conjunctions and prepositions that running prose can hardly avoid.
FUNCTION_WORDS = {
    "de": "der die das den dem ein eine und ist nicht in im zu mit von auf für sich",
    "en": "the a an and or of to in on for with by as at from is are was be that this it",
    "es": "el la los las un una y de del en que por para con no es se lo",
    "fr": "le la les un une des du et de en dans pour sur au que qui est pas",
}


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Windows are compared as text."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            neighbours = (get(ordered, index + step)["window"] for step in (-1, 1))
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def added(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, index - 1))

        return aggregate(
            transform(starts, added), lit(0), lambda total, more: total + more
        )

    def numbered(window: Column, start: Column) -> Column:
        return struct(window.alias("window"), start.alias("start"))

    def count(windows: Column) -> Column:
        starts = let(sort_array(transform(windows, numbered)), repeated_starts)
        return when(_count_duplicates(windows) > 0, let(starts, covered)).otherwise(0)

    firsts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        firsts, lambda at: array_join(F.slice(words, at, REPEAT_WINDOW), " ")
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts, all zero for a null text. Words are runs between ASCII white space."""
    text = coalesce(text, lit(""))
    function_words = sorted(
        {word for words in FUNCTION_WORDS.values() for word in words.split()}
    )

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count(text, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_function_words": size(
                F.filter(words, lambda word: word.isin(function_words))
            ),
            "n_plain_words": _count(
                text, r"(?<!\S)\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?]?(?!\S)"
            ),
            "n_letterless_words": _count(text, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_capital_runs": _count(text, r"\p{Lu}{2,}"),
            "n_lines": size(lines),
            "n_finished_lines": _count(text, r"""[.!?]["')]?[ \t\r]*+(?:\n|\z)"""),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        split_on_whitespace(text),
        lambda words: let(all_lines, lambda lines: counts(words, lines)),
    )
