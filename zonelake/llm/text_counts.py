"""Column expressions for count-based text quality metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.llm.documents import WHITESPACE_CHARS

# Regex character classes, without the enclosing brackets.
SYMBOL_CHARS = "#*$%&|<>"
UPPERCASE_CHARS = r"\p{Lu}"
DIGIT_CHARS = "0-9"


def count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def count_word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def count_duplicates(values: Column) -> Column:
    """Count the duplicate elements of an array, excluding first occurrences."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def safe_ratio(count: Column, total: Column) -> Column:
    """Return `count` as a fraction of `total`, or zero if both are zero."""
    return count / F.greatest(total, F.lit(1))


def map_windows(words: Column, size: int, function) -> Column:
    """Apply `function(window_words, position)` to every sliding window of `size` words."""

    def transform_windows(arr: Column) -> Column:
        def apply(word: Column, pos: Column) -> Column:
            return function(
                [word, *(F.get(arr, pos + offset) for offset in range(1, size))], pos
            )

        return F.transform(
            F.slice(arr, 1, F.greatest(F.size(arr) - size + 1, F.lit(0))), apply
        )

    return let(words, transform_windows)


def count_words_in_repeated_windows(words: Column, size: int = 3) -> Column:
    """Count the words covered by repeated n-grams, including their first occurrences."""

    def with_position(window: list[Column], pos: Column) -> Column:
        return F.struct(F.concat_ws(" ", *window).alias("text"), pos.alias("place"))

    def get_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_windows, index + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == before) | (window["text"] == after)

        return F.filter(sorted_windows, is_duplicate)["place"]

    positions = let(
        F.sort_array(map_windows(words, size, with_position)), get_duplicate_positions
    )
    covered_positions = F.transform(
        positions, lambda pos: F.sequence(pos, pos + size - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
