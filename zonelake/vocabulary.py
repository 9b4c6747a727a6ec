"""Disorder vocabulary and term-matching expressions."""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import let

# The vocabulary is a curated list embedded in query plans as literals, so its size is limited.
MAX_TERMS = 10_000

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


class Term(NamedTuple):
    """A search term mapped to its `canonical` disorder name.

    `in_stream` controls whether the term is matched against posts. `tag_rank` is its priority for
    dataset tagging (1 is highest), or None if it is not used for dataset tagging.
    """

    term: str
    canonical: str
    in_stream: bool = True
    tag_rank: int | None = None


@dataclass(frozen=True)
class Vocabulary:
    """Builds column expressions from terms so that tagging requires no join or shuffle."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Vocabulary":
        rows = df.select(*Term._fields).orderBy("term").take(MAX_TERMS + 1)
        if len(rows) > MAX_TERMS:
            raise ValueError(f"A vocabulary may have at most {MAX_TERMS} terms.")
        return cls(tuple(Term(*row) for row in rows))

    @property
    def disorders(self) -> list[str]:
        """The distinct canonical disorder names, in ascending order."""
        return sorted({term.canonical for term in self.terms})

    def for_posts(self) -> "Vocabulary":
        """Return the subset of the vocabulary used to search forum posts."""
        return Vocabulary(tuple(term for term in self.terms if term.in_stream))

    def labels_of(self, disorder: str) -> list[str]:
        """Return the sorted terms for a disorder, or an empty list if it is unknown."""
        return sorted(term.term for term in self.terms if term.canonical == disorder)

    def disorder_array(self) -> Column:
        """Return the canonical disorder names as an array column."""
        return _build_nested_literal(self.disorders, "array<string>")

    def canonical_of(self, label: Column | str) -> Column:
        """Look up the canonical disorder for a label, returning null if no term matches exactly."""
        term_to_disorder = {term.term: term.canonical for term in self.terms}
        return F.try_element_at(
            _build_nested_literal(term_to_disorder, "map<string, string>"), label
        )

    def disorders_where(self, predicate: Callable[[Column], Column]) -> Column:
        """Return the sorted disorders with at least one term that satisfies the predicate."""
        return F.filter(
            self._groups(), lambda group: F.exists(group["terms"], predicate)
        )["disorder"]

    def mentioned_in(self, text: Column) -> Column:
        """Return the sorted disorders with at least one term that is a substring of the text."""
        return let(
            text,
            lambda bound_text: self.disorders_where(
                _build_substring_predicate(bound_text)
            ),
        )

    def matches_in(self, text: Column) -> Column:
        """Like `mentioned_in`, but return structs of `disorder` and its sorted `matched_terms`."""

        def find_matches(bound_text: Column) -> Column:
            return F.transform(
                self._groups(),
                lambda group: F.struct(
                    group["disorder"].alias("disorder"),
                    F.filter(
                        group["terms"], _build_substring_predicate(bound_text)
                    ).alias("matched_terms"),
                ),
            )

        return F.filter(
            let(text, find_matches), lambda match: F.size(match["matched_terms"]) > 0
        )

    def best_ranked_word(self, text: Column | str) -> Column:
        """Return the highest-priority term that occurs in the text as a whole word, or null."""
        ranked_terms = sorted(
            (t.tag_rank, t.term) for t in self.terms if t.tag_rank is not None
        )
        match_exprs = [
            F.when(F.regexp_like(text, F.lit(_build_whole_word_pattern(term))), term)
            for _, term in ranked_terms
        ]
        return F.coalesce(*match_exprs, F.lit(None).cast("string"))

    def _groups(self) -> Column:
        groups = [
            {"disorder": name, "terms": self.labels_of(name)} for name in self.disorders
        ]
        return _build_nested_literal(
            groups, "array<struct<disorder: string, terms: array<string>>>"
        )


def find_matching_terms(text: Column, terms: Iterable[str]) -> Column:
    """Return the terms that are substrings of the text, preserving input order."""
    return let(
        text,
        lambda bound_text: F.filter(
            _build_nested_literal(list(terms), "array<string>"),
            _build_substring_predicate(bound_text),
        ),
    )


def _build_substring_predicate(text: Column) -> Callable[[Column], Column]:
    return lambda term: F.contains(text, term)


def _build_whole_word_pattern(term: str) -> str:
    return f"(?<!{_WORD_CHARACTER}){re.escape(term)}(?!{_WORD_CHARACTER})"


def _build_nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal via JSON. The optimiser parses it once, before query execution."""
    return F.from_json(F.lit(json.dumps(value)), schema)
