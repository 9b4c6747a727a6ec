"""Column functions for normalising, splitting and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation, converting full-width letters and ligatures to plain ones.

    Spark has no built-in for this but bundles ICU, which is called for non-ASCII text only. Spark
    does not allow the call inside an aggregate or a join condition, so select the result first.
    """
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    return F.when(F.length(text) < F.octet_length(text), normalized).otherwise(text)


def normalize_text(text: Column | str) -> Column:
    """Trim whitespace, lower-case, then apply NFKC. Nulls are preserved."""
    return normalize_nfkc(F.lower(F.btrim(text, F.lit(WHITE_SPACE))))


def normalize_label(label: Column | str) -> Column:
    """Trim and lower-case a disorder label for publishing and comparison."""
    return F.lower(F.trim(label))


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def try_decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload)


def join_with_commas(values: Column | str) -> Column:
    """Join an array's non-null elements with ', '. Return '' for a null or empty array."""
    return F.concat_ws(", ", values)


def split_labels(labels: Column | str) -> Column:
    """Split a comma-separated list of labels, keeping empty elements."""
    return F.split(labels, r",\s*")


def split_names(names: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    trimmed = F.split(F.trim(null_as_empty(names)), " *, *")
    return F.array_distinct(F.array_remove(trimmed, ""))


def percent_decode(label: Column) -> Column:
    """Decode one level of percent-encoding, preserving '+'. Return malformed labels unchanged."""
    decoded = F.try_url_decode(F.replace(label, F.lit("+"), F.lit("%2B")))
    # Invalid UTF-8 escapes are detectable only by the replacement characters the decoder inserts.
    actual_replacements = F.regexp_count(decoded, F.lit("\ufffd"))
    expected_replacements = F.regexp_count(label, F.lit("(?i)\ufffd|%EF%BF%BD"))
    return F.when(
        label.contains("%") & (actual_replacements == expected_replacements), decoded
    ).otherwise(label)


def capitalize_words(text: Column | str) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest."""
    words = F.transform(
        F.split(text, " "),
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return F.array_join(words, " ")
