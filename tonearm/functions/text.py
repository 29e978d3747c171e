"""Text normalization for matching different spellings of the same track."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_nfkd(text: Column | str) -> Column:
    """Apply Unicode NFKD normalization using Spark's bundled ICU library. ASCII text and nulls are unchanged.

    Spark treats reflective calls as non-deterministic, so select the result before joining on it.
    """
    nfkd = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.coalesce(F.when(F.octet_length(text) > F.length(text), nfkd), text)


def lookup_key(*names: Column | str) -> Column:
    """Concatenate names into a lowercase key without accents, spaces or punctuation. Scripts are not transliterated."""
    return F.regexp_replace(
        F.lower(normalize_nfkd(F.concat_ws(" ", *names))), r"[^\p{L}\p{N}_]+", ""
    )


def cleaned(text: Column | str) -> Column:
    """Lowercase the text, remove accents and punctuation, and trim and collapse spaces."""
    words = F.regexp_replace(F.lower(normalize_nfkd(text)), r"[^\p{L}\p{N}_ ]+", "")
    return F.trim(F.regexp_replace(words, " {2,}", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams of the lowercased words, each padded with two leading spaces and one trailing."""
    padded = F.concat(
        F.lit("  "),
        F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  "),
        F.lit(" "),
    )
    # The lookahead captures overlapping trigrams and skips those that only span the gap between words.
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(r"(?=(  \S|.\S.))."), 1))
