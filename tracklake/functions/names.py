"""Normalize titles, artist names and ISRCs into join keys for record matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    isnotnull,
    java_method,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    to_json,
    translate,
    trim,
    upper,
    when,
)

# Matches everything from the first " (", " [" or " - " onward, as in "Title (Live)" or "Title - Remastered".
VERSION_SUFFIX_PATTERN = r"(?s)( \(| \[| - ).*"
# Suffix keywords that indicate another version of the same song, rather than another part of a larger work.
VERSION_WORDS = (
    "acoustic bonus clean deluxe demo edit edition explicit extended feat featuring ft instrumental live mix mono "
    "radio reissue remaster remastered remix session single stereo take unplugged version"
).split()
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def name_key(name: Column | str) -> Column:
    """Build an exact-match key by lowercasing and trimming spaces. Accents and tabs are preserved."""
    return lower(trim(name))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def loose_name(name: Column | str) -> Column:
    """Normalize a name to lowercase letters and digits, with accents removed.

    Spark has no built-in for Unicode NFKD, so this calls its bundled ICU library.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(True)
    )
    return when(
        isnotnull(name), regexp_replace(lower(decomposed), NON_ALPHANUMERIC_PATTERN, "")
    )


def loose_title(title: Column | str) -> Column:
    """Strip a title's version suffix and normalize the rest with :func:`loose_name`."""
    return loose_name(regexp_replace(title, VERSION_SUFFIX_PATTERN, ""))


def song_title(title: Column | str) -> Column:
    """Normalize a title, stripping suffixes with a version keyword but keeping others, such as "II. Andante"."""
    suffix_pattern = (
        rf"(?is) (?:[(\[]|- )(?:(?! [(\[]| - ).)*?\b(?:{'|'.join(VERSION_WORDS)})\b.*"
    )
    return loose_name(regexp_replace(title, suffix_pattern, ""))


def valid_isrc(code: Column | str) -> Column:
    """Return the normalized ISRC, or null if it is malformed or a placeholder such as "n/a" or all zeros."""
    return when(
        clean_isrc(code).rlike(r"\A[A-Z]{2}[A-Z0-9]{3}(?!0{7})[0-9]{7}\z"),
        clean_isrc(code),
    )


def clean_isrc(code: Column | str) -> Column:
    """Uppercase an ISRC and remove hyphens and spaces, returning null if the result is empty."""
    return null_if_empty(translate(upper(code), "- ", ""))


def stable_id(*columns: Column | str) -> Column:
    """Hash string columns into a deterministic SHA-256 key. Null and the empty string hash differently."""
    return sha2(to_json(array(*columns)), 256)
