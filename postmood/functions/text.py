"""Text normalization and tokenization for posts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s and \w match ASCII only, so list the Unicode classes explicitly.
WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
NAME = r"[\p{L}\p{N}_]+"
LINK_OR_MENTION = rf"(?:http|www)[^{WHITESPACE}]+|@{NAME}"
HASHTAG = rf"#({NAME})"

# Skips a URL or mention, or captures a span of text to keep. Each span ends before the next
# "h" or "w", where a URL could start.
_RETAINED_TEXT_PATTERN = (
    rf"{LINK_OR_MENTION}|([a-z{WHITESPACE}][abcdefgijklmnopqrstuvxyz ]*)"
)


def fill_missing_text(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lowercase(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, treating null as an empty string."""
    return F.lower(fill_missing_text(text))


def strip_urls_mentions(text: Column | str) -> Column:
    """Remove URLs and @mentions from lowercased text, even if they start mid-word."""
    return F.regexp_replace(text, LINK_OR_MENTION, "")


def strip_digits(text: Column | str) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(text, r"\p{Nd}+", "")


def strip_non_letters(text: Column | str) -> Column:
    """Remove all but a-z and whitespace from lowercased text, without inserting spaces."""
    return F.regexp_replace(text, rf"[^a-z{WHITESPACE}]+", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def text_words(text: Column | str) -> Column:
    """Extract lowercase ASCII words from raw text in order, or an empty array if there are none.

    Equivalent to applying the steps above in order and splitting on spaces. Single-pass
    extraction takes less than half the time of the chained replacements.
    """
    cleaned = F.concat_ws(
        "", F.regexp_extract_all(lowercase(text), F.lit(_RETAINED_TEXT_PATTERN), 1)
    )
    return F.regexp_extract_all(cleaned, F.lit("[a-z]+"), 0)


def clean_text(text: Column | str) -> Column:
    """Normalize raw text to words separated by single spaces. Never returns null."""
    return join_tokens(text_words(text))


def tokenize(tokens: Column | str) -> Column:
    """Lowercase a stored token string and split it into terms on ASCII whitespace."""
    return F.regexp_extract_all(lowercase(tokens), F.lit(r"\S+"), 0)


def join_tokens(words: Column | str) -> Column:
    """Join words with single spaces to match the corpus storage format."""
    return F.array_join(words, " ")


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags from raw text, without the leading '#'."""
    return F.array_distinct(F.regexp_extract_all(lowercase(text), F.lit(HASHTAG), 1))
