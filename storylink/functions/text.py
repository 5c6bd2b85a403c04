"""Column expressions for keywords, tokenization and tab-delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def keywords() -> Column:
    """Join an event's actors with a comma, skipping nulls and keeping duplicates."""
    return F.concat_ws(",", "actor1", "actor2")


def keyword_list() -> Column:
    """Return an event's distinct non-null actors.

    Use this instead of splitting ``keywords``, because actor names may contain commas.
    """
    return F.array_distinct(F.array_compact(F.array("actor1", "actor2")))


def words(text: Column | str) -> Column:
    """Tokenize text into runs of Unicode letters and digits, then lowercase each token."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def content_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, excluding URLs and @handles."""
    cleaned_text = F.regexp_replace(text, r"(?i:https?)://\S+|@\w+", " ")
    return F.regexp_extract_all(F.lower(cleaned_text), F.lit(r"[\p{L}\p{N}]+"), 0)


def join_with_tabs(values: Column | str) -> Column:
    """Join an array with tabs for use in databases and messages. A null array returns null."""
    return F.array_join(values, "\t")


def unpack(packed: Column) -> Column:
    """Split a tab-delimited string. An empty string returns an empty array; null returns null."""
    return F.when(packed == "", F.array()).otherwise(F.split(packed, "\t", -1))


def fingerprint(text: Column | str) -> Column:
    """Hash text to 16 bytes (truncated SHA-256) for equality comparisons of long strings.

    The probability of any collision among a trillion distinct texts is below 1e-14.
    """
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
