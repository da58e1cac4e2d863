"""Column expressions for the `doc_id` and `text` columns of a document table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of `content` as 32 raw bytes."""
    return F.unhex(F.sha2(content, 256))


def word_count() -> Column:
    """Return the number of whitespace-separated words in `text`."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast("long")
