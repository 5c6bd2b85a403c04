"""Column expressions over documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
# Size of one ``row_key`` in a broadcast hash table.
ROW_KEY_BYTES = 96


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def doc_id() -> Column:
    """Cast ``doc_id`` to the 64-bit integer type used in all outputs."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a non-null join key for results that distinguishes texts with the same id."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes, half the size of its hexadecimal form."""
    return F.unhex(F.sha2(value, 256))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
