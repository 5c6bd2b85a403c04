"""Small test corpora with edge-case rows. All words and texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "batch count digest doc file key lane matches n_words position row score set_id size sort_key"
    " start target toxic words a.b"
).split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def edge_case_documents() -> list[tuple]:
    """Return ``DOCUMENTS_SCHEMA`` edge-case rows with negative or null ids, to add to test data."""
    duplicate_row = (-8, random_text("repeated", 60), "b")
    return [
        (-1, None, "a"),
        (-2, "", None),
        (-3, " \t\r\n\x0b\x0c", "a"),
        (-4, "one", ""),
        (-5, "Ünï cödé İ 😀 \x00 KK x\x1c\x85", "é"),
        (-6, random_text("long", 40_000), "b"),
        (-7, "x" * 5_000, None),
        duplicate_row,
        duplicate_row,
        (-9, random_text("one id", 50), "a"),
        (-9, random_text("two texts", 50), "a"),
        (None, random_text("no id", 50), "a"),
        (None, None, None),
        (-(2**63), random_text("lowest id", 20), "😀"),
    ]


def make_documents_df(spark, records, schema: str = DOCUMENTS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that may collide with an operator's."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    extra_columns["headers"] = F.create_map(F.lit("extra"), F.lit(1))
    return make_df(spark, schema, records).repartition(3).withColumns(extra_columns)


def write_table(path: Path, schema: str, records) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)
    return str(path)
