"""Salted joins for skewed keys.

A live page is linked by a tenth of all posts, and a plain shuffle join sends all of them to one
task. ``skew_join`` detects these hot keys and spreads each across many tasks: their rows on the
skewed side are salted, and their few rows on the other side are replicated once per salt. All
other keys are joined as usual, and Spark can still broadcast a side that turns out to be small.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT_SETTING = "spark.storylink.skew.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 20_000
# Any further key holds under 0.1% of the rows, and is left to adaptive query execution to split.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096
_SAMPLES_PER_SALT = 50
BROADCAST_BYTES_SETTING = "spark.storylink.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot keys in ``columns``, indexed by each key's 64-bit hash."""

    columns: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], count_col: Column | str
    ) -> "HotKeys":
        """Identify hot keys from a table with one row per key and its count in ``count_col``."""
        n_rows = F.col(count_col) if isinstance(count_col, str) else count_col
        load = n_rows / rows_per_salt(counts.sparkSession)
        loads = counts.select(F.xxhash64(*columns), load.alias("load")).filter(
            F.col("load") > 1
        )
        top_keys = loads.orderBy(F.desc("load")).take(MAX_HOT_KEYS)
        return cls(
            columns, {key: min(math.ceil(load), MAX_SALTS) for key, load in top_keys}
        )

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts)
        return F.expr(f"xxhash64({', '.join(self.columns)}) IN ({hashes})")

    def salt_count(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.salts.items()
        )
        count = F.expr(f"map({entries})")[F.xxhash64(*self.columns)]
        return F.when(self.is_hot(), count).otherwise(1)


def rows_per_salt(spark: SparkSession) -> int:
    """Return the target row count per salt; keys at or below it are not worth salting."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for tables whose size has been measured."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int | None = None,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> HotKeys:
    """Estimate which keys are too frequent for one task, in one pass over the key columns.

    The estimate only affects partitioning; it cannot change a join's result. The pass is skipped
    if ``n_rows`` is given and fits in one task. If the keys are expensive to compute, pass the raw
    rows and a function to ``derive`` the keys: it runs only on the sample.
    """
    limit = rows_per_salt(df.sparkSession)
    if df.isStreaming or (n_rows is not None and n_rows <= limit):
        return HotKeys(columns, {})
    fraction = min(1.0, _SAMPLES_PER_SALT / limit)
    counts = (
        derive(df.sample(fraction, seed=0))
        .groupBy(*columns)
        .agg(F.count("*").alias("_n"))
    )
    return HotKeys.from_counts(counts, columns, F.col("_n") / fraction)


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. ``condition`` is an additional join predicate.
    Pass ``hot`` when the keys are cheaper to count upstream of ``skewed_df``.

    A row's salt is a hash of its columns and its source partition ID, so exact duplicates are
    spread too. Unlike a random salt, it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    hot = hot or find_hot_keys(skewed_df, on)
    join_keys = list(on)
    if hot.salts:
        n_salts = hot.salt_count()
        hashable_columns = [
            name
            for name, dtype in skewed_df.dtypes
            if not re.search("map<|variant", dtype)
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), n_salts)
        skewed_df = skewed_df.withColumn(
            "_salt", F.when(hot.is_hot(), salt).otherwise(0)
        )
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_few_{key}" for key in join_keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined = skewed_df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop("_salt", *key_aliases.values())


def broadcast_or_skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_bytes`` is within the threshold, otherwise ``skew_join``.

    Intended for wide rows such as whole documents, where avoiding the shuffle is worth a larger
    broadcast than Spark would choose.
    """
    if lookup_bytes <= max_broadcast_bytes(skewed_df.sparkSession):
        return skew_join(
            skewed_df, F.broadcast(lookup_df), on, how, hot=HotKeys(on, {})
        )
    return skew_join(skewed_df, lookup_df, on, how, hot=hot)
