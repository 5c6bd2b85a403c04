"""All-pairs similarity join over sets, given as rows of ``owner`` and ``item``.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items ordered from rare to frequent, two
similar sets must share an item early enough that both can still reach the required overlap. Only
these prefix items generate candidate pairs, and popular items sort last. Candidates are then
verified exactly, so there are no false negatives or false positives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.operators.skew import skew_join
from storylink.scratch import materialize
from storylink.session import shuffle_partitions

# Number of hash buckets used to break ties between equally frequent items.
_TIE_BUCKETS = 64
_COPIES_PER_LIST = 256


def jaccard() -> Column:
    """Compute the Jaccard similarity from ``n_shared``, ``size`` and ``partner_size``."""
    union_size = F.col("size") + F.col("partner_size") - F.col("n_shared")
    return (F.col("n_shared") / union_size).alias("jaccard")


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner`` < ``partner`` whose Jaccard similarity is at least ``threshold``.

    Identical sets are deduplicated by a 128-bit hash of their items, so only one representative
    is searched.
    """
    members = materialize(members.dropna().distinct(), "set-members")
    content_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    sets = members.groupBy("owner").agg(
        F.count("*").alias("size"), content_hash.alias("content")
    )
    sets = materialize(sets.filter(F.col("size") >= min_size), "sets")
    representatives = sets.groupBy("content", "size").agg(
        F.min("owner").alias("original"), F.count("*").alias("n_copies")
    )
    sizes = representatives.select(F.col("original").alias("owner"), "size")
    similar_pairs = _find_similar_pairs(_rank_shared_items(members), sizes, threshold)
    identical_pairs = representatives.filter(F.col("n_copies") > 1).select(
        F.col("original").alias("owner"),
        F.col("original").alias("partner"),
        F.col("size").alias("n_shared"),
        F.lit(1.0).alias("jaccard"),
    )
    duplicate_groups = skew_join(sets, representatives, ["content", "size"])
    return _expand_duplicate_pairs(
        similar_pairs.unionByName(identical_pairs), duplicate_groups
    )


def _meets_threshold(part: Column, share: Fraction, whole: Column) -> Column:
    return part * share.denominator >= whole * share.numerator


def _rank_shared_items(members: DataFrame) -> DataFrame:
    """Return members whose item has multiple owners, with its ``rank`` by ascending frequency."""
    rank = F.count("*") * _TIE_BUCKETS + F.pmod(F.xxhash64("item"), F.lit(_TIE_BUCKETS))
    ranks = (
        members.groupBy("item")
        .agg(rank.alias("rank"))
        .filter(F.col("rank") >= 2 * _TIE_BUCKETS)
    )
    return materialize(skew_join(members, ranks, ["item"]), "shared-items")


def _select_prefix_items(
    shared_items: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: members with enough items ``remaining`` to meet ``threshold``."""
    suffix_window = Window.partitionBy("owner").orderBy(F.desc("rank"))
    # Sort ranks rather than items per owner: there are few distinct ranks even in a large set.
    prefix_ranks = (
        shared_items.groupBy("owner", "rank")
        .count()
        .select("owner", "rank", F.sum("count").over(suffix_window).alias("remaining"))
        .join(sizes, "owner")
        .filter(_meets_threshold(F.col("remaining"), threshold, F.col("size")))
    )
    prefixes = skew_join(shared_items, prefix_ranks, ["owner", "rank"])
    return materialize(prefixes.drop("rank"), "set-prefixes")


def _find_similar_pairs(
    shared_items: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each similar pair of owners in ``sizes`` once, with the larger set first."""
    prefixes = _select_prefix_items(shared_items, sizes, threshold)
    # Minimum overlap for a pair, as a fraction of the sum of its set sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    size_sum = F.col("size") + F.col("partner_size")
    partner_prefixes = prefixes.filter(
        _meets_threshold(F.col("remaining"), 2 * min_overlap_ratio, F.col("size"))
    ).select(
        "item",
        F.col("owner").alias("partner"),
        F.col("size").alias("partner_size"),
        F.col("remaining").alias("partner_remaining"),
    )
    is_ordered = F.struct("partner_size", "partner") < F.struct("size", "owner")
    can_meet_threshold = _meets_threshold(
        F.least("remaining", "partner_remaining"), min_overlap_ratio, size_sum
    )
    pair_columns = ["owner", "size", "partner", "partner_size"]
    candidates = skew_join(
        prefixes, partner_prefixes, ["item"], condition=is_ordered & can_meet_threshold
    )
    partner_items = shared_items.select(F.col("owner").alias("partner"), "item")
    return (
        skew_join(
            partner_items, candidates.select(*pair_columns).distinct(), ["partner"]
        )
        .join(shared_items, ["owner", "item"], "left_semi")
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("n_shared"))
        .filter(_meets_threshold(F.col("n_shared"), min_overlap_ratio, size_sum))
        .select("owner", "partner", "n_shared", jaccard())
    )


def _expand_duplicate_pairs(pairs: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives to their duplicates, in small chunks spread across tasks."""
    chunk_id = F.pmod(F.hash("owner"), F.ceil(F.col("n_copies") / _COPIES_PER_LIST))
    chunks = (
        duplicate_groups.groupBy("original", chunk_id)
        .agg(F.collect_list("owner").alias("copies"))
        .select("original", "copies")
    )
    return (
        pairs.join(chunks.toDF("owner", "owner_copies"), "owner")
        .join(chunks.toDF("partner", "partner_copies"), "partner")
        .repartition(
            shuffle_partitions(pairs.sparkSession), "owner_copies", "partner_copies"
        )
        .withColumn("one", F.explode("owner_copies"))
        .withColumn("other", F.explode("partner_copies"))
        .filter((F.col("owner") != F.col("partner")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("owner"),
            F.greatest("one", "other").alias("partner"),
            "n_shared",
            "jaccard",
        )
    )
