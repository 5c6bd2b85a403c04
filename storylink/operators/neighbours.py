"""Exact k-nearest-neighbour search over sets, given as rows of ``owner`` and ``item``.

A self-join on item becomes quadratic as soon as one item is popular. This module avoids that cost
while keeping the results exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylink.operators.ranking import number_sorted_rows, top_k
from storylink.operators.similarity import jaccard
from storylink.operators.skew import HotKeys, find_hot_keys, skew_join
from storylink.scratch import Workspace, materialize
from storylink.session import shuffle_partitions

# An item with more owners than this is popular, and its owners are never paired directly.
POPULARITY_THRESHOLD = 64
_TILE_SIZE = 256


def find_nearest_sets(
    members: DataFrame, k: int, popular_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return each owner's top ``k`` partners by Jaccard similarity.

    Partners must share at least one item. Ties are broken by ascending partner.

    A rare item adds at most ``popular_above`` pairs per row, so that part is linear. Owners with
    the same popular items share a *signature* (the ``kind`` column), and overlaps are counted
    between signatures. Among partners that share the same number of popular items with an owner
    and nothing else, the smallest sets are the most similar, so only the first few need scoring.

    Pairs far outnumber owners, so owner names are encoded as integer IDs and decoded at the end.
    """
    members = members.dropna().withColumnRenamed("owner", "name")
    owner_ids = _assign_owner_ids(members)
    hot_names = HotKeys.from_counts(owner_ids, ["name"], "count")
    owner_ids = owner_ids.select("name", "owner")
    encoded_members = skew_join(members, owner_ids, ["name"], hot=hot_names)
    inverted_index = _build_inverted_index(
        encoded_members, find_hot_keys(members, ["item"]), popular_above
    )
    return (
        _find_nearest_owners(inverted_index, k)
        .join(owner_ids, "owner")
        .join(owner_ids.toDF("partner_name", "partner"), "partner")
        .select("name", "partner_name", "n_shared", "jaccard", "rank_no")
        .withColumnsRenamed({"name": "owner", "partner_name": "partner"})
    )


def _assign_owner_ids(members: DataFrame) -> DataFrame:
    """Return each ``name`` with its row ``count`` and an order-preserving integer ``owner`` ID."""
    with Workspace(members.sparkSession, "set-names") as workspace:
        owner_ids = number_sorted_rows(
            workspace.hold(members.groupBy("name").count()),
            ["name"],
            "owner",
            workspace,
        )
        return materialize(
            owner_ids.withColumn("owner", F.col("owner").cast("int")), "set-names"
        )


def _build_inverted_index(
    members: DataFrame, hot_items: HotKeys, popular_above: int
) -> DataFrame:
    """Return each ``item`` with its distinct ``owners`` and an ``is_popular`` flag.

    A hot item's owners are salted across several rows so that no task collects them all. Hot items
    always count as popular, so every rare item has exactly one row.
    """
    n_salts = hot_items.salt_count() if hot_items.salts else F.lit(1)
    inverted_index = members.groupBy("item", F.pmod("owner", n_salts)).agg(
        F.collect_set("owner").alias("owners")
    )
    is_popular = (n_salts > 1) | (F.size("owners") > popular_above)
    return materialize(
        inverted_index.select("item", "owners", is_popular.alias("is_popular")),
        "set-items",
    )


def _find_nearest_owners(inverted_index: DataFrame, k: int) -> DataFrame:
    """Compute the ``find_nearest_sets`` result with integer IDs for ``owner`` and ``partner``."""
    is_popular = F.col("is_popular")
    owner = F.explode("owners").alias("owner")
    # The signature is a 64-bit hash of an owner's popular items, or null if it has none.
    signature = F.bit_xor(F.when(is_popular, F.xxhash64("item")))
    members = inverted_index.select("item", is_popular, owner)
    owners = members.groupBy("owner").agg(
        F.count("*").alias("size"), signature.alias("kind")
    )
    owners = materialize(owners, "set-owners")
    partners = owners.toDF("partner", "partner_size", "partner_kind")

    popular_items = inverted_index.filter(is_popular)
    item_no = F.monotonically_increasing_id().alias("item_no")
    item_ids = materialize(
        popular_items.select("item").distinct().select("*", item_no), "popular-items"
    )
    popular_members = popular_items.join(item_ids, "item").select("item_no", owner)
    hot_owners = HotKeys.from_counts(owners, ["owner"], "size")
    overlaps = _count_signature_overlaps(
        skew_join(popular_members, owners, ["owner"], hot=hot_owners)
    )

    popular_pairs = owners.join(
        _top_popular_candidates(overlaps, partners, k), "kind"
    ).select(
        F.least("owner", "partner").alias("owner"),
        F.greatest("owner", "partner").alias("partner"),
    )
    pairs = (
        _generate_rare_item_pairs(inverted_index.filter(~is_popular))
        .unionByName(popular_pairs, allowMissingColumns=True)
        .filter(F.col("owner") < F.col("partner"))
        .groupBy("owner", "partner")
        .agg(F.count("item").alias("n_ordinary"))
    )
    symmetric_pairs = F.array(
        F.struct("owner", "partner"),
        F.struct(F.col("partner").alias("owner"), F.col("owner").alias("partner")),
    )
    signatures = [F.col("kind"), F.col("partner_kind")]
    both_have_signatures = signatures[0].isNotNull() & signatures[1].isNotNull()
    matches_overlap_key = (F.least(*signatures) == F.col("low")) & (
        F.greatest(*signatures) == F.col("high")
    )
    scored = (
        pairs.join(owners, "owner")
        .join(partners, "partner")
        # Never broadcast the overlaps: they look small on disk but are quadratic in signatures.
        .join(
            overlaps.hint("merge"), both_have_signatures & matches_overlap_key, "left"
        )
        .withColumn("n_shared", F.col("n_ordinary") + F.zeroifnull("n_popular"))
        .select(F.inline(symmetric_pairs), "n_shared", jaccard())
    )
    return top_k(scored, ["owner"], [F.desc("jaccard"), "partner"], k)


def _top_popular_candidates(
    overlaps: DataFrame, partners: DataFrame, k: int
) -> DataFrame:
    """Return, per signature, the partners that could rank in the top ``k`` on popular items alone.

    Keeps ``k + 1`` candidates per overlap count, because the owner itself may be one of them.
    """
    size_order = ["partner_size", "partner"]
    representatives = top_k(partners, ["partner_kind"], size_order, k + 1)
    reversed_overlaps = overlaps.filter(F.col("low") != F.col("high")).select(
        "high", "low", "n_popular"
    )
    symmetric_overlaps = overlaps.union(reversed_overlaps).toDF(
        "kind", "partner_kind", "n_popular"
    )
    candidates = symmetric_overlaps.join(representatives, "partner_kind")
    return top_k(candidates, ["kind", "n_popular"], size_order, k + 1)


def _generate_rare_item_pairs(inverted_index: DataFrame) -> DataFrame:
    """Return one row per item and owner pair, for items known to have few owners.

    Repartitions before exploding: owner lists are far smaller than the pairs they produce, so
    input file size is a poor guide to task size.
    """
    shared_items = inverted_index.filter(F.size("owners") > 1)
    repartitioned = shared_items.repartition(
        shuffle_partitions(inverted_index.sparkSession), "item"
    )
    exploded = repartitioned.withColumn("owner", F.explode("owners"))
    return exploded.select("item", "owner", F.explode("owners").alias("partner"))


def _count_signature_overlaps(signature_items: DataFrame) -> DataFrame:
    """Count the items shared by each pair of signatures, ``low`` and ``high``.

    Each signature's items are stored as bitmaps, so one comparison covers a block of 64 items;
    ``item_no`` should have few gaps. Within a block, signatures are compared in tiles of bounded
    size, once per unordered pair.
    """
    n_tiles = F.ceil(F.count("*").over(Window.partitionBy("block")) / _TILE_SIZE)
    tiles = (
        signature_items.groupBy("kind", F.shiftright("item_no", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(item_no % 64))")).alias("bits"))
        .withColumn("n_tiles", n_tiles)
        .groupBy("block", "n_tiles", F.pmod("kind", "n_tiles").alias("tile"))
        .agg(F.collect_list(F.struct("kind", "bits")).alias("kinds"))
        .select(
            "block",
            "tile",
            "kinds",
            F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)),
        )
    )
    # Both tile numbers are in the join key, so a block's tile pairs are spread across all tasks.
    row_tiles = tiles.toDF("block", "row", "kinds", "column")
    column_tiles = tiles.toDF("block", "column", "partners", "row")
    signature = F.col("kind")
    partner_signature = F.col("partner.kind")
    n_shared = F.bit_count(F.col("bits").bitwiseAND(F.col("partner.bits")))
    return materialize(
        row_tiles.join(column_tiles.hint("merge"), ["block", "row", "column"])
        .filter(F.col("row") <= F.col("column"))
        .select(
            F.inline("kinds"),
            "partners",
            (F.col("row") < F.col("column")).alias("apart"),
        )
        .withColumn("partner", F.explode("partners"))
        .filter((n_shared > 0) & (F.col("apart") | (signature <= partner_signature)))
        .groupBy(
            F.least(signature, partner_signature).alias("low"),
            F.greatest(signature, partner_signature).alias("high"),
        )
        .agg(F.sum(n_shared).alias("n_popular")),
        "kind-overlaps",
    )
