"""Near-duplicate document detection using an exact Jaccard self-join on word shingles.

Candidates come from a partition-based pigeonhole filter (Deng, Li, Wen and Feng, 2015). Within
each band of set sizes, shingles are hash-partitioned into segments. Suppose two similar sets differ
in fewer than ``needed`` shingles, and one spends a probe budget of ``needed`` on its segments: one
unit to probe a segment for an equal subset, or two to also probe for subsets that differ by one
shingle. At least one probe must then match. Each set picks the probes with the fewest candidates.

1. Deduplicate identical texts into one set.
2. Prune sets that can spend their whole budget on subsets unique to them. This removes most sets.
3. Index the remaining sets' subsets and single-shingle deletions, and allocate their probes.
4. Verify candidates on their words: first against each set's most central candidate, then against
   all candidates not yet known to be in the same component.

Step 4 is why a million near duplicates of one page take linear rather than quadratic comparisons.
Only ``similar_pairs``, which returns every pair, has to verify all candidates.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from storylink.llm.arrays import blocks
from storylink.llm.columns import doc_id, sha256, text_or_empty
from storylink.llm.shingles import Shingling
from storylink.operators.graph import connected_components
from storylink.operators.skew import (
    HotKeys,
    find_hot_keys,
    broadcast_or_skew_join,
    skew_join,
)
from storylink.scratch import Workspace, materialize

# Candidates are compared in tiles of about this many sets per side, or fewer if the sets are large.
TILE_SETS = 512
_SHINGLES_PER_SET = 512
_SETS_SCHEMA = "digest binary, first_id bigint, n_rows bigint, text string, size bigint, n_bands bigint"
_SEGMENT_FIELDS = {"signature": "bigint", "home": "boolean", "needed": "int"}
_INDEX_FIELDS = {
    **_SEGMENT_FIELDS,
    "n_segments": "int",
    "segment": "int",
    "whole": "boolean",
}


def near_duplicate_groups(
    docs: DataFrame, shingling: Shingling = Shingling(), tile_sets: int = TILE_SETS
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, the smallest id in its group as
    ``component_id``, and the group's row count as ``component_size``. A text that is null or has no
    words forms its own group. Duplicate rows are grouped like any other duplicates. A null id is
    the component id only if the group has no other id. Other columns are ignored.
    """
    is_empty = F.col("size") == 0
    return _join_to_documents(
        docs, _groups_by_digest(docs, shingling, tile_sets)
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("component_id"))
        .alias("component_id"),
        F.when(is_empty, 1).otherwise(F.col("component_size")).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling(), tile_sets: int = TILE_SETS
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group: the smallest id, with all its columns."""
    duplicates = _groups_by_digest(docs, shingling, tile_sets).filter(
        (F.col("component_size") > 1) & (F.col("size") > 0)
    )
    rows = docs.select(F.struct("*").alias("doc"), doc_id(), _digest())
    hot_keys = HotKeys.from_counts(duplicates, ["digest"], "n_rows")
    joined = broadcast_or_skew_join(
        rows, duplicates, 128 * duplicates.count(), ["digest"], "left", hot_keys
    )
    canonical = joined.filter(
        F.col("has_keeper") & F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    singletons = joined.filter(F.isnull("has_keeper"))
    return singletons.unionByName(canonical.dropDuplicates(["digest"])).select("doc.*")


def similar_pairs(
    docs: DataFrame, shingling: Shingling = Shingling(), tile_sets: int = TILE_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Each pair has ``text_no``, a greater ``other_no`` and their ``jaccard``. The mapping has one row
    per input row: ``doc_id`` and ``text_no``. Identical texts share a number and are not paired.
    """

    def find_pairs(tile: pa.Table) -> pa.Table:
        set_ids = tile["set_id"].to_numpy()
        similarities = shingling.links(tile["text"].combine_chunks()) * (
            set_ids[:, None] < set_ids
        )
        left, right = similarities.nonzero()
        columns = [set_ids[left], set_ids[right], similarities[left, right]]
        return pa.table(columns, names=["text_no", "other_no", "jaccard"])

    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sets = workspace.hold(_distinct_sets(docs, shingling))
        search = _CandidateSearch(sets, shingling, tile_sets, workspace)
        family = F.struct("anchor", F.lit(False).alias("inside")).alias("family")
        tiles = search.tiles(
            search.open_meetings(search.anchors.select("set_id", family))
        )
        pairs = tiles.applyInArrow(
            find_pairs, "text_no bigint, other_no bigint, jaccard double"
        )
        pairs = materialize(pairs.distinct(), "similar-pairs")
        text_ids = materialize(
            sets.select("digest", "set_id", "n_rows"), "text-numbers"
        )
    return pairs, _join_to_documents(docs, text_ids).select(
        "doc_id", F.col("set_id").alias("text_no")
    )


def _join_to_documents(docs: DataFrame, per_digest: DataFrame) -> DataFrame:
    hot_keys = HotKeys.from_counts(per_digest, ["digest"], "n_rows")
    return skew_join(
        docs.select(doc_id(), _digest()), per_digest, ["digest"], hot=hot_keys
    )


def _digest() -> Column:
    return sha256(text_or_empty()).alias("digest")


def _groups_by_digest(
    docs: DataFrame, shingling: Shingling, tile_sets: int
) -> DataFrame:
    """Return each distinct text's ``size`` and group, and whether it has the canonical row."""
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sets = workspace.hold(_distinct_sets(docs, shingling))
        search = _CandidateSearch(sets, shingling, tile_sets, workspace)
        components = connected_components(search.spanning_links())
        labelled = (
            sets.drop("text")
            .join(components.toDF("set_id", "component"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id"))
        )
        summaries = labelled.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.sum("n_rows").alias("component_size"),
            F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))["digest"].alias(
                "keeper"
            ),
        )
        hot_keys = find_hot_keys(components, ["component"], search.n_sets)
        is_canonical = (F.col("keeper") == F.col("digest")).alias("has_keeper")
        groups = skew_join(labelled, summaries, ["component"], hot=hot_keys)
        columns = ["size", "n_rows", "component_id", "component_size", is_canonical]
        return materialize(groups.select("digest", *columns), "near-duplicates")


def _distinct_sets(docs: DataFrame, shingling: Shingling) -> DataFrame:
    def add_set_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            input_columns = dict(zip(block.column_names, block.columns))
            yield pa.record_batch({**input_columns, **shingling.measure(block["text"])})

    return (
        docs.select(_digest(), doc_id(), "text")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.first("text").alias("text"),
        )
        .mapInArrow(add_set_stats, _SETS_SCHEMA)
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _signatures(sets: DataFrame, shingling: Shingling, deletions: bool) -> DataFrame:
    columns = _INDEX_FIELDS if deletions else _SEGMENT_FIELDS

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            signatures = shingling.signatures(block["text"], deletions)
            set_ids = block["set_id"].take(signatures["text_no"])
            yield pa.record_batch(
                {"set_id": set_ids, **{name: signatures[name] for name in columns}}
            )

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {"set_id": "bigint", **columns}.items()
    )
    return sets.select("set_id", "text").mapInArrow(compute_signatures, schema)


def _find_candidate_sets(sets: DataFrame, shingling: Shingling) -> DataFrame:
    """Return the sets with fewer than ``needed`` unshared subsets in at least one of their bands."""
    set_band_columns = ("set_id", "home", "needed")
    pruned_band_counts = (
        _signatures(sets, shingling, deletions=False)
        .groupBy("signature")
        .agg(
            *(F.max(name).alias(name) for name in set_band_columns),
            F.count("*").alias("n_holders"),
        )
        .filter(F.col("n_holders") == 1)
        .groupBy(*set_band_columns)
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .groupBy("set_id")
        .agg(F.count("*").alias("n_bands"))
    )
    non_empty = sets.filter(F.col("size") > 0).select("set_id", "n_bands")
    return non_empty.join(
        pruned_band_counts, ["set_id", "n_bands"], "left_anti"
    ).select("set_id")


class _CandidateSearch:
    """Generates candidates among the unpruned sets using inverted lists, and verifies them.

    A set's *anchor* is the most central set across its inverted lists, possibly the set itself.
    """

    def __init__(
        self,
        sets: DataFrame,
        shingling: Shingling,
        tile_sets: int,
        workspace: Workspace,
    ):
        self._shingling = shingling
        self._tile_sets = tile_sets
        self._work = workspace
        candidate_ids, self.n_sets = workspace.hold_counted(
            _find_candidate_sets(sets, shingling)
        )
        texts = sets.select("set_id", "size", "text")
        keys = ["set_id"]
        self._sets = workspace.hold(
            broadcast_or_skew_join(
                texts,
                candidate_ids,
                32 * self.n_sets,
                keys,
                "left_semi",
                HotKeys(keys, {}),
            )
        )
        self._members = _build_inverted_lists(
            self._sets, self.n_sets, shingling, workspace
        )
        self._hot_lists = find_hot_keys(self._members, ["list"], self.n_sets)
        centre = F.max(F.struct("centrality", "set_id")).alias("centre")
        centres = self._members.groupBy("list").agg(centre)
        self.anchors = workspace.hold(
            skew_join(self._members, centres, ["list"], hot=self._hot_lists)
            .groupBy("set_id")
            .agg(F.max("centre")["set_id"].alias("anchor"))
        )

    def spanning_links(self) -> DataFrame:
        """Return enough verified edges to preserve the similarity graph's connected components."""
        anchor_pairs = self.anchors.filter(F.col("set_id") != F.col("anchor"))
        anchor_blocks = anchor_pairs.select("anchor", F.lit(True), "set_id").union(
            anchor_pairs.select(
                "anchor", F.lit(False), F.col("anchor").alias("set_id")
            ).distinct()
        )
        anchor_edges = self._work.hold(
            self._connect(anchor_blocks.toDF("block", "left", "set_id"))
        )
        families = self._families(connected_components(anchor_edges))
        return anchor_edges.unionByName(self._connect(self.open_meetings(families)))

    def open_meetings(self, families: DataFrame) -> DataFrame:
        """Build a candidate block per ``family`` pair, from sets matched through an inverted list.

        Sets marked ``inside`` the same family are already connected, so those pairs are skipped.
        """
        members = self._work.hold(self._members.join(families, "set_id"))
        family, other = F.col("family"), F.col("other")
        list_families = members.select("list", "probing", "family").toDF(
            "list", "asking", "other"
        )
        is_candidate = (F.col("probing") != F.col("asking")) & (
            (family != other) | ~family["inside"]
        )
        joined = skew_join(
            members,
            list_families.distinct(),
            ["list"],
            "inner",
            is_candidate,
            self._hot_lists,
        )
        candidates = joined.select(
            F.xxhash64(F.least(family, other), F.greatest(family, other)).alias(
                "block"
            ),
            F.when(family == other, F.col("probing"))
            .otherwise(family < other)
            .alias("left"),
            "set_id",
        )
        return self._work.hold(candidates.distinct())

    def tiles(self, candidates: DataFrame) -> GroupedData:
        """Split each ``block`` into bounded tiles of texts that cover all its left-right pairs."""
        is_left = F.col("left")
        weight = (1 + F.col("size") / _SHINGLES_PER_SET).cast("long")
        grid_sizes = (
            candidates.join(self._sets.select("set_id", "size"), "set_id")
            .groupBy("block")
            .agg(
                F.ceil(F.sum(F.when(is_left, weight)) / self._tile_sets).alias(
                    "n_rows"
                ),
                F.ceil(F.sum(F.when(~is_left, weight)) / self._tile_sets).alias(
                    "n_columns"
                ),
            )
        )

        def explode_tile_indices(n_tiles: Column, is_hashed_axis: Column) -> Column:
            bucket = F.array(F.pmod(F.xxhash64("set_id"), n_tiles))
            return F.explode(
                F.when(is_hashed_axis, bucket).otherwise(
                    F.sequence(F.lit(0), n_tiles - 1)
                )
            )

        hot_keys = find_hot_keys(candidates, ["block"], self.n_sets)
        return (
            skew_join(candidates, grid_sizes, ["block"], hot=hot_keys)
            .join(self._sets.select("set_id", "text"), "set_id")
            .withColumn("row", explode_tile_indices(F.col("n_rows"), is_left))
            .withColumn("column", explode_tile_indices(F.col("n_columns"), ~is_left))
            .select(
                F.xxhash64("block", "row", "column").alias("tile"), "set_id", "text"
            )
            .groupBy("tile")
        )

    def _connect(self, candidates: DataFrame) -> DataFrame:
        """Verify the candidates and return spanning edges, fewer per tile than the tile has sets."""
        shingling = self._shingling

        def find_edges(tile: pa.Table) -> pa.Table:
            set_ids = tile["set_id"].to_numpy()
            root_ids = set_ids[shingling.components(tile["text"].combine_chunks())]
            return pa.table({"src": set_ids, "dst": root_ids}).filter(
                set_ids != root_ids
            )

        return self.tiles(candidates).applyInArrow(find_edges, "src bigint, dst bigint")

    def _families(self, components: DataFrame) -> DataFrame:
        """Return each set's ``family``: its anchor's component and whether the set is ``inside`` it."""
        set_component = F.coalesce("own", "set_id")
        anchor_component = F.coalesce("anchored", "anchor")
        family = F.struct(
            anchor_component.alias("component"),
            (set_component == anchor_component).alias("inside"),
        )
        hot_keys = find_hot_keys(self.anchors, ["anchor"], self.n_sets)
        components_by_anchor = components.toDF("anchor", "anchored")
        return (
            skew_join(
                self.anchors, components_by_anchor, ["anchor"], "left", hot=hot_keys
            )
            .join(components.toDF("set_id", "own"), "set_id", "left")
            .select("set_id", family.alias("family"))
        )


def _inverted_list_key(is_whole: Column) -> Column:
    """Return the key of a signature's inverted list of either whole subsets or deletions."""
    return F.xxhash64("signature", is_whole)


def _build_inverted_lists(
    sets: DataFrame, n_sets: int, shingling: Shingling, workspace: Workspace
) -> DataFrame:
    """Return the postings of each probed inverted ``list``, along with the sets ``probing`` it."""
    index = workspace.hold(_signatures(sets, shingling, deletions=True))
    is_whole = F.col("whole")
    list_lengths = (
        index.groupBy("signature")
        .agg(
            F.count_if(is_whole).alias("n_whole"),
            F.count_if(~is_whole).alias("n_deleted"),
        )
        .filter((F.col("n_whole") > 0) & (F.col("n_whole") + F.col("n_deleted") > 1))
    )
    hot_keys = find_hot_keys(index, ["signature"], n_sets)
    shared_signatures = workspace.hold(
        skew_join(index, workspace.hold(list_lengths), ["signature"], hot=hot_keys)
    )
    workspace.release(index)
    probes = workspace.hold(_allocate_probes(shared_signatures))
    postings = shared_signatures.select(
        _inverted_list_key(is_whole).alias("list"),
        "set_id",
        F.sum(F.when(is_whole, F.col("n_whole") / F.col("n_segments")).otherwise(0))
        .over(Window.partitionBy("set_id", "home"))
        .cast("float")
        .alias("centrality"),
    )
    probed_lists = probes.select("list").distinct()
    hot_keys = find_hot_keys(postings.select("list"), ["list"], n_sets)
    probed_postings = skew_join(
        postings, probed_lists, ["list"], "left_semi", hot=hot_keys
    )
    members = probed_postings.unionByName(probes, allowMissingColumns=True)
    members = workspace.hold(members.withColumn("probing", F.isnull("centrality")))
    workspace.release(shared_signatures, probes)
    return members


def _allocate_probes(shared_signatures: DataFrame) -> DataFrame:
    """Select the inverted lists each set probes, skipping its ``spare`` most expensive probes.

    A segment's first probe finds equal subsets. The second finds subsets that equal this one after
    a deletion, and subsets that equal one of its deletions. Empty lists cost nothing and are omitted.
    """
    is_whole = F.col("whole")
    n_opposite = F.when(is_whole, F.col("n_deleted")).otherwise(F.col("n_whole"))
    segment_costs = (
        shared_signatures.filter("home")
        .repartition("set_id")
        .groupBy(
            "set_id",
            "segment",
            (2 * F.col("n_segments") - F.col("needed")).alias("spare"),
        )
        .agg(
            F.sum(F.when(is_whole, F.col("n_whole") - 1).otherwise(0)).alias("cost_1"),
            F.collect_list(F.when(is_whole, _inverted_list_key(is_whole))).alias(
                "lists_1"
            ),
            F.sum(n_opposite).alias("cost_2"),
            F.collect_list(F.when(n_opposite > 0, _inverted_list_key(~is_whole))).alias(
                "lists_2"
            ),
        )
    )
    # The deletion probe costs at least as much as the exact probe, so it is never chosen without it.
    exact_probe = [F.lit(1), F.col("cost_1"), F.col("lists_1")]
    deletion_probe = [F.lit(2), F.greatest("cost_1", "cost_2"), F.col("lists_2")]
    probes = F.stack(F.lit(2), *exact_probe, *deletion_probe).alias(
        "point", "cost", "lists"
    )
    by_cost_desc = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), "segment", F.desc("point")
    )
    return (
        segment_costs.select("set_id", "segment", "spare", probes)
        .filter(F.col("cost") > 0)
        .withColumn("rank", F.row_number().over(by_cost_desc))
        .filter(F.col("rank") > F.col("spare"))
        .select(F.explode("lists").alias("list"), "set_id")
    )
