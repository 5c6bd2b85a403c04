"""Exact substring deduplication using an incrementally built suffix index.

The index is a logarithmic family of sparse suffix arrays (Bentley and Saxe, 1980; Grabowski and
Raniszewski, 2015). A *level* stores the suffixes that start at anchors (about 1 in 85 positions),
sorted by their *head*, a fixed-length prefix. Anchor selection guarantees that no repeat is missed;
see ``suffixes``. Each new batch gets its own array, which is joined with all levels on the head to
find candidates for a full comparison. Levels of similar size are compacted, so both the number of
levels and the number of rewrites per suffix are logarithmic.

Levels are identically bucketed Parquet tables, so candidate search is one shuffle-free merge join
per level. Texts are also bucketed: they are shuffled once on ingestion, and later joins shuffle
only the offsets to extract or remove::

    <index>/texts/<id>/    <index>/spans/<id>/    documents and duplicate spans for each batch
    <index>/levels/<id>/
    <index>/versions/0000000003.json              manifest of the folders in the index
"""

import functools
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylink.llm.arrays import blocks, to_bytes
from storylink.llm.columns import doc_id, text_or_empty
from storylink.llm.repeats import (
    MAX_GROUP,
    SPANS_SCHEMA,
    compare_by_head,
    find_repeated_spans,
)
from storylink.llm.suffixes import extract_slices, find_anchors, remove_spans
from storylink.operators.skew import MAX_HOT_KEYS, HotKeys, find_hot_keys
from storylink.scratch import (
    Workspace,
    new_scratch_path,
    read_buckets,
    write_and_read,
    write_buckets,
)
from storylink.session import shuffle_partitions
from storylink.sources.files import Folder, empty_dataframe

MIN_BYTES = 200
HEAD_BYTES = 32
# A level is merged with the newer ones unless it is more than this many times their size.
_LEVEL_RATIO = 1.5
_TEXTS_SCHEMA = "batch int, text_no bigint, doc_id bigint, text string"
_SUFFIXES_SCHEMA = "batch int, text_no bigint, head binary, start int, lead int, length int, run_length int"
_LEVEL_SCHEMA = f"{_SUFFIXES_SCHEMA}, salt int"
_PIECES_SCHEMA = "batch int, text_no bigint, start int, lead int, context binary"
_CLEANED_SCHEMA = (
    "doc_id bigint, n_bytes int, spans array<struct<begin: int, end: int>>, kept binary"
)
_TEXT_KEY = ["batch", "text_no"]
# Hot heads are salted to spread their suffixes across several buckets.
_SORT_KEY = ["head", "salt"]
_ANCHOR_BLOCK_BYTES = 1 << 17
_CONTEXTS_PER_BATCH = 1 << 15


class SuffixIndex:
    """A suffix index stored at ``path``. Supports one writer at a time.

    ``min_bytes``, ``head_bytes`` and ``n_buckets`` are fixed when the first batch is added. Size
    ``n_buckets`` for the eventual corpus; it defaults to the session's shuffle partition count.
    Longer heads increase level size but produce fewer false-positive candidates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = MIN_BYTES,
        head_bytes: int = HEAD_BYTES,
        n_buckets: int | None = None,
        max_group: int = MAX_GROUP,
    ):
        if not 8 <= head_bytes <= min_bytes or max_group < 1:
            raise ValueError(
                "a head needs 8 to min_bytes bytes, and a group room for a context"
            )
        self._spark = spark
        self._path = path.rstrip("/")
        self._max_group = max_group
        self._lengths = (min_bytes, head_bytes)
        self._versions = Folder(spark, f"{self._path}/versions")
        self._state = {
            "lengths": self._lengths,
            "n_buckets": n_buckets or shuffle_partitions(spark),
            "has_text_buckets": True,
            "batches": {},
            "levels": [],
            "salts": [],
        }
        if latest_version := self._versions.last_name("*.json"):
            self._state = json.loads(self._versions.read_text(latest_version))
        if tuple(self._state["lengths"]) != self._lengths:
            raise ValueError(
                f"{path} was built with the lengths {self._state['lengths']}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """Bytes of text indexed by each level, oldest and largest first."""
        return [level["n_bytes"] for level in self._state["levels"]]

    def add(self, name: str, docs: DataFrame) -> None:
        """Index a batch and record duplicate spans within it and against all earlier batches.

        The batch is committed only after all writes succeed. An existing ``name`` is skipped, so
        the call is idempotent and safe to retry after a failure.
        """
        batches = self._state["batches"]
        levels = self._state["levels"]
        if name in batches:
            return
        batch_id, folder = len(batches), uuid.uuid4().hex
        keyed_docs = docs.select(
            F.lit(batch_id).alias("batch"),
            F.monotonically_increasing_id().alias("text_no"),
            doc_id(),
            text_or_empty().alias("text"),
        )
        write_buckets(
            keyed_docs,
            f"{self._path}/texts/{folder}",
            _TEXT_KEY,
            self._state["n_buckets"],
        )
        texts = self._texts([folder])
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        hot_keys = self._hot_heads(texts, n_bytes)
        salt = (
            F.pmod(F.hash("text_no"), hot_keys.salt_count())
            if hot_keys.salts
            else F.lit(0)
        )
        suffixes = self._suffixes(texts).withColumn("salt", salt)
        levels = [*levels, self._write_level(suffixes, n_bytes)]
        with Workspace(self._spark, "repeats") as workspace:
            all_texts = self._texts([*batches.values(), folder])
            spans = self._repeats(self._scan(levels, hot_keys), all_texts, workspace)
            write_and_read(
                spans.union(self._runs(levels[-1])), f"{self._path}/spans/{folder}"
            )
        state = {
            **self._state,
            "batches": {**batches, name: folder},
            "levels": self._merge_similar(levels),
            "salts": list(hot_keys.salts.items()),
        }
        self._versions.write_text(f"{batch_id:010d}.json", json.dumps(state))
        self._state = state

    def without_repeats(self) -> DataFrame:
        """Return all documents with repeated substrings of at least ``min_bytes`` bytes removed.

        Texts are compared as UTF-8 bytes, with null treated as empty. Every occurrence is removed,
        including overlapping ones within a document, so duplicate rows lose their entire text
        unless it is shorter than ``min_bytes``. Returns ``doc_id``, ``n_bytes``, the maximal removed
        ``spans`` and the ``kept`` bytes, which may start or end inside a multibyte character.
        """

        def remove_duplicate_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                spans, cleaned_texts = remove_spans(block["text"], block["spans"])
                columns = [
                    block["doc_id"],
                    pc.binary_length(block["text"]),
                    spans,
                    cleaned_texts,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_bytes", "spans", "kept"]
                )

        folders = list(self._state["batches"].values())
        if not folders:
            return empty_dataframe(self._spark, _CLEANED_SCHEMA)
        paths = [f"{self._path}/spans/{folder}" for folder in folders]
        spans = self._by_text(
            self._spark.read.schema(SPANS_SCHEMA).parquet(*paths)
        ).groupBy(*_TEXT_KEY)
        spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
        texts_with_spans = self._texts(folders).join(
            spans.hint("shuffle_hash"), _TEXT_KEY, "left"
        )
        return texts_with_spans.mapInArrow(remove_duplicate_spans, _CLEANED_SCHEMA)

    def unused_paths(self) -> list[str]:
        """List paths a retention job may delete: superseded levels and uncommitted batches."""
        referenced = {
            *self._state["batches"].values(),
            *(level["folder"] for level in self._state["levels"]),
        }
        subdir_names = ("levels", "spans", "texts")
        subdirs = [
            Folder(self._spark, f"{self._path}/{subdir_name}")
            for subdir_name in subdir_names
        ]
        return [
            f"{subdir.path}/{name}"
            for subdir in subdirs
            for name in (subdir.names() if subdir.exists() else [])
            if name not in referenced
        ]

    def _texts(self, folders: list[str]) -> DataFrame:
        pattern = f"{self._path}/texts/{{{','.join(folders)}}}"
        if not self._state.get("has_text_buckets"):
            return self._spark.read.schema(_TEXTS_SCHEMA).parquet(pattern)
        return read_buckets(
            self._spark, pattern, _TEXTS_SCHEMA, _TEXT_KEY, self._state["n_buckets"]
        )

    def _by_text(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._state["n_buckets"], *_TEXT_KEY)

    def _suffixes(self, texts: DataFrame) -> DataFrame:
        lengths = self._lengths

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _ANCHOR_BLOCK_BYTES):
                anchors = find_anchors(block["text"], *lengths)
                text_keys = block.select(_TEXT_KEY).take(anchors.pop("text_no"))
                yield pa.record_batch(
                    {**{key: text_keys[key] for key in _TEXT_KEY}, **anchors}
                )

        return texts.drop("doc_id").mapInArrow(sample_suffixes, _SUFFIXES_SCHEMA)

    def _hot_heads(self, texts: DataFrame, n_bytes: int) -> HotKeys:
        """Find the heads to salt. Salted heads stay salted, as their suffixes span several buckets."""
        salts = dict(self._state["salts"])
        for head, n_salts in find_hot_keys(
            texts, ["head"], n_bytes, self._suffixes
        ).salts.items():
            if head in salts or len(salts) < 4 * MAX_HOT_KEYS:
                salts[head] = salts.get(head, 0) + n_salts
        return HotKeys(["head"], salts)

    def _write_level(self, suffixes: DataFrame, n_bytes: int) -> dict:
        """Write the suffixes as a new sorted, bucketed level and return its metadata."""
        folder = uuid.uuid4().hex
        n_buckets = self._state["n_buckets"]
        write_buckets(
            suffixes, self._level_path(folder), _SORT_KEY, n_buckets, in_order=True
        )
        return {"folder": folder, "n_bytes": n_bytes}

    def _read_level(self, level: dict) -> DataFrame:
        path = self._level_path(level["folder"])
        return read_buckets(
            self._spark, path, _LEVEL_SCHEMA, _SORT_KEY, self._state["n_buckets"]
        )

    def _level_path(self, folder: str) -> str:
        return f"{self._path}/levels/{folder}"

    def _scan(self, levels: list[dict], hot_keys: HotKeys) -> DataFrame:
        """Find candidate suffixes that share a head, with at least one of them in the latest level.

        ``is_crowded`` flags heads that may have more suffixes than a single task should compare.
        """
        *older_levels, latest_level = (self._read_level(level) for level in levels)
        # Suffixes of a salted head are not co-located, so treat all of them as candidates.
        is_salted = hot_keys.is_hot() if hot_keys.salts else F.lit(False)
        new_heads = latest_level.select(*_SORT_KEY).hint("merge")
        candidates = latest_level
        for suffixes in older_levels:
            candidates = candidates.unionByName(suffixes.filter(is_salted)).unionByName(
                suffixes.filter(~is_salted).join(new_heads, _SORT_KEY, "left_semi")
            )
        group_size = F.col("n_alike")
        return (
            candidates.withColumn(
                "n_alike", F.count("*").over(Window.partitionBy(*_SORT_KEY))
            )
            .filter(is_salted | (group_size > 1))
            .withColumn("is_crowded", is_salted | (group_size > self._max_group))
        )

    def _repeats(
        self, candidates: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Compare the contexts of the candidate suffixes and return the duplicate spans."""
        locations = F.flatten(F.collect_list(F.array("start", "lead", "length"))).alias(
            "places"
        )
        locations_by_text, metrics = workspace.hold_measured(
            self._by_text(candidates).groupBy(*_TEXT_KEY, "is_crowded").agg(locations),
            n_crowded=F.count_if("is_crowded"),
        )
        regular_contexts = self._contexts(
            locations_by_text.filter(~F.col("is_crowded")), texts
        )
        spans = compare_by_head(regular_contexts, *self._lengths)
        if not metrics["n_crowded"]:
            return spans
        skewed_contexts = self._contexts(locations_by_text.filter("is_crowded"), texts)
        return spans.union(
            find_repeated_spans(
                skewed_contexts, *self._lengths, self._max_group, workspace
            )
        )

    def _runs(self, level: dict) -> DataFrame:
        """Return the spans of a level's periodic (self-repeating) runs."""
        suffixes = self._spark.read.schema(_LEVEL_SCHEMA).parquet(
            self._level_path(level["folder"])
        )
        end = F.col("start") + F.col("run_length")
        return suffixes.filter(F.col("run_length") > 0).select(*_TEXT_KEY, "start", end)

    @staticmethod
    def _contexts(locations_by_text: DataFrame, texts: DataFrame) -> DataFrame:
        """Extract each text's contexts at the locations listed in ``places``."""

        def extract_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                data, offsets = to_bytes(block["text"])
                parent_indices = (
                    pc.list_parent_indices(block["places"]).to_numpy()[::3].copy()
                )
                locations = block["places"].flatten().to_numpy().reshape(-1, 3)
                for chunk_start in range(0, len(locations), _CONTEXTS_PER_BATCH):
                    chunk = slice(chunk_start, chunk_start + _CONTEXTS_PER_BATCH)
                    text_idx, (starts, leads, lengths) = (
                        parent_indices[chunk],
                        locations[chunk].T,
                    )
                    columns = {key: block[key].take(text_idx) for key in _TEXT_KEY}
                    columns |= {"start": starts, "lead": leads}
                    columns["context"] = extract_slices(
                        data, offsets[text_idx] + starts, lengths
                    )
                    yield pa.record_batch(columns)

        locations = locations_by_text.select(*_TEXT_KEY, "places").hint("shuffle_hash")
        texts_with_locations = texts.drop("doc_id").join(locations, _TEXT_KEY)
        return texts_with_locations.mapInArrow(extract_contexts, _PIECES_SCHEMA)

    def _merge_similar(self, levels: list[dict]) -> list[dict]:
        older_levels = levels[:-1]
        levels_to_merge = levels[-1:]
        n_bytes = levels_to_merge[0]["n_bytes"]
        while older_levels and older_levels[-1]["n_bytes"] <= _LEVEL_RATIO * n_bytes:
            levels_to_merge.append(older_levels.pop())
            n_bytes += levels_to_merge[-1]["n_bytes"]
        if len(levels_to_merge) == 1:
            return levels
        paths = [self._level_path(level["folder"]) for level in levels_to_merge]
        return [
            *older_levels,
            self._write_level(
                self._spark.read.schema(_LEVEL_SCHEMA).parquet(*paths), n_bytes
            ),
        ]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, n_batches: int = 3
) -> DataFrame:
    """Run ``SuffixIndex.without_repeats`` on a static corpus, indexed in the shared scratch folder.

    The corpus is hash-partitioned into ``n_batches``. The batch count does not affect the result;
    more batches reduce the peak space needed to sort. Columns other than id and text are ignored.
    """
    spark = docs.sparkSession
    index = SuffixIndex(
        spark,
        new_scratch_path(spark, "suffixes"),
        min_bytes,
        min(HEAD_BYTES, min_bytes),
    )
    assigned_batch = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    for batch_id in range(n_batches):
        index.add(f"part {batch_id}", docs.filter(assigned_batch == batch_id))
    return index.without_repeats()
