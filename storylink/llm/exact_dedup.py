"""Exact deduplication of a stream of Parquet files, with state that never expires.

For each digest of a normalised text, Spark's RocksDB state store holds the id and source location
(file and row) of its first occurrence, but not the text. When a digest recurs, both texts are read
from their locations and compared in full, so source files must not be moved or deleted. The state
is a streaming aggregation with map-side partial aggregation: even a text that occurs a billion
times updates its state key only once per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.llm.columns import WHITE_SPACE, sha256, text_or_empty
from storylink.operators.skew import find_hot_keys, broadcast_or_skew_join, skew_join
from storylink.scratch import Workspace
from storylink.sources.files import stream_parquet
from storylink.sources.tables import Table
from storylink.streaming.runner import MicroBatch, start_staged_foreach_batch

FILES_PER_BATCH = 2_048
_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# One row per document. is_copy marks a text that duplicates the earlier row with id first_id.
# On a hash collision, is_copy is false and colliding_text holds the row's own normalised text.
DEDUP_RESULTS_SCHEMA = (
    "doc_id bigint, file string, row bigint, digest binary, is_copy boolean, first_id bigint,"
    " colliding_text string, batch bigint"
)


def normalised_text() -> Column:
    """Collapse each run of whitespace in ``text`` to a single space, treating null as empty."""
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    return F.regexp_replace(text_or_empty(), whitespace_pattern, " ")


def start_exact_dedup(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Stream documents under ``source`` and append a dedup result for each to table ``target``.

    Equal texts are ranked by batch, then id (nulls last), then file and row, so all but one of a
    set of identical rows are flagged as duplicates. A null text equals an empty one. Only
    ``doc_id`` and ``text`` are read. Writes are idempotent when a batch is replayed.
    """
    Table.open_or_create(spark, target, DEDUP_RESULTS_SCHEMA, "batch")
    docs = _with_source_location(
        stream_parquet(spark, source, _DOCUMENTS_SCHEMA, files_per_batch)
    )
    # Both branches below reuse this shuffle, so the texts are read and hashed only once.
    incoming = docs.select(
        "doc_id", "file", "row", digest(normalised_text()).alias("digest")
    ).repartition("file", "row")
    sort_key = F.struct("batch_time", F.isnull("doc_id"), "doc_id", "file", "row")
    first_seen = (
        incoming.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc_id", "first.file", "first.row", "digest")
    )
    combined = first_seen.withColumn("from_state", F.lit(True)).unionByName(
        incoming.withColumn("from_state", F.lit(False))
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = Table.open(spark, target)
        if not batch.is_in(table):
            with Workspace(spark, "exact-dedup") as workspace:
                results = _flag_duplicates(batch_df, source, workspace).withColumn(
                    "batch", F.lit(batch.number)
                )
                table.append(results, batch.note)

    return start_staged_foreach_batch(
        combined, write_batch, checkpoint, interval, "update"
    )


def read_duplicate_groups(spark: SparkSession, target: str) -> DataFrame:
    """Return every processed document with its duplicate group, independent of arrival order.

    Returns ``doc_id``, ``file``, ``row``, ``digest``, ``group_size``, the group's smallest id as
    ``keep_id``, and ``kept``, which is true for exactly one row of each group.
    """
    group_key = F.struct("digest", "colliding_text")
    results = Table.open(spark, target).read().withColumn("group", group_key)
    sort_key = F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "file", "row")
    groups = results.groupBy("group").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return skew_join(results, groups, ["group"]).select(
        "doc_id",
        "file",
        "row",
        "digest",
        "group_size",
        F.col("keeper.doc_id").alias("keep_id"),
        (sort_key == F.col("keeper")).alias("kept"),
    )


def _with_source_location(docs: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return docs.select(
        "doc_id", "text", file_path.alias("file"), row_index.alias("row")
    )


def _flag_duplicates(
    batch_df: DataFrame, source: str, workspace: Workspace
) -> DataFrame:
    """Flag a micro-batch's duplicates by comparing each row with its digest's first occurrence."""
    incoming = batch_df.filter(~F.col("from_state")).drop("from_state")
    first_seen = batch_df.filter("from_state").select(
        "digest", F.struct("doc_id", "file", "row").alias("first")
    )
    hot_keys = find_hot_keys(incoming, ["digest"])
    is_hit = (F.col("file") != F.col("first.file")) | (
        F.col("row") != F.col("first.row")
    )
    joined = workspace.hold(skew_join(incoming, first_seen, ["digest"], hot=hot_keys))
    hits = joined.filter(is_hit)
    locations = hits.select(*incoming.columns, F.lit(True).alias("is_hit")).unionByName(
        hits.select("first.*", "digest", F.lit(False).alias("is_hit")).distinct()
    )
    texts = workspace.hold(_fetch_texts(locations, source, workspace))
    originals = texts.filter(~F.col("is_hit")).select(
        "digest", F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")
    )
    is_duplicate = F.col("text") == F.col("first_text")
    compared = skew_join(
        texts.filter("is_hit"), originals, ["digest"], hot=hot_keys
    ).select(
        *incoming.columns,
        is_duplicate.alias("is_copy"),
        F.when(is_duplicate, F.col("first_id")).alias("first_id"),
        F.when(~is_duplicate, F.col("text")).alias("colliding_text"),
    )
    new_docs = joined.filter(~is_hit).select(
        *incoming.columns, F.lit(False).alias("is_copy")
    )
    return compared.unionByName(new_docs, allowMissingColumns=True)


def _fetch_texts(locations: DataFrame, source: str, workspace: Workspace) -> DataFrame:
    """Add the normalised ``text`` for each source location, opening only the referenced files."""
    locations, metrics = workspace.hold_measured(
        locations,
        files=F.collect_set("file"),
        n_bytes=F.sum(2 * F.octet_length("file") + 128),
    )
    reader = locations.sparkSession.read.schema(_DOCUMENTS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    docs = _with_source_location(reader.parquet(source)).filter(
        F.col("file").isin(list(metrics["files"]))
    )
    fetched = broadcast_or_skew_join(
        docs.drop("doc_id"), locations, metrics["n_bytes"] or 0, ["file", "row"]
    )
    return fetched.withColumn("text", normalised_text())
