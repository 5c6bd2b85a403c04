"""Find exact repeated spans among contexts that share a head (the bytes at their anchor)."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.llm.arrays import run_starts
from storylink.llm.columns import sha256
from storylink.llm.suffixes import find_repeated_ranges
from storylink.operators.skew import HotKeys, broadcast_or_skew_join, skew_join
from storylink.scratch import Workspace

# Maximum distinct contexts per head that one task compares; larger groups are split first.
MAX_GROUP = 16_384
SPANS_SCHEMA = "batch int, text_no bigint, begin int, end int"
_SPLIT_FACTOR = 16
_CONTEXTS_PER_COMPARISON = 16_384


def compare_by_head(
    contexts_df: DataFrame, min_bytes: int, head_bytes: int
) -> DataFrame:
    """Compute the same spans as ``find_repeated_spans`` in a single shuffle.

    Only use this when each head's contexts are known to fit in one task.
    """
    head = F.col("context").substr(F.col("lead") + 1, F.lit(head_bytes))
    return _compare_variants(
        contexts_df.withColumn("group", F.xxhash64(head)), min_bytes
    )


def find_repeated_spans(
    contexts_df: DataFrame,
    min_bytes: int,
    head_bytes: int,
    max_group_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the spans covered by byte windows that occur more than once in the contexts.

    Each input row holds an anchor's ``context``, its offset in that context (``lead``) and the
    context's location: ``batch``, ``text_no`` and ``start``. Identical contexts are reported as
    fully repeated and then deduplicated. Distinct contexts are grouped by head and compared.
    Contexts in oversized groups are split into narrower stripes of windows, which share more bytes
    and so form smaller groups. In the limit, a group is one window with one distinct context.
    """
    span_dfs = []
    stripe_width = min_bytes - head_bytes + 1
    while True:
        contexts_df = workspace.hold(
            contexts_df.withColumn("digest", sha256(F.col("context")))
        )
        variants_df = workspace.hold(
            contexts_df.groupBy("digest")
            .agg(
                F.min(F.struct("batch", "text_no", "start", "lead", "context")).alias(
                    "first"
                ),
                F.count("*").alias("n_copies"),
            )
            .select("digest", "n_copies", "first.*")
            .withColumn("group", _group_key(stripe_width, min_bytes, head_bytes))
        )
        span_dfs.append(_find_duplicate_contexts(contexts_df, variants_df))
        oversized_df, n_oversized = workspace.hold_counted(
            variants_df.groupBy("group")
            .count()
            .filter(F.col("count") > max_group_size)
            .select("group")
        )
        if not n_oversized:
            return functools.reduce(
                DataFrame.union, span_dfs, _compare_variants(variants_df, min_bytes)
            )
        within_limit_df = broadcast_or_skew_join(
            variants_df, oversized_df, 32 * n_oversized, ["group"], "left_anti"
        )
        span_dfs.append(_compare_variants(within_limit_df, min_bytes))
        stripe_width = -(-stripe_width // _SPLIT_FACTOR)
        to_split_df = broadcast_or_skew_join(
            variants_df, oversized_df, 32 * n_oversized, ["group"]
        )
        contexts_df = _split_into_stripes(to_split_df, stripe_width, min_bytes)


def _group_key(stripe_width: int, min_bytes: int, head_bytes: int) -> Column:
    """Hash the bytes around the anchor that are shared by all windows in the context's stripe."""
    min_lead = F.col("lead") - F.col("lead") % stripe_width
    bytes_after = F.greatest(
        min_bytes - (min_lead + stripe_width - 1), F.lit(head_bytes)
    )
    shared_bytes = F.col("context").substr(
        F.col("lead") - min_lead + 1, min_lead + bytes_after
    )
    return F.xxhash64(min_lead, shared_bytes)


def _split_into_stripes(
    contexts_df: DataFrame, stripe_width: int, min_bytes: int
) -> DataFrame:
    """Split each context where the lead of its windows crosses a multiple of ``stripe_width``."""
    lead, stripe_start = F.col("lead"), F.col("floor")
    last_lead = lead - (F.length("context") - min_bytes)
    stripe_starts = F.sequence(
        last_lead - last_lead % stripe_width, lead, F.lit(stripe_width)
    )
    new_lead = F.least(lead, stripe_start + stripe_width - 1)
    length = min_bytes + new_lead - F.greatest(last_lead, stripe_start)
    return contexts_df.withColumn("floor", F.explode(stripe_starts)).select(
        "batch",
        "text_no",
        (F.col("start") + lead - new_lead).alias("start"),
        new_lead.alias("lead"),
        F.col("context").substr(lead - new_lead + 1, length).alias("context"),
    )


def _find_duplicate_contexts(
    contexts_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    duplicates_df = variants_df.filter(F.col("n_copies") > 1).select(
        "digest", "n_copies"
    )
    end = F.col("start") + F.length("context")
    spans_df = contexts_df.select(
        "digest", "batch", "text_no", "start", end.alias("end")
    )
    hot_keys = HotKeys.from_counts(duplicates_df, ["digest"], "n_copies")
    return skew_join(
        spans_df, duplicates_df, ["digest"], "left_semi", hot=hot_keys
    ).drop("digest")


def _compare_variants(variants_df: DataFrame, min_bytes: int) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_groups(batches):
            codes = rows["context"].dictionary_encode().indices.to_numpy()
            _, first_indices, n_copies = np.unique(
                codes, return_index=True, return_counts=True
            )
            duplicate_indices = np.flatnonzero(n_copies[codes] > 1)
            yield _to_text_spans(
                rows,
                duplicate_indices,
                0,
                pc.binary_length(rows["context"]).to_numpy()[duplicate_indices],
            )
            group_sizes = np.diff(
                run_starts(rows["group"].to_numpy()[first_indices]),
                append=len(first_indices),
            )
            rows = rows.take(first_indices[np.repeat(group_sizes > 1, group_sizes)])
            leads = rows["lead"].to_numpy()
            yield _to_text_spans(
                rows, *find_repeated_ranges(rows["context"], leads, min_bytes)
            )

    partitioned_df = (
        variants_df.drop("digest", "n_copies")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return partitioned_df.mapInArrow(compare_partition, SPANS_SCHEMA)


def _to_text_spans(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    begins: np.ndarray | int,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert context-relative ranges of the selected rows to spans in their source texts."""
    context_starts = rows["start"].to_numpy()[row_indices]
    text_keys = {key: rows[key].take(row_indices) for key in ("batch", "text_no")}
    return pa.record_batch(
        {**text_keys, "begin": context_starts + begins, "end": context_starts + ends}
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group`` so that no group is split across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CONTEXTS_PER_COMPARISON:
            rows = pa.concat_batches(buffer)
            last_group_start = int(run_starts(rows["group"].to_numpy())[-1])
            buffer = [rows[last_group_start:]]
            yield rows[:last_group_start]
    if buffer:
        yield pa.concat_batches(buffer)
