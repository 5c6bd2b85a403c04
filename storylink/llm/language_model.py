"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. The counts are hash-partitioned into
*shards*, and each shard builds its own part of the filter. A filter within the size limit is
broadcast, so scoring needs no shuffle. A larger filter stays distributed: each block of texts sends
its n-grams as lookup requests to groups of consecutive shards (the ``rack`` column). A shard group
serves many blocks at once and deduplicates their n-grams before probing. Both strategies produce
the same scores.

Each shard also stores exact word counts. They are used only for the unigram baseline that is
reported with each score.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.llm.arrays import (
    GOLDEN_RATIO_64,
    block_ranges,
    blocks,
    sizes_to_offsets,
    chain,
    unique_with_inverse,
    expand_group_indices,
    groups,
    run_starts,
    sorted_distinct,
    split_words,
    to_binary,
    to_bytes,
)
from storylink.llm.columns import doc_id
from storylink.llm.count_filter import (
    COUNT_BY_LEVEL,
    build_filter,
    probe_levels,
    hash_to_slot,
)
from storylink.scratch import materialize, materialize_with_metrics

ORDER = 2
MAX_BROADCAST_BYTES = 256 << 20
_MIN_SHARDS = 256
_TEXT_BYTES_PER_SHARD = 16 << 20
_COUNTING_BLOCK_BYTES = 2 << 20
_SCORING_BLOCK_BYTES = 1 << 20
# Every block queries every shard group, so use as few groups as memory and the core count allow.
_SHARD_GROUP_BYTES = 16 << 20
_SHARD_GROUPS_PER_CORE = 8
_LOOKUP_BLOCK_BYTES = 4 << 20
# Requests are larger than their texts, so lookups run in rounds to reduce peak disk usage.
_LOOKUP_ROUNDS = 2
# Flag bit set on the level of a lookup result that also has an exact count.
_IS_WORD = np.uint8(128)
# The end-of-text token. In an n-gram's context it also serves as the start-of-text token.
_BOUNDARY_HASH = GOLDEN_RATIO_64
# Additive smoothing constant for the baseline's word counts.
_BASELINE_PRIOR = 0.1
# For a context seen c times, the lower-order model gets a weight of 50 + 20 * c^0.6 pseudo-counts.
# This is Witten-Bell smoothing, with the number of distinct next words estimated by Heaps' law.
_BACKOFF = (50.0, 20.0, 0.6)
_SHARDS_SCHEMA = (
    "shard bigint, cells binary, words binary, word_counts binary, n_tokens bigint"
)
_LOOKUP_RESULTS_SCHEMA = "block bigint, rack bigint, levels binary, exact binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class _Settings:
    order: int
    n_shards: int
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class LanguageModel:
    """Trained n-gram counts, materialized as a table of ``shards`` totalling ``n_bytes``."""

    shards: DataFrame
    n_bytes: int
    settings: _Settings

    @property
    def n_training_tokens(self) -> int:
        return self.settings.n_tokens

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Compute the log10 probability of each full text as ``score``.

        Returns one row per input row, also with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
        in training) and ``base_score`` (the log10 probability under exact word counts plus 0.1).
        A null or empty text is scored as just the end token. Other columns are ignored.
        """
        texts = docs.select(doc_id(), "text")
        if self.n_bytes <= max_broadcast_bytes:
            return self._score_in_place(texts)
        return self._score_at_shards(texts)

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        settings = self.settings
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(self._gather())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _SCORING_BLOCK_BYTES):
                ngrams = _NGrams(block["text"], settings.order)
                keys, inverse = unique_with_inverse(ngrams.keys)
                levels, exact = _look_up(
                    keys, hash_to_slot(keys, settings.n_shards), *broadcast_counts.value
                )
                yield ngrams.score(
                    block["doc_id"], levels[inverse], exact[inverse[0]], settings
                )

        return texts.mapInArrow(score_batches, _SCORES_SCHEMA)

    def _gather(self) -> tuple:
        """Collect all shards into contiguous arrays on the driver, one partition at a time."""
        sizes = self.shards.select(
            "shard", F.length("cells"), F.length("words")
        ).collect()
        _, n_cells, n_words = np.array(sorted(sizes)).T // 8
        cell_offsets = sizes_to_offsets(n_cells)
        word_offsets = sizes_to_offsets(n_words)
        cells = np.empty(cell_offsets[-1], np.uint64)
        words, word_counts = np.empty((2, word_offsets[-1]), np.uint64)
        for row in self.shards.toLocalIterator():
            cell_slice = slice(*cell_offsets[row.shard : row.shard + 2])
            word_slice = slice(*word_offsets[row.shard : row.shard + 2])
            cells[cell_slice], words[word_slice], word_counts[word_slice] = (
                _unpack_shard(row)
            )
        return cells, cell_offsets, words, word_counts

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        settings = self.settings
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_groups = max(
            _SHARD_GROUPS_PER_CORE * n_cores,
            math.ceil(self.n_bytes / _SHARD_GROUP_BYTES),
        )
        shards_per_group = math.ceil(settings.n_shards / n_groups)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _SCORING_BLOCK_BYTES):
                lists = [
                    pa.ListArray.from_arrays([0, len(block)], column)
                    for column in block.columns
                ]
                yield pa.record_batch(lists, names=["doc_ids", "texts"])

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                keys = sorted_distinct(
                    _NGrams(row["texts"].values, settings.order).keys
                )
                group_ids = hash_to_slot(keys, settings.n_shards) // shards_per_group
                starts = run_starts(group_ids)
                block_ids = pa.repeat(row["block"], len(starts))
                packed_keys = to_binary(keys, np.append(starts, len(keys)))
                yield pa.record_batch(
                    {"rack": group_ids[starts], "block": block_ids, "keys": packed_keys}
                )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                ngrams = _NGrams(row["texts"].values, settings.order)
                inverse = unique_with_inverse(ngrams.keys)[1]
                flagged_levels = to_bytes(row["answers"].values.field("levels"))[0]
                word_counts = to_bytes(row["answers"].values.field("exact"))[0].view(
                    np.uint64
                )
                levels = flagged_levels & ~_IS_WORD
                exact = np.zeros(len(flagged_levels), np.uint64)
                exact[flagged_levels >= _IS_WORD] = word_counts
                yield ngrams.score(
                    row["doc_ids"].values, levels[inverse], exact[inverse[0]], settings
                )

        packed = texts.mapInArrow(
            pack_blocks, "doc_ids array<bigint>, texts array<string>"
        )
        packed = materialize(
            packed.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
        grouped_shards = self.shards.withColumn(
            "rack", F.floor(F.col("shard") / shards_per_group)
        )
        result_struct = F.struct("rack", "levels", "exact")
        lookup_round = F.pmod(F.xxhash64("block"), F.lit(_LOOKUP_ROUNDS))

        def run_lookup_round(round_no: int) -> DataFrame:
            results = (
                packed.where(lookup_round == round_no)
                .mapInArrow(build_requests, "rack bigint, block bigint, keys binary")
                .unionByName(grouped_shards, allowMissingColumns=True)
                .repartitionById(
                    math.ceil(settings.n_shards / shards_per_group),
                    F.col("rack").cast("int"),
                )
                .sortWithinPartitions("rack", F.asc_nulls_last("shard"))
                .mapInArrow(
                    lambda batches: _serve_lookups(batches, settings.n_shards),
                    _LOOKUP_RESULTS_SCHEMA,
                )
                .repartition("block")
                .groupBy("block")
                .agg(F.sort_array(F.collect_list(result_struct)).alias("answers"))
            )
            # Materialize the results to free the requests' disk space before the next shuffle.
            return materialize(results, "answers")

        all_results = functools.reduce(
            DataFrame.union, map(run_lookup_round, range(_LOOKUP_ROUNDS))
        )
        return packed.join(all_results.hint("merge"), "block").mapInArrow(
            score_batches, _SCORES_SCHEMA
        )


def train_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the full texts.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. A
    null text has only the end token. Duplicate rows are counted each time. A model trained on no
    documents scores every text as 0.
    """
    texts = docs.select("text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(n_bytes * order / _TEXT_BYTES_PER_SHARD))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _COUNTING_BLOCK_BYTES):
            ngrams = _NGrams(block["text"], order)
            for context_len in range(order):
                valid_keys = ngrams.keys[context_len][
                    ngrams.place >= max(context_len, 1)
                ]
                keys, counts = np.unique(valid_keys, return_counts=True)
                shard_ids, offsets = _partition_by_shard(keys, n_shards)
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "of_words": np.full(len(shard_ids), context_len == 0),
                        "keys": to_binary(keys, offsets),
                        "counts": to_binary(counts.astype(np.uint32), offsets),
                    }
                )

    all_shard_ids = docs.sparkSession.range(n_shards).select(F.col("id").alias("shard"))
    shards, totals = materialize_with_metrics(
        texts.mapInArrow(
            count_ngrams, "shard bigint, of_words boolean, keys binary, counts binary"
        )
        .unionByName(all_shard_ids, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_shards, _SHARDS_SCHEMA),
        "language-model",
        n_tokens=F.sum("n_tokens"),
        cell_bytes=F.sum(F.length("cells")),
        word_bytes=F.sum(F.length("words")),
    )
    settings = _Settings(order, n_shards, totals["n_tokens"], totals["word_bytes"] // 8)
    return LanguageModel(
        shards, totals["cell_bytes"] + 2 * totals["word_bytes"], settings
    )


class _NGrams:
    """The n-gram hashes of a block of texts, each padded with a boundary token at both ends.

    ``keys[n]`` holds the hash of each token with the ``n`` preceding tokens. It is valid only where
    the token's position in its text (``place``) is at least ``n``; the start token has position 0.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(texts)
        tokens = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], _BOUNDARY_HASH
        )
        self.text_no, self.place = expand_group_indices(np.diff(words.bounds) + 2)
        self.keys = np.tile(tokens, (order, 1))
        for context_len in range(1, order):
            self.keys[context_len, 1:] = chain(
                self.keys[context_len - 1, :-1], tokens[1:]
            )

    def score(
        self,
        doc_ids: pa.Array,
        levels: np.ndarray,
        exact: np.ndarray,
        settings: _Settings,
    ) -> pa.RecordBatch:
        """Score each text from the filter's ``levels`` and each token's ``exact`` count."""
        vocab_size = settings.n_words + 1
        baseline = (exact + _BASELINE_PRIOR) / (
            settings.n_tokens + _BASELINE_PRIOR * vocab_size
        )
        counts = COUNT_BY_LEVEL[levels[0]]
        probs = (counts + 1) / (settings.n_tokens + vocab_size)
        min_backoff, scale, exponent = _BACKOFF
        for context_len in range(1, settings.order):
            context_counts = np.roll(counts, 1)
            # An n-gram cannot outnumber its prefix or suffix; capping it reduces false positives.
            counts = np.minimum(
                COUNT_BY_LEVEL[levels[context_len]], np.minimum(context_counts, counts)
            )
            backoff = min_backoff + scale * context_counts**exponent
            interpolated = (counts + backoff * probs) / (context_counts + backoff)
            probs = np.where(self.place >= context_len, interpolated, probs)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.text_no, values * (self.place > 0))

        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.bincount(self.text_no) - 1,
                "n_known": sum_per_text(exact > 0).astype(np.int64),
                "base_score": sum_per_text(np.log10(baseline)),
                "score": sum_per_text(np.log10(np.minimum(probs, 1))),
            }
        )


def _partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the sorted keys, and the offsets of each shard's keys."""
    shard_ids = hash_to_slot(keys, n_shards)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(keys))


class _CountAccumulator:
    """Aggregates counts incrementally, so a key repeated across blocks is stored only once."""

    def __init__(self):
        self._keys = [np.zeros(0, np.uint64)]
        self._counts = [np.zeros(0, np.uint64)]
        self._n_waiting = 0

    def add(self, batch: pa.RecordBatch) -> None:
        self._keys.append(to_bytes(batch["keys"])[0].view(np.uint64))
        self._counts.append(to_bytes(batch["counts"])[0].view(np.uint32))
        self._n_waiting += len(self._keys[-1])
        if len(self._keys) > 2 and self._n_waiting > len(self._keys[0]):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = unique_with_inverse(np.concatenate(self._keys))
        counts = np.bincount(inverse, np.concatenate(self._counts)).astype(np.uint64)
        self._keys, self._counts, self._n_waiting = [keys], [counts], 0
        return keys, counts


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in groups(batches, "shard"):
        ngram_counter = _CountAccumulator()
        word_counter = _CountAccumulator()
        for batch in shard_batches:
            ngram_counter.add(batch)
            word_counter.add(batch.filter(batch["of_words"]))
        words, word_counts = word_counter.totals()
        shard = {
            "shard": shard_id,
            "cells": build_filter(*ngram_counter.totals()).tobytes(),
            "words": words.tobytes(),
            "word_counts": word_counts.tobytes(),
            "n_tokens": int(word_counts.sum()),
        }
        yield pa.RecordBatch.from_pylist([shard])


def _unpack_shard(shard) -> list[np.ndarray]:
    return [
        np.frombuffer(shard[name], np.uint64)
        for name in ("cells", "words", "word_counts")
    ]


def _look_up(
    keys, shard_ids, cells, cell_offsets, words, word_counts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's level in its shard's filter, and its exact count if it is a known word."""
    levels = probe_levels(
        cells, keys, cell_offsets[shard_ids], np.diff(cell_offsets)[shard_ids]
    )
    if not len(words):
        return levels, np.zeros(len(keys), np.uint64)
    indices = np.searchsorted(words[:-1], keys)
    return levels, word_counts[indices] * (words[indices] == keys)


class _ShardGroup:
    """A consecutive range of the model's ``n_shards`` shards, concatenated for lookups."""

    def __init__(self, shards: list[dict], n_shards: int):
        cells, words, word_counts = zip(*map(_unpack_shard, shards))
        self._filters = np.concatenate(cells), sizes_to_offsets(
            [len(shard_cells) for shard_cells in cells]
        )
        self._words = np.concatenate(words), np.concatenate(word_counts)
        self._first = shards[0]["shard"]
        self._n_shards = n_shards

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Return the levels of all keys and the exact counts of known words for each request."""
        data, offsets = to_bytes(requests["keys"])
        inverse, keys = pd.factorize(data.view(np.uint64))
        local_shard_ids = hash_to_slot(keys, self._n_shards) - self._first
        levels, exact = _look_up(keys, local_shard_ids, *self._filters, *self._words)
        levels[exact > 0] |= _IS_WORD
        levels, offsets = levels[inverse], offsets // 8
        word_indices = np.flatnonzero(levels >= _IS_WORD)
        return pa.record_batch(
            {
                "block": requests["block"],
                "rack": requests["rack"],
                "levels": to_binary(levels, offsets),
                "exact": to_binary(
                    exact[inverse[word_indices]], np.searchsorted(word_indices, offsets)
                ),
            }
        )


def _serve_lookups(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Serve lookup requests. Within each shard group, the shard rows must precede the requests."""
    for _, group_batches in groups(batches, "rack"):
        shards, shard_group = [], None
        for batch in group_batches:
            n_shard_rows = batch["block"].null_count
            shards += batch[:n_shard_rows].to_pylist()
            requests = batch[n_shard_rows:]
            for row_slice in block_ranges(requests["keys"], _LOOKUP_BLOCK_BYTES):
                shard_group = shard_group or _ShardGroup(shards, n_shards)
                yield shard_group.answer(requests[row_slice])
