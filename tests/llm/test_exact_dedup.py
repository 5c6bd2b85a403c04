"""Tests for streaming exact deduplication across batches, restarts, a crash and hash collisions."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from storylink.llm.columns import sha256
from storylink.llm.exact_dedup import read_duplicate_groups, start_exact_dedup
from storylink.sources.tables import Table
from tests.llm.corpus import make_documents_df, edge_case_documents
from tests.support import crashing, collect_sorted_rows

DELIVERIES = [
    [(20, "a b"), (21, "a\t\n b"), (22, " a b"), (23, "A b"), *edge_case_documents()],
    [(10, "a\r\nb"), (11, "a b"), (12, "c"), (None, "c")],
    [
        (5, "c"),
        (30, "\n\na b"),
        (31, "A b"),
        (32, ""),
        *((n, "hot") for n in range(100, 140)),
    ],
]


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def one_bit_digest(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, one_bit_digest])
def test_groups_are_exact_regardless_of_arrival_order(spark, tmp_path, request, digest):
    if digest is one_bit_digest:
        request.getfixturevalue("as_if_large")
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in box", "target", "state")
    )

    def run_dedup() -> None:
        start_exact_dedup(
            spark, source, target, checkpoint, digest=digest
        ).awaitTermination()

    for batch_index, records in enumerate(DELIVERIES):
        make_documents_df(spark, records).write.parquet(f"{source}/{batch_index}")
        if batch_index == 1:
            with crashing(Table, "append", after=digest is sha256):
                run_dedup()
        run_dedup()

    groups = collections.defaultdict(list)
    for doc_id, text, *_ in sum(DELIVERIES, []):
        groups[normalise_whitespace(text)].append(doc_id)
    expected = collections.Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (member_id, ids[0], len(ids), rank == 0)
            for rank, member_id in enumerate(ids)
        )
    result_df = read_duplicate_groups(spark, target)
    assert (
        collections.Counter(
            collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size", "kept")
        )
        == expected
    )

    duplicates = collect_sorted_rows(
        Table.open(spark, target).read().filter("is_copy"), "doc_id", "first_id"
    )
    assert all(any({*pair} <= {*ids} for ids in groups.values()) for pair in duplicates)
    if digest is sha256:
        assert {(10, 20), (5, 12), (32, -2)} < set(duplicates)
        state = spark.read.format("statestore").load(checkpoint)
        assert (
            state.count() == len(groups) and "text" not in state.schema.simpleString()
        )


def test_empty_input_returns_no_groups(spark, tmp_path):
    source = str(tmp_path / "in")
    target = str(tmp_path / "target")
    make_documents_df(spark, []).write.parquet(source)
    start_exact_dedup(spark, source, target, str(tmp_path / "state")).awaitTermination()
    assert collect_sorted_rows(read_duplicate_groups(spark, target)) == []
