"""Tests for the suffix index against a brute-force count of sliding byte windows."""

import collections
import random
import re

import pytest

from storylink.llm.suffix_index import SuffixIndex, remove_repeats
from storylink.sources.files import Folder
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text
from tests.support import crashing, get_physical_plan, recorded_plans, settings


def brute_force(records: list[tuple], min_bytes: int) -> collections.Counter:
    texts = [(text or "").encode() for _, text, *_ in records]
    windows = [
        [text[start : start + min_bytes] for start in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = collections.Counter(
        window for doc_windows in windows for window in doc_windows
    )
    expected = collections.Counter()
    for (doc_id, *_), text, doc_windows in zip(records, texts, windows):
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[start : start + min_bytes] = b"\x01" * min_bytes
        spans = tuple(run.span() for run in re.finditer(b"\x01+", repeat_mask))
        cleaned = bytes(
            value for value, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected[doc_id, len(text), spans, cleaned] += 1
    return expected


def collect_results(cleaned_df) -> collections.Counter:
    return collections.Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in cleaned_df.collect()
    )


def make_overlapping_texts(n_texts: int, max_length: int) -> list[tuple]:
    """Build texts from excerpts of one passage, sized around the minimum repeat length."""
    rng = random.Random(max_length)
    passage = random_text("passage", 2 * max_length).replace("7", "é")

    def sample_excerpt() -> str:
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randrange(max_length)] + random_text(
            rng.random(), 2
        )

    return [
        (n, "".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for n in range(n_texts)
    ]


def test_handles_edge_cases_and_repeats_at_min_length(spark):
    at_threshold = random_text("enough", 60)[:200]
    below_threshold = random_text("short", 60)[:199]
    edge_cases = [
        f"a{at_threshold}b{below_threshold}c",
        f"{below_threshold}d{at_threshold}",
        "ab" * 100,
        "cd" * 101,
    ]
    edge_cases += [
        at_threshold[:100],
        at_threshold[100:],
        "\x00" * 199,
        "\x00" * 200,
        random_text(1, 50) * 2,
    ]
    edge_cases += [
        "ha " * 200_000,
        "ha " * 70,
        "ho " * 300 + "x" + "ho " * 66,
        ("=" * 30 + "\n") * 20,
    ]
    records = (
        make_overlapping_texts(60, 400)
        + edge_case_documents()
        + list(enumerate(edge_cases, 100))
    )
    assert collect_results(
        remove_repeats(make_documents_df(spark, records))
    ) == brute_force(records, 200)


def test_skewed_and_salted_prefixes_match_brute_force(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    line = random_text("line", 5)
    records = [
        (n, "".join(rng.choices(["a", "b", line], [9, 9, 1], k=60))) for n in range(80)
    ]
    index = SuffixIndex(spark, str(tmp_path / "with space"), 40, 8, max_group=3)
    for batch_id in (0, 1):
        index.add(str(batch_id), make_documents_df(spark, records[batch_id::2]))
    assert collect_results(index.without_repeats()) == brute_force(records, 40)


def test_levels_compact_pairwise_and_recover_from_crash(spark, tmp_path):
    records = make_overlapping_texts(400, 60)
    n_levels = []
    for batch_id in range(4):
        batch_df = make_documents_df(spark, records[batch_id::4])
        if batch_id == 1:
            with crashing(Folder, "write_text", after=False):
                SuffixIndex(spark, str(tmp_path), 40, 16).add("1", batch_df)
        with recorded_plans() as plans:
            for _ in range(2):
                index = SuffixIndex(spark, str(tmp_path), 40, 16)
                index.add(str(batch_id), batch_df)
        n_levels.append(len(index.level_sizes))
    assert n_levels == [1, 1, 2, 1]
    assert collect_results(index.without_repeats()) == brute_force(records, 40)
    [scan_plan, comparison_plan] = [plan for plan in plans if "Bucketed: true" in plan]
    assert (
        "SortMergeJoin [head" in scan_plan and "hashpartitioning(head" not in scan_plan
    )
    assert "ShuffledHashJoin [batch" in comparison_plan
    assert comparison_plan.count("hashpartitioning(batch") == 1
    assert len(index.unused_paths()) == 9 and not spark.catalog.listTables()
    with pytest.raises(ValueError):
        SuffixIndex(spark, str(tmp_path), 50, 16)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), n_batches=2).isEmpty()


def test_shuffles_contexts_once_without_shuffling_stored_texts(spark, tmp_path):
    records = make_overlapping_texts(100, 60) * 2
    index = SuffixIndex(spark, str(tmp_path), 40, 16)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index.add("first", make_documents_df(spark, records[:120]))
        with recorded_plans() as plans:
            index.add("second", make_documents_df(spark, records[120:150]))
        cleaned_df = index.without_repeats()
        assert collect_results(cleaned_df) == brute_force(records[:150], 40)
    scan_plan, comparison_plan = plans
    assert scan_plan.count("Exchange") == 1 and comparison_plan.count("Exchange") == 2
    assert (
        get_physical_plan(cleaned_df).partition("Initial Plan")[0].count("Exchange")
        == 1
    )
