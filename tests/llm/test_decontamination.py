"""Tests for winnowing-based decontamination against a brute-force lookup of every window."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from storylink.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import (
    make_df,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(
    records: list[tuple], items: list[tuple], window_words: int
) -> collections.Counter:
    window_index = collections.defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            window_index[tuple(words[start : start + window_words])].add(item_id)
    expected = collections.Counter()
    for doc_id, text, *_ in records:
        words = words_of(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, window_index)):
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        expected[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, matched_ids))),
        ] += 1
    return expected


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    sizes = [*range(1, 13), 30, 30, 80]
    generated = [(n, random_text(("item", n), size)) for n, size in enumerate(sizes)]
    repetitive = [
        (20, random_text("few words", 40, 2)),
        (21, "la " * 14),
        (22, "Ünï cödé İ"),
    ]
    edge_cases = [
        generated[-1],
        (100, generated[-2][1]),
        (None, "no id"),
        (23, None),
        (24, "?!"),
    ]
    return [*generated, *repetitive, *edge_cases]


@pytest.fixture(scope="module")
def records(items) -> list[tuple]:
    rng = random.Random(0)

    def sample_excerpt() -> str:
        words = (rng.choice(items)[1] or "").split(" ")
        start = rng.choice([0, rng.randrange(len(words))])
        end = start + rng.randrange(8, 25)
        filler = random_text(rng.random(), rng.randrange(3))
        excerpt = rng.choice([" ", ", ", "_\n"]).join(words[start:end])
        return f"{excerpt.replace('w', rng.choice('wW'))} {filler}"

    generated = [
        (n, " ".join(sample_excerpt() for _ in range(n % 4))) for n in range(300)
    ]
    return [
        *generated,
        (300, "la " * 500),
        (301, random_text("other", 3_000, 2)),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("window_words, gram_words", [(10, 5), (13, 2), (4, 4)])
def test_finds_every_shared_window_without_python_udfs(
    spark, records, items, window_words, gram_words
):
    docs = make_documents_df(spark, records)
    benchmark = make_documents_df(spark, items, ITEMS_SCHEMA)
    with recorded_plans() as plans:
        result_df = find_contamination(docs, benchmark, window_words, gram_words)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result_df)])
    )
    assert collections.Counter(collect_sorted_rows(result_df)) == brute_force(
        records, items, window_words
    )


def test_keeps_exactly_the_clean_rows_with_broadcast_disabled(
    spark, records, items, as_if_large
):
    docs = make_documents_df(spark, records)
    clean_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, items))
    expected_ids = [
        row[0] for row in brute_force(records, items, 10).elements() if not row[2]
    ]
    assert clean_df.columns == docs.columns
    assert collections.Counter(
        row.doc_id for row in clean_df.collect()
    ) == collections.Counter(expected_ids)


def test_winnowing_keeps_about_two_in_seven_fingerprints(spark):
    words_df = make_documents_df(spark, [(1, random_text(1, 7_000))]).withColumn(
        "words", F.split("text", " ")
    )
    assert 1_900 < winnow(words_df, [10], 5).count() < 2_100


def test_empty_tables(spark, items):
    assert (
        collect_sorted_rows(
            find_contamination(
                make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, items)
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df) == [(1, 2, (), ())]
