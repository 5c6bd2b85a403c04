"""Tests for curriculum planning: per-source targets, sampling accuracy and training order."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylink.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def make_corpus(spark, **n_documents: int):
    sources = [source for source, count in n_documents.items() for _ in range(count)]
    return make_documents_df(
        spark, [(n, random_text(n, 10), source) for n, source in enumerate(sources)]
    )


def totals_per_source(plan) -> dict:
    sampled_size = F.sum(F.col("size") * F.size("positions"))
    totals = plan.groupBy("doc.source", "target").agg(sampled_size, F.max("size"))
    return {source: metrics for source, *metrics in collect_sorted_rows(totals)}


def test_redistributes_small_source_shortfall_by_weight(spark):
    docs = make_corpus(spark, a=2, b=9, c=39, d=50)
    weights = [
        ("a", [3.0]),
        ("b", [3.0]),
        ("c", [1.0]),
        ("d", [0.0, 6.0]),
        ("unused", [9.0]),
    ]
    totals = totals_per_source(
        plan_curriculum(docs, make_df(spark, SCHEDULES_SCHEMA, weights))
    )
    assert {source: metrics[:2] for source, metrics in totals.items()} == {
        "a": [60, 60],
        "b": [270, 270],
        "c": [167.5, 170],
        "d": [502.5, 500],
    }


def test_training_order_follows_source_schedules(spark):
    weights = {"fading": [2.0, 0.0], "steady": [1.0], "late": [0.0, 0.0, 4.0]}
    docs = make_corpus(spark, **dict.fromkeys(weights, 400), unscheduled=5)
    plan = plan_curriculum(
        docs, make_df(spark, SCHEDULES_SCHEMA, list(weights.items())), share=2.0
    )
    order = training_order(plan).select("position", "doc.source").toPandas()
    assert order.position.is_monotonic_increasing and set(order.source) == set(weights)
    expected_cdf = {"fading": lambda t: t * (2 - t), "steady": lambda t: t}
    expected_cdf["late"] = lambda t: max(2 * t - 1, 0) ** 2
    for source, positions in order.groupby("source").position:
        for progress in np.linspace(0, 1, 11):
            assert (positions <= progress).mean() == pytest.approx(
                expected_cdf[source](progress), abs=0.003
            )


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    records = edge_case_documents() + [
        (n, random_text(n, n % 40), "ab"[n % 2]) for n in range(300)
    ]
    docs = make_documents_df(spark, records)
    schedules = assign_schedules_round_robin(docs, [[1], [2], [3, 3]])
    assert dict(collect_sorted_rows(schedules)) == {
        "": (1,),
        "a": (2,),
        "b": (3, 3),
        "é": (1,),
        "😀": (2,),
        None: (3, 3),
    }
    plan = plan_curriculum(docs, schedules)
    assert plan.select("doc.*").columns == docs.columns
    assert collections.Counter(
        collect_sorted_rows(plan, "doc.doc_id", "size")
    ) == collections.Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in records
    )
    for target, sampled_size, max_doc_size in totals_per_source(plan).values():
        assert abs(sampled_size - target) <= max_doc_size / 2
    expected = collect_sorted_rows(plan, "doc.doc_id", "size", "positions")
    assert all(len(positions) <= (3 if size else 0) for _, size, positions in expected)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        repartitioned_plan = plan_curriculum(
            make_documents_df(spark, records[::-1]), schedules
        )
        assert (
            collect_sorted_rows(repartitioned_plan, "doc.doc_id", "size", "positions")
            == expected
        )


def test_text_is_pruned_from_shuffle_unless_selected(spark):
    plan = plan_curriculum(
        make_corpus(spark, a=3), make_df(spark, SCHEDULES_SCHEMA, [("a", [1.0])])
    )
    projected_df = plan.select("doc.doc_id", F.size("positions"), F.get("positions", 0))
    assert "AS doc_1#" in get_physical_plan(
        plan
    ) and "AS doc_1#" not in get_physical_plan(projected_df)


@pytest.mark.parametrize("records", [[], [(1, "", "a")]])
def test_corpus_without_words_samples_nothing(spark, records):
    docs = make_documents_df(spark, records)
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    assert collect_sorted_rows(plan, "target", "positions") == [(0, ())] * len(records)


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_curriculum(
            make_corpus(spark, a=1),
            make_df(spark, SCHEDULES_SCHEMA, [("a", [1.0, -1.0])]),
        )
