"""Tests for the counting filter's error bounds and the language model against exact counts."""

import collections
import math
import random
from unittest import mock

import numpy as np
import pytest

from storylink.llm import language_model
from storylink.llm.arrays import unique_with_inverse, mix_hash
from storylink.llm.count_filter import (
    COUNT_BY_LEVEL,
    build_filter,
    probe_levels,
    quantise,
)
from storylink.llm.language_model import train_language_model
from tests.llm.corpus import make_documents_df, edge_case_documents, words_of
from tests.support import (
    make_arrow_table,
    recorded_plans,
    collect_sorted_rows,
    settings,
)

END_TOKEN = " "


def make_markov_sentences(first_id: int, count: int) -> list[tuple]:
    """Generate texts from a Markov chain in which each word has three possible successors."""
    rng, records = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        words = [rng.randrange(60)]
        for _ in range(40):
            words.append((7 * words[-1] + rng.randrange(3)) % 60)
        records.append((doc_id, " ".join(f"W{word}" for word in words)))
    return records


def reference_scores(training: list[tuple], text: str | None, order: int) -> tuple:
    def extract_ngrams(doc_text: str | None) -> list[list[tuple]]:
        tokens = [END_TOKEN, *words_of(doc_text), END_TOKEN]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[e - n : e]) for n in range(1, min(order, e) + 1)]
            for e in ends
        ]

    counts = collections.Counter(
        g
        for _, doc_text, *_ in training
        for ngrams in extract_ngrams(doc_text)
        for g in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    vocab_size = len(unigram_counts) + 1
    n_known = baseline = score = 0
    for unigram, *higher_order in extract_ngrams(text):
        n_known += counts[unigram] > 0
        baseline += math.log10((counts[unigram] + 0.1) / (total + 0.1 * vocab_size))
        prob = (counts[unigram] + 1) / (total + vocab_size)
        for ngram in higher_order:
            backoff = 50 + 20 * counts[ngram[:-1]] ** 0.6
            prob = (counts[ngram] + backoff * prob) / (counts[ngram[:-1]] + backoff)
        score += math.log10(prob)
    return len(extract_ngrams(text)), n_known, baseline, score


def test_filter_never_undercounts_and_rarely_overcounts():
    keys = mix_hash(np.arange(100_000, dtype=np.uint64))
    counts = np.concatenate([50_000 // np.arange(1, 50_001), np.zeros(50_000, int)])
    cells = build_filter(keys[counts > 0], counts[counts > 0])
    full_range = np.zeros(len(keys), int), np.full(len(keys), len(cells))
    excess = probe_levels(cells, keys, *full_range) - quantise(counts)
    assert (
        excess.min() == 0
        and (excess > 0).mean() < 0.015
        and (excess > 1).mean() < 0.001
    )
    assert COUNT_BY_LEVEL[quantise(counts)] == pytest.approx(counts, rel=0.23)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    edge_cases = [record for record in edge_case_documents() if record[0] != -6]
    training = make_markov_sentences(0, 300) + edge_cases
    held_out = make_markov_sentences(1_000, 5) + [(2_000, "never seen W1")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = train_language_model(make_documents_df(spark, training), order)
    docs = make_documents_df(spark, held_out + edge_case_documents())
    actual = collect_sorted_rows(model.score(docs))
    assert (
        len(actual) == docs.count()
        and collect_sorted_rows(model.score(docs, max_broadcast_bytes=0)) == actual
    )
    for doc_id, text, *_ in held_out + edge_case_documents()[:7]:
        n_tokens, n_known, baseline, score = reference_scores(training, text, order)
        approx_score = pytest.approx(score, abs=0.3 + 0.03 * n_tokens)
        assert (
            doc_id,
            n_tokens,
            n_known,
            pytest.approx(baseline),
            approx_score,
        ) in actual


def test_word_order_affects_score_but_not_baseline(spark):
    model = train_language_model(
        make_documents_df(spark, make_markov_sentences(0, 300))
    )
    original_texts = make_markov_sentences(1_000, 20)
    reversed_texts = [
        (doc_id, " ".join(text.split()[::-1])) for doc_id, text in original_texts
    ]
    scored = [
        collect_sorted_rows(model.score(make_documents_df(spark, texts)))
        for texts in (original_texts, reversed_texts)
    ]
    for (*_, baseline, score), (*_, reversed_baseline, reversed_score) in zip(*scored):
        assert (
            baseline == pytest.approx(reversed_baseline)
            and score > max(baseline, reversed_score) + 10
        )


def test_model_trained_on_empty_corpus(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert collect_sorted_rows(model.score(make_documents_df(spark, []))) == []


def test_non_broadcast_lookups_are_batched_into_one_probe(spark):
    keys = np.sort(mix_hash(np.arange(50, dtype=np.uint64)))
    counts = np.arange(1, 51, dtype=np.uint64)
    cells = build_filter(keys, counts)
    shard = (0, None, None, 0, cells.tobytes(), keys.tobytes(), counts.tobytes())
    requests = [(0, block, keys[block % 50 :].tobytes()) for block in range(500)]
    schema = (
        "rack long, block long, keys binary, shard long, cells binary, words binary"
    )
    table = make_arrow_table(f"{schema}, word_counts binary", [shard, *requests])
    with mock.patch.object(
        language_model, "probe_levels", wraps=probe_levels
    ) as probe_spy:
        [responses] = language_model._serve_lookups(table.to_batches(), 1)
    assert [len(call.args[1]) for call in probe_spy.call_args_list] == [50]
    assert responses["exact"].to_pylist() == [
        counts[block % 50 :].tobytes() for block in range(500)
    ]


def test_multi_pass_lookups_match_broadcast_scores(spark):
    docs = make_documents_df(spark, make_markov_sentences(0, 40))
    model = train_language_model(docs)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        with recorded_plans() as plans:
            scored = model.score(docs, max_broadcast_bytes=0)
    assert sum("collect_list" in plan for plan in plans) == 2
    assert collect_sorted_rows(scored) == collect_sorted_rows(model.score(docs))


@pytest.mark.parametrize("n_columns", [0, 1, 512])
def test_unique_with_inverse_is_exact_when_only_low_bits_differ(n_columns):
    small_values = np.random.default_rng(0).integers(0, 300, (2, n_columns), np.uint64)
    for hashes in (small_values, mix_hash(small_values)):
        distinct, inverse = unique_with_inverse(hashes)
        assert np.array_equal(distinct, np.unique(hashes))
        assert np.array_equal(distinct[inverse], hashes)
