"""Tests for the corpus plans and pipeline, using the sample corpus and small synthetic corpora."""

import collections
import hashlib
import html
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from storylink.llm import plans
from storylink.llm.__main__ import main
from storylink.llm.sql import expected_sql
from storylink.llm.token_files import TokenSequences
from storylink.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    edge_case_documents,
    random_text,
    write_table,
)
from tests.support import assert_equals_sql, collect_sorted_rows, query_archive_rows

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [(n, random_text(n, 100), "abc"[n % 3]) for n in range(60)]
TOXIC_DOCS = [
    (n, random_text(n, 100) + " you stupid idiot", "a") for n in range(100, 115)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1], "b"), (201, CLEAN_DOCS[1][1] + " again", "c")]
CONTAMINATED_DOCS = [(300, f"{random_text(300, 80)} {BENCHMARK_ITEM}", "a")]


def write_corpus(corpus_dir, records) -> str:
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, *_ in CLEAN_DOCS + TOXIC_DOCS[1:]
    ]
    write_table(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, records)
    write_table(corpus_dir / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_table(
        corpus_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(corpus_dir)


@pytest.fixture
def tokenizer_dir(toy_tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(toy_tokenizer))


@pytest.mark.parametrize(
    "plan", [plans.exact_duplicates, plans.near_duplicates, plans.benchmark_overlap]
)
def test_plan_matches_reference_sql(spark, data_dir, plan):
    corpus_dir = data_dir / "sf0.01"
    assert_equals_sql(
        plan(spark, str(corpus_dir)), corpus_dir, expected_sql(plan.__name__)
    )


def test_token_file_checksums_and_offsets(
    spark, data_dir, toy_tokenizer, tokenizer_dir
):
    corpus_dir = data_dir / "sf0.001"
    tokenizer = Tokenizer.from_file(toy_tokenizer)
    expected, offset = [], 0
    for doc_id, text in query_archive_rows(
        corpus_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(plans.token_files(spark, str(corpus_dir))) == expected


def test_main_texts_match_article_blocks(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    corpus_dir = data_dir / "sf0.1"
    pages = query_archive_rows(
        corpus_dir, "SELECT page_id, url, html FROM pages ORDER BY page_id"
    )
    expected = [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
    assert collect_sorted_rows(plans.main_texts(spark, str(corpus_dir))) == [
        (*row, len(row[2])) for row in expected
    ]


def test_reports_match_hand_computed_values(spark, tmp_path):
    passage = "é" * 100
    texts = [f"A {passage} b", f"{passage}!", "a a", None]
    corpus_dir = write_corpus(tmp_path, zip([1, 2, 5, 6], texts, ["x", "y", "y", None]))
    expected_stats = [(1, 204, 200, 1), (2, 201, 200, 1), (5, 3, 0, 0), (6, 0, 0, 0)]
    digests = [
        hashlib.sha256(cleaned).hexdigest() for cleaned in (b"A  b", b"!", b"a a", b"")
    ]
    repeats = collect_sorted_rows(plans.repeated_passages(spark, corpus_dir))
    assert repeats == [
        (*stats, digest) for stats, digest in zip(expected_stats, digests)
    ]
    mix = collect_sorted_rows(
        plans.source_mix(spark, corpus_dir), "doc_id", "size", "source_size", "target"
    )
    assert mix == [(1, 3, 3, 2), (2, 1, 3, 4), (5, 2, 3, 4), (6, 0, 0, 0)]
    # Document 6 is held out, leaving 9 training tokens (5 distinct): 3 are "a" and 3 are EOS.
    baseline = math.log10(3.1 / 9.6)
    scores = collect_sorted_rows(plans.language_model_scores(spark, corpus_dir))
    assert scores[2][:6] == (5, False, 3, 3, 9, pytest.approx(3 * baseline))
    assert scores[3][:6] == (6, True, 1, 1, 9, pytest.approx(baseline))


def test_cli_runs_plan(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, "Released under the MIT License.", "a")])
    main(["licence_scan", corpus_dir, str(tmp_path / "result")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "MIT", 1, 0, "MIT")
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer_dir):
    records = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_documents()
    )
    corpus_dir = write_corpus(tmp_path, records)
    docs_df = make_documents_df(spark, records)
    columns = docs_df.columns
    ids_by_stage = [[doc_id for doc_id, *_ in records]]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        ids_by_stage.append([row.doc_id for row in result_df.collect()])
        docs_df = materialize(result_df, "stage")
        assert docs_df.columns == columns
    counts = list(map(collections.Counter, ids_by_stage))
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(counts, counts[1:4])
    ]
    assert removed_ids == [list(range(100, 115)), [-8, 200, 201], [300]]
    assert max(counts[-1][doc_id] for doc_id, *_ in CLEAN_DOCS) == 3

    output_dir = str(tmp_path / "tokens")
    exported = (
        corpus_pipeline.run(spark, corpus_dir, output_dir).orderBy("start").collect()
    )
    assert [row.doc_id for row in exported] == ids_by_stage[-1]
    n_tokens = sum(mask.true_count for _, mask in TokenSequences(output_dir))
    assert n_tokens == sum(row.n_tokens for row in exported)


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
        == []
    )
