"""Tests for licence detection on synthetic texts, with pruning checked against brute force."""

import itertools
import random

import pytest

from storylink.llm.licence_templates import TEMPLATES
from storylink.llm.licences import scan_licences
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text
from tests.support import get_physical_plan, collect_sorted_rows


def scan_texts(spark, texts, **options):
    return scan_licences(make_documents_df(spark, list(enumerate(texts))), **options)


def test_identifies_each_template_embedded_in_text(spark):
    texts = [
        f"{random_text(n, 30)}\n{text}\n{random_text(-n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_rows(scan_texts(spark, texts), "doc_id", "licence", "dice")
    assert actual == [(n, licence, 1.0) for n, (licence, _) in enumerate(TEMPLATES)]


def test_tolerates_wording_layout_and_name_variations(spark):
    bsd = max(
        (text for licence, text in TEMPLATES if licence == "BSD-3-Clause"), key=len
    )
    edited = bsd.replace("the copyright holder", "Example Corp").replace("\n", "\n * ")
    texts = [
        "RELEASED under the “MIT” licence!",
        f"Copyright 2015 Example Corp. All rights reserved. {edited}",
        random_text("before", 50_000) + " Licensed under CC BY-NC 4.0.",
        "She was licensed under the old rules, and reserved all rights to the MIT lab.",
    ]
    result_df = scan_texts(spark, texts)
    assert collect_sorted_rows(result_df, "doc_id", "matches.licence") == [
        (0, ("MIT",)),
        (1, ("BSD-3-Clause", "LicenseRef-All-Rights-Reserved")),
        (2, ("CC-BY-NC-4.0",)),
        (3, ()),
    ]
    assert collect_sorted_rows(
        result_df.filter("doc_id = 2"), "matches.first_word", "matches.n_words"
    ) == [((50_000,), (7,))]
    assert 0.9 < collect_sorted_rows(result_df.filter("doc_id = 1"), "dice")[0][0] < 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    template = [f"t{n}" for n in range(12)]
    texts = [
        [
            word
            for token in template
            for word in rng.choice([[token]] * 6 + [[], [f"x{token}", token]])
        ]
        for _ in range(200)
    ]
    template_bigrams = set(itertools.pairwise(template))

    def has_match(words: list[str]) -> bool:
        spans = itertools.combinations(range(len(words) + 1), 2)
        passages = (set(itertools.pairwise(words[start:end])) for start, end in spans)
        return any(
            2 * len(bigrams & template_bigrams) / len([*bigrams, *template_bigrams])
            >= threshold
            for bigrams in passages
        )

    options = {"templates": [("T", " ".join(template))], "threshold": threshold}
    matched_df = scan_texts(spark, map(" ".join, texts), **options).dropna(
        subset=["licence"]
    )
    expected = [(n,) for n, words in enumerate(texts) if has_match(words)]
    assert collect_sorted_rows(matched_df, "doc_id") == expected and 0 < len(
        expected
    ) < len(texts)


def test_handles_edge_cases_and_empty_input(spark):
    result_df = scan_licences(make_documents_df(spark, edge_case_documents()))
    assert collect_sorted_rows(result_df, "licence", "dice") == [(None, None)] * len(
        edge_case_documents()
    )
    assert get_physical_plan(scan_texts(spark, ["a"])).count("Exchange") == 1
    assert collect_sorted_rows(scan_texts(spark, [])) == []
    repeated_notice_df = scan_texts(spark, ["All rights reserved. " * 2_000])
    assert collect_sorted_rows(repeated_notice_df, "matches.first_word") == [((0,),)]
