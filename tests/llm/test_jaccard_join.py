"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import collections
import itertools
import random
from fractions import Fraction

import pytest

from storylink.llm import jaccard_join
from storylink.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from storylink.llm.shingles import Shingling
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, n: int) -> set:
    words = words_of(text)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force(records: list[tuple], shingling: Shingling) -> collections.Counter:
    shingle_sets = [shingles(text, shingling.n_words) for _, text, *_ in records]
    group_by_index = {i: {i} for i in range(len(records))}
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= shingling.threshold * (
            len(left) + len(right) - overlap
        ):
            merged = group_by_index[i] | group_by_index[j]
            group_by_index.update(dict.fromkeys(merged, merged))
    ids = [doc_id for doc_id, *_ in records]
    return collections.Counter(
        (
            ids[i],
            len(shingle_sets[i]),
            min({ids[j] for j in group} - {None}, default=None),
            len(group),
        )
        for i, group in group_by_index.items()
    )


def make_near_duplicate_chains() -> list[tuple]:
    """Generate chains of edited texts of varied length, with many pairs near the threshold."""
    rng, texts = random.Random(2), []
    for size in [1, 2, 3, 4, 6, 9, 13, 19, 27, 40, 41, 60, 62, 93, 140, 400] * 2:
        variants = [random_text(len(texts), size, rng.choice([12, 5_000])).split()]
        for _ in range(rng.choice([1, 8, 30])):
            words = list(rng.choice(variants))
            for _ in range(1 + rng.randrange(1 + size // 25)):
                start = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                replacement = random_text(rng.random(), rng.randrange(3), 30).split()
                words[start : start + rng.randrange(3)] = replacement
            variants.append(words)
        texts += [rng.choice([" ", "\n"]).join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "shingling",
    [Shingling(3, Fraction(9, 10)), Shingling(), Shingling(1, Fraction(3, 5))],
)
def test_groups_match_brute_force(spark, shingling):
    records = make_near_duplicate_chains() + edge_case_documents()
    result_df = near_duplicate_groups(
        make_documents_df(spark, records), shingling, tile_sets=4
    )
    assert collections.Counter(collect_sorted_rows(result_df)) == brute_force(
        records, shingling
    )


@pytest.mark.parametrize("shingling", [Shingling(2), Shingling(1, Fraction(1, 2))])
def test_similar_pairs_match_brute_force(spark, shingling):
    texts = dict(make_near_duplicate_chains())
    pairs, members = similar_pairs(
        make_documents_df(spark, texts.items()), shingling, tile_sets=16
    )
    text_by_set_id = {
        set_id: texts[doc_id] for doc_id, set_id in collect_sorted_rows(members)
    }
    assert members.count() == len(texts) and sorted(text_by_set_id.values()) == sorted(
        {*texts.values()}
    )
    shingle_sets = sorted(
        (set_id, shingles(text, shingling.n_words))
        for set_id, text in text_by_set_id.items()
    )
    assert collect_sorted_rows(pairs) == [
        (i, j, pytest.approx(len(left & right) / len(left | right)))
        for (i, left), (j, right) in itertools.combinations(shingle_sets, 2)
        if left and len(left & right) >= shingling.threshold * len(left | right)
    ]


def test_links_large_group_without_all_pairs_comparison(
    spark, as_if_large, monkeypatch
):
    base_text = random_text("page", 120)
    records = [(n, base_text + (f" note{n}" if n % 3 else "")) for n in range(300)]
    original_tiles = jaccard_join._CandidateSearch.tiles
    comparison_counts = []

    def count_comparisons(search, candidates):
        comparison_counts.append(candidates.count())
        return original_tiles(search, candidates)

    monkeypatch.setattr(jaccard_join._CandidateSearch, "tiles", count_comparisons)
    result_df = near_duplicate_groups(make_documents_df(spark, records), tile_sets=16)
    assert set(collect_sorted_rows(result_df, "component_id", "component_size")) == {
        (0, 300)
    }
    assert sum(comparison_counts) == 201


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text("copied", 100)
    duplicates = [(None, text), (3, text.upper()), (3, text + " more"), (7, text)]
    docs = make_documents_df(
        spark, edge_case_documents() + duplicates + [(None, "twice"), (None, "twice")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [doc_id for doc_id, *_ in dict.fromkeys(edge_case_documents())] + [
        3,
        None,
    ]
    assert collections.Counter(
        row.doc_id for row in deduplicated_df.collect()
    ) == collections.Counter(expected_ids)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(near_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_rejects_float_threshold():
    with pytest.raises(ValueError):
        Shingling(3, 0.9)
