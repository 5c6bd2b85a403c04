"""Tests for the toxicity model on unseen texts. The abusive sentences are synthetic test data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylink.llm import plans
from storylink.llm.columns import sha256
from storylink.llm.toxicity import (
    THRESHOLD,
    _deduplicate_labelled,
    drop_toxic,
    swap_identities,
    train_toxicity_model,
)
from storylink.scratch import Workspace
from tests.llm.corpus import make_documents_df, edge_case_documents, random_text
from tests.support import make_df, recorded_plans, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear only in toxic texts.

    Some insults occur in a single document.
    """
    rng, records, labels = random.Random(0), [], []
    for n in range(600):
        text = random_text(n, 20, 200)
        if n % 4 == 0:
            insult = rng.choice(["idiot", "moron", "scumbag", f"{n}ugh"])
            text += f" {rng.choice(['gay', 'Muslim', 'you'])} {insult}"
        records.append((n, text))
        labels.append((n, int(n % 4 == 0)))
    edge_case_labels = [(None, 1), (1, None), (0, 0), (-1, 0), (-8, 0), (9_999, 1)]
    return make_documents_df(spark, records + edge_case_documents()), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


def score_texts(spark, model, *texts) -> list[float]:
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_pairing_penalty_reduces_identity_bias_and_still_flags_insults(spark, biased):
    neutral = ["I am a gay teacher", "our Muslim neighbours baked bread"]
    abusive = ["you idiot", "“MORON”", random_text("filler", 30_000, 200) + " scumbags"]
    baseline_model, debiased_model = (
        train_toxicity_model(*biased, pairing_penalty=weight) for weight in (0, 1)
    )
    assert min(score_texts(spark, baseline_model, *neutral)) > 0.5
    assert max(score_texts(spark, debiased_model, *neutral)) < THRESHOLD
    assert min(score_texts(spark, debiased_model, *abusive)) > THRESHOLD


def test_model_trained_on_small_sample_keeps_edge_case_rows(spark, biased, as_if_large):
    model = train_toxicity_model(*biased, max_training_rows=200)
    docs_df = make_documents_df(
        spark, [*edge_case_documents(), (1, "what an idiot", "a")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        edge_case_documents()
    )
    assert len(set(score_texts(spark, model, None, "", " "))) == 1


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels):
    model = train_toxicity_model(
        make_documents_df(spark, [(1, "idiot")]), make_df(spark, LABELS_SCHEMA, labels)
    )
    [score] = set(score_texts(spark, model, "idiot", "hello", None))
    assert 0 < score < 1 and (score > THRESHOLD) == (labels == [(1, 1)])
    assert score_texts(spark, model) == []


def train_model(spark, toxic: list[str], clean: list[str]):
    records = list(enumerate(toxic + clean))
    labels = [(n, int(n < len(toxic))) for n, _ in records]
    return train_toxicity_model(
        make_documents_df(spark, records), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [
        "".join(letters) for letters in itertools.product("abcdefghijklm", repeat=3)
    ]
    toxic = [
        f"{insult} {random_text((insult, n), 3, 50)}"
        for insult in insults
        for n in range(6)
    ]
    model = train_model(
        spark, toxic, [random_text(n, 4, 50) for n in range(3 * len(toxic))]
    )
    assert min(score_texts(spark, model, *insults)) > THRESHOLD
    assert max(score_texts(spark, model, random_text("harmless", 4, 50))) < THRESHOLD


@pytest.mark.parametrize("ending", ["", " reply{}"], ids=["exact", "near"])
def test_training_deduplicates_heavily_repeated_toxic_text(spark, ending):
    insults = ["idiot", "moron", "scumbag"]
    long_text = random_text("rant", 3_000, 100_000)
    toxic = [f"{random_text(n, 20, 200)} {insults[n % 3]}" for n in range(90)]
    duplicates = [f"{long_text} idiot{ending.format(n)}" for n in range(200)]
    model = train_model(
        spark, toxic + duplicates, [random_text(n, 20, 200) for n in range(90, 400)]
    )
    assert min(score_texts(spark, model, *insults, duplicates[0])) > THRESHOLD
    assert max(score_texts(spark, model, long_text)) < THRESHOLD


def test_training_keeps_near_duplicates_with_different_labels(spark):
    clean = [random_text(n, 100) for n in range(30)]
    model = train_model(spark, [f"{text} idiot" for text in clean], clean)
    assert (
        max(score_texts(spark, model, *clean))
        < THRESHOLD
        < min(score_texts(spark, model, "idiot"))
    )


def test_deduplication_keeps_lowest_hash_per_group_and_label_in_one_text_shuffle(spark):
    text = random_text("copied", 100)
    other_text = random_text("other", 100)
    near_duplicates = [(text, True), (f"{text} again", True)]
    distinct_rows = [
        (text, False),
        (other_text, False),
        ("", False),
        ("", True),
        (" ", True),
        (None, True),
    ]
    records = [
        (doc_id, *row)
        for row in near_duplicates + distinct_rows
        for doc_id in (1, 1, 2, None)
    ]
    labelled_df = make_df(spark, "doc_id bigint, text string, toxic boolean", records)
    hashed_rows = collect_sorted_rows(
        labelled_df, "text", "toxic", F.xxhash64(sha256(F.col("text")), "toxic")
    )
    hashes = {row[:2]: row[2] for row in hashed_rows}
    with Workspace(spark, "copies") as workspace, recorded_plans() as write_plans:
        deduplicated_df, n_texts, n_toxic = _deduplicate_labelled(
            labelled_df, workspace
        )
        actual = collect_sorted_rows(deduplicated_df, "text", "toxic", "draw")
    assert set(actual) == {
        (*row, hashes[row])
        for row in [min(near_duplicates, key=hashes.get), *distinct_rows]
    }
    assert (len(actual), n_texts, n_toxic) == (7, 7, 4)
    assert sum("partial_first(text" in plan for plan in write_plans) == 1


def test_identity_swap_is_consistent_and_matches_whole_terms_only():
    swapped = swap_identities("Men, women and men's menus", [("men", "women")], seed=3)
    assert swapped == "women, men and women's menus"


def test_accuracy_on_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = plans.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = scored_df.join(
        plans.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        collect_sorted_rows(labelled_df, "toxic", "predicted"), bool
    ).T
    assert predicted[toxic].mean() > 0.8 and predicted[~toxic].mean() < 0.01
