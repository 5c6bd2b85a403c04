"""Tests that token files match the tokenizer's output and round-trip through each reader."""

import itertools
import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from storylink.llm.encoding import Encoder, encodes_word_by_word
from storylink.llm.plans import TOKENIZER_FILE
from storylink.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    edge_case_documents,
    random_text,
    write_table,
)

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"aw1.,'!\n\t \r\x1c\x85  　é«—😀",
    "  ",
    "'s",
    "'re",
    "<|endoftext|>",
]


def read_token_ids(spark, token_dir) -> list[tuple]:
    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    end_offsets = list(itertools.accumulate(row.n_tokens for row in rows))
    assert [row.start for row in rows] == [0, *end_offsets][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def encode_text(
    tokenizer_file: str, text: str | None, end_id: int = EOS_TOKEN_ID
) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.fixture(scope="module", params=["toy", "public"])
def tokenizer(request, toy_tokenizer) -> Tokenizer:
    if request.param == "toy":
        return Tokenizer.from_file(toy_tokenizer)
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@example(["  ", "a", "  <|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = Encoder(tokenizer, np.uint16, [])
    encoder.encode(pa.array(texts[::2], pa.string()))
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("length, end_id", [(7, EOS_TOKEN_ID), (2_048, 70_000)])
def test_edge_case_documents_round_trip_in_id_order(
    spark, toy_tokenizer, tmp_path, length, end_id
):
    records = [
        (n, random_text(n, n % 9), "a") for n in range(200)
    ] + edge_case_documents()
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_documents_df(spark, records),
        output_dir,
        toy_tokenizer,
        end_id,
        False,
        length,
    )
    actual = read_token_ids(spark, output_dir)
    expected = [
        (doc_id, encode_text(toy_tokenizer, text, end_id))
        for doc_id, text, _ in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]


def test_sequence_random_access_is_zero_copy(spark, toy_tokenizer, tmp_path):
    records = [(n, random_text(n, 30), "a") for n in range(20)]
    write_token_files(
        make_documents_df(spark, records),
        str(tmp_path),
        toy_tokenizer,
        EOS_TOKEN_ID,
        True,
        16,
        3,
    )
    sequences = TokenSequences(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[-1 - index] for index in range(len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in reversed_sequences} == {(16, 16)}
    unpadded = [
        token
        for ids, mask in reversed_sequences[::-1]
        for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded == [
        token for _, ids in read_token_ids(spark, tmp_path) for token in ids
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_preserves_file_order_and_ignores_failed_task_output(
    spark, toy_tokenizer, tmp_path
):
    ids_by_part = {
        "00000": [5, 3],
        "00001": [*range(60, 10, -1), 3],
        "99999": [9],
        "100000": [5],
    }
    for part_number, doc_ids in ids_by_part.items():
        records = [(n, random_text(n, 5), "a") for n in doc_ids]
        write_table(
            tmp_path / "in" / f"part-{part_number}-x.parquet", DOCUMENTS_SCHEMA, records
        )
    docs_df = spark.read.parquet(str(tmp_path / "in"))
    output_dir = tmp_path / "out"
    write_token_files(
        docs_df, str(output_dir), toy_tokenizer, EOS_TOKEN_ID, keep_order=True
    )
    sequence_file = next(Path(output_dir, "sequences").glob("*.arrows"))
    shutil.copy(sequence_file, sequence_file.with_name("lost-attempt.arrows"))
    assert [doc_id for doc_id, _ in read_token_ids(spark, output_dir)] == sum(
        ids_by_part.values(), []
    )


def test_normalizing_tokenizer_falls_back_to_full_text_encoding(
    spark, toy_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(toy_tokenizer)
    tokenizer_file = str(tmp_path / "stripping.json")
    assert encodes_word_by_word(tokenizer)
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(tokenizer_file)
    write_token_files(
        make_documents_df(spark, [(1, " a w "), (2, None)]),
        str(tmp_path),
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    assert read_token_ids(spark, tmp_path) == [
        (1, encode_text(tokenizer_file, "a w")),
        (2, [EOS_TOKEN_ID]),
    ]


def test_empty_input_writes_no_sequences(spark, toy_tokenizer, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), toy_tokenizer, EOS_TOKEN_ID
    )
    assert (
        read_token_ids(spark, tmp_path) == []
        and len(TokenSequences(str(tmp_path))) == 0
    )
