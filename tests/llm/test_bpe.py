import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peneira.llm import bpe, queries
from peneira.llm.batches import lengths_to_offsets
from peneira.llm.merge_tree import MergeTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    tokenizer_texts,
)
from tests.support import (
    assert_rows,
    evaluate_column_function,
    create_df,
    get_executed_plan,
)

library, encoder, decoder = map(
    cache, (Tokenizer.from_file, bpe.BytePairEncoder, bpe.BytePairDecoder)
)

MERGES = [(0, 0, 2), (3, 0, 6), (0, 1, 3), (2, 2, 4), (1, 2, 5), (1, 1, 7), (2, 0, 8)]


def merged_by_scanning(symbols):
    ranks = {merge[:2]: rank for rank, merge in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        symbols = [*symbols[:index], MERGES[rank][2], *symbols[index + 2 :]]
    return symbols


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=40), max_size=5),
    st.sampled_from([1, 20]),
)
def test_single_and_batched_trees_merge_leftmost_lowest_rank_pair(pieces, n_copies):
    pieces = pieces * n_copies
    symbols = np.array([symbol for piece in pieces for symbol in piece], np.int32)
    ids, offsets = MergeTable(MERGES).apply(
        symbols, lengths_to_offsets(np.array(list(map(len, pieces)), int))
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(merged_by_scanning, pieces)
    )


@settings(max_examples=600, deadline=None)
@given(st.lists(tokenizer_texts, min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer(byte_tokenizer, texts):
    expected = [
        library(byte_tokenizer).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder(byte_tokenizer).encode(pa.array(texts)).to_pylist() == expected


def test_trailing_whitespace_encoding_is_independent_of_next_text(byte_tokenizer):
    texts = ["", "\n\n", "a", "end.\n\n", "", "next  ", "b", "\n", "last\n\n"]
    expected = [
        library(byte_tokenizer).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder(byte_tokenizer).encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_reference_tokenizer_including_invalid_sequences(
    byte_tokenizer, ids
):
    [texts] = decoder(byte_tokenizer).decode(pa.array([ids], pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        library(byte_tokenizer).decode(ids, skip_special_tokens=False)
    ]


def test_encode_handles_edge_case_and_very_long_texts(spark, byte_tokenizer):
    texts = [*EDGE_CASE_TEXTS, "ab" * 60_000, " ".join(generate_words(0, 2_000) * 220)]
    expected = [
        library(byte_tokenizer).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: bpe.encode(text, byte_tokenizer), texts
        )
        == expected
    )
    assert (
        documents(spark, []).select(bpe.encode("text", byte_tokenizer)).collect() == []
    )


def test_decode_handles_null_ids_duplicates_and_column_name_collisions(
    spark, byte_tokenizer
):
    df = create_df(
        spark,
        "text string, ids array<bigint>",
        [("kept", None), *[("kept", [15496, None, -1, 0])] * 2],
    )
    decoded_df = df.withColumn("ids", bpe.decode("ids", byte_tokenizer))
    assert_rows(decoded_df, [("kept", ""), ("kept", "Hello!"), ("kept", "Hello!")])
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_rejects_unsupported_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode("text", word_tokenizer)


def test_round_trip_query_hashes_match_reference_tokenizer(
    spark, small_dir, byte_tokenizer
):
    def build_expected_row(row):
        ids = library(byte_tokenizer).encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library(byte_tokenizer).decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows(
        queries.bpe_round_trip(spark, small_dir),
        map(build_expected_row, table(small_dir, "documents")),
    )
