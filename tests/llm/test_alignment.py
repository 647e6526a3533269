import hashlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peneira.llm import queries
from peneira.llm.alignment import Alignment, CorpusAlignment, align_tokens
from peneira.llm.galloping import segmented_galloping_search
from peneira.llm.spelled_tokens import spelled_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    tokenizer_texts,
)
from tests.support import assert_rows, evaluate_column_function, create_df


def files():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER), queries.tokenizer_file(
        queries.PIECE_TOKENIZER
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


def brute_force(text):
    """Compute token IDs, groups and links with the reference tokenizers, mapping every byte to its token in each."""
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token)
            else piece.replace("\u2581", " ").encode()
        )
        for token, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (encoded.tokens, pieces)
    )
    links = sorted(set(zip(*byte_to_token)))
    groups = [
        link
        for link, next_link in zip(links, [*links[1:], (-1, -1)])
        if link[0] != next_link[0] and link[1] != next_link[1]
    ]
    return encoded.ids, b_ids, groups, links


def format_alignment(a_ids, b_ids, groups, _):
    def format_ids(token_ids, prev_end, end):
        return ",".join(map(str, token_ids[prev_end + 1 : end + 1]))

    spans = zip([(-1, -1), *groups], groups)
    return ";".join(
        f"{format_ids(a_ids, prev_end[0], end[0])}|{format_ids(b_ids, prev_end[1], end[1])}"
        for prev_end, end in spans
    )


def align_corpus_brute_force(rows):
    alignments = [(doc_id, brute_force(text)) for doc_id, text in rows]
    pairs_per_document = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for _, (a_ids, b_ids, _, links) in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_document for pair in pairs)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    is_best = {pair: count == max_counts[pair[1]] for pair, count in counts.items()}
    per_document = [
        (
            doc_id,
            *map(len, alignment),
            sum(map(is_best.get, pairs)),
            sum(map(counts.get, pairs)),
            format_alignment(*alignment),
        )
        for (doc_id, alignment), pairs in zip(alignments, pairs_per_document)
    ]
    return per_document, [
        (*pair, count, is_best[pair]) for pair, count in counts.items()
    ]


@pytest.mark.parametrize("n_wanted", [0, 1, 47, 49, 3_000])
def test_galloping_search_matches_searchsorted(n_wanted):
    rng = np.random.default_rng(n_wanted)
    values = np.cumsum(rng.integers(1, 4, 5_000))
    targets = np.sort(rng.integers(values[-1] + 1, size=n_wanted))
    ranks = segmented_galloping_search(
        values, targets, np.zeros(n_wanted, int), np.full(n_wanted, len(values) - 1)
    )
    assert ranks.tolist() == np.searchsorted(values, targets).tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        tokenizer_texts | st.sampled_from(["a\u2581b", "<s> <0x41> <unk>"]),
        min_size=1,
        max_size=12,
    )
)
def test_alignment_matches_reference_tokenizers(texts):
    alignment = Alignment.of_texts(pa.array(texts, pa.string()), *files())
    assert alignment.written_groups().to_pylist() == [
        format_alignment(*brute_force(text)) for text in texts
    ]
    assert np.diff(alignment.links.bounds).tolist() == [
        len(brute_force(text)[3]) for text in texts
    ]


def test_handles_null_empty_non_round_trip_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a\u2581b", " ".join(generate_words(1, 200_000))]
    actual = evaluate_column_function(
        spark, lambda text: align_tokens(text, *files()).dropFields("links"), texts[-1:]
    )
    assert actual == [brute_force(texts[-1])[:3]]
    assert evaluate_column_function(
        spark, lambda text: align_tokens(text, *files()), texts[:-1]
    ) == list(map(brute_force, texts[:-1]))


def test_handles_duplicates_ties_and_column_name_collisions_without_broadcast(
    spark, as_if_large
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "漢字"), *[(3, "the same")] * 200]
    docs = create_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "1 as row", "2 as pairs", "3 as n_a"
    )
    alignment = CorpusAlignment.of(docs, *files(), groups=Alignment.written_groups)
    per_document, per_pair = align_corpus_brute_force(rows)
    assert_rows(alignment.documents(max_broadcast_pairs=0), per_document)
    assert_rows(alignment.pair_counts(), per_pair)


def test_handles_empty_table_and_rejects_unsupported_tokenizer(spark, word_tokenizer):
    assert (
        CorpusAlignment.of(documents(spark, []), *files()).documents().collect() == []
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        spelled_encoder(word_tokenizer)


def test_token_alignment_query_matches_brute_force(spark, small_dir):
    rows, _ = align_corpus_brute_force(
        (row["doc_id"], row["text"]) for row in table(small_dir, "documents")
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    ]
    assert_rows(queries.token_alignment(spark, small_dir), expected)
