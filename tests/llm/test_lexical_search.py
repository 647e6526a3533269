import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from peneira.llm import posting_blocks, queries
from peneira.llm.batches import lengths_to_offsets
from peneira.llm.lexical_search import rank_documents
from peneira.llm.posting_blocks import TopKSearcher, Shard
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table
from tests.support import assert_rows, create_df

DOCS = "doc_id bigint, text string"
QUERIES = "query_id string, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def search_brute_force(docs, items, k):
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    for query_id in {query_id for query_id, _ in items}:
        terms, scores = {
            term
            for qid, text in items
            if qid == query_id
            for term in extract_terms(text)
        }, Counter()
        for doc_id, counts in term_freqs:
            length_norm = 50 + 50 * counts.total() * n_docs // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
                for term in terms & counts.keys()
            )
            scores[doc_id] = max(scores[doc_id], score)
        top_k = sorted(
            (-score, doc_id)
            for doc_id, score in scores.items()
            if score and doc_id is not None
        )[:k]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        )


def search_topics(k):
    """Search two shards of documents drawn from twenty topics, verify the top-k results and return the searcher."""
    rng = np.random.default_rng(1)
    topics = rng.random((20, 60)) < 0.2
    impacts = (
        rng.random((4_000, 60)) < 0.02 + 0.9 * topics[rng.integers(20, size=4_000)]
    ) * 100
    impacts += (impacts > 0) * rng.integers(3, size=impacts.shape)
    query_terms = [np.flatnonzero(topic) for topic in topics[:5]]
    searcher = TopKSearcher(query_terms, k)
    for ids in np.split(np.arange(4_000)[::-1], 2):
        rows = impacts[ids]
        searcher.search(
            Shard(
                ids,
                lengths_to_offsets((rows > 0).sum(axis=1)),
                rows.nonzero()[1],
                rows[rows > 0],
                60,
            )
        )
    for query, doc_ids, scores in zip(query_terms, searcher.doc_ids, searcher.scores):
        expected = sorted(zip(-impacts[:, query].sum(axis=1), range(4_000)))[:k]
        assert list(zip(-scores, doc_ids)) == expected
    return searcher


def test_block_pruning_skips_most_blocks_without_changing_results():
    searcher = search_topics(10)
    assert searcher.n_skipped > 2 * searcher.n_scored


def test_clustering_documents_improves_block_pruning(monkeypatch):
    clustered = search_topics(10)
    monkeypatch.setattr(
        posting_blocks,
        "cluster",
        lambda vectors, size: np.arange(vectors.shape[1]) // size,
    )
    assert search_topics(10).n_scored > 2 * clustered.n_scored


@pytest.mark.parametrize(
    ("k", "query_set_bytes"), [(1, 10_000), (7, 60), (2_000, 10_000)]
)
def test_handles_ties_and_frequent_terms_across_query_batch_sizes(
    spark, k, query_set_bytes
):
    rng = random.Random(k)
    vocabulary = ["the"] * 20 + generate_words(0, 25)
    docs = [
        (n * 7 % 900, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))))
        for n in range(900)
    ]
    docs[:300] = [(doc_id, docs[0][1]) for doc_id, _ in docs[:300]]
    items = [
        (f"q{n}", " ".join(rng.choices(vocabulary, k=1 + n))) for n in range(9)
    ] + [("copy", docs[0][1])]
    tables = create_df(spark, DOCS, docs).repartition(5), create_df(
        spark, QUERIES, items
    )
    assert_rows(
        rank_documents(*tables, k, query_set_bytes=query_set_bytes),
        search_brute_force(docs, items, k),
    )


def test_handles_nulls_long_texts_duplicate_rows_and_column_name_collisions(spark):
    long_text = " ".join(generate_words(1, 400_000))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "One, one_two"),
        (None, "one"),
        (20, f"{long_text} needle"),
    ]
    items = [(str(n), text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    items += [
        (None, "ONE"),
        (None, "NEEDLE"),
        ("3", "one"),
        ("unknown", "zzz"),
        ("long", long_text[:100_000]),
    ]
    extra_cols = {"score": "0", "term": "'x'", "query_id": "1"}
    docs_df = create_df(spark, DOCS, docs).selectExpr(
        "*", *(f"{expr} as {name}" for name, expr in extra_cols.items())
    )
    assert_rows(
        rank_documents(docs_df.repartition(3), create_df(spark, QUERIES, items), 3),
        search_brute_force(docs, items, 3),
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, "?")], [("q", None)])],
)
def test_returns_no_rows_when_documents_or_queries_have_no_terms(spark, docs, items):
    assert (
        rank_documents(
            create_df(spark, DOCS, docs), create_df(spark, QUERIES, items)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, medium_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(medium_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in table(medium_dir, "benchmark")]
    assert_rows(
        queries.lexical_search(spark, medium_dir), search_brute_force(docs, items, 50)
    )
