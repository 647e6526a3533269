"""Exact BM25 ranking of a corpus for a set of queries, using integer arithmetic.

1. One pass computes each full text's length and query term frequencies, and materializes them in the shared
   folder. Corpus statistics are aggregated from that table.
2. Each task searches its partition in bounded shards, using the blocked posting lists of ``posting_blocks``.
   The corpus is partitioned by document rather than by term, so frequent terms cause no skew and no postings are
   shuffled.
3. Only each task's top ``k`` results per query are shuffled and merged.

Queries are sent to tasks in sets of bounded size, with one such pass per set.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    get_elements_and_offsets,
    slice_by_weight,
    split_words,
    iter_text_slices,
)
from peneira.llm.corpus import stored, text_or_empty
from peneira.llm.posting_blocks import TopKSearcher, Shard
from peneira.operators.columns import union_by_name
from peneira.operators.grouping import top_per_group
from peneira.workspace import ship_package

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Target size in bytes of the terms in one query set, which the driver and every task hold in memory.
QUERY_SET_BYTES = 4 << 20

_QUERIES_PER_SEARCHER = 1 << 10
# Posting budget per shard. Each document adds a fixed overhead, which caps a shard at 16,384 documents.
_SHARD_POSTINGS = 1 << 21
_POSTINGS_PER_DOCUMENT = 128
_TERM_FREQUENCY_SCHEMA = (
    "doc_id bigint, length bigint, terms array<int>, frequencies array<int>"
)

_CASE_FOLD_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_CASE_FOLD_TABLE[[byte for byte in range(128) if not chr(byte).isalnum()]] = ord(" ")


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order. The defaults are k1 = 2 and b = 0.5."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        return np.array(
            [
                int(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
                for n in doc_frequencies.tolist()
            ],
            int,
        )

    def length_norm(self, n_documents: int, total_length: int) -> Column:
        """Return the document length norm as a percentage. Multiplies as decimals to avoid overflow on a large corpus."""
        scaled_length = (
            f"cast(length as decimal(12)) * {self.b_percent * n_documents}BD"
        )
        return F.expr(
            f"{100 - self.b_percent} + ({scaled_length}) div {max(1, total_length)}BD"
        )

    def saturated(
        self, frequencies: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return (
            1_000_000_000
            * frequencies
            // (1000 * frequencies + self.k1_tenths * length_norms)
        )


def _compute_term_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            data, offsets = get_bytes_and_offsets(texts)
            normalized = pa.StringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), pa.py_buffer(_CASE_FOLD_TABLE[data])
            )
            words = split_words(normalized)
            term_ids = (
                pc.index_in(words.vocabulary, vocabulary)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            doc_term_keys, frequencies = np.unique(
                (words.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
            columns = {
                "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                "length": np.bincount(words.owners, minlength=len(texts)),
                "terms": to_list_array(doc_term_keys.astype(np.int32), offsets),
                "frequencies": to_list_array(frequencies.astype(np.int32), offsets),
            }
            yield pa.record_batch(columns)
            row_offset += len(texts)


@dataclass(frozen=True)
class _QuerySet:
    """Query data sent to each task: the queries' terms as ranks (rarest first), and each stored term's rank and IDF."""

    ids: pa.Array
    queries: list[np.ndarray]
    numbers: np.ndarray
    weights: np.ndarray
    scoring: Bm25
    k: int

    def _shards(self, batch: pa.RecordBatch) -> Iterator[Shard]:
        posting_counts = pc.list_value_length(batch["terms"]).to_numpy()
        for chunk in slice_by_weight(
            posting_counts + _POSTINGS_PER_DOCUMENT, _SHARD_POSTINGS
        ):
            (term_ids, offsets), (frequencies, _) = get_elements_and_offsets(
                batch["terms"][chunk]
            ), get_elements_and_offsets(batch["frequencies"][chunk])
            norms = np.repeat(
                batch["length_norm"][chunk].to_numpy(), posting_counts[chunk]
            )
            impacts = self.weights[term_ids] * self.scoring.saturated(
                frequencies.astype(np.int64), norms
            )
            yield Shard(
                batch["doc_id"][chunk].to_numpy(),
                offsets,
                self.numbers[term_ids],
                impacts,
                len(self.numbers),
            )

    def best_of_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        searchers = [
            TopKSearcher(query_batch, self.k)
            for query_batch in batched(self.queries, _QUERIES_PER_SEARCHER)
        ]
        for batch in batches:
            for shard in self._shards(batch):
                for searcher in searchers:
                    searcher.search(shard)
        for searcher_index, searcher in enumerate(searchers):
            query_indices = np.repeat(
                np.arange(len(searcher.scores)), list(map(len, searcher.scores))
            )
            hits = np.concatenate(searcher.doc_ids), np.concatenate(searcher.scores)
            query_ids = self.ids.take(
                searcher_index * _QUERIES_PER_SEARCHER + query_indices
            )
            yield pa.record_batch(
                [query_ids, *hits], names=["query_id", "doc_id", "score"]
            )


def _retrieve_candidates(
    texts: DataFrame, query_terms: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Return each task's top ``k`` documents for every query in one query set."""
    query_table = (
        query_terms.groupBy("query_id")
        .agg(F.collect_list("term").alias("terms"))
        .toArrow()
    )
    term_lists = query_table["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().cast(pa.string()).dictionary_encode()
    term_vectors = stored(
        texts.mapInArrow(
            partial(_compute_term_frequencies, encoded_terms.dictionary),
            _TERM_FREQUENCY_SCHEMA,
        ).where("length > 0")
    )

    n_documents, total_length = term_vectors.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    doc_counts = (
        term_vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(encoded_terms.dictionary), np.int64)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

    term_ranks = np.argsort(np.argsort(doc_frequencies, kind="stable"))
    end_offsets = lengths_to_offsets(pc.list_value_length(term_lists).to_numpy())[1:]
    queries = [
        np.sort(terms)
        for terms in np.split(
            term_ranks[encoded_terms.indices.to_numpy()], end_offsets
        )[:-1]
    ]
    idf_weights = scoring.weights(doc_frequencies, n_documents)
    query_set = _QuerySet(
        query_table["query_id"].combine_chunks(),
        queries,
        term_ranks,
        idf_weights,
        scoring,
        k,
    )

    matching_docs = term_vectors.where("doc_id is not null and size(terms) > 0")
    docs_with_norms = matching_docs.withColumn(
        "length_norm", scoring.length_norm(n_documents, total_length)
    )
    output_schema = (
        query_terms.select("query_id").schema.add("doc_id", "long").add("score", "long")
    )
    return docs_with_norms.mapInArrow(query_set.best_of_task, output_schema)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    id_column: str = "doc_id",
    query_id: str = "query_id",
    text: str = "text",
    query_set_bytes: int = QUERY_SET_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0 as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are matched with A-Z lowercased and are deduplicated within a query. Ties are broken by ascending id, which
    must be an integer. Texts and queries are never truncated. A null or empty text has no terms and is neither
    counted nor ranked. A null or empty query returns no rows, as does an empty table.

    Every row of ``docs`` contributes to the corpus statistics, but each id is ranked once, by its highest-scoring row,
    and null ids are never ranked. Rows of ``queries`` with the same id, including null, are merged into one query.
    Other columns of both tables are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(docs.sparkSession)
    texts = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text).alias("text"),
    )
    lowercased = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0))
    query_terms = stored(
        queries.select(
            column(query_id).alias("query_id"), term.alias("term")
        ).distinct()
    )

    n_sets = math.ceil(
        (query_terms.agg(F.sum(F.octet_length("term"))).first()[0] or 1)
        / query_set_bytes
    )
    query_sets = (
        query_terms.where(F.pmod(F.xxhash64("query_id"), n_sets) == set_index)
        for set_index in range(n_sets)
    )
    candidates = union_by_name(
        *(
            _retrieve_candidates(texts, query_set, k, scoring)
            for query_set in query_sets
        )
    )
    scores = candidates.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    top_k = top_per_group(
        scores, ["query_id"], [F.desc("score"), F.asc("doc_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "doc_id", "score")
