"""Exact top-k search within a document shard, using posting lists clustered into blocks.

Based on Bruch, Nardini, Rulli and Venturini, "Efficient Inverted Indexes for Approximate Retrieval over Learned Sparse
Representations" (SIGIR 2024), but without pruning posting lists or summaries, so the results are exact.

A document is a vector of integer impacts, and its score is the sum over the query terms. Each posting list is
clustered into blocks of similar vectors, and a block's summary is their element-wise maximum. The summary's score
is an upper bound for the block, so a block is skipped exactly when that bound is below the query's current k-th score.

Term ids are assigned rarest first, and posting lists are traversed in that order. A query therefore first sees a
document in the list of their rarest shared term, and only more frequent terms can add to the score. Each list is
clustered on just those dimensions, which keeps summaries small and bounds tight. A list is never clustered if the
shard-level summary rules it out for all queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from peneira.llm.batches import lengths_to_offsets

BLOCK_SIZE = 8
# Long posting lists are clustered in batches of at most this many documents and impacts.
_DOCUMENTS_PER_BATCH = 1 << 10
_IMPACTS_PER_BATCH = 1 << 19


class Shard:
    """An inverted index over a shard of documents, built from their flattened ``terms`` and ``impacts`` arrays."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        self.doc_ids = doc_ids
        term_order = np.argsort(terms, kind="stable")
        doc_indices = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
        self._cells = (terms.astype(np.int64) * len(doc_ids) + doc_indices)[term_order]
        self._impacts = impacts[term_order]
        self._starts = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        self.summary = np.zeros(n_terms, np.int64)
        np.maximum.at(self.summary, terms, impacts)

    def posting_list(self, term: int) -> np.ndarray:
        return self._cells[self._starts[term] : self._starts[term + 1]] - term * len(
            self.doc_ids
        )

    def vectors(self, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a dense impact matrix with one row per term and one column per document."""
        cell_keys = terms[:, None] * len(self.doc_ids) + doc_indices
        positions = np.searchsorted(self._cells[:-1], cell_keys)
        return self._impacts[positions] * (self._cells[positions] == cell_keys)


def cluster(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Run one k-means assignment step over the columns, using every ``block_size``-th column as a centroid."""
    points = vectors.astype(np.float32)
    centroids = np.ascontiguousarray(points[:, ::block_size])
    return np.argmax(points.T @ centroids - 0.5 * (centroids**2).sum(axis=0), axis=1)


class PostingBlocks(NamedTuple):
    """Documents and their vectors sorted by block, with the size and summary of each block."""

    documents: np.ndarray
    vectors: np.ndarray
    sizes: np.ndarray
    summaries: np.ndarray

    @classmethod
    def of(
        cls, doc_indices: np.ndarray, vectors: np.ndarray, block_size: int
    ) -> PostingBlocks:
        labels = cluster(vectors, block_size)
        order = np.argsort(labels)
        sizes = np.bincount(labels)
        vectors = vectors[:, order]
        sizes = sizes[sizes > 0]
        return cls(
            doc_indices[order],
            vectors,
            sizes,
            np.maximum.reduceat(vectors, sizes.cumsum() - sizes, axis=1),
        )


class TopKSearcher:
    """Track the top ``k`` documents per query across shards. Each query is an ascending array of term ids.

    ``n_skipped`` and ``n_scored`` count skipped and scored blocks, once for each query that reached them.
    """

    def __init__(
        self, queries: Sequence[np.ndarray], k: int, block_size: int = BLOCK_SIZE
    ) -> None:
        self._k, self._block_size = k, block_size
        self._terms = np.concatenate(queries).astype(np.int64)
        self._stops = np.cumsum([len(query) for query in queries])
        self._queries = np.repeat(
            np.arange(len(queries)), [len(query) for query in queries]
        )
        term_order = np.argsort(self._terms, kind="stable")
        self._uses = np.split(
            term_order, 1 + np.flatnonzero(np.diff(self._terms[term_order]))
        )
        self._thresholds = np.ones(len(queries), np.int64)
        self.doc_ids = [np.zeros(0, np.int64)] * len(queries)
        self.scores = [np.zeros(0, np.int64)] * len(queries)
        self.n_skipped = self.n_scored = 0

    def search(self, shard: Shard) -> None:
        prefix_sums = lengths_to_offsets(shard.summary[self._terms])
        suffix_bounds = prefix_sums[self._stops[self._queries]] - prefix_sums[:-1]
        visited = np.zeros((len(self._stops), len(shard.doc_ids)), bool)
        for occurrences in self._uses:
            doc_indices = shard.posting_list(self._terms[occurrences[0]])
            occurrences = occurrences[
                suffix_bounds[occurrences]
                >= self._thresholds[self._queries[occurrences]]
            ]
            if len(occurrences) and len(doc_indices):
                query_doc_pairs = np.ix_(self._queries[occurrences], doc_indices)
                self._visit(
                    shard,
                    doc_indices[~visited[query_doc_pairs].all(axis=0)],
                    occurrences,
                    visited,
                )
                visited[query_doc_pairs] = True

    def _visit(
        self,
        shard: Shard,
        doc_indices: np.ndarray,
        occurrences: np.ndarray,
        visited: np.ndarray,
    ) -> None:
        """Cluster one term's posting list into blocks and score the candidate blocks for each query with that term."""
        if not len(doc_indices):
            return
        suffixes = [
            self._terms[pos : self._stops[self._queries[pos]]] for pos in occurrences
        ]
        terms = (
            np.unique(np.concatenate(suffixes)) if len(suffixes) > 1 else suffixes[0]
        )
        batch_size = int(
            np.clip(_IMPACTS_PER_BATCH // len(terms), 1, _DOCUMENTS_PER_BATCH)
        )
        for start in range(0, len(doc_indices), batch_size):
            batch = doc_indices[start : start + batch_size]
            blocks = PostingBlocks.of(
                batch, shard.vectors(batch, terms), self._block_size
            )
            for query, suffix in zip(self._queries[occurrences], suffixes):
                self._score(
                    query,
                    blocks,
                    np.searchsorted(terms, suffix),
                    shard.doc_ids,
                    visited[query],
                )

    def _score(
        self,
        query: int,
        blocks: PostingBlocks,
        term_rows: np.ndarray,
        doc_ids: np.ndarray,
        visited: np.ndarray,
    ) -> None:
        """Score blocks whose upper bound meets the threshold, highest first so the threshold rises early."""
        upper_bounds = blocks.summaries[term_rows].sum(axis=0)
        pending = np.argsort(-upper_bounds)
        batch_size = self._k
        self.n_skipped += len(pending)
        # Keep blocks whose bound equals the k-th score, since a smaller doc id would win the tie.
        while len(pending := pending[upper_bounds[pending] >= self._thresholds[query]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.n_skipped -= len(batch)
            self.n_scored += len(batch)
            in_batch = np.bincount(batch, minlength=len(upper_bounds)) > 0
            members = np.flatnonzero(
                np.repeat(in_batch, blocks.sizes) & ~visited[blocks.documents]
            )
            self._offer(
                query,
                doc_ids[blocks.documents[members]],
                blocks.vectors[term_rows[:, None], members].sum(axis=0),
            )

    def _offer(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self._thresholds[query]
        if not meets_threshold.any():
            return
        doc_ids = np.concatenate([self.doc_ids[query], doc_ids[meets_threshold]])
        scores = np.concatenate([self.scores[query], scores[meets_threshold]])
        order = np.lexsort((doc_ids, -scores))
        best_rank_per_id = np.sort(np.unique(doc_ids[order], return_index=True)[1])
        top_k = order[best_rank_per_id[: self._k]]
        self.doc_ids[query], self.scores[query] = doc_ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self._thresholds[query] = scores[top_k[-1]]
