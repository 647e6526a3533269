"""Language identification with support for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed character n-grams, counted over all training texts. A document
is a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the proportions, and
languages are selected greedily, largest first, while each improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_text
from peneira.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    map_texts,
    slice_by_weight,
    split_words,
    iter_text_slices,
)
from peneira.llm.corpus import text_or_empty
from peneira.workspace import ship_package

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# The model is broadcast to every executor and takes half a megabyte per language, so training rejects more than this.
MAX_LANGUAGES = 512

# Log-likelihood gain required to add a language: a fixed cost, a per-word cost and the BIC term 0.5 * log(word count).
_COST_PER_LANGUAGE = 8.0
_COST_PER_WORD = 0.05
# Floor on a word's relative likelihood, since proper names and loanwords occur in every language.
_MIN_LIKELIHOOD = 1e-4
_SMOOTHING = 0.01
# EM converges once no change in proportions could improve the log-likelihood by more than this per word.
_EM_TOLERANCE = 1e-3
_NO_NGRAM_BUCKET = 1 << BUCKET_BITS
_MAX_CELLS_PER_BATCH = 1 << 22
_RESULT_SCHEMA = "struct<language: string, score: double, mixture: array<struct<language: string, share: double>>>"


@cache
def _build_letter_table() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase form (0 unless a letter or combining mark) and an is-letter flag."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


class _PackedVocabulary:
    """Distinct words concatenated, each preceded by a space; ``starts`` holds the offsets of those spaces."""

    def __init__(self, words: pa.StringArray) -> None:
        self.lengths = pc.utf8_length(words).to_numpy() + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        padded_text = " ".join(["", *words.to_pylist()]) + " " * (MAX_NGRAM_LENGTH - 1)
        self._points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)

    def has_letter(self) -> np.ndarray:
        return np.logical_or.reduceat(
            _build_letter_table()[1][self._points], self.starts
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hash bucket at every position, for each n-gram length. N-grams may include a letter run's boundaries."""
        letters = _build_letter_table()[0][self._points]
        n_positions = len(letters) - (MAX_NGRAM_LENGTH - 1)
        letter_masks = [
            letters[shift : shift + n_positions] != 0
            for shift in range(MAX_NGRAM_LENGTH)
        ]
        hashes = np.ones(n_positions, np.uint32)
        for last in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ letters[last : last + n_positions]
            ) * np.uint32(0x9E3779B1)
            is_ngram = (
                np.logical_and.reduce(letter_masks[1:last])
                if last > 1
                else letter_masks[0] | letter_masks[last]
            )
            yield np.where(is_ngram, hashes >> (32 - BUCKET_BITS), _NO_NGRAM_BUCKET)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            counts = np.zeros(_NO_NGRAM_BUCKET + 1)
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = split_words(texts)
                packed_vocab = _PackedVocabulary(words.vocabulary)
                frequencies = np.repeat(
                    np.bincount(words.codes).astype(float), packed_vocab.lengths
                )
                for buckets in packed_vocab.ngrams():
                    counts += np.bincount(buckets, frequencies, len(counts))
            seen_buckets = np.flatnonzero(counts[:_NO_NGRAM_BUCKET])
            columns = [
                pa.repeat(language, len(seen_buckets)),
                seen_buckets.astype(np.int32),
                counts[seen_buckets].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["language", "bucket", "count"])


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods (one row per language) and counts of each document's distinct words, concatenated across documents."""

    likelihoods: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def of(self, doc_mask: np.ndarray) -> _WordLikelihoods:
        """Return the word likelihoods of the documents selected by ``doc_mask``."""
        word_mask = np.repeat(doc_mask, self.lengths)
        return _WordLikelihoods(
            np.compress(word_mask, self.likelihoods, axis=1),
            self.counts[word_mask],
            self.lengths[doc_mask],
        )

    def totals(self, per_word: np.ndarray | float) -> np.ndarray:
        return np.add.reduceat(
            per_word * self.counts, lengths_to_offsets(self.lengths)[:-1], axis=-1
        )

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", self.likelihoods, np.repeat(shares, self.lengths, axis=1)
        )

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each document's proportions of its ``allowed`` languages by EM, and return them with the log-likelihood.

        Each iteration multiplies every share by a factor. The log-likelihood is concave, so the largest factor minus
        one bounds the remaining gain per word. Each document converges independently, based on that bound.
        """
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        active_words = self
        active_docs = np.arange(len(self.lengths))
        while len(active_docs):
            prev_shares = shares[:, active_docs]
            gradients = active_words.totals(
                active_words.likelihoods / active_words.mixed(prev_shares)
            ) * (prev_shares > 0)
            factors = gradients / (prev_shares * gradients).sum(axis=0)
            # Flush tiny shares to zero before they become subnormal floats, on which arithmetic is very slow.
            shares[:, active_docs] = (
                prev_shares * factors * (prev_shares * factors >= 1e-12)
            )
            if not (can_improve := factors.max(axis=0) > 1 + _EM_TOLERANCE).all():
                active_words = active_words.of(can_improve)
                active_docs = active_docs[can_improve]
        return shares, self.totals(np.log(self.mixed(shares)))


def _estimate_mixtures(
    word_likelihoods: _WordLikelihoods, log_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language proportions (zero if unselected) and the probability that no other fits better."""
    monolingual_scores = word_likelihoods.totals(
        np.log(word_likelihoods.likelihoods)
    ).astype(float)
    log_posterior = monolingual_scores + log_priors[:, None]
    doc_indices = np.arange(len(word_likelihoods.lengths))
    selected = np.arange(len(monolingual_scores))[:, None] == log_posterior.argmax(
        axis=0
    )
    shares = selected.astype(float)
    log_likelihood = monolingual_scores[log_posterior.argmax(axis=0), doc_indices]

    n_words = word_likelihoods.totals(1.0)
    penalty = _COST_PER_LANGUAGE + _COST_PER_WORD * n_words + 0.5 * np.log(n_words)
    unconstrained_shares, max_log_likelihood = word_likelihoods.fit(
        np.ones_like(selected)
    )
    is_active = np.ones(len(doc_indices), bool)
    while (
        is_active := is_active
        & (max_log_likelihood - log_likelihood > penalty)
        & ~selected.all(axis=0)
    ).any():
        active_docs = doc_indices[is_active]
        candidates = selected[:, active_docs]
        candidates[
            np.where(candidates, -1, unconstrained_shares[:, active_docs]).argmax(
                axis=0
            ),
            np.arange(len(active_docs)),
        ] = True
        new_shares, new_log_likelihood = word_likelihoods.of(is_active).fit(candidates)
        is_active[active_docs] = is_accepted = (
            new_log_likelihood - log_likelihood[active_docs] > penalty[active_docs]
        )
        selected[:, is_active], shares[:, is_active] = (
            candidates[:, is_accepted],
            new_shares[:, is_accepted],
        )
        log_likelihood[is_active] = new_log_likelihood[is_accepted]

    odds = np.exp(log_posterior - log_posterior.max(axis=0))
    return shares / shares.sum(axis=0), (odds * selected).sum(axis=0) / odds.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, their log priors from training document counts, and n-gram log-probabilities by bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, text: str = "text", language: str = "lang"
    ) -> LanguageModel:
        """Train a model on the n-gram counts of every full text. Tasks pre-aggregate counts to keep the shuffle small.

        Rows with a null language or text add no n-grams, duplicate rows count each time, and a language whose texts
        have no letters is left out. With no training data, the model labels every text as undetermined.
        """
        ship_package(docs.sparkSession)
        labelled = docs.select(
            as_text(language).alias("language"), text_or_empty(text).alias("text")
        )
        labelled = labelled.where(F.col("language").isNotNull())
        doc_counts = dict(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language} has more than {MAX_LANGUAGES} values; is it really a column of languages?"
            )

        partial_counts = labelled.mapInArrow(
            _count_ngrams, "language string, bucket int, count bigint"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(pc.unique(totals["language"]).to_pylist())
        counts = np.zeros((_NO_NGRAM_BUCKET + 1, len(languages)), np.float32)
        language_indices = pc.index_in(
            totals["language"], pa.array(languages, totals["language"].type)
        )
        counts[totals["bucket"].to_numpy(), language_indices.to_numpy()] = totals[
            "count"
        ].to_numpy()

        # Smooth with the uniform distribution so an unseen n-gram costs the same regardless of a language's training size.
        log_probabilities = np.log(
            (1 - _SMOOTHING) * counts / counts.sum(axis=0)
            + _SMOOTHING / _NO_NGRAM_BUCKET
        )
        log_probabilities[_NO_NGRAM_BUCKET] = 0
        class_counts = np.array([doc_counts[name] for name in languages], float)
        return cls(
            languages, np.log(class_counts / class_counts.sum()), log_probabilities
        )

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the full text's primary ``language``, a ``score`` and its ``mixture``, largest share first.

        The score, from 0 to 1, is the primary language's share of the words times the confidence in the mixture's
        languages. A null text or one without letters returns ``und`` with score 0 and an empty mixture. Ties are
        broken by language name. The result depends only on the text, never on other rows or columns.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        max_slice_bytes = 8 * SLICE_BYTES // max(8, len(self.languages))
        return map_texts(
            text,
            lambda texts: broadcast_model.value.identify_batch(texts),
            _RESULT_SCHEMA,
            max_slice_bytes,
        )

    def identify_batch(self, texts: pa.StringArray) -> pa.StructArray:
        # The last row represents "undetermined", which gets a share of 1 for texts with no words to score.
        shares = np.zeros((len(self.languages) + 1, len(texts)))
        confidence = np.zeros(len(texts))
        shares[-1] = 1
        if self.languages:
            has_words, word_likelihoods = self._evidence(texts)
            if has_words.any():
                shares[-1, has_words] = 0
                shares[:-1, has_words], confidence[has_words] = _estimate_mixtures(
                    word_likelihoods, self.log_priors
                )

        labels = pa.array([*self.languages, UNDETERMINED])
        sort_order = np.argsort(-shares[:-1].T, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares[:-1].T, sort_order, axis=1)
        components = pa.StructArray.from_arrays(
            [
                labels.take(sort_order[sorted_shares > 0]),
                sorted_shares[sorted_shares > 0],
            ],
            ["language", "share"],
        )
        mixtures = to_list_array(
            components, lengths_to_offsets((sorted_shares > 0).sum(axis=1))
        )
        columns = [
            labels.take(shares.argmax(axis=0)),
            shares.max(axis=0) * confidence,
            mixtures,
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score", "mixture"])

    def _evidence(self, texts: pa.StringArray) -> tuple[np.ndarray, _WordLikelihoods]:
        """Return a mask of the texts that contain a letter, and the word likelihoods of those texts."""
        doc_indices, word_ids, vocabulary = split_words(texts)
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        has_letter = np.zeros(len(vocabulary), bool)
        for chunk in slice_by_weight(
            pc.binary_length(vocabulary).to_numpy(),
            _MAX_CELLS_PER_BATCH // len(self.languages),
        ):
            packed_vocab = _PackedVocabulary(vocabulary[chunk])
            position_scores = sum(
                self.log_probabilities.take(buckets, axis=0)
                for buckets in packed_vocab.ngrams()
            )
            # Each letter is scored once per n-gram length, so average over the lengths to avoid overcounting.
            scores[:, chunk] = (
                np.add.reduceat(position_scores.T, packed_vocab.starts, axis=1)
                / MAX_NGRAM_LENGTH
            )
            has_letter[chunk] = packed_vocab.has_letter()
        likelihoods = np.exp(
            np.maximum(scores - scores.max(axis=0), np.float32(np.log(_MIN_LIKELIHOOD)))
        )

        doc_word_keys, counts = np.unique(
            (doc_indices << 32 | word_ids)[has_letter[word_ids]], return_counts=True
        )
        lengths = np.bincount(doc_word_keys >> 32, minlength=len(texts))
        doc_word_likelihoods = likelihoods.take(doc_word_keys & 0xFFFFFFFF, axis=1)
        return lengths > 0, _WordLikelihoods(
            doc_word_likelihoods, counts.astype(np.float32), lengths[lengths > 0]
        )
