"""Align the tokens that two tokenizers, A and B, produce for the same text, for cross-vocabulary distillation.

Each tokenizer yields the ascending end offsets of its tokens, in bytes. A galloping search finds the rank of each
offset of the shorter list in the longer one. Shared offsets split both token sequences into *groups* that cover
the same bytes. Two consecutive ranks delimit the tokens that one token overlaps, which are its *links*.

Texts are aligned map-side. Only id pair counts are shuffled, after partial aggregation within each task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, column
from peneira.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    get_elements_and_offsets,
    map_texts,
)
from peneira.llm.corpus import stored
from peneira.llm.galloping import segmented_galloping_search
from peneira.llm.spelled_tokens import spelled_encoder
from peneira.operators.skew import lookup

# Distinct pairs are bounded by vocabulary size, not corpus size. Up to this many (about 200 MB) are broadcast.
MAX_BROADCAST_PAIRS = 1 << 22

# Alignment uses about 80 bytes of memory per byte of text.
_SLICE_BYTES = 1 << 20
# An id pair is packed into one integer with this many bits per id.
_ID_BITS = 20
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class PositionPairs(NamedTuple):
    """Pairs of positions in the A and B tokens of a batch of texts, with the offsets of each text's pairs."""

    a: np.ndarray
    b: np.ndarray
    bounds: np.ndarray


class TokenBatch(NamedTuple):
    """The flattened token ids of a batch of texts, each token's byte length, and the offsets of each text's tokens."""

    ids: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def only_of(self, text_mask: np.ndarray) -> TokenBatch:
        token_mask = np.repeat(text_mask, np.diff(self.bounds))
        return TokenBatch(
            self.ids[token_mask],
            self.lengths[token_mask],
            lengths_to_offsets(np.diff(self.bounds) * text_mask),
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets, without copying them."""
    data, starts = get_bytes_and_offsets(parts)
    return pa.Array.from_buffers(
        parts.type,
        len(offsets) - 1,
        [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)],
    )


def _tokens(
    prefixed_texts: pa.StringArray, tokenizer_file: str
) -> tuple[TokenBatch, np.ndarray]:
    """Return the tokens of the texts and a mask of the texts that their tokens reproduce exactly."""
    encoder = spelled_encoder(tokenizer_file)
    if len(encoder.spellings) > 1 << _ID_BITS:
        raise ValueError(f"{tokenizer_file} has more than {1 << _ID_BITS} ids")
    ids, offsets = get_elements_and_offsets(encoder.encode(prefixed_texts))
    token_bytes = encoder.spellings.take(ids)
    is_lossless = pc.equal(
        _joined(token_bytes, offsets), prefixed_texts.cast(pa.binary())
    ).to_numpy(zero_copy_only=False)
    return (
        TokenBatch(ids, pc.binary_length(token_bytes).to_numpy(), offsets),
        is_lossless,
    )


class Alignment(NamedTuple):
    """The tokens of a batch of texts, with the positions of each group's last tokens and of each link's tokens."""

    a: TokenBatch
    b: TokenBatch
    groups: PositionPairs
    links: PositionPairs

    @classmethod
    def of_texts(cls, texts: pa.StringArray, a_file: str, b_file: str) -> Alignment:
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        (a, a_lossless), (b, b_lossless) = _tokens(prefixed_texts, a_file), _tokens(
            prefixed_texts, b_file
        )
        is_alignable = (
            a_lossless & b_lossless & (pc.binary_length(texts).to_numpy() > 0)
        )
        return cls.of_tokens(a.only_of(is_alignable), b.only_of(is_alignable))

    @classmethod
    def of_tokens(cls, a: TokenBatch, b: TokenBatch) -> Alignment:
        # Put A's end offsets before B's, so either side of a text can probe and A's position is always the smaller one.
        ends = np.concatenate([a.lengths.cumsum(), b.lengths.cumsum()])
        b_offset = len(a.ids)
        sides = np.array(
            [
                [a.bounds[:-1], np.diff(a.bounds)],
                [b.bounds[:-1] + b_offset, np.diff(b.bounds)],
            ]
        )
        (short_start, n_short), (long_start, n_long) = np.where(
            sides[0, 1] <= sides[1, 1], sides, sides[::-1]
        )
        probes = _concat_ranges(short_start, n_short)
        offsets = lengths_to_offsets(n_short)
        first = np.repeat(long_start, n_short)
        last = np.repeat(long_start + n_long - 1, n_short)
        ranks = segmented_galloping_search(ends, ends[probes], first, last)

        def build_pairs(
            short_pos: np.ndarray, long_pos: np.ndarray, pairs_per_token: np.ndarray
        ) -> PositionPairs:
            return PositionPairs(
                np.minimum(short_pos, long_pos),
                np.maximum(short_pos, long_pos) - b_offset,
                lengths_to_offsets(pairs_per_token)[offsets],
            )

        is_shared_end = ends[ranks] == ends[probes]
        first_overlapped = np.roll(ranks + is_shared_end, 1)
        first_overlapped[offsets[:-1][n_short > 0]] = long_start[n_short > 0]
        n_overlapped = ranks - first_overlapped + 1
        links = build_pairs(
            np.repeat(probes, n_overlapped),
            _concat_ranges(first_overlapped, n_overlapped),
            n_overlapped,
        )
        return cls(
            a,
            b,
            build_pairs(probes[is_shared_end], ranks[is_shared_end], is_shared_end),
            links,
        )

    def written_groups(self) -> pa.StringArray:
        """Serialize the groups of each text as decimal ids, like ``a1,a2|b1;a3|b2,b3``."""
        a_sizes = np.diff(self.groups.a, prepend=-1)
        b_sizes = np.diff(self.groups.b, prepend=-1)
        is_a_token = np.repeat(
            np.tile([True, False], len(a_sizes)),
            np.column_stack([a_sizes, b_sizes]).ravel(),
        )
        ids = np.empty(len(is_a_token), np.int32)
        ids[is_a_token], ids[~is_a_token] = self.a.ids, self.b.ids
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        ids[self.groups.a + self.groups.b + 1 - b_sizes] += len(id_strings)
        ids[self.groups.a + self.groups.b + 1] += 2 * len(id_strings)
        delimited_ids = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, "", sep) for sep in ",|;"]
        ).take(ids)
        return pc.ascii_rtrim(
            _joined(delimited_ids, self.a.bounds + self.b.bounds), ";"
        )

    def linked_pairs(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the distinct linked id pairs of each text and the number of links for each pair."""
        n_texts = len(self.links.bounds) - 1
        text_indices = np.repeat(np.arange(n_texts), np.diff(self.links.bounds))
        keys = (
            text_indices << _ID_BITS | self.a.ids[self.links.a]
        ) << _ID_BITS | self.b.ids[self.links.b]
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(n_texts + 1) << 2 * _ID_BITS)
        return to_list_array(keys & (1 << 2 * _ID_BITS) - 1, offsets), to_list_array(
            counts.astype(np.int32), offsets
        )


def align_tokens(text: ColumnOrName, a_file: str, b_file: str) -> Column:
    """Return the ``a_ids`` and ``b_ids`` of a whole text prefixed with a space, with their ``groups`` and ``links``.

    Both are lists of zero-based positions ``(a, b)`` in the ids, in text order: a group points to its last token on
    each side, and a link to two tokens whose bytes overlap. All four lists are empty for a null or empty text, and
    for one that either tokenizer does not round-trip exactly. Other rows and columns do not affect the result.
    """

    def align_batch(texts: pa.StringArray) -> pa.Array:
        alignment = Alignment.of_texts(texts, a_file, b_file)

        def to_relative_positions(pairs: PositionPairs) -> pa.ListArray:
            starts = (
                np.repeat(side.bounds[:-1], np.diff(pairs.bounds))
                for side in (alignment.a, alignment.b)
            )
            columns = [
                (position - start).astype(np.int32)
                for position, start in zip(pairs, starts)
            ]
            return to_list_array(
                pa.StructArray.from_arrays(columns, ["a", "b"]), pairs.bounds
            )

        ids = [
            to_list_array(side.ids, side.bounds) for side in (alignment.a, alignment.b)
        ]
        columns = [
            *ids,
            to_relative_positions(alignment.groups),
            to_relative_positions(alignment.links),
        ]
        return pa.StructArray.from_arrays(
            columns, ["a_ids", "b_ids", "groups", "links"]
        )

    pairs_type = "array<struct<a: int, b: int>>"
    result_type = f"struct<a_ids: array<int>, b_ids: array<int>, groups: {pairs_type}, links: {pairs_type}>"
    return map_texts(text, align_batch, result_type, _SLICE_BYTES)


@dataclass(frozen=True)
class CorpusAlignment:
    """The materialized linked id pairs of each document, and their corpus-wide ``counts``."""

    aligned: DataFrame
    counts: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        a_file: str,
        b_file: str,
        id_column: str = "doc_id",
        text: str = "text",
        **derived_columns: Callable[[Alignment], pa.StringArray],
    ) -> CorpusAlignment:
        """Align each whole text once, as ``align_tokens`` does. ``derived_columns`` adds per-document columns.

        A text without tokens has zero for all its counts. Duplicate rows are all counted and retained, as are rows
        with a null id. Other columns are ignored, and empty input produces empty output.
        """

        def summarize_batch(texts: pa.StringArray) -> pa.Array:
            alignment = Alignment.of_texts(texts, a_file, b_file)
            columns = [
                *(np.diff(part.bounds) for part in alignment),
                *alignment.linked_pairs(),
            ]
            columns += [derive(alignment) for derive in derived_columns.values()]
            return pa.StructArray.from_arrays(
                columns, [*_COUNTS, "pairs", "uses", *derived_columns]
            )

        fields = [
            *(f"{name}: bigint" for name in _COUNTS),
            "pairs: array<bigint>",
            "uses: array<int>",
        ]
        fields += [f"{name}: string" for name in derived_columns]
        summary = map_texts(
            text, summarize_batch, f"struct<{', '.join(fields)}>", _SLICE_BYTES
        )
        summaries = docs.select(
            column(id_column).alias("doc_id"), summary.alias("summary")
        )
        aligned = stored(
            summaries.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "summary.*"
            )
        )

        totals = (
            _extract_links(aligned).groupBy("pair").agg(F.sum("n_uses").alias("count"))
        )
        # Each window partition holds at most one row per A id.
        max_count = F.max("count").over(
            Window.partitionBy(F.col("pair") % (1 << _ID_BITS))
        )
        return cls(
            aligned, stored(totals.withColumn("is_best", F.col("count") == max_count))
        )

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` per ``a_id`` and ``b_id``. ``is_best`` flags the highest counts for each B id."""
        ids = F.shiftright("pair", _ID_BITS).alias("a_id"), (
            F.col("pair") % (1 << _ID_BITS)
        ).alias("b_id")
        return self.counts.select(*ids, "count", "is_best")

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each document's token, group and link counts, link frequency statistics, and derived columns.

        ``n_best`` counts its links with a best pair, ties included, and ``count_sum`` sums each link's pair count.
        The links are shuffled, with hot pairs salted, only if there are too many pairs to broadcast.
        """
        if self.counts.count() <= max_broadcast_pairs:
            links_with_counts = _extract_links(self.aligned).join(
                F.broadcast(self.counts), "pair"
            )
        else:
            links_with_counts = lookup(
                _extract_links(self.aligned), self.counts, ["pair"], spread_by=["row"]
            )
        totals = links_with_counts.groupBy("row").agg(
            F.sum(F.when(F.col("is_best"), F.col("n_uses"))).alias("n_best"),
            F.sum(F.col("n_uses") * F.col("count")).alias("count_sum"),
        )
        joined = (
            self.aligned.drop("pairs", "uses")
            .join(totals, "row", "left")
            .fillna(0, ["n_best", "count_sum"])
        )
        return joined.select(
            *dict.fromkeys(["doc_id", *_COUNTS, "n_best", "count_sum", *joined.columns])
        ).drop("row")


def _extract_links(aligned: DataFrame) -> DataFrame:
    pairs = aligned.select("row", "uses", F.posexplode("pairs").alias("place", "pair"))
    return pairs.select("row", "pair", F.col("uses")[F.col("place")].alias("n_uses"))
