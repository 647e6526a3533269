"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source is shuffled, concatenated and split into blocks with a fixed word count. Slot ``i`` of the mix maps the
``i``-th van der Corput point to a source through the cumulative weights, and takes that source's next block. As a
result, every contiguous range of the mix, not just the whole, matches the target proportions to within a few blocks.

The first ``2 ** m`` points hit each of ``2 ** m`` equal cells exactly once. With one cell per block, each source gets
exactly its allocated blocks, and a slot's rank within its source can be computed arithmetically, without a sort.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import column, collection_literal
from peneira.llm.corpus import (
    null_safe_group_key,
    pack_documents,
    row_key,
    stored,
    extract_words,
)
from peneira.operators.ordered import OrderedGroups, total_before
from peneira.operators.sizes import shuffle_partitions
from peneira.operators.skew import lookup

BLOCK_WORDS = 2048
# The range join of points to sources runs as an equi-join on bins of 2**10 cells.
_RANGE_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]


def _with_exclusive_prefix_sum(
    sources: DataFrame, output_column: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over preceding sources (code point order, null last). Scales to any source count."""
    keyed = sources.withColumns(
        {"all": F.lit(0), "unnamed": F.col("source.name").isNull()}
    )
    ordered = OrderedGroups.of(keyed, ["all"], ["unnamed", "source"])
    return ordered.with_running(**{output_column: total_before(value)}).rows.drop(
        "all", "unnamed"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = collection_literal(
            {name: weight for name, weight in weights.items() if name is not None},
            "map<string, double>",
        )
        source = F.col("source.name")
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight = F.get(
        collection_literal(list(weights), "array<double>"),
        (F.col("place") % len(weights)).cast("int"),
    )
    return (
        _with_exclusive_prefix_sum(sources, "place", F.lit(1))
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight > cap
        agg_exprs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*agg_exprs).first()
        )
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, cap.cast("double"))
            )
        words_per_weight = next_words_per_weight


def van_der_corput(index: str, bits: int) -> Column:
    """Map an index to its van der Corput point, one of ``2 ** bits`` cells, by reversing its bits."""
    return F.expr(
        " + ".join(
            f"shiftleft(shiftright({index}, {bit}) & 1, {bits - 1 - bit})"
            for bit in range(bits)
        )
    )


def _count_earlier_points(point: str, low: str, high: str, bits: int) -> Column:
    """Count the van der Corput points that precede ``point`` and fall in the cell range ``[low, high)``.

    For each set bit of a point, the earlier points include all those with the same lower bits and that bit unset.
    They form an evenly spaced lattice, whose members in a range can be counted with two divisions.
    """

    def build_lattice_count_sql(bit: int) -> str:
        below_high, below_low = (
            f"shiftright({bound} - 1 - ({point} & {2**bit - 1}L), {bit + 1})"
            for bound in (high, low)
        )
        return f"(shiftright({point}, {bit}) & 1) * ({below_high} - {below_low})"

    return F.expr(" + ".join(map(build_lattice_count_sql, range(bits))))


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot``, numbered consecutively from 0, a ``source`` and a ``block`` index within that source."""
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (total_blocks - 1).bit_length())
    cell_ranges = _with_exclusive_prefix_sum(
        sources.where("blocks > 0"), "low", F.col("blocks")
    )
    cell_ranges = cell_ranges.select(
        "source", "low", (F.col("low") + F.col("blocks")).alias("high")
    )
    bin_ids = F.sequence(
        F.shiftright("low", _RANGE_BITS), F.shiftright(F.col("high") - 1, _RANGE_BITS)
    )
    source_bins = stored(cell_ranges.withColumn("stretch", F.explode(bin_ids)))

    points = sources.sparkSession.range(2**bits).select(
        van_der_corput("id", bits).alias("point")
    )
    joined = points.withColumn("stretch", F.shiftright("point", _RANGE_BITS)).join(
        source_bins, "stretch"
    )
    return joined.where("low <= point AND point < high").select(
        _count_earlier_points("point", "0L", f"{total_blocks}L", bits).alias("slot"),
        "source",
        _count_earlier_points("point", "low", "high", bits).alias("block"),
    )


def _build_shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments that fill each ``block`` of each source, reshuffling the documents every epoch."""
    quotas = sources.select("source", "source_size", "quota")
    eligible = lookup(
        documents.where("size > 0"), quotas, ["source"], spread_by=["row"]
    ).where("quota > 0")
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    epoch_docs = eligible.withColumn("epoch", F.explode(epochs)).withColumn(
        "draw", F.xxhash64("key", "epoch", F.lit(seed))
    )

    # Compute each source's running total within ranges of the random sort key (draw) and then across ranges, so no
    # task sorts a whole source. The number of ranges affects only parallelism, not the resulting order.
    range_bits = shuffle_partitions(documents.sparkSession).bit_length() + 1
    epoch_docs = epoch_docs.withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_keys = ["source", "epoch", "range"]
    preceding_frame = (Window.unboundedPreceding, -1)
    range_offset = F.sum("words").over(
        Window.partitionBy("source")
        .orderBy("epoch", "range")
        .rowsBetween(*preceding_frame)
    )
    range_totals = epoch_docs.groupBy(*range_keys).agg(F.sum("size").alias("words"))
    range_starts = stored(
        range_totals.select(
            *range_keys, F.coalesce(range_offset, F.lit(0)).alias("range_start")
        )
    )
    offset_in_range = F.sum("size").over(
        Window.partitionBy(*range_keys)
        .orderBy("draw", "key", "row")
        .rowsBetween(*preceding_frame)
    )
    with_offsets = epoch_docs.join(range_starts, range_keys).withColumn(
        "start", F.col("range_start") + F.coalesce(offset_in_range, F.lit(0))
    )

    within_quota = with_offsets.where("start < quota").withColumn(
        "stop", F.least(F.col("start") + F.col("size"), "quota")
    )
    block_ids = F.expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    segment_stop = F.least("stop", block_start + block_words)
    return within_quota.withColumn("block", F.explode(block_ids)).select(
        "source",
        "block",
        (segment_start - block_start).alias("place"),
        "row",
        "doc_id",
        "epoch",
        (segment_start - F.col("start")).alias("first_word"),
        (segment_stop - segment_start).alias("n_words"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. It references documents by id and words by offset, so planning moves no text."""

    _packed_docs: DataFrame
    _documents: DataFrame
    _sources: DataFrame
    _pieces: DataFrame

    def sequence(self) -> DataFrame:
        """Return the training order: ``n_words`` of ``doc_id`` from ``first_word``, at offset ``place`` in ``slot``."""
        source = F.col("source.name").alias("source")
        return self._pieces.select(
            "slot", "place", source, "doc_id", "epoch", "first_word", "n_words"
        )

    def _with_taken(self) -> DataFrame:
        sampled_word_counts = self._pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken")
        )
        return self._documents.join(sampled_word_counts, "row", "left").fillna(
            0, "taken"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and ``target``, and words sampled (``taken``)."""
        joined = lookup(
            self._with_taken(),
            self._sources,
            ["source"],
            spread_by=["row"],
            like=self._documents,
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            F.col("source.name").alias("source"),
        )

    def whole_documents(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as the mix samples it.

        The document that crosses a source's target is not truncated, and is included if at least half of it is sampled.
        """
        sampled = self._with_taken().where("taken > 0")
        # Duplicate rows share a key, so sum their repeat counts and emit all the repeats from one row.
        repeat_counts = sampled.groupBy("key", "source").agg(
            F.sum(F.expr("(2 * taken + size) div (2 * size)")).alias("times")
        )
        # Match the key type on both sides, including nullability, so the join reuses the shuffle of the texts.
        texts = self._packed_docs.withColumn(
            "key", F.col("key").cast(repeat_counts.schema["key"].dataType)
        )
        selected = texts.dropDuplicates(["key", "source"]).join(
            repeat_counts.where("times > 0"), ["key", "source"]
        )
        return selected.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight, where missing sources get weight 0, or a list assigned
    cyclically to the sources in code point order. A source's target is capped at ``max_epochs`` times its size, and
    the excess is redistributed to the other sources by weight. Each target is met to the nearest word.

    A null source is treated as a regular source and sorts last. Texts that are null or have no words have size 0 and
    are never sampled, and long texts span several blocks. Duplicate rows and rows with a null id count as separate
    documents. The plan depends only on ids, texts, sources and ``seed``, not on other columns or on partitioning.
    Empty input returns an empty plan.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or not all(0 <= value < math.inf for value in (*weight_values, share))
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and share must be given and not negative, max_epochs and block_words at least 1"
        )
    doc_sizes = docs.select(
        row_key(id_column, text).alias("key"),
        column(id_column).alias("doc_id"),
        null_safe_group_key(source).alias("source"),
        F.size(extract_words(text)).cast("bigint").alias("size"),
    )
    documents = stored(doc_sizes.withColumn("row", F.monotonically_increasing_id()))

    source_sizes = stored(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(
        stored(_with_weights(source_sizes, weights)), share, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    sources = sources.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )

    segments = _build_schedule(sources).join(
        _build_shuffled_blocks(documents, sources, block_words, seed),
        ["source", "block"],
    )
    return MixPlan(
        pack_documents(docs, id_column, text, source=null_safe_group_key(source)),
        documents,
        sources,
        segments,
    )
