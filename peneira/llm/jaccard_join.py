"""Exact Jaccard similarity join over word shingles using prefix trees, and clustering of the near-duplicates it finds.

1. Deduplicate documents by shingle set, so exact duplicates are never compared.
2. Prune sets with too many unique shingles to reach the threshold with any other set. A few *witness* hashes
   per set prove this for most sets, at a fraction of the shuffle cost; the rest remain candidates.
3. Sort the candidates' shingles in one global order, rarest first. Unique shingles only count towards the set
   size, so sets that differ only in those, such as pages from one template, collapse into one *shape*.
4. Partition the shapes into bounded tiles (``jaccard_tiles``) and join each with a prefix tree (``prefix_tree``).

Shingles are compared by 57-bit hashes. Nothing is sampled or capped, and no pairs are materialized.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.llm.corpus import pack_documents, row_key, stored
from peneira.llm.jaccard_tiles import TiledJoin
from peneira.llm.key_filter import split_by_keys
from peneira.llm.shingles import HASH_BITS, lowest_share, neighbour_pairs, shingle_set
from peneira.operators.components import connected_components
from peneira.operators.skew import lookup

# Approximate number of shingles in a task's prefix tree. The task holds as many again as probes.
TILE_LOAD = 1 << 19
# At or above this threshold, a set has at least two neighbour pairs per shingle by which it may differ from a match.
_PAIRS_MIN_PERCENT = 89

_DIGEST_COLUMNS = ["high", "low"]


def _prune_isolated_sets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Drop sets that provably have no match, and assign a new ``node`` id to each remaining set.

    Each witness unique to a set is one more shingle by which it differs from all others. Shingle pairs make better
    witnesses because they stay unique as the corpus grows, but a low threshold needs more pairs than a set has.
    """
    if percent >= _PAIRS_MIN_PERCENT:
        select_witnesses = neighbour_pairs
        witness_weight = percent
    else:
        # Shingles that a match adds cannot invalidate a single-shingle witness, so only those it may lack count.
        select_witnesses = partial(lowest_share, 0.1 + 1.5 * (100 - percent) / 100)
        witness_weight = 100
    shingled = texts.select(shingle_set("text", width, select_witnesses).alias("set"))
    # Spark adds a filter before a plain explode, which would make a second Python worker shingle every text again.
    postings = shingled.select(
        "set.high", F.explode_outer("set.hashes").alias("witness")
    ).dropna(subset="witness")
    digest_ranges = postings.groupBy("witness").agg(
        F.min("high").alias("high"), F.max("high").alias("other")
    )
    unique_counts = (
        digest_ranges.where("high = other")
        .groupBy("high")
        .agg(F.count("*").alias("private"))
    )

    # Postings identify a set by half of its digest. If two sets collide on that half, neither can be pruned.
    is_collision_free = F.count("*").over(Window.partitionBy("high")) == 1
    min_differences = F.when(
        is_collision_free, F.coalesce("private", F.lit(0))
    ).otherwise(0)
    sets_with_counts = sets.join(unique_counts, "high", "left").withColumn(
        "private", min_differences
    )
    candidates = sets_with_counts.where(
        witness_weight * F.col("private") <= (100 - percent) * F.col("size")
    ).drop("private")
    return stored(candidates.withColumn("node", F.monotonically_increasing_id()))


def _sort_tokens_globally(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles to match, adding those as sorted ``tokens`` and a ``shape`` hash."""
    representative_keys = sets.select("first.key", "node")
    representatives = split_by_keys(texts, representative_keys)[0].join(
        representative_keys, "key"
    )
    shingled = stored(
        representatives.select(
            "node", shingle_set("text", width)["hashes"].alias("hashes")
        )
    )
    postings = shingled.select("node", F.explode("hashes").alias("shingle"))

    frequency_bucket = F.least(
        F.floor(1.5 * F.log2("count")), F.lit(2 ** (63 - HASH_BITS) - 1)
    )
    token = F.shiftleft(frequency_bucket, HASH_BITS) + F.col("shingle")
    token_lookup = stored(
        postings.groupBy("shingle")
        .count()
        .where("count > 1")
        .select("shingle", token.alias("token"))
    )
    shared_postings = lookup(
        postings, token_lookup, ["shingle"], spread_by=["node"]
    ).where(F.col("token").isNotNull())
    sorted_sets = (
        shared_postings.groupBy("node")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
        .join(sets, "node")
    )

    shape = F.struct(
        F.xxhash64("size", "tokens").alias("high"),
        F.xxhash64("tokens", "size").alias("low"),
    )
    return stored(
        sorted_sets.where(
            100 * _shared_token_count() >= percent * F.col("size")
        ).withColumn("shape", shape)
    )


def _shared_token_count() -> Column:
    return F.size("tokens").cast("bigint")


def _cluster_shapes(
    sorted_sets: DataFrame, percent: int, count_links: bool, tile_load: int
) -> DataFrame:
    """Return each linked shape with its class ``leader`` and the counts of linked documents inside and outside it."""
    shapes = sorted_sets.groupBy("shape").agg(
        F.min("node").alias("node"),
        F.min("first").alias("first"),
        F.sum("copies").alias("weight"),
        F.first("size").alias("size"),
        F.first("tokens").alias("tokens"),
    )
    # The intersection of two sets with the same shape is exactly that shape's tokens.
    shapes = stored(
        shapes.withColumn(
            "is_close",
            100 * _shared_token_count()
            >= percent * (2 * F.col("size") - _shared_token_count()),
        )
    )

    tiled_join = TiledJoin(
        shapes.select("node", "size", "weight", "tokens"), percent, tile_load
    )
    edges = (
        tiled_join.all_links()
        if count_links
        else tiled_join.spanning_links().withColumn("links", F.lit(0))
    )
    external_counts = edges.groupBy("node").agg(F.sum("links").alias("outside"))
    clustered = shapes.drop("tokens").join(external_counts, "node", "left")
    clustered = clustered.join(
        connected_components(edges.select("node", "root")), "node", "left"
    )
    linked_shapes = clustered.where(F.col("is_close") | F.col("component").isNotNull())
    linked_shapes = stored(
        linked_shapes.withColumn("component", F.coalesce("component", "node"))
    )

    leaders = stored(
        linked_shapes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    internal_count = F.when(F.col("is_close"), F.col("weight")).alias("inside")
    shapes_with_leaders = lookup(
        linked_shapes, leaders, ["component"], spread_by=["node"]
    )
    return stored(
        shapes_with_leaders.select("shape", "leader", internal_count, "outside")
    )


def _assign_classes(
    docs: DataFrame,
    width: int,
    percent: int,
    count_links: bool,
    id_column: str,
    text: str,
    tile_load: int,
) -> DataFrame:
    """Return one row per document with its identifier (``own``), set ``size``, class ``leader`` and ``n_links``."""
    if width < 1 or not 0 < percent <= 100 or percent != int(percent):
        raise ValueError(
            "shingles need at least one word, and percent must be a whole number from 1 to 100"
        )
    doc_id = column(id_column)
    doc_ref = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        row_key(id_column, text).alias("key"),
    )
    texts = docs.select(doc_ref.alias("own"), column(text).alias("text")).withColumn(
        "key", F.col("own.key")
    )
    shingled = texts.select(
        "own", shingle_set("text", width, partial(lowest_share, 0)).alias("set")
    )
    doc_digests = stored(shingled.select("own", "set.size", "set.high", "set.low"))
    sets = doc_digests.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size")
    sets = stored(sets.agg(F.min("own").alias("first"), F.count("*").alias("copies")))

    sorted_sets = _sort_tokens_globally(
        texts, _prune_isolated_sets(texts, sets, width, percent), width, percent
    )
    shapes = _cluster_shapes(sorted_sets, percent, count_links, tile_load)
    clustered_sets = lookup(
        sorted_sets.select(*_DIGEST_COLUMNS, "shape"),
        shapes,
        ["shape"],
        spread_by=_DIGEST_COLUMNS,
    )
    n_links = F.coalesce("inside", "copies") - 1 + F.coalesce("outside", F.lit(0))
    set_classes = sets.join(clustered_sets, _DIGEST_COLUMNS, "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
    set_classes = stored(
        set_classes.select(*_DIGEST_COLUMNS, "leader", n_links.alias("n_links"))
    )
    doc_classes = lookup(doc_digests, set_classes, _DIGEST_COLUMNS, spread_by=["own"])
    return doc_classes.withColumns(
        {
            "leader": F.coalesce("leader", "own"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def compute_similarity_classes(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    id_column: str = "doc_id",
    text: str = "text",
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Link and cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it matches). Counting links compares the distinct shapes in
    a near-duplicate cluster pairwise, tile by tile; without ``count_links`` a large cluster takes linear time.

    A null text or one without words matches nothing, and a text of fewer than ``width`` words is a single shingle.
    Texts are never truncated, and the threshold is inclusive. Repeated rows are treated like any other duplicate.
    A row with a null id is matched as usual but never supplies the component id. Other columns are ignored, and
    empty input returns no rows.
    """
    classes = _assign_classes(
        docs, width, percent, count_links, id_column, text, tile_load
    )
    columns = {"doc_id": "own.id", "n_shingles": "size", "component_id": "leader.id"}
    return classes.select(
        *(F.col(path).alias(name) for name, path in columns.items()),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Keep the row with the smallest id in each class from ``compute_similarity_classes``, with all its columns.

    Texts without words form singleton classes and are kept. Rows with the same id and text are deduplicated.
    """
    classes = _assign_classes(docs, width, percent, False, id_column, text, tile_load)
    key_stats = classes.groupBy("own.key").agg(
        F.expr("every(own = leader) as leads"), F.count("*").alias("n")
    )
    duplicate_keys = stored(key_stats.where("not leads or n > 1"))
    possible_duplicates, unique_docs = split_by_keys(
        pack_documents(docs, id_column, text), duplicate_keys
    )
    deduplicated = possible_duplicates.dropDuplicates(["key"]).join(
        duplicate_keys.where("not leads"), "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")
