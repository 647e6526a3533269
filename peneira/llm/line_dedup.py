"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions.

Raw line frequency is a poor signal, since one site may repeat a line a million times. Instead, the distinct sites of
each line hash are estimated with a HyperLogLog sketch. Sketches are partially aggregated within tasks and then merged,
so even the most frequent line costs one small sketch per task. An exact distinct count is computed only for lines
whose estimate is too close to the threshold, and those have few sites by definition.

An article syndicated to many sites, each with its own byline, also consists of cross-site lines. To preserve it, each
shared line is assigned an owner, the document with the most shared text that contains it, and documents are clustered
into near-duplicate families by the owners of their lines. This takes a few aggregations and no pairwise document join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import as_text, column, let, quote_identifier
from peneira.llm.corpus import (
    SPACE_CHARACTERS,
    WORD_PATTERN,
    pack_documents,
    row_key,
    stored,
)
from peneira.operators.skew import lookup

MIN_SITES = 5
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6

# Minimum shared bytes to count as an article, unless they make up most of a document that was copied verbatim.
MIN_ARTICLE_BYTES = 100
# Minimum fraction of a document that a family's lines must cover for membership. Low enough to include heavy edits.
FAMILY_SHARE_THRESHOLD = 0.2

# Two hashes form a 96-bit key, so collisions do not misclassify lines as boilerplate even among a trillion lines.
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]
_DOCUMENT_COLUMNS = ["key", "id", "site", "text_size"]


def _site_hash(site: str) -> Column:
    return F.when(column(site).isNotNull(), F.xxhash64(column(site))).alias("site")


def _extract_line_occurrences(
    docs: DataFrame, site: str, id_column: str, text: str
) -> DataFrame:
    """Return one narrow row per non-blank line: the document ``key``, line index (``place``), line hashes and site.

    ``size`` and ``text_size`` are the byte lengths of the line and its document, and ``id`` is the document id.
    """
    id_cols = row_key(id_column, text).alias("key"), column(id_column).alias("id")
    lines = docs.select(*id_cols, _site_hash(site), as_text(text).alias("text"))
    lines = lines.withColumn("text_size", F.octet_length("text") + 1)
    lines = lines.select(
        *_DOCUMENT_COLUMNS, F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    lines = lines.withColumn("size", F.octet_length("line") + 1)
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(SPACE_CHARACTERS))).where(
        F.col("line") != ""
    )
    return trimmed.withColumns(
        {"line_hash": F.xxhash64("line"), "line_check": F.hash("line")}
    ).drop("line")


def _find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines that appear on at least ``min_sites`` distinct sites."""
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    with_site = occurrences.where(F.col("site").isNotNull())
    sketch = F.hll_sketch_agg("site", sketch_bits)
    estimates = with_site.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.hll_sketch_estimate(sketch).alias("estimate")
    )
    candidates = stored(estimates.where(F.col("estimate") >= min_sites - margin))

    is_certain = F.col("estimate") > min_sites + margin
    borderline = lookup(
        with_site,
        candidates.where(~is_certain),
        _LINE_KEY_COLUMNS,
        spread_by=["key", "place"],
    ).dropna(subset="estimate")
    exact_counts = borderline.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.where(F.col("sites") >= min_sites)
    return stored(
        candidates.where(is_certain)
        .select(*_LINE_KEY_COLUMNS)
        .unionByName(confirmed.select(*_LINE_KEY_COLUMNS))
    )


def _find_canonical_sites(
    docs: DataFrame, site: str, id_column: str, text: str
) -> DataFrame:
    """For each text duplicated exactly across several ``sites``, return the site of its lowest-id copy as ``home``."""
    doc_id = column(id_column)
    copy_struct = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), _site_hash(site)
    )
    copies = docs.select(
        row_key(id_column, text).alias("key"), copy_struct.alias("copy")
    ).where("copy.site is not null")
    agg_exprs = F.count_distinct("copy.site").alias("sites"), F.min("copy")[
        "site"
    ].alias("home")
    return copies.groupBy("key.text_hash").agg(*agg_exprs).where("sites > 1")


def _attribute_to_canonical_sites(
    occurrences: DataFrame, canonical_sites: DataFrame, site_limit: float
) -> DataFrame:
    """Add each duplicated text's ``sites`` count. Below ``site_limit``, set ``site`` to null on non-canonical sites."""
    with_text_hash = occurrences.withColumn("text_hash", F.col("key.text_hash"))
    joined = lookup(
        with_text_hash, canonical_sites, ["text_hash"], spread_by=["key", "place"]
    )
    should_ignore_site = (F.col("sites") < site_limit) & (
        F.col("home") != F.col("site")
    )
    return joined.withColumn(
        "site", F.when(should_ignore_site, None).otherwise(F.col("site"))
    ).drop("text_hash", "home")


def _signatures(doc_lines: DataFrame, min_sites: int) -> DataFrame:
    """Pick each shared line's ``owner`` among its mostly shared documents: most shared bytes first, then lowest id."""
    doc_totals = doc_lines.groupBy(*_DOCUMENT_COLUMNS, "sites").agg(
        F.sum("size").alias("shared")
    )
    is_article = (2 * F.col("shared") > F.col("text_size")) & (
        F.col("shared") >= MIN_ARTICLE_BYTES
    )
    sort_key = F.struct(
        -F.col("shared"), F.isnull("id"), "id", F.col("key").alias("owner"), "shared"
    )
    candidates = (
        doc_totals.where(is_article | (F.col("sites") >= min_sites))
        .groupBy("key")
        .agg(F.min(sort_key).alias("claim"))
    )
    line_owners = (
        doc_lines.join(candidates, "key")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min("claim").alias("claim"))
    )
    return stored(
        line_owners.select(
            *_LINE_KEY_COLUMNS, "claim.owner", F.col("claim.shared").alias("owner_size")
        )
    )


def _assign_families(owned_lines: DataFrame) -> DataFrame:
    """Assign each document a ``family``: itself if it owns enough of its text, else the owner it overlaps most."""
    overlaps = owned_lines.groupBy(*_DOCUMENT_COLUMNS, "owner", "owner_size").agg(
        F.sum("size").alias("common")
    )
    overlap_bytes = F.col("common")
    is_article = (overlap_bytes >= MIN_ARTICLE_BYTES) | (
        2 * overlap_bytes > F.col("owner_size")
    )
    candidates = overlaps.where(
        is_article & (overlap_bytes >= FAMILY_SHARE_THRESHOLD * F.col("text_size"))
    )
    best_match = F.max(F.struct(F.col("owner") == F.col("key"), "common", "owner"))
    return candidates.groupBy("key").agg(best_match["owner"].alias("family"))


def _find_original_lines(
    flagged_lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the lines flagged only because a document was copied, each with the ``key`` of the copy that keeps it.

    Sites are recounted for each line, excluding its owner's family and treating every other family as one site.
    """
    doc_lines = stored(
        flagged_lines.distinct()
        .groupBy(*_DOCUMENT_COLUMNS, "sites", *_LINE_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"))
    )
    line_owners = _signatures(doc_lines, min_sites)
    owned_lines = stored(
        lookup(doc_lines, line_owners, _LINE_KEY_COLUMNS, spread_by=["key"]).where(
            "owner is not null"
        )
    )
    outside_family = owned_lines.join(
        _assign_families(owned_lines), "key", "left"
    ).where("not (family <=> owner)")
    effective_site = F.when(F.isnull("family"), F.col("site")).otherwise(
        F.xxhash64("family")
    )
    occurrences = stored(
        outside_family.select(
            "key",
            F.lit(0).alias("place"),
            effective_site.alias("site"),
            *_LINE_KEY_COLUMNS,
        )
    )
    original_lines = line_owners.join(
        _find_cross_site_lines(occurrences, min_sites, sketch_bits),
        _LINE_KEY_COLUMNS,
        "left_anti",
    )
    return stored(
        original_lines.select(F.col("owner").alias("key"), *_LINE_KEY_COLUMNS)
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    count_as: str | None = None,
    drop_emptied: bool = False,
    keep_originals: bool = False,
    sketch_bits: int = SKETCH_BITS,
    copies_as_one: bool = False,
    min_words: int = 1,
) -> DataFrame:
    """Remove lines that appear on ``min_sites`` or more sites from the documents, preserving all columns.

    Lines are split on ``\\n`` and compared with surrounding whitespace trimmed. Every occurrence is removed, and the
    remaining lines are kept verbatim and in order. ``count_as`` names a column to add or replace with the number of
    lines removed. ``drop_emptied`` drops documents that lose lines and end up with fewer than ``min_words`` words.

    By default, a document copied to that many sites, exactly or with edits, loses its text in every copy. With
    ``keep_originals``, each of its lines is kept once, in the copy with the most shared text; ties are broken by lowest
    id, nulls last. That copy still loses lines that appear in unrelated documents on ``min_sites`` sites or other
    near-duplicate families. Lines that make up most of nearly every document they appear in count as a copied document.

    With ``copies_as_one``, exact duplicates count as a single site, that of the lowest id, so a document loses no lines
    just for being copied. ``keep_originals`` takes precedence for the documents it applies to.

    Null texts, empty texts and blank lines are unchanged. Null sites are not counted, but their documents are still
    cleaned. Duplicate rows do not raise the site count and are all kept, as are rows with a null id. Runtime is linear
    in a text's length and in its number of copies. Other columns may have any name. Empty input returns no rows.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    occurrences = _extract_line_occurrences(docs, site, id_column, text)
    occurrences = attributed = stored(
        occurrences if keep_originals else occurrences.drop("id", "size", "text_size")
    )
    if copies_as_one or keep_originals:
        site_limit = (
            0 if not copies_as_one else min_sites if keep_originals else math.inf
        )
        attributed = _attribute_to_canonical_sites(
            occurrences,
            stored(_find_canonical_sites(docs, site, id_column, text)),
            site_limit,
        )
    cross_site_lines = _find_cross_site_lines(
        attributed, min_sites, sketch_bits
    ).withColumn("is_spread", F.lit(True))
    flagged_lines = lookup(
        attributed if keep_originals else occurrences,
        cross_site_lines,
        _LINE_KEY_COLUMNS,
        ["key", "place"],
    ).where("is_spread")
    if keep_originals:
        flagged_lines = stored(flagged_lines)
        flagged_lines = flagged_lines.join(
            _find_original_lines(flagged_lines, min_sites, sketch_bits),
            ["key", *_LINE_KEY_COLUMNS],
            "left_anti",
        )
    removals = flagged_lines.groupBy("key").agg(F.collect_set("place").alias("places"))

    joined = pack_documents(docs, id_column, text).join(stored(removals), "key", "left")
    row = F.col("row").withField(
        quote_identifier(text),
        _remove_lines(F.col("row")[text].cast("string"), F.col("places")),
    )
    if count_as:
        row = row.withField(
            quote_identifier(count_as),
            F.coalesce(F.array_size("places"), F.lit(0)).cast("bigint"),
        )
    cleaned = joined.withColumn("row", row)
    if drop_emptied:
        has_min_words = F.col("row")[text].rlike(
            rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{min_words}}}"
        )
        cleaned = cleaned.where(F.col("places").isNull() | has_min_words)
    return cleaned.select("row.*")
