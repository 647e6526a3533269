"""Filter pages by URL against a blocklist and a rule set of any size.

Each entry is keyed by a canonical blocklist URL or by a rule's host and path. A blocked Bloom filter prunes nearly all
page keys map-side, and an exact hash join of the remaining keys with the entries removes the false positives. Keys are
deduplicated before that join.

Rules are matched only against a URL's scope: its host suffix and path prefix, truncated to the maximum label count and
path length of any rule. Matching runs once per distinct scope, so a skewed host that accounts for half of the crawl
contributes only a few rows, regardless of its page count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    as_text,
    column,
    collection_literal,
    quote_identifier,
)
from peneira.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from peneira.llm.corpus import stored, text_or_empty
from peneira.llm.urls import canonical_url, url_host, url_path
from peneira.operators.columns import evaluate_once, union_by_name
from peneira.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# This character never appears in a host or path, so it distinguishes blocklist keys from rule keys.
_BLOCKLIST_MARKER = "#"
_SCOPE_COLUMNS = ["host_end", "path_start"]


def _build_blocklist_entries(blocklist_df: DataFrame) -> DataFrame:
    keys_df = blocklist_df.select(
        evaluate_once(
            F.concat(F.lit(_BLOCKLIST_MARKER), canonical_url("url")).alias("key")
        )
    )
    return keys_df.dropna().withColumn("verdict", F.lit(BLOCK))


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    path = F.coalesce(as_text("path"), F.lit(""))
    rule_url = F.concat(F.lit("://"), as_text("host"), path)
    is_valid = (
        column("verdict").isin(ALLOW, BLOCK)
        & (url_host(rule_url) != "")
        & (url_path(rule_url) == path)
    )
    validation_error = F.raise_error(
        F.concat(
            F.lit("this is no URL rule: "),
            F.to_json(F.struct("verdict", "host", "path")),
        )
    )
    return rules.select(
        F.when(is_valid, F.concat(url_host(rule_url), path))
        .otherwise(validation_error)
        .alias("key"),
        "verdict",
        F.size(F.split(url_host(rule_url), r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


@dataclass(frozen=True)
class UrlFilter:
    """The materialized ``entries``, their Bloom filter, and the rules' distinct host label counts and path lengths."""

    entries: DataFrame
    bloom: BlockedBloomFilter
    label_counts: Sequence[int]
    path_lengths: Sequence[int]

    @classmethod
    def of(
        cls, blocklist_df: DataFrame, rules: DataFrame, max_blocks: int = MAX_BLOCKS
    ) -> UrlFilter:
        """Build a filter from a blocklist with a ``url`` column and rules in ``RULE_SCHEMA``; either may be empty.

        Blocklist URLs without a host are ignored, and entries are deduplicated. If a rule has conflicting verdicts,
        block takes precedence. A null or empty path matches the entire host. A rule raises an error if it has no
        host, an unknown verdict, or a path that does not start with a slash.
        """
        aggregations = (
            F.max(name).alias(name) for name in ("verdict", "n_labels", "path_length")
        )
        entries_df = stored(
            union_by_name(
                _build_rule_entries(rules), _build_blocklist_entries(blocklist_df)
            )
            .groupBy("key")
            .agg(*aggregations)
        )
        rule_sizes = entries_df.agg(
            F.collect_set("n_labels"), F.collect_set("path_length")
        ).first()
        return cls(
            entries_df,
            BlockedBloomFilter.of(entries_df, max_blocks),
            *map(sorted, rule_sizes),
        )

    def judge(
        self, pages_df: DataFrame, url_column: str = "url", id_column: str = "page_id"
    ) -> DataFrame:
        """Return the pages with the ``host``, ``path``, ``rule`` and ``verdict`` columns added or replaced.

        A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
        rule applies, with ties going to the one with more host labels. If no rule matches, ``rule`` is null and the
        page is blocked if its canonical URL is on the blocklist. A null or empty URL has an empty host and path, and
        is allowed. URLs are never truncated. Duplicate rows and null ids are preserved; empty input returns no rows.
        """
        rows_df = pages_df.select(
            F.struct("*").alias("row"),
            text_or_empty(url_column).alias("url"),
            column(id_column).alias("id"),
        )
        new_columns = {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": F.col("rule"),
            "verdict": F.col("verdict"),
        }
        row = F.col("row")
        for name, value in new_columns.items():
            row = row.withField(quote_identifier(name), value)
        return self._decided(rows_df).select(row.alias("row")).select("row.*")

    def allowed(
        self, pages_df: DataFrame, url_column: str = "url", id_column: str = "page_id"
    ) -> DataFrame:
        """Return the pages that ``judge`` allows, with only their original columns. Very few of them are shuffled."""
        rows_df = pages_df.select(
            F.struct("*").alias("row"),
            text_or_empty(url_column).alias("key"),
            column(id_column).alias("id"),
        )
        verdicts_df = self._decided(rows_df.selectExpr("key as url", "id"))
        blocked_df = stored(
            verdicts_df.where(F.col("verdict") == BLOCK)
            .selectExpr("url as key", "verdict")
            .distinct()
        )
        candidates_df, unmatched_df = BlockedBloomFilter.of(blocked_df).split(rows_df)
        false_positives_df = lookup(
            candidates_df, blocked_df, ["key"], spread_by=["id"]
        ).where(F.isnull("verdict"))
        return (
            unmatched_df.select("row")
            .union(false_positives_df.select("row"))
            .select("row.*")
        )

    def _decided(self, df: DataFrame) -> DataFrame:
        """Add the matching ``rule`` and the ``verdict`` for each row's ``url``."""
        host_suffix = F.substring_index(
            url_host("url"), ".", -max(self.label_counts, default=0)
        )
        path_prefix = F.left(url_path("url"), F.lit(max(self.path_lengths, default=0)))
        scoped_df = df.withColumns(
            dict(zip(_SCOPE_COLUMNS, (host_suffix, path_prefix)))
        )
        key = F.concat(F.lit(_BLOCKLIST_MARKER), canonical_url("url")).alias("key")
        candidates_df, unmatched_df = self.bloom.split(
            scoped_df.select("*", evaluate_once(key))
        )
        blocklisted_df = self._confirmed(candidates_df).selectExpr(
            "key", "verdict as listed_verdict"
        )
        flagged_df = union_by_name(
            unmatched_df,
            lookup(candidates_df, blocklisted_df, ["key"], spread_by=["url", "id"]),
        )
        with_rules_df = lookup(
            flagged_df,
            self._rulings(scoped_df),
            _SCOPE_COLUMNS,
            spread_by=["url", "id"],
            like=scoped_df,
        )
        return with_rules_df.withColumn(
            "verdict", F.coalesce("verdict", "listed_verdict", F.lit(ALLOW))
        )

    def _confirmed(self, candidates_df: DataFrame) -> DataFrame:
        """Return the entries that exactly match a candidate key, removing Bloom filter false positives."""
        return stored(
            self.entries.join(
                candidates_df.select("key").distinct().hint("shuffle_hash"), "key"
            )
        )

    def _rulings(self, scoped_df: DataFrame) -> DataFrame:
        """Return the longest matching ``rule`` and its ``verdict`` for each distinct scope that has a match."""
        counts = F.filter(
            collection_literal(self.label_counts, "array<int>"),
            lambda n: n <= F.size(F.split("host_end", r"\.")),
        )
        lengths = F.filter(
            collection_literal(self.path_lengths, "array<int>"),
            lambda n: n <= F.length("path_start"),
        )
        distinct_scopes_df = scoped_df.select(_SCOPE_COLUMNS).distinct()
        exploded_df = distinct_scopes_df.withColumn(
            "n_labels", F.explode(counts)
        ).withColumn("path_length", F.explode(lengths))
        key = F.expr(
            "substring_index(host_end, '.', -n_labels) || left(path_start, path_length)"
        )
        candidates_df = stored(
            self.bloom.split(exploded_df.select(*_SCOPE_COLUMNS, key.alias("key")))[0]
        )
        matches_df = lookup(
            candidates_df,
            self._confirmed(candidates_df),
            ["key"],
            spread_by=_SCOPE_COLUMNS,
        ).dropna(subset="verdict")
        best_match = F.max(
            F.struct(F.length("key"), "n_labels", F.col("key").alias("rule"), "verdict")
        ).alias("best")
        return stored(
            matches_df.groupBy(_SCOPE_COLUMNS)
            .agg(best_match)
            .select(*_SCOPE_COLUMNS, "best.rule", "best.verdict")
        )
