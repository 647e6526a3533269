"""Partition sorted sets into tiles of bounded size, so that each candidate pair is compared in exactly one tile.

Two similar sets share a token in their prefixes, the first few tokens of each. Replicating a set for every prefix
token would copy it dozens of times, so each set is instead assigned one *home* bucket: its most frequent prefix
token, which is almost always the same for near-duplicates. A set is a *resident* of its own home. When sets from
different homes share a token, the one from the lower-ordered home probes the higher-ordered home as a *visitor*.
A home too large for one tile is split into a grid of resident blocks and probe columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.llm.corpus import stored
from peneira.llm.prefix_tree import join_tile
from peneira.operators.components import connected_components
from peneira.operators.grouping import sum_where
from peneira.operators.sizes import shuffle_partitions
from peneira.operators.skew import lookup

# Fixed load per set, on top of its tokens. This bounds the number of sets in a tile as well as their bytes.
_LOAD_PER_SET = 256
# Blocks are not made smaller than this just for load balancing.
_MIN_SETS_PER_BLOCK = 48


def _home(is_connected: bool, size: Column, home_id: Column) -> Column:
    """Build a home key, ordered field by field. ``is_connected`` means its residents are known to be connected."""
    return F.struct(
        F.lit(is_connected).alias("settled"), size.alias("crowd"), home_id.alias("name")
    )


def _range_array(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<bigint>")
    )


def _tile_assignment(
    block: Column, column: Column, is_indexed: Column, is_probe: Column
) -> Column:
    """Build a struct of a tile's coordinates within a home and whether the set is indexed in it, probes it, or both."""
    fields = {
        "block": block,
        "column": column,
        "stored": is_indexed,
        "probing": is_probe,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class TiledJoin:
    """Similarity self-join of ``sets``, each with a ``node`` id, full ``size``, ``weight`` and sorted shared ``tokens``."""

    sets: DataFrame
    percent: int
    tile_load: int

    def all_links(self) -> DataFrame:
        """Return (``node``, ``root``) edges connecting similar sets, with ``links`` summing to each node's match count."""
        return self._joined(
            self._seats_for_all_pairs(self._attendance(self._prefixes()))
        )

    def spanning_links(self) -> DataFrame:
        """Return (``node``, ``root``) edges with the same components as ``all_links``, without finding every match.

        An oversized home is first joined only along a chain of overlapping tiles, which connects a large cluster of
        near-duplicates in linear time. That cluster then becomes a ``settled`` home, compared only with outside sets.
        """
        prefixes = self._prefixes()
        memberships = self._attendance(prefixes)
        oversized = memberships.where("crowded")
        if oversized.isEmpty():
            return self._joined(self._seats_for_all_pairs(memberships)).drop("links")

        chain_index = F.pmod(F.xxhash64("node"), F.col("blocks") + F.col("waves"))
        chain_tiles = F.array(
            *(
                _tile_assignment(block, block, F.lit(True), F.lit(True))
                for block in (chain_index, chain_index + 1)
            )
        )
        chain_edges = self._joined(
            oversized.select("node", "home", chain_tiles.alias("seats"))
        ).drop("links")
        components = connected_components(chain_edges).join(
            self.sets.select("node", self._load()), "node"
        )
        component_loads = stored(
            components.groupBy("component").agg(F.sum("load").alias("mass"))
        )
        large_components = lookup(
            components, component_loads, ["component"], spread_by=["node"]
        ).where(2 * F.col("mass") > self.tile_load)
        new_homes = large_components.select(
            "node", _home(True, F.col("mass"), F.col("component")).alias("new_home")
        )
        reassigned = prefixes.join(new_homes, "node", "left").withColumn(
            "home", F.coalesce("new_home", "home")
        )
        assignments = self._seats_for_all_pairs(
            self._attendance(stored(reassigned.drop("new_home")))
        )
        return chain_edges.unionByName(self._joined(assignments).drop("links"))

    @staticmethod
    def _load() -> Column:
        return (F.size("tokens") + _LOAD_PER_SET).alias("load")

    def _prefixes(self) -> DataFrame:
        """Return one row per set and shared prefix token, with the suffix length from that token (``rest``) and the home."""
        prefix_length = (
            F.size("tokens") - F.expr(f"(size * {self.percent} + 99) div 100") + 1
        )
        prefix_tokens = F.posexplode(
            F.slice("tokens", 1, prefix_length.cast("int"))
        ).alias("place", "token")
        postings = self.sets.select(
            "node",
            "size",
            self._load(),
            F.size("tokens").alias("length"),
            prefix_tokens,
        )
        token_counts = stored(
            postings.groupBy("token")
            .agg(F.count("*").alias("crowd"))
            .where("crowd > 1")
        )
        shared_postings = lookup(
            postings, token_counts, ["token"], spread_by=["node"]
        ).where(F.col("crowd").isNotNull())
        home = F.max(_home(False, F.col("crowd"), F.col("token"))).over(
            Window.partitionBy("node")
        )
        suffix_length = (F.col("length") - F.col("place")).cast("bigint")
        return stored(
            shared_postings.select(
                "node",
                "size",
                "load",
                "token",
                suffix_length.alias("rest"),
                home.alias("home"),
            )
        )

    def _attendance(self, prefixes: DataFrame) -> DataFrame:
        """Return one row per set and home it belongs to or probes, with that home's grid size (``blocks``, ``waves``)."""
        home_bounds = prefixes.groupBy("token", F.col("home").alias("host"))
        home_bounds = stored(
            home_bounds.agg(
                F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
            )
        )
        # Positional filter: if this is the first token a pair shares, their overlap is at most the shorter suffix.
        max_overlap = F.least("rest", "most_rest")
        may_match = 100 * max_overlap >= self.percent * (
            F.col("size") + F.col("least_size") - max_overlap
        )
        cross_home_probes = (
            lookup(prefixes, home_bounds, ["token"], spread_by=["node"])
            .where("host > home")
            .where(may_match)
        )
        visitors = cross_home_probes.select(
            "node", "load", F.col("host").alias("home"), F.lit(False).alias("resides")
        )
        residents = prefixes.select(
            "node", "load", "home", F.lit(True).alias("resides")
        )
        memberships = stored(residents.unionByName(visitors).distinct())
        return lookup(
            memberships, self._grids(memberships), ["home"], spread_by=["node"]
        ).where("blocks is not null")

    def _grids(self, memberships: DataFrame) -> DataFrame:
        """Size the grid of each home with at least two sets, so that tiles fit in memory and the work is balanced."""
        is_resident = F.col("resides")
        tile_fraction = F.least("load", F.lit(self.tile_load)) / self.tile_load
        home_stats = memberships.groupBy("home").agg(
            F.count_if(is_resident).alias("residents"),
            F.count_if(~is_resident).alias("visitors"),
            sum_where(is_resident, tile_fraction).alias("resident_tiles"),
            sum_where(~is_resident, tile_fraction).alias("visitor_tiles"),
        )
        home_stats = stored(home_stats.where("residents + visitors > 1"))
        total_pairs = (
            home_stats.agg(
                F.expr("sum(residents * (residents / 2 + visitors))")
            ).first()[0]
            or 0
        )
        sets_per_block = max(
            _MIN_SETS_PER_BLOCK,
            math.sqrt(total_pairs / shuffle_partitions(memberships.sparkSession)),
        )
        return home_stats.select(
            "home",
            F.ceil(
                F.greatest("resident_tiles", F.col("residents") / sets_per_block)
            ).alias("blocks"),
            F.ceil(
                F.greatest("visitor_tiles", F.col("visitors") / sets_per_block)
            ).alias("waves"),
            (F.col("resident_tiles") > 1).alias("crowded"),
        )

    @staticmethod
    def _seats_for_all_pairs(memberships: DataFrame) -> DataFrame:
        """Assign sets to tiles. Tile (b, c) indexes block b; block c probes it if c >= b, as do visitors in the last columns."""
        n_blocks = F.col("blocks")
        n_visitor_blocks = F.col("waves")
        needs_self_join = ~F.col("home.settled")
        n_columns = F.greatest(n_blocks, n_visitor_blocks)
        zero = F.lit(0).cast("bigint")
        true_lit = F.lit(True)
        false_lit = F.lit(False)
        node_block = F.pmod(F.xxhash64("node"), n_blocks)

        first_column = F.least(
            F.when(needs_self_join, node_block), n_columns - n_visitor_blocks
        )
        index_tiles = F.transform(
            _range_array(first_column, n_columns),
            lambda column: _tile_assignment(
                node_block, column, true_lit, (column == node_block) & needs_self_join
            ),
        )
        probe_tiles = F.transform(
            _range_array(zero, F.when(needs_self_join, node_block)),
            lambda block: _tile_assignment(block, node_block, false_lit, true_lit),
        )
        visitor_column = (
            n_columns
            - 1
            - F.pmod(F.xxhash64("node"), F.greatest(n_visitor_blocks, F.lit(1)))
        )
        visitor_tiles = F.transform(
            _range_array(zero, n_blocks),
            lambda block: _tile_assignment(block, visitor_column, false_lit, true_lit),
        )
        assignments = F.when(
            F.col("resides"), F.concat(index_tiles, probe_tiles)
        ).otherwise(visitor_tiles)
        return memberships.select("node", "home", assignments.alias("seats"))

    def _joined(self, assignments: DataFrame) -> DataFrame:
        percent = self.percent

        def process_tile(tile: pa.Table) -> pa.Table:
            return join_tile(tile, percent)

        tiled_sets = assignments.join(self.sets, "node").select(
            "home.*", F.inline("seats"), *self.sets.columns
        )
        tiles = tiled_sets.groupBy("name", "settled", "block", "column")
        return stored(
            tiles.applyInArrow(process_tile, "node bigint, root bigint, links bigint")
        )
