"""Find each student's exact best-scoring applicant by branch and bound, without comparing every candidate pair.

The score is a weighted sum of match features. A *search* pairs a student with a block of applicants and an upper
``bound`` on their scores. It is pruned when that bound is below the match threshold or cannot beat the student's
best match so far. Otherwise, a block that fits in one tile is scored directly in the join, so no pairs are shuffled.
Larger blocks are split one field at a time into sub-blocks: exact matches, near matches, missing values and the
rest. Each sub-block has a tighter bound, and the large "rest" sub-block has the lowest. Candidates are never capped:
anything that cannot be pruned is compared exhaustively in a tiled join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column, let
from peneira.operators.columns import union_by_name
from peneira.operators.sizes import shuffle_partitions
from peneira.operators.skew import lookup
from peneira.workspace import materialize

# An applicant is a candidate match for a student if they share at least one of these keys.
BLOCKING_KEYS = (
    ("email",),
    ("name",),
    ("birthday", "first_name"),
    ("birthday", "last_name"),
    ("birthday", "mailbox"),
    ("birthday", "name"),
    ("first_name", "mailbox"),
    ("city", "first_name", "last_name"),
    ("birthday", "name", "city", "mailbox"),
)
# Fields used for scoring, in block-splitting order. The last two are compared by edit distance.
MATCH_FIELDS = ("birthday", "mailbox", "first_name", "name", "city")
FUZZY_MATCH_FIELDS = MATCH_FIELDS[-2:]
MATCH_FEATURES = (*MATCH_FIELDS, "exclusivity")
# Strings at or beyond this edit distance get the minimum similarity.
UNRELATED_DISTANCE = 8

# The next three settings only affect how work is partitioned. Blocks up to this size are not split further.
BLOCK_SIZE = 16
# Unsplittable blocks are distributed across tasks in tiles of about this many students by this many applicants.
TILE_SIZE = 256
# Prefix length used for splitting. Strings that differ only after the prefix stay in the same sub-block.
SPLITTING_LENGTH = 24

_HOT_BLOCK_SAMPLE_MODULUS = 16
_IMPLIED_FIELDS = {"email": "mailbox", "name": "first_name"}
_SEARCH_COLUMNS = ("IdEstudante", "student", "block", "shared", "bound")


def _extract_match_fields(profile_col: str) -> dict[str, Column]:
    person = column(profile_col)
    return {
        **{
            name: person[name].cast("string")
            for name in ("name", "birthday", "city", "email")
        },
        "first_name": F.substring_index(person["name"], " ", 1),
        "last_name": F.substring_index(person["name"], " ", -1),
        "mailbox": F.substring_index(person["email"], "@", 1),
    }


def build_blocking_keys(profile_col: str) -> Column:
    """Return a ``block`` hash and ``shared`` field bitmask for each of the ``BLOCKING_KEYS`` with no null fields."""
    fields = _extract_match_fields(profile_col)

    def build_key(names: tuple[str, ...]) -> Column:
        key_text = F.concat(
            F.lit("+".join(names)),
            *(F.concat(F.lit("|"), fields[name]) for name in names),
        )
        shared_fields = {*names, *map(_IMPLIED_FIELDS.get, names)}
        shared_mask = F.lit(
            sum(
                1 << bit
                for bit, field in enumerate(MATCH_FIELDS)
                if field in shared_fields
            )
        )
        return F.when(
            key_text.isNotNull(),
            F.struct(F.xxhash64(key_text).alias("block"), shared_mask.alias("shared")),
        )

    return F.array_compact(F.array(*map(build_key, BLOCKING_KEYS)))


def _distance_to_similarity(distance: Column | int) -> Column | float:
    return 1 - 2 * distance / UNRELATED_DISTANCE


def with_evidence(pairs: DataFrame) -> DataFrame:
    """Add ``MATCH_FEATURES`` comparing ``student`` and ``applicant``: -1 (mismatch) to 1 (match), or 0 if missing.

    ``exclusivity`` is 1 if the pair shares a blocking key that no other applicant has.
    """
    student_fields = _extract_match_fields("student")
    applicant_fields = _extract_match_fields("applicant")

    def compare_field(field: str) -> Column:
        if field not in FUZZY_MATCH_FIELDS:
            return (student_fields[field] == applicant_fields[field]).cast(
                "double"
            ) * 2 - 1
        distance = F.levenshtein(
            student_fields[field], applicant_fields[field], UNRELATED_DISTANCE
        )
        return F.when(distance < 0, -1.0).otherwise(_distance_to_similarity(distance))

    exclusivity = F.arrays_overlap("student.blocks", "applicant.own_blocks").cast(
        "double"
    )
    similarities = {
        field: F.coalesce(compare_field(field), F.lit(0.0)) for field in MATCH_FIELDS
    }
    return pairs.withColumns({**similarities, "exclusivity": exclusivity})


def materialize_match_features(pairs: DataFrame) -> DataFrame:
    """Materialize the pairs, replacing the two profile columns with ``MATCH_FEATURES``."""
    return materialize(with_evidence(pairs).drop("student", "applicant"))


def lookup_by_block(df: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Run ``lookup`` by block for all rows, detecting hot blocks from a sample to reduce shuffle."""
    sample = df.where(F.pmod(F.xxhash64(id_col), _HOT_BLOCK_SAMPLE_MODULUS) == 0)
    return lookup(df, table, ["block"], spread_by=[id_col], like=sample)


def filter_to_searched_blocks(searches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members whose block appears in ``searches``."""
    searched_blocks = searches.select(
        "block", F.lit(True).alias("is_wanted")
    ).distinct()
    return (
        lookup_by_block(members, searched_blocks, "profile_id")
        .where("is_wanted")
        .drop("is_wanted")
    )


def _join_block_members(searches: DataFrame, members: DataFrame) -> DataFrame:
    """Join each search to every member of its block. Block sizes must be bounded."""
    return lookup(
        searches,
        filter_to_searched_blocks(searches, members),
        ["block"],
        spread_by=["IdEstudante"],
    )


def _sub_block_keys(value: Column, field: str) -> dict[str, Column]:
    """Return the sub-block keys for exact matches of ``value`` and, for fuzzy fields, values one edit away."""

    def build_deletion_keys(text: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.least(F.length(text), F.lit(SPLITTING_LENGTH)) + 1
        )
        variants = F.transform(
            positions,
            lambda pos: F.left(
                F.overlay(text, F.lit(""), pos, 1), F.lit(SPLITTING_LENGTH)
            ),
        )
        return F.array_distinct(
            F.transform(variants, lambda variant: F.concat(F.lit("~"), variant))
        )

    exact_keys = {"equal": F.array(F.concat(F.lit("="), value))}
    return (
        exact_keys | {"near": let(value, build_deletion_keys)}
        if field in FUZZY_MATCH_FIELDS
        else exact_keys
    )


def _assign_sub_blocks(members: DataFrame, field: str) -> DataFrame:
    """Assign members to sub-blocks by ``field``.

    Every member is also added to "rest". This is safe because their own sub-block carries the bound they need.
    """
    value = _extract_match_fields("applicant")[field]
    keys = F.when(value.isNull(), F.array(F.lit("unknown"))).otherwise(
        F.concat(*_sub_block_keys(value, field).values())
    )
    exploded = members.withColumn("part", F.explode(F.array_append(keys, "rest")))
    return exploded.withColumn("block", F.xxhash64("block", "part")).drop("part")


def _join_block_members_tiled(searches: DataFrame, members: DataFrame) -> DataFrame:
    """Join each search to every member of its block in tiles. ``searches`` must have an ``n_members`` column."""
    grid_aggs = F.ceil(F.count("*") / TILE_SIZE).alias("height"), F.ceil(
        F.max("n_members") / TILE_SIZE
    ).alias("width")
    grid_sizes = materialize(searches.groupBy("block").agg(*grid_aggs))

    def assign_tiles(
        df: DataFrame,
        id_col: str,
        hash_axis: tuple[str, str],
        replica_axis: tuple[str, str],
    ) -> DataFrame:
        with_grid = lookup(df, grid_sizes, ["block"], [id_col]).dropna(subset="width")
        replicated = with_grid.withColumn(
            replica_axis[0],
            F.explode(F.sequence(F.lit(0), column(replica_axis[1]) - 1)),
        )
        tiled = replicated.withColumn(
            hash_axis[0], F.pmod(F.xxhash64(id_col), hash_axis[1])
        ).drop("height", "width")
        return tiled.repartition(shuffle_partitions(df.sparkSession), "block", "x", "y")

    tiled_searches = assign_tiles(
        searches, "IdEstudante", ("y", "height"), ("x", "width")
    )
    return tiled_searches.join(
        assign_tiles(members, "profile_id", ("x", "width"), ("y", "height")).hint(
            "merge"
        ),
        ["block", "x", "y"],
    )


@dataclass(frozen=True)
class LinearLinkScorer:
    """A linear scorer that accepts matches scoring at least 0. Integer ``weights`` keep scores and bounds exact."""

    intercept: int
    weights: Mapping[str, int]

    def best_matches(
        self, searches: DataFrame, members: DataFrame, initial_pairs: DataFrame
    ) -> DataFrame:
        """Return each student's ``best`` accepted match as ``(score, person_no)``. Ties go to the higher ``person_no``.

        ``initial_pairs`` must already have match features. ``searches`` holds the students' blocks not fully covered
        by those pairs, with ``n_members`` and ``is_exclusive``. ``members`` holds the applicants in those blocks.
        """
        best = self._improved(None, initial_pairs)
        searches = self._promising(
            searches.withColumn("bound", self._first_bound()), best
        )
        # Splitting replicates a row for each character of a name, which costs more than comparing a single tile.
        if not (
            single_tile_searches := searches.where(f"n_members <= {TILE_SIZE}")
        ).isEmpty():
            best = self._improved(
                best, with_evidence(_join_block_members(single_tile_searches, members))
            )
            searches = self._promising(searches.where(f"n_members > {TILE_SIZE}"), best)
        for field in MATCH_FIELDS:
            if searches.isEmpty():
                return best
            sub_searches = self._promising(self._split(searches, field), best)
            members = _assign_sub_blocks(
                filter_to_searched_blocks(searches, members), field
            )
            members = materialize(filter_to_searched_blocks(sub_searches, members))
            block_aggs = F.count("*").alias("n_members"), F.max(
                F.struct("person_no", "applicant")
            ).alias("greatest")
            with_stats = lookup(
                sub_searches,
                materialize(members.groupBy("block").agg(*block_aggs)),
                ["block"],
                ["IdEstudante"],
            )
            with_stats = materialize(with_stats.dropna(subset="n_members"))

            # Score each large block's tie-break winner now. If all members score the same, this ends the search.
            small_searches = with_stats.where(f"n_members <= {BLOCK_SIZE}")
            large_searches = with_stats.where(f"n_members > {BLOCK_SIZE}")
            candidates = union_by_name(
                _join_block_members(small_searches, members),
                large_searches.select("*", "greatest.*"),
            )
            pairs = candidates.select(
                "IdEstudante", "student", "person_no", "applicant"
            ).distinct()
            best = self._improved(best, with_evidence(pairs))
            searches = self._promising(large_searches, best)
        return (
            best
            if searches.isEmpty()
            else self._improved(
                best, with_evidence(_join_block_members_tiled(searches, members))
            )
        )

    def _most(self, feature: str, lowest: float = -1.0, highest: float = 1.0) -> float:
        """Return a feature's maximum score contribution over a value range, for a weight of either sign."""
        return max(self.weights[feature] * lowest, self.weights[feature] * highest)

    @staticmethod
    def _is_open(field: str) -> Column:
        """Return whether the similarity on ``field`` can vary among the members of a search's block."""
        return _extract_match_fields("student")[field].isNotNull() & (
            F.getbit("shared", F.lit(MATCH_FIELDS.index(field))) == 0
        )

    def _first_bound(self) -> Column:
        # A pair with an exclusive key is covered by the bound of that key's block, so other blocks can omit the term.
        bound = self.intercept + column("is_exclusive").cast("double") * self._most(
            "exclusivity", lowest=0
        )
        for field in MATCH_FIELDS:
            fixed_score = (
                _extract_match_fields("student")[field].isNotNull().cast("double")
                * self.weights[field]
            )
            bound += F.when(self._is_open(field), self._most(field)).otherwise(
                fixed_score
            )
        return bound

    def _split(self, searches: DataFrame, field: str) -> DataFrame:
        keys_by_level = _sub_block_keys(
            _extract_match_fields("student")[field], field
        ) | {level: F.array(F.lit(level)) for level in ("unknown", "rest")}
        similarity_ranges = {
            "equal": (1, 1),
            "near": (_distance_to_similarity(1), _distance_to_similarity(1)),
            "unknown": (0, 0),
            "rest": (
                -1,
                _distance_to_similarity(2) if field in FUZZY_MATCH_FIELDS else -1,
            ),
        }

        def build_level(level: str, loss: float) -> Column:
            return F.struct(
                keys_by_level[level].alias("labels"), F.lit(float(loss)).alias("loss")
            )

        levels = F.array(
            *(
                build_level(
                    level,
                    self._most(field) - self._most(field, *similarity_ranges[level]),
                )
                for level in keys_by_level
            )
        )
        applicable_levels = F.when(self._is_open(field), levels).otherwise(
            F.array(build_level("rest", 0))
        )
        with_levels = searches.select(
            *_SEARCH_COLUMNS, F.inline(applicable_levels)
        ).withColumn("bound", F.expr("bound - loss"))
        exploded = with_levels.where("bound >= 0").withColumn(
            "part", F.explode("labels")
        )
        return exploded.withColumn("block", F.xxhash64("block", "part")).select(
            *_SEARCH_COLUMNS
        )

    @staticmethod
    def _promising(searches: DataFrame, best: DataFrame) -> DataFrame:
        wins_tie = (
            "greatest.person_no > best.person_no"
            if "greatest" in searches.columns
            else "true"
        )
        can_improve = (
            f"best is null or bound > best.score or bound = best.score and {wins_tie}"
        )
        return materialize(
            searches.where("bound >= 0")
            .join(best, "IdEstudante", "left")
            .where(can_improve)
            .drop("best")
        )

    def _improved(self, best: DataFrame | None, pair_features: DataFrame) -> DataFrame:
        score = sum(
            (column(name) * self.weights[name] for name in MATCH_FEATURES),
            F.lit(self.intercept),
        ).alias("score")
        matches = pair_features.select(
            "IdEstudante", F.struct(score, "person_no").alias("best")
        ).where("best.score >= 0")
        candidates = matches if best is None else matches.union(best)
        return materialize(
            candidates.groupBy("IdEstudante").agg(F.max("best").alias("best"))
        )
