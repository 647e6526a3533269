"""Audit the built-in course rules and suggest new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.cleaners import preprocess_course_name, normalize_course
from peneira.functions.expressions import let
from peneira.functions.missing import NOT_INFORMED
from peneira.functions.rules import (
    Replacements,
    Rule,
    apply_rule,
    rule_array,
    trace_rules,
)
from peneira.functions.vocabulary import COURSE_RULES
from peneira.operators.columns import cleaned, create_small_dataframe, with_column_once
from peneira.operators.grouping import count_rows, sum_where
from peneira.operators.similarity import fuzzy_join
from peneira.plans.cleaning.dictionaries import course_counts
from peneira.records.applicants import get_valid_applicants
from peneira.sources.raw_tables import read_exports
from peneira.workspace import materialize

STABILITY_PASSES = 5
# Typo thresholds: minimum length of both words, maximum edit distance, and minimum suggestion-to-typo frequency ratio.
TYPO_MIN_LENGTH = 5
TYPO_MAX_DISTANCE = 2
TYPO_MIN_RATIO = 10


def rule_usage(
    counts: DataFrame, replacements: Replacements = COURSE_RULES
) -> DataFrame:
    """Count the rows and distinct values of ``course_counts`` each rule changes, and hits caused by earlier rules."""
    rules = [Rule.term(term, replacement) for term, replacement in replacements]
    grouped = counts.where("raw_value is not null").groupBy(
        preprocess_course_name("raw_value").alias("start")
    )
    rule_hits = grouped.agg(F.sum("n_rows").alias("weight")).select(
        "start",
        "weight",
        F.explode(trace_rules("start", rules)["fired"]).alias("rule_no"),
    )
    is_cascaded = apply_rule(
        "start", F.element_at(rule_array(rules), F.col("rule_no"))
    ) == F.col("start")
    usage = rule_hits.groupBy("rule_no").agg(
        F.sum("weight").alias("n_rows"),
        F.count("*").alias("n_values"),
        sum_where(is_cascaded, "weight").alias("n_cascaded"),
    )
    rule_keys = [
        {"rule_no": rule_no, "rule_key": term}
        for rule_no, (term, _) in enumerate(replacements, start=1)
    ]
    all_rules = create_small_dataframe(
        counts.sparkSession, rule_keys, "rule_no int, rule_key string"
    )
    return all_rules.join(usage, "rule_no", "left").fillna(0)


def course_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each course rule fires, to find unused rules and rules that depend on other rules' output."""
    return rule_usage(course_counts(read_exports(spark, data_dir)))


def _clean_until_stable(text: Column, passes: int) -> Column:
    """Normalize until convergence, at most ``passes`` times, and return a struct of ``text`` and ``n_changes``."""

    def apply_pass(state: Column, pass_index: Column) -> Column:
        def update_state(result: Column) -> Column:
            n_changes = state["n_changes"] + (result != state["text"]).cast("int")
            return F.struct(result.alias("text"), n_changes.alias("n_changes"))

        return F.when(
            state["n_changes"] == pass_index,
            let(normalize_course(state["text"]), update_state),
        ).otherwise(state)

    initial_state = F.struct(text.alias("text"), F.lit(0).alias("n_changes"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(passes - 1)), initial_state, apply_pass
    )


def rule_stability(counts: DataFrame, passes: int = STABILITY_PASSES) -> DataFrame:
    """Check whether repeated normalization converges for each cleaned name in ``course_counts``."""
    normalized = cleaned("raw_value", normalize_course, alias="cleaned")
    name_counts = counts.groupBy(normalized).agg(F.sum("n_rows").alias("n_rows"))
    return with_column_once(
        name_counts, "result", _clean_until_stable(F.col("cleaned"), passes)
    ).select(
        "cleaned",
        "n_rows",
        "result.n_changes",
        F.col("result.text").alias("final_text"),
        (F.col("result.n_changes") < passes).alias("settled"),
    )


def course_rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the course rules for idempotence by reporting which cleaned names change when cleaned again."""
    return rule_stability(course_counts(read_exports(spark, data_dir)))


def find_likely_typos(df: DataFrame, text_column: str) -> DataFrame:
    """Match each rare word in a text column to the closest much more frequent word, if there is one."""
    tokens = df.select(
        F.explode(
            F.regexp_extract_all(F.lower(text_column), F.lit(r"\p{L}+"), 0)
        ).alias("word")
    )
    word_counts = materialize(
        count_rows(tokens.where(F.length("word") >= TYPO_MIN_LENGTH), ["word"], "n")
    )
    similar_pairs = fuzzy_join(
        word_counts,
        word_counts.where(F.col("n") >= TYPO_MIN_RATIO),
        "word",
        TYPO_MAX_DISTANCE,
    )
    candidates = similar_pairs.where(
        F.col("right.n") >= F.col("left.n") * TYPO_MIN_RATIO
    )
    best_match = F.min_by(
        F.struct("right", "distance"),
        F.struct("distance", -F.col("right.n"), "right.word"),
    )
    suggestions = candidates.groupBy("left").agg(best_match.alias("best"))
    return suggestions.selectExpr(
        "left.word",
        "best.right.word as suggestion",
        "best.distance",
        "left.n as n_word",
        "best.right.n as n_suggestion",
    )


def suggest_course_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest typo rules by fuzzy matching rare words in cleaned course names against frequent ones."""
    courses = get_valid_applicants(*read_exports(spark, data_dir), ["cursoFormacao"])
    return find_likely_typos(
        courses.select(F.nullif("cursoFormacao", F.lit(NOT_INFORMED)).alias("course")),
        "course",
    )
