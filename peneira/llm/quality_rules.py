"""Quality rules with cutoffs calibrated to bound the false rejection rate. Uses only built-in Spark functions.

Implements "Learn then Test" (Angelopoulos, Bates, Candes, Jordan and Lei, 2021) per stratum:

1. Use a third of the labelled texts to propose, for each rule, the cutoff that best separates bad texts from good.
2. Use the remaining good texts as the holdout set. Relax the proposed cutoffs by a shared slack and run exact
   binomial tests from loosest to strictest, under the null hypothesis that they reject too many good texts.
3. Select the strictest cutoffs that pass. Fixed-sequence testing needs no correction within a stratum,
   and a Bonferroni correction splits the significance level across strata.

All computation uses histograms of at most 101 levels, so the cost per task is independent of stratum size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.llm.corpus import null_safe_group_key, pack_documents, row_key, stored
from peneira.llm.key_filter import split_by_keys
from peneira.llm.quality_signals import fails_base_rules, rule_levels, text_counts
from peneira.operators.skew import lookup

# A proposed cutoff must reject at least this many bad texts for each good text it rejects.
_BAD_TEXTS_PER_GOOD = 10
_TERMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class RiskBound:
    """An upper bound on the ``false_rejection`` rate of good texts, holding jointly for all strata at ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF at ``successes``, summing the terms in log space."""

    def make_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        return make_state(
            log_term,
            F.greatest(log_term, acc["total"])
            + F.log1p(F.exp(-F.abs(log_term - acc["total"]))),
        )

    def add_chunk(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + (_TERMS_PER_CHUNK - 1), successes)),
            acc,
            add_term,
        )

    log_p0 = trials * math.log1p(-probability)
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), successes, F.lit(_TERMS_PER_CHUNK)
    )
    return F.exp(
        F.when(
            successes > 0,
            F.aggregate(chunk_starts, make_state(log_p0, log_p0), add_chunk)["total"],
        ).otherwise(log_p0)
    )


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Per stratum, map each rule with positive gain to its best cutoff, midway between adjacent observed levels."""
    levels = examples.select(
        "stratum", "is_good", F.explode(rule_levels()).alias("rule", "level")
    )
    rejection_gain = F.sum(F.when(F.col("is_good"), -_BAD_TEXTS_PER_GOOD).otherwise(1))
    histogram = levels.groupBy("stratum", "rule", "level").agg(
        rejection_gain.alias("worth")
    )
    higher_levels = (
        Window.partitionBy("stratum", "rule")
        .orderBy(F.desc("level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    midpoint = F.shiftright(F.col("level") + F.min("level").over(higher_levels), 1)
    candidates = histogram.select(
        "stratum",
        "rule",
        F.sum("worth").over(higher_levels).alias("gain"),
        midpoint.alias("cutoff"),
    )
    best = (
        candidates.where("gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct("gain", "cutoff")).alias("best"))
    )
    cutoffs_by_rule = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("rule", "best.cutoff")))
    )
    return best.groupBy("stratum").agg(cutoffs_by_rule.alias("cutoffs"))


def _excess_over_cutoffs() -> Column:
    """Map each rule to the text's level minus its stratum's cutoff, or to null if the rule has no cutoff."""
    return F.map_zip_with(
        rule_levels(), "cutoffs", lambda rule, level, cutoff: level - cutoff
    )


def _certify_cutoffs(
    proposals: DataFrame, holdout: DataFrame, risk: RiskBound
) -> DataFrame:
    """Relax each stratum's cutoffs by the smallest slack that passes the holdout test; omit strata where none does."""
    holdout_with_cutoffs = lookup(
        holdout, proposals, ["stratum"], spread_by=["text_hash"]
    ).where(F.col("cutoffs").isNotNull())
    required_slack = F.greatest(
        F.array_max(F.map_values(_excess_over_cutoffs())), F.lit(0)
    )
    histogram = holdout_with_cutoffs.groupBy(
        "stratum", required_slack.alias("slack")
    ).count()

    stratum_window = Window.partitionBy("stratum")
    loose_to_strict = stratum_window.orderBy(F.desc("slack"))
    n_rejected = F.coalesce(
        F.sum("count").over(loose_to_strict.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    tests = histogram.withColumns(
        {"n_holdout": F.sum("count").over(stratum_window), "n_rejected": n_rejected}
    )
    tests = tests.withColumn(
        "p_value",
        binomial_cdf(F.col("n_rejected"), F.col("n_holdout"), risk.false_rejection),
    )
    alpha = (1 - risk.confidence) / max(1, proposals.count())
    passed = tests.withColumn("worst", F.max("p_value").over(loose_to_strict)).where(
        F.col("worst") <= alpha
    )

    test_result = F.struct("slack", "n_holdout", "n_rejected", "p_value")
    strictest = passed.groupBy("stratum").agg(F.min(test_result).alias("test"))
    relaxed_cutoffs = F.transform_values(
        "cutoffs", lambda rule, cutoff: cutoff + F.col("test.slack")
    )
    return strictest.join(proposals, "stratum").select(
        "stratum", relaxed_cutoffs.alias("cutoffs"), "test.*"
    )


@dataclass(frozen=True)
class QualityRules:
    """The calibrated quality rules for a corpus and the results of applying them."""

    _packed_docs: DataFrame
    _counts: DataFrame
    _cutoffs: DataFrame

    def cutoffs(self) -> DataFrame:
        """Return the maximum allowed level per rule and the holdout test result for each calibrated stratum."""
        return self._cutoffs.withColumn("stratum", F.col("stratum.name"))

    def _judged(self) -> DataFrame:
        df = lookup(
            self._counts,
            self._cutoffs.select("stratum", "cutoffs"),
            ["stratum"],
            spread_by=["key"],
        )
        failed_rules = F.map_keys(
            F.map_filter(_excess_over_cutoffs(), lambda rule, excess: excess > 0)
        )
        df = df.withColumn(
            "failed_rules", F.coalesce(F.array_join(failed_rules, ","), F.lit(""))
        )
        return df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("failed_rules") == "")
        )

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, the ``text_counts`` columns, ``base_failed``, ``failed_rules`` and ``kept`` per input row."""
        return self._judged().drop("key", "stratum", "cutoffs")

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass every rule, with all their original columns."""
        rejected_keys = stored(
            self._judged().where(~F.col("kept")).select("key", "stratum").distinct()
        )
        maybe_rejected, accepted = split_by_keys(self._packed_docs, rejected_keys)
        return accepted.unionByName(
            maybe_rejected.join(rejected_keys, ["key", "stratum"], "left_anti")
        ).select("row.*")


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    risk: RiskBound = RiskBound(),
    stratum: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityRules:
    """Compute signals on each full text and calibrate per-stratum cutoffs from ``labels`` (1 is good, 0 is bad).

    The base rules are fixed, and the guarantee applies to good texts that pass them. A stratum with too few labels
    (about 130 are needed at the default risk) gets no cutoffs and is filtered by the base rules only.

    Null or empty texts fail the base rules. Null is treated as its own stratum. Null labels and labels with no matching
    document are ignored. Duplicate texts count as one example, which is good if any of its labels is good. A text
    exactly at a cutoff passes. Duplicate rows and rows with a null id are evaluated normally. Other columns may
    have any name, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        row_key(id_column, text).alias("key"),
        column(id_column).alias("doc_id"),
        null_safe_group_key(stratum).alias("stratum"),
        column(text).alias("text"),
    )
    counts = keyed_docs.select(
        "key", "doc_id", "stratum", F.inline(text_counts("text"))
    )
    signal_columns = counts.columns[3:]
    counts = stored(counts.withColumn("base_failed", fails_base_rules()))

    doc_labels = labels.select(
        column(id_column).alias("doc_id"),
        (column(label).cast("int") > 0).alias("is_good"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("is_good").alias("is_good"))
    )
    labelled = counts.where(~F.col("base_failed")).join(doc_labels, "doc_id")
    examples = stored(
        labelled.groupBy("stratum", "key.text_hash", *signal_columns).agg(
            F.max("is_good").alias("is_good")
        )
    )

    is_train = F.pmod("text_hash", F.lit(3)) == 0
    proposals = stored(_propose_cutoffs(examples.where(is_train)))
    cutoffs = stored(
        _certify_cutoffs(proposals, examples.where(~is_train & F.col("is_good")), risk)
    )
    return QualityRules(
        pack_documents(docs, id_column, text, stratum=null_safe_group_key(stratum)),
        counts,
        cutoffs,
    )
