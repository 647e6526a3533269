"""Clean columns using a user-maintained table of replacement rules."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column, is_one_of
from peneira.functions.rules import Rule, trace_rules
from peneira.operators.columns import with_column_once
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import OLDER_EXPORT, read_raw
from peneira.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)

RULE_KINDS = {"whole": Rule.whole, "substring": Rule.substring, "word": Rule.word}
RULE_TARGET_COLUMNS = ("genero", "cidade", "bairro", "logradouro", "escolaridade")
# Rules are embedded in the query plan, so collect at most this many at a time and apply the rest in later passes.
RULES_PER_PASS = 5_000


def validate_rules(rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``problem`` column with the validation error for each rule that cannot be applied to ``columns``."""
    validation_error = (
        F.when(
            ~is_one_of(F.coalesce("field_name", F.lit("")), columns), "unknown field"
        )
        .when(
            ~is_one_of(F.coalesce("match_kind", F.lit("")), RULE_KINDS),
            "unknown kind of match",
        )
        .when(F.coalesce("find_text", F.lit("")) == "", "nothing to find")
        .when(F.col("new_text").isNull(), "no replacement")
    )
    return rules.withColumn("problem", validation_error)


def _paginate_rules(rules: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of at most ``page_size`` rules, ordered by ``rule_id``."""
    while page := rules.orderBy("rule_id").limit(page_size).collect():
        yield page
        if len(page) < page_size:
            return
        rules = rules.where(F.col("rule_id") > page[-1].rule_id)


def _apply_page(df: DataFrame, page: Sequence[Row]) -> DataFrame:
    rules_by_column: dict[str, list[Rule]] = {}
    for rule in page:
        rules_by_column.setdefault(rule.field_name, []).append(
            RULE_KINDS[rule.match_kind](rule.find_text, rule.new_text)
        )
    traces = F.struct(
        *(
            trace_rules(name, rules).alias(name)
            for name, rules in rules_by_column.items()
        )
    )
    traces_by_column = {name: column("_traces")[name] for name in rules_by_column}
    cleaned_columns = {name: trace["text"] for name, trace in traces_by_column.items()}
    n_fired = sum(
        (F.size(trace["fired"]) for trace in traces_by_column.values()),
        column("n_fired"),
    )
    return (
        with_column_once(df, "_traces", traces)
        .withColumns({**cleaned_columns, "n_fired": n_fired})
        .drop("_traces")
    )


def apply_rule_table(
    df: DataFrame,
    rules: DataFrame,
    columns: Sequence[str],
    quarantine: ParquetTable,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Apply the rules to ``columns`` in order, recording in ``n_fired`` how many changed each row.

    Invalid rules are skipped and written to ``quarantine`` with their validation error.
    """
    validated = validate_rules(rules, columns)
    quarantine.replace(validated.where("problem is not null"))
    if n_ignored := quarantine.read().count():
        log.warning(
            "%d cleaning rules are ignored; see %s", n_ignored, quarantine.location.uri
        )

    result = df.withColumn("n_fired", F.lit(0).cast("bigint"))
    for page_index, page in enumerate(
        _paginate_rules(validated.where("problem is null"), rules_per_pass)
    ):
        result = _apply_page(materialize(result) if page_index else result, page)
    return result


def apply_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user-defined whole-value, substring and word replacements, in order, to five applicant columns."""
    applicants = read_raw(spark, data_dir, OLDER_EXPORT, spread=True).select(
        "row_no", *RULE_TARGET_COLUMNS
    )
    rules = read_raw(spark, data_dir, "cleaning_rules")
    return apply_rule_table(
        applicants,
        rules,
        RULE_TARGET_COLUMNS,
        ParquetTable(new_scratch_location(spark, "ignored-rules")),
    )
