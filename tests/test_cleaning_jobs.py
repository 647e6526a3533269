"""Test cleaning jobs that cannot be expressed in SQL against Python reference implementations."""

import datetime as dt
from collections import Counter

import pytest

from peneira.functions.vocabulary import COURSE_ABBREVIATIONS, COURSE_TERMS
from peneira.plans.cleaning import sql
from peneira.plans.cleaning.dictionaries import undo_misdecoding
from peneira.plans.cleaning.impact import (
    SAMPLE_SIZE,
    sample_changed_cells,
    sample_of_changes,
)
from peneira.plans.cleaning.user_rules import (
    RULE_TARGET_COLUMNS,
    apply_cleaning_rules,
    apply_rule_table,
)
from peneira.plans.quality.values import audit_consistency
from peneira.plans.steps.cells import (
    preview_expand_abbreviations,
    preview_replace_terms,
)
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import read_raw
from tests import plain_python
from tests.support import (
    assert_rows,
    create_df,
    create_raw_df,
    collect_rows,
    fetch_sql_rows,
)


def test_user_rules_match_python_reference(spark, odd_dir):
    valid_rule_filter = "match_kind IN ('whole', 'substring', 'word') AND find_text <> '' AND new_text IS NOT NULL"
    rules = fetch_sql_rows(
        f"SELECT * EXCLUDE (rule_id) FROM cleaning_rules WHERE {valid_rule_filter} ORDER BY rule_id",
        odd_dir,
    )

    def clean_row(row_no, *texts):
        row = dict(zip(RULE_TARGET_COLUMNS, texts))
        n_changes = 0
        for column, *rule in rules:
            if (before := row.get(column)) is not None:
                row[column] = plain_python.apply_user_rule(before, *rule)
                n_changes += row[column] != before
        return row_no, *row.values(), n_changes

    applicants = fetch_sql_rows(
        f"SELECT row_no, {', '.join(RULE_TARGET_COLUMNS)} FROM applicants_a", odd_dir
    )
    assert_rows(
        apply_cleaning_rules(spark, odd_dir), [clean_row(*row) for row in applicants]
    )


@pytest.mark.parametrize("rules_per_pass", [2, 100])
def test_rule_order_is_preserved_across_passes(spark, folder, rules_per_pass):
    rules = [
        (3, "text", "word", "BB", "c"),
        (1, "text", "whole", "a", "b"),
        (2, "text", "substring", "b", "bb"),
        (4, "text", "substring", "c", "cc"),
        (5, "Text", "whole", "cc", "x"),
        (6, "text", None, "cc", "x"),
        (7, "text", "word", "", "x"),
        (8, "text", "whole", "cc", None),
    ]
    ignored_rules = ParquetTable(folder)
    df = create_df(spark, "text string", [("a",), (None,)])
    result = apply_rule_table(
        df,
        create_raw_df(spark, "cleaning_rules", rules),
        ["text"],
        ignored_rules,
        rules_per_pass,
    )
    assert_rows(result, [("cc", 4), (None, 0)])
    problems = [
        "unknown field",
        "unknown kind of match",
        "nothing to find",
        "no replacement",
    ]
    assert_rows(
        ignored_rules.read().select("rule_id", "problem"), enumerate(problems, start=5)
    )


def test_encoding_repair_matches_python_reference(spark, odd_dir):
    expected = [
        (
            field,
            raw,
            *plain_python.restore(raw),
            plain_python.restore(raw)[0] == repaired,
            n_rows,
        )
        for field, raw, repaired, _, n_rows in fetch_sql_rows(
            sql.EDUCATION_TEXTS, odd_dir
        )
        if raw is not None
    ]
    assert_rows(undo_misdecoding(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("job", "terms"),
    [
        (preview_replace_terms, COURSE_TERMS),
        (preview_expand_abbreviations, COURSE_ABBREVIATIONS),
    ],
)
def test_term_previews_match_python_reference(spark, odd_dir, job, terms):
    courses = fetch_sql_rows("SELECT row_no, curso_formacao FROM applicants_a", odd_dir)
    assert_rows(
        job(spark, odd_dir),
        [
            (row_no, raw, raw and plain_python.replace_terms(raw, terms))
            for row_no, raw in courses
        ],
    )


def test_changed_cell_sample_depends_on_seed_not_partitioning(spark, odd_dir):
    population = fetch_sql_rows(sql.CHANGED_CELLS, odd_dir)
    sample = collect_rows(sample_changed_cells(spark, odd_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(field for field, *_ in sample) == {
        field: min(size, SAMPLE_SIZE) for field, *_, size in population
    }

    repartitioned_df = read_raw(spark, odd_dir, "applicants_a").repartition(3, "nome2")
    assert collect_rows(sample_of_changes(repartitioned_df)) == sample
    assert collect_rows(sample_of_changes(repartitioned_df, seed=1)) != sample


def test_inconsistent_rows_are_stored_with_all_failed_checks(spark, folder):
    schema = (
        "dataNascimento date, dataExpedicao date, dataInscricao date, dataAssinaturaDistrato timestamp_ntz, "
        "mediaTesteLogico double, mediaTesteTecnico double, notaDinamica double"
    )
    day = dt.date(2024, 1, 1)
    rows = [
        {},
        {"notaDinamica": 10.0},
        {"notaDinamica": 11.0, "dataNascimento": day, "dataInscricao": day},
    ]
    failures_table = ParquetTable(folder)
    audit_consistency(create_df(spark, schema, rows), failures_table)
    failures_df = failures_table.read().select("notaDinamica", "failed_checks")
    assert_rows(failures_df, [(11.0, ["not_born_yet", "score_out_of_range"])])
