"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from peneira.operators.conform import accepted
from peneira.plans.cleaning.repairs import fill_city_from_postcode
from peneira.plans.incremental.history import grades_with_status_at_time
from peneira.plans.matching.identities import resolve_applicant_identities
from peneira.plans.reports.cohorts import student_overview
from peneira.plans.reports.grades import grade_statistics
from peneira.records.applicants import check_applicants, get_valid_applicants
from peneira.records.collections import BOOTCAMPS, GRADES, STUDENTS
from peneira.records.education import check_for_relational, check_for_warehouse
from peneira.sources.raw_tables import read_exports, read_raw
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    ("table", "check"),
    [
        ("applicants_a", check_applicants),
        ("students", STUDENTS.check),
        ("grades", GRADES.check),
        ("bootcamps", BOOTCAMPS.check),
        ("education_docs", check_for_warehouse),
        ("education_docs", check_for_relational),
    ],
)
def test_cleaning_uses_no_shuffle_or_python_udf(spark, small_dir, table, check):
    plan = get_executed_plan(accepted(check(read_raw(spark, small_dir, table))))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("FileScan") == 1


def test_report_scan_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(
        GRADES.loaded(read_raw(spark, small_dir, "grades"), ["disciplina"])
    )
    assert "ReadSchema: struct<nota:string,disciplina:string>" in plan


def test_applicant_projection_shuffles_once_without_free_text_columns(spark, small_dir):
    after_shuffle, _ = get_executed_plan(
        get_valid_applicants(*read_exports(spark, small_dir), ["uf"])
    ).split("Exchange")
    assert "pergunta" not in after_shuffle
