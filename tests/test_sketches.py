"""Check that sketch estimates match exact results within their error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from peneira.plans.quality import sketches, sql
from tests.support import collect_rows, fetch_sql_rows


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (sketches.approx_distinct_applicants, sql.EXACT_DISTINCT_APPLICANTS),
        (sketches.approx_column_cardinality, sql.EXACT_COLUMN_CARDINALITY),
    ],
    ids=["applicants", "columns"],
)
def test_distinct_counts_are_within_five_percent(spark, request, data, job, exact):
    data_dir = request.getfixturevalue(data)
    estimates = {row[:-1]: row[-1] for row in collect_rows(job(spark, data_dir))}
    exact_counts = {row[:-1]: row[-1] for row in fetch_sql_rows(exact, data_dir)}
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cardinality_of_unique_empty_and_null_columns(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) as many", "'' as empty", "string(null) as nothing"
    )
    report = {
        row[0]: row[1:]
        for row in collect_rows(sketches.estimate_column_cardinality(df))
    }
    assert (report["empty"], report["nothing"]) == ((200_000, 1), (0, 0))
    assert 190_000 <= report["many"][1] <= 200_000


def test_percentile_rank_error_is_within_one_percent(spark, medium_dir):
    grades_by_subject = dict(fetch_sql_rows(sql.SORTED_GRADES, medium_dir))
    estimates = collect_rows(sketches.approx_grade_quantiles(spark, medium_dir))
    assert len(estimates) == 5 * len(grades_by_subject)
    for subject, pct, n, grade in estimates:
        grades = grades_by_subject[subject]
        min_rank = bisect.bisect_left(grades, grade) + 1
        max_rank = bisect.bisect_right(grades, grade)
        assert n == len(grades) and min_rank <= max_rank
        assert min_rank - (0.01 * n + 1) <= n * pct / 100 <= max_rank + (0.01 * n + 1)


def test_reports_all_frequent_values_and_excludes_rare_values(spark, medium_dir):
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.approx_frequent_values(spark, medium_dir))
    }
    for field, value, n_rows, n_total in fetch_sql_rows(
        sql.EXACT_VALUE_COUNTS, medium_dir
    ):
        if (field, value) in reported:
            estimate, total = reported.pop((field, value))
            assert (
                total == n_total
                and n_rows >= 0.004 * total
                and abs(estimate - n_rows) <= 0.001 * total
            )
        else:
            assert n_rows < 0.005 * n_total
    assert not reported


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = F.expr(
        "case when id % 200 = 0 then 'just frequent' when id % 260 = 1 then 'too rare' else string(id) end"
    )
    values_df = spark.range(400_000).select(
        F.lit("field").alias("field"), value_col.alias("raw_value")
    )
    [(_, frequent_value, estimate, _)] = collect_rows(
        sketches.find_frequent_values(values_df)
    )
    assert frequent_value == "just frequent" and abs(estimate - 2_000) <= 400
