import random

import numpy as np
import pytest

from peneira.plans.models.leniency import MAX_ERROR, estimate_levels_and_leniencies
from tests.support import assert_rows, create_df

GRADES_SCHEMA = "IdNotas string, professorNome string, nota double"


def test_estimates_match_hand_computed_values(spark):
    """Teachers A and B differ by 4 on one grade sheet; regularization halves the gap attributed to leniency."""
    invalid_rows = [
        (None, "A", 5.0),
        ("N1", None, 5.0),
        ("N1", "A", None),
        ("N1", "A", 10.5),
    ]
    grades_df = create_df(
        spark,
        GRADES_SCHEMA,
        [
            ("N1", "A", 8.0),
            ("N1", "B", 4.0),
            ("N2", "A", 10.0),
            ("N3", "C", 0.0),
            *invalid_rows,
        ],
    )
    sheets = [("N1", 2, 6.0, 6.0), ("N2", 1, 10.0, 9.0), ("N3", 1, 0.0, 0.0)]
    teachers = [("A", 2, 9.0, 1.0), ("B", 1, 4.0, -1.0), ("C", 1, 0.0, 0.0)]
    expected = [
        *(("sheet", *row) for row in sheets),
        *(("teacher", *row) for row in teachers),
    ]
    assert_rows(estimate_levels_and_leniencies(grades_df), expected)
    assert_rows(
        estimate_levels_and_leniencies(create_df(spark, GRADES_SCHEMA, invalid_rows)),
        [],
    )


def test_estimates_match_direct_least_squares_fit(spark):
    rng = random.Random(0)
    n_sheets = 40
    n_teachers = 6
    pairs = [
        (rng.choice([0, sheet]), (sheet // 8 + rng.randrange(2)))
        for sheet in list(range(n_sheets)) * 15
    ]
    grades = [rng.uniform(0, 5) + teacher for _, teacher in pairs]
    design_matrix = np.eye(
        len(pairs) + n_teachers, n_sheets + n_teachers, n_sheets - len(pairs)
    )
    design_matrix[: len(pairs)] = 0
    for row, (sheet, teacher) in enumerate(pairs):
        design_matrix[row, [sheet, n_sheets + teacher]] = 1
    expected = np.linalg.lstsq(design_matrix, [*grades, *[0] * n_teachers])[0]

    rows = [
        (f"{sheet:02d}", str(teacher), grade)
        for (sheet, teacher), grade in zip(pairs, grades)
    ]
    actual = [
        row.estimate
        for row in sorted(
            estimate_levels_and_leniencies(
                create_df(spark, GRADES_SCHEMA, rows)
            ).collect()
        )
    ]
    assert actual == pytest.approx(expected.tolist(), abs=MAX_ERROR)
