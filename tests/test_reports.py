"""Tests for the reports on small inputs, with hand-computed results covering ties and nulls."""

import datetime as dt
import math

from peneira.plans.reports import backgrounds, cohorts, grades, selection
from tests.small_tables import (
    make_education_rows,
    make_application_forms,
    january_date,
    rows,
)
from tests.support import assert_rows


def test_student_overview(run_on):
    columns = "id_estudante nome id_bootcamp id_notas id_formacao"
    courses = [("b", "2020-01-01"), ("a", "2020-01-01"), ("0", None)]
    result = run_on(
        cohorts.student_overview,
        students=rows(
            columns,
            ("S1", "old"),
            ("S1", "new", "B", "N", "F"),
            ("S2", None, "?", "N"),
            ("S3",),
            (None, "x"),
        ),
        bootcamps=rows(
            "id_bootcamp bootcamp_nome", ("B", "old"), ("B", "new"), (None, "nobody's")
        ),
        grades=rows(
            "id_notas nota",
            ("N", "4"),
            ("N", "4"),
            ("N", "7"),
            ("N", None),
            ("N", "x"),
            (None, "9"),
        ),
        education_docs=make_education_rows(
            {},
            *(
                {"IdFormacao": "F", "curso": name, "dataInicio": start_date}
                for name, start_date in courses
            )
        ),
    )
    expected = [
        ("S1", "new", "B", "new", None, 3, 5.0, 3, "A"),
        ("S2", None, "?", None, None, 3, 5.0, 0, None),
        ("S3", None, None, None, None, 0, None, 0, None),
    ]
    assert_rows(result, expected)


def test_bootcamp_outcomes(run_on):
    students = [
        ("1", "B", "Concluído", "Empregado"),
        ("2", "B", "Desistente", "Empregado"),
        ("3", "?"),
        ("4",),
    ]
    result = run_on(
        cohorts.bootcamp_outcomes,
        students=rows(
            "id_estudante id_bootcamp status_no_bootcamp status_empregabilidade",
            *students
        ),
        bootcamps=rows("id_bootcamp parceiro_associado", ("B", "Acme")),
    )
    known_outcomes = (1, 1, 1, 0.5, 1.0)
    unknown_outcomes = (0, 0, 0, None, None)
    expected = [
        ("bootcamp", "Acme", "B", 2, *known_outcomes),
        ("bootcamp", None, "?", 1, *unknown_outcomes),
        ("bootcamp", None, None, 1, *unknown_outcomes),
        ("sponsor", "Acme", None, 2, *known_outcomes),
        ("sponsor", None, None, 2, *unknown_outcomes),
        ("all", None, None, 4, *known_outcomes),
    ]
    assert_rows(result, expected)


def test_top_students_breaks_ties_by_grade_count_then_id(run_on):
    grade_rows = [
        *((name, "7") for name in "abcdefghijkz"),
        ("z", "6.9999999"),
        ("y", "8"),
    ]
    students = [
        *((name, "B", name) for name in "abcdefghijkxyz"),
        ("no bootcamp", None, "y"),
    ]
    result = run_on(
        cohorts.top_students_per_bootcamp,
        students=rows("id_estudante id_bootcamp id_notas", *students),
        grades=rows("id_notas nota", *grade_rows),
    )
    ranking = [
        ("y", 1, 8.0),
        ("z", 2, 6.99999995),
        *((name, 1, 7.0) for name in "abcdefgh"),
    ]
    assert_rows(
        result, [("B", rank, *student) for rank, student in enumerate(ranking, 1)]
    )


def test_grade_statistics(run_on):
    grade_rows = [
        ("SQL", "A", "N", "0"),
        ("SQL", "A", "N", "10"),
        ("SQL", "A", "M", "11"),
        ("SQL", None, None, "8"),
    ]
    raw_grades = rows(
        "disciplina professor_nome id_notas nota", *grade_rows, (None, "A", "N", "3")
    )
    expected = [
        ("SQL", "A", 2, 1, 5.0, math.sqrt(50), 5.0, 6.0),
        ("SQL", None, 1, 0, 8.0, None, 8.0, 6.0),
        (None, "A", 1, 1, 3.0, None, 3.0, 3.0),
    ]
    assert_rows(run_on(grades.grade_statistics, grades=raw_grades), expected)


def test_work_experience_counts_overlapping_days_once(run_on):
    valid_periods = [
        ("2024-01-05", "2024-01-12"),
        ("2024-01-01", "2024-01-10"),
        ("2024-01-02", "2024-01-02"),
        ("2024-12-30",),
    ]
    invalid_periods = [
        ("2020-02-30",),
        ("2020-1-1",),
        ("2020-02-02", "2020-02-01"),
        ("2020-01-01", ""),
        ("2025-01-01",),
    ]
    students = rows(
        "experiencia_profissional",
        [*rows("inicio fim", *valid_periods, *invalid_periods), None],
        None,
    )
    expected = [("0", 10, 4, 14, january_date(1)), ("1", 0, 0, 0, None)]
    assert_rows(
        run_on(backgrounds.student_work_experience, students=students), expected
    )


def test_student_languages(run_on):
    language_rows = [
        ("1", ["Latim"]),
        ("1", ["InglÃªs", " inglês\xa0", None, " "]),
        ("2", ["INGLÊS", "libras"]),
        ("3", None),
    ]
    students = rows("id_estudante idiomas", *language_rows, (None, ["Grego"]))
    assert_rows(
        run_on(backgrounds.student_languages, students=students),
        [("Inglês", 2, 1), ("Libras", 1, 0)],
    )


def test_education_by_institution(run_on):
    courses = [
        ("b", "F", "2/1/2020"),
        ("b", "F", "5/1/2020"),
        ("a", None, "1/1/2020"),
        ("a", "G", None),
    ]
    records = [
        {**row, "instituicao": "usp", "dataInicio": "2/1/2020"}
        for row in rows("curso IdFormacao dataTermino", *courses)
    ]
    result = run_on(
        backgrounds.education_by_institution,
        education_docs=make_education_rows(*records, {"instituicao": ""}),
    )
    unknown = "Não Informado"
    assert_rows(
        result,
        [("Usp", unknown, 4, 2, 2, 1.5, "A"), ("", unknown, 1, 0, 0, None, unknown)],
    )


def test_funnel_prefers_newer_export_and_defaults_unknown_stages_to_first(run_on):
    older_forms = make_application_forms(
        "etapa",
        (1, 5, "Contrato"),
        (2, 5, "vídeo"),
        (3, 6, None),
        (4, 7, "Teste Lógico"),
        (None, 7, "Vídeo"),
    )
    result = run_on(
        selection.selection_funnel,
        applicants_a=older_forms,
        applicants_b=make_application_forms("etapa", (1, 5, "Teste Técnico")),
    )
    stage_metrics = [(4, None), (2, 0.5), (1, 0.5), (0, 0.0), (0, None), (0, None)]
    assert_rows(
        result.drop("stage"),
        [
            (january_date(1), stage_no, *metrics)
            for stage_no, metrics in enumerate(stage_metrics, 1)
        ],
    )


def test_diversity_distinguishes_null_answers_from_subtotals(run_on):
    applications = make_application_forms(
        "genero status_inscricao",
        (1, 1, "F", "aprovado"),
        (1, 2, "F", None),
        (2, 1, None, None),
    )
    result = run_on(selection.applicant_diversity, applicants_a=applications)
    expected = [
        (grouping_set, None, None, None, 3, 2, 1, 1 / 3)
        for grouping_set in ("all", "etnia", "pcd", "etnia,pcd")
    ]
    for grouping_set in ("genero", "genero,etnia", "genero,pcd", "genero,etnia,pcd"):
        expected += [
            (grouping_set, "F", None, None, 2, 1, 1, 0.5),
            (grouping_set, None, None, None, 1, 1, 0, 0.0),
        ]
    assert_rows(result, expected)


def test_referral_conversion_counts_applicant_under_each_referring_ngo(run_on):
    applications = make_application_forms(
        "ong status_inscricao",
        (1, 1, "X", "Aprovado"),
        (1, 2, "X"),
        (1, 3, None),
        (2, 1, "X", "Aprovado"),
    )
    students = rows("cpf", "900.000.000-01", "90000000001", None)
    result = run_on(
        selection.referral_conversion, applicants_a=applications, students=students
    )
    assert_rows(result, [("X", 2, 2, 1, 1, 0.5), (None, 1, 0, 1, 0, 1.0)])


def test_repeat_applications_previous_score_skips_nulls(run_on):
    attempts = [
        (1, 9, "3"),
        (1, 1, "6"),
        (1, 4, None, "Aprovado"),
        (2, 1, "5"),
        (2, 1, "5"),
    ]
    result = run_on(
        selection.repeat_applications,
        applicants_a=make_application_forms(
            "media_teste_logico status_inscricao", *attempts
        ),
    )
    expected = [
        (1, january_date(1), None, 6.0, None, False),
        (2, january_date(4), 3, None, 6.0, False),
        (3, january_date(9), 5, 3.0, 6.0, True),
    ]
    assert_rows(result.drop("person_no"), expected)


def test_contract_termination_cohorts(run_on):
    end_times = (
        "10/01/2024, 00:00:00",
        "13/01/2024, 23:59:59",
        "09/01/2024, 23:59:59",
        None,
    )
    contracts = [
        *(
            (person, 10, "Distrato", end_time)
            for person, end_time in enumerate(end_times)
        ),
        (5, 10, "Assinado", end_times[1]),
    ]
    applications = make_application_forms(
        "status_contrato data_assinatura_distrato",
        *contracts,
        (6, 32, "Assinado"),
        (7, 70, "distrato")
    )
    result = run_on(selection.contract_termination_cohorts, applicants_a=applications)
    assert_rows(
        result,
        [
            (january_date(1), 5, 4, 0.8, 2, 1.5),
            (dt.date(2024, 2, 1), 1, 0, 0.0, 0, None),
        ],
    )


def test_daily_volume_uses_28_day_lookback_window(run_on):
    result = run_on(
        selection.daily_application_volume,
        applicants_a=make_application_forms(
            "", (1, 1), (2, 1), (1, 29), (3, 30), (3, 59)
        ),
    )
    expected = [
        (1, 2, 2, 0, None),
        (29, 1, 0, 2, 14.0),
        (30, 1, 1, 1, 28.0),
        (59, 1, 0, 0, None),
    ]
    assert_rows(result, [(january_date(day), *metrics) for day, *metrics in expected])
