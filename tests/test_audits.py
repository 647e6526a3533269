"""Test each audit on a few rows against hand-computed results, including ties and nulls."""

from peneira.plans.quality import documents, exports, identifiers, values
from tests.small_tables import make_education_rows, rows
from tests.support import assert_rows


def test_single_mismatched_value_widens_inferred_type(run_on):
    records = [
        ("07", "1", "TRUE", "1"),
        ("8", "1.5", "false", "true"),
        ("N/A", "undefined", None, ""),
    ]
    result = run_on(
        exports.infer_export_types, applicants_a=rows("cep numero laudo uf", *records)
    )
    actual = result.where(
        "source = 'applicants_a' and field in ('cep', 'numero', 'laudo', 'uf', 'pcd')"
    ).drop("source")
    expected = [
        ("cep", "bigint", 1, 2, 0, 0, 0, 1),
        ("numero", "double", 1, 1, 1, 0, 0, 0),
        ("laudo", "boolean", 1, 0, 0, 2, 0, 0),
        ("uf", "string", 1, 1, 0, 1, 0, 0),
        ("pcd", "empty", 3, 0, 0, 0, 0, 0),
    ]
    assert_rows(actual, expected)


def test_profile_breaks_mode_ties_by_smallest_value(run_on):
    result = run_on(
        exports.profile_applicant_columns,
        applicants_a=rows("uf", "sp", "SP", "🙂", None),
    )
    assert_rows(
        result.where("field in ('uf', 'pcd')"),
        [("uf", 1, 3, 1, 2, "SP", 1), ("pcd", 4, 0, None, None, None, 0)],
    )


def test_drift_treats_nulls_and_null_tokens_as_one_value(run_on):
    older = rows("uf", "SP", "SP", None, "N/A")
    newer = rows("uf", "SP", "sp", "sp", "undefined")
    result = run_on(exports.detect_export_drift, applicants_a=older, applicants_b=newer)
    assert_rows(
        result.where("field in ('uf', 'pcd')"),
        [("uf", 0.5, 0.25, 0.5, 1), ("pcd", 1.0, 1.0, 0.0, 0)],
    )


def test_file_audit_reports_malformed_rows_header_issues_and_duplicates(run_on):
    csv_text = 'n,UF,uf,Extra\n1,"a\nb",,\n\n2\n3,,,,\n'
    result = run_on(
        exports.audit_applicant_files,
        applicant_files=rows("csv_text", csv_text, csv_text, None, "", ""),
    )
    audit = (3, 1, 1, 45, ["uf", "Extra"])
    assert_rows(
        result,
        [
            (0, *audit, None),
            (1, *audit, 0),
            *((n, 0, 0, 0, 46, [], None) for n in (2, 3, 4)),
        ],
    )


def test_document_keys_are_counted_by_value_type(run_on):
    docs = make_education_rows(
        {"curso": "true", "Curso": None}, {"curso": True}, {"curso": ""}, {}, "[]", None
    )
    expected = [
        ("curso", "string", 2, 0.5, True, "0"),
        ("curso", "boolean", 1, 0.25, True, "1"),
        ("Curso", "null", 1, 0.25, False, "0"),
        (None, "unreadable", 2, None, False, "4"),
    ]
    assert_rows(run_on(documents.discover_document_keys, education_docs=docs), expected)


def test_date_order_defaults_to_month_first_on_tie(run_on):
    dates = ["13/01/2020", "02/02/2020", "03/04/2020", "2020-01-13", "31/31/2020", None]
    students = rows("data_nascimento", *dates, "01/13/2020")
    grades = rows("data_inscricao", *dates)
    result = run_on(documents.infer_date_order, students=students, grades=grades).drop(
        "field"
    )
    assert_rows(
        result,
        [
            (1, 1, 1, 1, "month_first", 0),
            (1, 0, 1, 1, "day_first", 1),
            *[(0, 0, 0, 0, "month_first", 0)] * 2,
        ],
    )


def test_reconciliation_reports_differences_between_education_targets(run_on):
    docs = make_education_rows(
        {"dataInicio": "03/04/2020", "dataTermino": "2021-05-06", "curso": ""},
        {"dataInicio": "13/4/2020"},
    )
    expected = [
        ("dataInicio", "2020-03-04", "2020-04-03"),
        ("dataTermino", "2021-05-06", None),
        ("curso", "Não Informado", ""),
    ]
    assert_rows(
        run_on(documents.reconcile_education_targets, education_docs=docs),
        [("0", *row) for row in expected],
    )


def test_references_ignore_null_empty_and_non_string_ids(run_on):
    result = run_on(
        identifiers.check_references,
        students=rows(
            "id_bootcamp id_notas id_formacao", ("B", "N", "7"), ("b", "N", ""), (None,)
        ),
        bootcamps=rows("id_bootcamp", "B", "", None),
        grades=rows("id_notas nota", ("M", "unfit"), ("M",)),
        education_docs=make_education_rows({"IdFormacao": 7}),
    )
    expected = [("bootcamp", "b", 1), ("grades", "N", 2), ("education", "7", 1)]
    assert_rows(
        result,
        [
            ("grades", "M", "unused", 2),
            *((relation, key, "dangling", n) for relation, key, n in expected),
        ],
    )


def test_duplicate_id_audit_distinguishes_null_from_empty(run_on):
    versions = [
        ("S", None),
        ("S", None),
        ("S", []),
        ("S", ["a", "b"]),
        ("S", ["b", "a"]),
        ("T",),
        ("",),
        ("",),
        (None,),
    ]
    result = run_on(
        identifiers.find_repeated_ids, students=rows("id_estudante idiomas", *versions)
    )
    assert_rows(result, [("students", "S", 5, 4, "4")])


def test_tax_id_validation_statuses(run_on):
    expected = {
        "5.29982247-2-5": ("valid", "52998224725"),
        "52998224726": ("bad_check", "52998224726"),
        "111.111.111-11": ("placeholder", None),
        " 52998224725": ("malformed", None),
        "-": ("malformed", None),
        "N/A": ("missing", None),
        None: ("missing", None),
    }
    result = run_on(identifiers.audit_tax_ids, students=rows("cpf", *expected))
    assert_rows(
        result,
        [("students", str(n), *outcome) for n, outcome in enumerate(expected.values())],
    )


def test_null_tokens_are_valid_only_in_exports(run_on):
    result = run_on(
        values.list_unfit_values,
        applicants_b=rows("laudo nota_dinamica", (" Y ", "N/A"), ("Sim", "1e400")),
        grades=rows("nota", "NaN", "N/A", "", " .5 "),
        students=rows("filhos", "+2", "2.0"),
    )
    expected = [
        ("applicants_b", "1", "laudo", "Sim", "boolean"),
        ("applicants_b", "1", "nota_dinamica", "1e400", "double"),
        ("grades", "1", "nota", "N/A", "double"),
        ("students", "1", "filhos", "2.0", "integer"),
    ]
    assert_rows(result, expected)


def test_consistency_checks_on_boundary_values(run_on):
    day = "05/03/2020"
    columns = "data_nascimento data_expedicao data_inscricao data_assinatura_distrato nota_dinamica"
    applications = rows(
        columns,
        (day, day, day, f"{day}, 00:00:00", "10"),
        (day, "04/03/2020", None, None, "-1"),
        (None,),
    )
    expected = [
        ("issued_before_birth", 2, 1),
        ("not_born_yet", 1, 1),
        ("ended_before_applied", 1, 0),
        ("score_out_of_range", 2, 1),
    ]
    assert_rows(
        run_on(values.check_applicant_consistency, applicants_a=applications), expected
    )


def test_compares_recomputed_and_reported_averages(run_on):
    grades = [
        ("N", "12", "7,5"),
        ("N", "4", " 9 "),
        ("N", None, "NaN"),
        ("N", "unfit", "0"),
        ("M", None, None),
        (None, "1"),
    ]
    result = run_on(
        values.recompute_grade_averages,
        grades=rows("id_notas nota media_geral", *grades),
    )
    assert_rows(result, [("N", 2, 8.0, 7.5, 9.0, 1), ("M", 0, None, None, None, 0)])
