"""DuckDB reference queries that compute each incremental job's expected result over the full dataset."""

from peneira.functions import sql
from peneira.records import sql as records
from peneira.schemas import APPLICANTS, SHARED_EXPORT_COLUMNS

CURRENT_STUDENTS = records.CURRENT_STUDENTS
CURRENT_APPLICATIONS = records.APPLICATIONS

DISTINCT_EDUCATION_ROWS = (
    f"SELECT DISTINCT * EXCLUDE (source_id) FROM ({records.RELATIONAL_EDUCATION_ROWS})"
)

RECOVERED_GRADES = f"""
    SELECT source_id, raw_value, {sql.read_double("replace(raw_value, ',', '.')")} AS nota,
        nota IS NOT NULL AS recovered
    FROM (SELECT _id AS source_id, nota AS raw_value FROM grades WHERE NOT {records.GRADE_IS_VALID})"""

STUDENT_STATES = f"""
    WITH events AS (
        SELECT *, 'insert' AS op FROM ({records.select_latest_per_key("FROM students", "id_estudante")})
        UNION ALL BY NAME {records.VALID_CHANGES}
    ), last_events AS (
        FROM events
        QUALIFY row_number() OVER (PARTITION BY id_estudante ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    )
    SELECT id_estudante, id_bootcamp, status_no_bootcamp, status_empregabilidade,
        {sql.strip_id_punctuation("cep")} AS cep, changed_at
    FROM last_events WHERE op <> 'delete'"""

STATUS_PERIODS = f"""
    WITH flagged AS (
        SELECT *, op <> 'delete' AND (
            coalesce(lag(op) OVER feed, 'delete') = 'delete'
            OR status_no_bootcamp IS DISTINCT FROM lag(status_no_bootcamp) OVER feed
            OR status_empregabilidade IS DISTINCT FROM lag(status_empregabilidade) OVER feed) AS starts
        FROM ({records.VALID_CHANGES})
        WINDOW feed AS (PARTITION BY id_estudante ORDER BY changed_at, change_id)
    ), ended AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY id_estudante ORDER BY changed_at, change_id) AS valid_to
        FROM flagged WHERE starts OR op = 'delete'
    )
    SELECT id_estudante,
        (row_number() OVER (PARTITION BY id_estudante ORDER BY changed_at, change_id))::INT AS period_no,
        status_no_bootcamp, status_empregabilidade, changed_at AS valid_from, valid_to
    FROM ended WHERE starts"""

STATUS_WHEN_GRADED = f"""
    SELECT g._id AS source_id, o.id_estudante, c.change_id,
        CASE WHEN c.op <> 'delete' THEN c.status_no_bootcamp END AS status_no_bootcamp
    FROM grades g
    LEFT JOIN ({records.SHEET_OWNERS}) o USING (id_notas)
    LEFT JOIN ({records.VALID_CHANGES}) c ON c.id_estudante = o.id_estudante AND c.changed_at <= g.created_at
    QUALIFY row_number() OVER (PARTITION BY g._id ORDER BY c.changed_at DESC, c.change_id DESC) = 1"""

_DIFFERING = ", ".join(
    f"CASE WHEN a.answers[{index}] IS DISTINCT FROM b.answers[{index}] THEN '{name}' END"
    for index, name in enumerate(SHARED_EXPORT_COLUMNS, start=1)
)

EXPORT_DIFFERENCES = f"""
    WITH keyed AS (
        SELECT source, row_no, {sql.clean_cpf("cpf2")} AS person_no,
            {sql.form_date("data_inscricao")} AS applied_on,
            [{", ".join(map(sql.blank_to_null, SHARED_EXPORT_COLUMNS))}] AS answers
        FROM ({records.BOTH_EXPORTS})
    ), standing AS (
        FROM keyed WHERE person_no IS NOT NULL AND applied_on IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY source, person_no, applied_on)
    ), compared AS (
        SELECT person_no, applied_on,
            CASE WHEN b.source IS NULL THEN 'removed' WHEN a.source IS NULL THEN 'added' ELSE 'changed' END
                AS change_kind,
            list_filter([{_DIFFERING}], lambda name: name IS NOT NULL AND a.source < b.source) AS changed_fields
        FROM (FROM standing WHERE source = 'applicants_a') a
        FULL JOIN (FROM standing WHERE source = 'applicants_b') b USING (person_no, applied_on)
    )
    FROM compared WHERE change_kind <> 'changed' OR len(changed_fields) > 0"""

COLLAPSED_APPLICANTS = f"""
    SELECT {", ".join("max(nomeMae) AS nomeMae" if name == "nomeMae" else name for name in APPLICANTS.names)},
        count(*) AS n_copies
    FROM ({records.LOADED_APPLICANTS}) GROUP BY ALL"""

GRADES_WITH_DIMENSIONS = f"""
    SELECT g._id AS source_id, nota, dataInscricao, IdEstudante, statusNoBootcamp, b.IdBootcamp, parceiroAssociado,
        disciplina, professorNome
    FROM ({records.GRADE_ROWS}) g
    LEFT JOIN ({records.select_latest_per_key(records.select_latest_per_key(records.STUDENT_ROWS, "IdEstudante"), "IdNotas")}) s USING (IdNotas)
    LEFT JOIN ({records.select_latest_per_key(records.BOOTCAMP_ROWS, "IdBootcamp")}) b ON s.IdBootcamp = b.IdBootcamp"""

COMPACTED_GRADES = f"""
    WITH placed AS (
        SELECT _id AS source_id, * EXCLUDE (_id),
            (row_number() OVER (ORDER BY IdNotas NULLS FIRST, _id) - 1) // 50000 + 1 AS file_no
        FROM ({records.GRADE_ROWS})
    )
    SELECT *, count(*) OVER file AS file_rows, min(IdNotas) OVER file AS first_sheet,
        max(IdNotas) OVER file AS last_sheet
    FROM placed WINDOW file AS (PARTITION BY file_no)"""
