"""DuckDB queries for the loaded tables and load reports."""

from peneira.records import sql as records

MERGED_EXPORTS = records.MERGED_EXPORTS
APPLICANT_TABLE = records.LOADED_APPLICANTS
APPLICANT_TABLE_FROM_FILES = records.LOADED_FILE_RECORDS
STUDENT_TABLE = f"SELECT * EXCLUDE (_id) FROM ({records.STUDENT_ROWS})"
GRADE_TABLE = f"SELECT * EXCLUDE (_id) FROM ({records.GRADE_ROWS})"
BOOTCAMP_TABLE = f"SELECT * EXCLUDE (_id) FROM ({records.BOOTCAMP_ROWS})"
WAREHOUSE_EDUCATION_TABLE = (
    f"SELECT * EXCLUDE (source_id) FROM ({records.WAREHOUSE_EDUCATION_ROWS})"
)
RELATIONAL_EDUCATION_TABLE = (
    f"SELECT * EXCLUDE (source_id) FROM ({records.RELATIONAL_EDUCATION_ROWS})"
)

_COUNTS = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, (SELECT count(*) FROM ({read_sql})) AS n_read,
        (SELECT count(*) FROM ({checked_sql or read_sql})) AS n_checked, (SELECT count(*) FROM ({loaded_sql})) AS n_loaded"""
    for job, read_sql, checked_sql, loaded_sql in (
        ("load_applicants", records.BOTH_EXPORTS, MERGED_EXPORTS, APPLICANT_TABLE),
        (
            "load_education_warehouse",
            "FROM education_docs",
            None,
            records.EDUCATION_OBJECTS,
        ),
        (
            "load_education_relational",
            "FROM education_docs",
            None,
            records.EDUCATION_OBJECTS,
        ),
        ("load_students", "FROM students", None, STUDENT_TABLE),
        ("load_grades", "FROM grades", None, GRADE_TABLE),
        ("load_bootcamps", "FROM bootcamps", None, BOOTCAMP_TABLE),
    )
)

DAILY_RUN_REPORT = f"""
    SELECT job, n_read, n_read - n_checked AS n_repeated, n_checked - n_loaded AS n_rejected, n_loaded,
        if(n_read = 0, 'skipped', 'loaded') AS outcome
    FROM ({_COUNTS})"""

STRICT_RELOAD_REPORT = f"""
    SELECT job, n_checked - n_loaded AS n_bad,
        CASE WHEN n_read = 0 THEN 'skipped' WHEN n_bad > 0 THEN 'refused' ELSE 'replaced' END AS outcome,
        if(n_bad = 0, n_loaded, 0) AS n_written
    FROM ({_COUNTS}) WHERE job <> 'load_education_relational'"""

GRADES_PER_RUN_DAY = f"""
    WITH documents AS (
        SELECT greatest(created_at::DATE, DATE '2024-09-05') AS run_day, {records.GRADE_IS_VALID} AS fits FROM grades
    ), days AS (
        SELECT unnest(generate_series(DATE '2024-09-05', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS run_day
    ), counts AS (
        SELECT run_day, count(fits) AS n_read, count(*) FILTER (NOT fits) AS n_rejected,
            count(*) FILTER (fits) AS n_loaded
        FROM days LEFT JOIN documents USING (run_day) GROUP BY run_day
    )
    SELECT *, (sum(n_loaded) OVER (ORDER BY run_day))::BIGINT AS n_total FROM counts"""

EXTRACT_MANIFEST = f"""
    SELECT if(regexp_full_match(uf, '[A-Za-z]{{2}}'), upper(uf), 'unknown') AS state, count(*) AS n_rows,
        min(dataInscricao)::VARCHAR AS first_applied, max(dataInscricao)::VARCHAR AS last_applied
    FROM ({APPLICANT_TABLE}) GROUP BY ALL"""

DOSSIER_PARTS = f"""
    WITH current AS ({records.CURRENT_STUDENTS}), claimed AS (
        SELECT IdEstudante, 'education' AS kind, taken.source_id AS id, curso, NULL::DOUBLE AS nota
        FROM current JOIN ({records.WAREHOUSE_EDUCATION_ROWS}) taken USING (IdFormacao)
        UNION ALL SELECT IdEstudante, 'grade', _id, NULL, nota FROM current JOIN ({records.GRADE_ROWS}) USING (IdNotas)
    ), placed AS (
        SELECT *, (row_number() OVER (PARTITION BY IdEstudante ORDER BY kind, id) + 999) // 1000 AS part
        FROM current LEFT JOIN claimed USING (IdEstudante)
    )
    SELECT IdEstudante, part::INT AS part_no, (max(part) OVER (PARTITION BY IdEstudante))::INT AS n_parts,
        nome, bootcampNome, parceiroAssociado,
        coalesce(list(id ORDER BY id) FILTER (kind = 'education'), []) AS education_ids,
        coalesce(list(curso ORDER BY id) FILTER (kind = 'education'), []) AS courses,
        coalesce(list(id ORDER BY id) FILTER (kind = 'grade'), []) AS grade_ids,
        coalesce(list(nota ORDER BY id) FILTER (kind = 'grade'), []) AS grade_values
    FROM placed LEFT JOIN ({records.select_latest_per_key(records.BOOTCAMP_ROWS, "IdBootcamp")}) USING (IdBootcamp)
    GROUP BY IdEstudante, part, nome, bootcampNome, parceiroAssociado"""
