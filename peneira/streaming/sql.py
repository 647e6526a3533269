"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from peneira.functions import sql
from peneira.records import sql as records

STREAMED_APPLICANTS = records.LOADED_FILE_RECORDS
STREAMED_EDUCATION = records.WAREHOUSE_EDUCATION_ROWS

DAILY_GRADE_QUALITY = f"""
    SELECT created_at::DATE AS stored_on, count(*) AS n_docs, count(*) FILTER (NOT {records.GRADE_IS_VALID}) AS n_unfit,
        count(*) FILTER (data_inscricao <> '' AND enrolled IS NULL) AS n_bad_date,
        count(*) FILTER (created_at > enrolled + INTERVAL 168 HOURS) AS n_late,
        avg({sql.read_double("nota")}) AS mean_grade
    FROM (SELECT *, {sql.lenient_timestamp("data_inscricao")} AS enrolled FROM grades) GROUP BY stored_on"""

HEADCOUNT = f"""
    SELECT id_bootcamp, status_no_bootcamp, count(*) AS n_students, max(changed_at) AS last_changed_at
    FROM (
        FROM ({records.VALID_CHANGES})
        QUALIFY row_number() OVER (PARTITION BY id_estudante ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE op <> 'delete' GROUP BY ALL"""

MATCHED_GRADES = f"""
    SELECT g._id AS source_id, IdNotas, nota, id_estudante, id_bootcamp, id_estudante IS NULL AS waiting
    FROM ({records.GRADE_ROWS}) g LEFT JOIN ({records.SHEET_OWNERS}) o ON o.id_notas = g.IdNotas"""
