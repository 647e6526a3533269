"""DuckDB queries for the purged records and the de-identified release."""

from peneira.functions import sql
from peneira.records import sql as records

PURGED_RECORDS = f"""
    WITH deleted AS (
        SELECT id_estudante, change_id AS deletion FROM ({records.VALID_CHANGES})
        QUALIFY row_number() OVER (PARTITION BY id_estudante ORDER BY changed_at DESC, change_id DESC) = 1
            AND op = 'delete'
    ), links AS (
        SELECT id_estudante, deletion, unnest(['sheet', 'history', 'person']) AS kind,
            unnest([nullif(id_notas, 'NOT-0000000000'), id_formacao, {sql.clean_cpf("cpf")}]) AS link
        FROM students LEFT JOIN deleted USING (id_estudante)
    ), linked AS (
        SELECT 'grades' AS source, _id AS record, 'sheet' AS kind, id_notas AS link FROM grades
        UNION ALL SELECT 'education_docs', _id, 'history', raw_value FROM ({records.select_education_values(["IdFormacao"])})
        UNION ALL SELECT source, row_no::VARCHAR, 'person', {sql.clean_cpf("cpf2")} FROM ({records.BOTH_EXPORTS})
    )
    SELECT source, record, min(id_estudante) AS id_estudante
    FROM linked JOIN links USING (kind, link) ANTI JOIN (SELECT kind, link FROM links WHERE deletion IS NULL)
        USING (kind, link)
    WHERE link <> '' GROUP BY ALL
    UNION SELECT 'students', _id, id_estudante FROM students JOIN deleted USING (id_estudante)
    UNION SELECT 'student_changes', change_id::VARCHAR, id_estudante
    FROM student_changes JOIN deleted USING (id_estudante) WHERE change_id <> deletion"""


def _generalization_cte(level: int, state_expr: str, birth_period_expr: str) -> str:
    source = f"(FROM level_{level - 1} WHERE n_people < 5)" if level else "applications"
    return f"""level_{level} AS (
        SELECT * REPLACE (count(DISTINCT person_no) OVER (PARTITION BY uf, genero, etnia, pcd, born) AS n_people)
        FROM (SELECT * REPLACE ({level} AS level, {state_expr} AS uf, {birth_period_expr} AS born) FROM {source}))"""


RELEASED_APPLICATIONS = f"""
    WITH applications AS (
        SELECT *, year(dataNascimento) AS born, 0 AS level, 0 AS n_people FROM ({records.APPLICATIONS})
    ), {_generalization_cte(0, "uf", "born")}, {_generalization_cte(1, "uf", "born // 10 * 10")},
    {_generalization_cte(2, "NULL::VARCHAR", "born")}, {_generalization_cte(3, "uf", "NULL::INT")}
    SELECT level, uf, genero, etnia, pcd, born, etapa, statusInscricao, mediaTesteLogico, mediaTesteTecnico
    FROM (FROM level_0 UNION ALL FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3) WHERE n_people >= 5"""
