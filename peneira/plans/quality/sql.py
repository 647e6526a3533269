"""DuckDB queries for the data quality audits and profiles, plus exact baselines for the sketch estimates."""

from pyspark.sql.types import StringType

from peneira import schemas
from peneira.functions import sql
from peneira.plans.cleaning.dictionaries import DOCUMENT_DATE_FIELDS
from peneira.plans.cleaning.sql import DOCUMENT_DATES
from peneira.records import sql as records
from peneira.records.applicants import DATE_COLUMNS

_EXPORT_COLUMNS = {
    "applicants_a": schemas.EXPORT_COLUMNS,
    "applicants_b": schemas.SHARED_EXPORT_COLUMNS,
}


def _pad_missing_fields(fields, query: str) -> str:
    """Build SQL that flags the rows of ``query`` as ``present`` and adds a null-padded row for each missing field."""
    return f"""(SELECT unnest([{sql.literal_list(fields)}]) AS field)
        LEFT JOIN (SELECT *, true AS present FROM ({query})) USING (field)"""


_INFERRED_TYPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, field, raw_value, CASE WHEN present IS NULL THEN NULL
        WHEN {sql.blank_to_null("raw_value")} IS NULL THEN 'missing'
        WHEN {sql.read_integer("raw_value")} IS NOT NULL THEN 'integer'
        WHEN {sql.read_double("raw_value")} IS NOT NULL THEN 'double'
        WHEN lower(raw_value) IN ('true', 'false') THEN 'boolean' ELSE 'text' END AS kind
    FROM {_pad_missing_fields(columns, records.unpivot(f"FROM {table}", columns))}"""
    for table, columns in _EXPORT_COLUMNS.items()
)

EXPORT_TYPES = rf"""
    SELECT source, field,
        CASE count(*) FILTER (kind <> 'missing')
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (kind = 'integer') THEN 'bigint'
            WHEN count(*) FILTER (kind IN ('integer', 'double')) THEN 'double'
            WHEN count(*) FILTER (kind = 'boolean') THEN 'boolean' ELSE 'string' END AS inferred,
        count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'double') AS n_double, count(*) FILTER (kind = 'boolean') AS n_boolean,
        count(*) FILTER (kind = 'text') AS n_text,
        count(*) FILTER (kind = 'integer' AND regexp_matches(raw_value, '^0\d')) AS n_leading_zero
    FROM ({_INFERRED_TYPES}) GROUP BY source, field"""

_TEXT_COLUMNS = [
    field.name for field in schemas.APPLICANTS if field.dataType == StringType()
]

APPLICANT_COLUMN_PROFILE = f"""
    SELECT field, coalesce(sum(n) FILTER (raw_value IS NULL), 0)::BIGINT AS n_null, count(raw_value) AS n_distinct,
        min(length(raw_value))::INT AS min_length, max(length(raw_value))::INT AS max_length,
        first(raw_value ORDER BY n DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (raw_value IS NOT NULL), 0) AS n_top
    FROM (
        SELECT field, raw_value, count(present) AS n
        FROM {_pad_missing_fields(_TEXT_COLUMNS, records.unpivot(records.LOADED_APPLICANTS, _TEXT_COLUMNS))} GROUP BY ALL)
    GROUP BY field"""

_SHARED_CELLS = records.unpivot(
    records.BOTH_EXPORTS, schemas.SHARED_EXPORT_COLUMNS, keep="source"
)

EXPORT_DRIFT = f"""
    WITH counts AS (
        SELECT field, {sql.blank_to_null("raw_value")} AS answer,
            count(*) FILTER (source = 'applicants_a') AS n_a, count(*) FILTER (source = 'applicants_b') AS n_b
        FROM {_pad_missing_fields(schemas.SHARED_EXPORT_COLUMNS, _SHARED_CELLS)} GROUP BY ALL
    ), shares AS (
        SELECT *, n_a / nullif(sum(n_a) OVER whole, 0) AS share_a, n_b / nullif(sum(n_b) OVER whole, 0) AS share_b
        FROM counts WINDOW whole AS (PARTITION BY field)
    )
    SELECT field, sum(share_a * (answer IS NULL)::INT) AS blank_a, sum(share_b * (answer IS NULL)::INT) AS blank_b,
        sum(abs(share_a - share_b)) / 2 AS distance, count(answer) FILTER (n_a = 0) AS n_new
    FROM shares GROUP BY field"""

FILE_AUDIT = f"""
    SELECT file_id, len(records) AS n_records,
        len(list_filter(records, lambda fields: len(fields) < len(header))) AS n_short,
        len(list_filter(records, lambda fields: len(fields) > len(header))) AS n_long,
        len(list_filter(known, lambda name: NOT list_contains(header[2:], name))) AS n_missing_headers,
        list_filter(header[2:], lambda name: NOT list_contains(known, name)) AS unknown_headers,
        CASE WHEN csv_text <> '' THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) END AS copy_of
    FROM (SELECT *, [{sql.literal_list(schemas.APPLICANT_HEADERS)}] AS known FROM ({records.SPLIT_FILES}))"""

DOCUMENT_KEYS = f"""
    WITH objects AS ({records.EDUCATION_OBJECTS})
    SELECT entry.key AS doc_key,
        CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
        count(DISTINCT _id) AS n_docs, n_docs / (SELECT count(*) FROM objects) AS share,
        entry.key IN ({sql.literal_list(schemas.EDUCATION_KEYS)}) AS declared, min(_id) AS first_id
    FROM objects, json_each(doc) entry GROUP BY entry.key, kind
    UNION ALL
    SELECT NULL, 'unreadable', count(*), NULL, false, min(_id)
    FROM education_docs ANTI JOIN objects USING (_id) HAVING count(*) > 0"""

_SLASH_DATES = f"""
    SELECT field, n_rows, try_cast(split_part(raw_value, '/', 1) AS INT) AS one,
        try_cast(split_part(raw_value, '/', 2) AS INT) AS two
    FROM ({DOCUMENT_DATES}) WHERE lenient IS NOT NULL AND contains(raw_value, '/')"""

DATE_ORDER_COUNTS = f"""
    SELECT field, sum(if(one > 12, n_rows, 0))::BIGINT AS n_day_first,
        sum(if(two > 12, n_rows, 0))::BIGINT AS n_month_first, sum(if(one = two, n_rows, 0))::BIGINT AS n_same,
        sum(if(one <= 12 AND two <= 12 AND one <> two, n_rows, 0))::BIGINT AS n_ambiguous,
        if(n_day_first > n_month_first, 'day_first', 'month_first') AS date_order,
        if(n_day_first > n_month_first, n_ambiguous, 0) AS n_at_risk
    FROM {_pad_missing_fields(DOCUMENT_DATE_FIELDS, _SLASH_DATES)} GROUP BY field"""


def _unpivot_education(query: str) -> str:
    date_casts = "dataInicio::DATE::VARCHAR AS dataInicio, dataTermino::DATE::VARCHAR AS dataTermino"
    return records.unpivot(
        f"SELECT * REPLACE ({date_casts}) FROM ({query})",
        schemas.EDUCATION_KEYS,
        keep="source_id",
    )


EDUCATION_TARGET_DIFFERENCES = f"""
    SELECT source_id, field, w.raw_value AS warehouse_value, r.raw_value AS relational_value
    FROM ({_unpivot_education(records.WAREHOUSE_EDUCATION_ROWS)}) w
    JOIN ({_unpivot_education(records.RELATIONAL_EDUCATION_ROWS)}) r USING (source_id, field)
    WHERE w.raw_value IS DISTINCT FROM r.raw_value"""

BROKEN_LINKS = f"""
    WITH pointers AS (
        SELECT unnest(['bootcamp', 'grades', 'education']) AS link,
            unnest([id_bootcamp, id_notas, id_formacao]) AS ref_id
        FROM students
    ), targets AS (
        SELECT 'bootcamp' AS link, id_bootcamp AS ref_id FROM bootcamps
        UNION ALL SELECT 'grades', id_notas FROM grades
        UNION ALL SELECT 'education', raw_value FROM ({records.select_education_values(["IdFormacao"])})
    )
    SELECT link, ref_id, problem, count(*) AS n_docs
    FROM (
        SELECT *, 'dangling' AS problem FROM pointers ANTI JOIN targets USING (link, ref_id)
        UNION ALL SELECT *, 'unused' FROM targets ANTI JOIN pointers USING (link, ref_id))
    WHERE ref_id <> '' GROUP BY ALL"""

DUPLICATE_IDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, {key} AS business_id, count(*) AS n_docs,
        count(DISTINCT row({", ".join(map(schemas.source_name, schema.names))})) AS n_versions, max(_id) AS newest_id
    FROM {table} WHERE {key} <> '' GROUP BY {key} HAVING count(*) > 1"""
    for table, key, schema in (
        ("students", "id_estudante", schemas.STUDENTS),
        ("bootcamps", "id_bootcamp", schemas.BOOTCAMPS),
        ("grades", "id_notas", schemas.GRADES),
    )
)

_CHECK_DIGITS = " AND ".join(
    f"list_sum(list_transform(range(1, {position}), lambda i: digits[i]::INT * ({position + 1} - i))) * 10 % 11 % 10"
    f" = digits[{position}]::INT"
    for position in (10, 11)
)

TAX_ID_STATUSES = rf"""
    SELECT source, record, verdict, CASE WHEN verdict IN ('valid', 'bad_check') THEN digits END AS person_no
    FROM (
        SELECT *, CASE WHEN {sql.blank_to_null("tax_id")} IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(digits, '\d{{11}}') THEN 'malformed'
            WHEN digits = repeat(digits[1], 11) THEN 'placeholder'
            WHEN {_CHECK_DIGITS} THEN 'valid' ELSE 'bad_check' END AS verdict
        FROM (
            SELECT *, {sql.strip_id_punctuation("tax_id")} AS digits
            FROM (
                SELECT source, row_no::VARCHAR AS record, cpf2 AS tax_id FROM ({records.BOTH_EXPORTS})
                UNION ALL SELECT 'students', _id, cpf FROM students)))"""

_EXPECTED_TYPES = {
    sql.read_double: "double",
    sql.read_boolean: "boolean",
    sql.read_integer: "integer",
}

INVALID_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, {id_column}::VARCHAR AS record, '{column}' AS field, {column} AS raw_value,
        '{_EXPECTED_TYPES[read]}' AS expected
    FROM {table} WHERE {is_present} AND {read(column)} IS NULL"""
    for table, id_column, column, read, is_present in (
        *(
            (table, "row_no", column, read, f"{sql.blank_to_null(column)} IS NOT NULL")
            for table in _EXPORT_COLUMNS
            for column, read in records.STRICT_READERS.items()
        ),
        ("grades", "_id", "nota", sql.read_double, "nota NOT IN ('', 'NaN')"),
        ("students", "_id", "filhos", sql.read_integer, "filhos <> ''"),
    )
)

CONSISTENCY_SUMMARY = f"WITH loaded AS ({records.LOADED_APPLICANTS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ({applies}) AS n_checked, count(*) FILTER ({fails}) AS n_failed
    FROM loaded"""
    for name, applies, fails in (
        (
            "issued_before_birth",
            "dataExpedicao - dataNascimento IS NOT NULL",
            "dataExpedicao < dataNascimento",
        ),
        (
            "not_born_yet",
            "dataInscricao - dataNascimento IS NOT NULL",
            "dataNascimento >= dataInscricao",
        ),
        (
            "ended_before_applied",
            "dataAssinaturaDistrato IS NOT NULL AND dataInscricao IS NOT NULL",
            "dataAssinaturaDistrato::DATE < dataInscricao",
        ),
        (
            "score_out_of_range",
            "coalesce(mediaTesteLogico, mediaTesteTecnico, notaDinamica) IS NOT NULL",
            "least(mediaTesteLogico, mediaTesteTecnico, notaDinamica) < 0"
            " OR greatest(mediaTesteLogico, mediaTesteTecnico, notaDinamica) > 10",
        ),
    )
)

SHEET_AVERAGES = f"""
    SELECT IdNotas, count(nota) AS n_grades, avg(nota) AS mean_grade, min(stated) AS stated_low,
        max(stated) AS stated_high, count(mediaGeral) FILTER (stated IS NULL) AS n_unreadable
    FROM (SELECT *, {sql.read_double("replace(mediaGeral, ',', '.')")} AS stated FROM ({records.GRADE_ROWS}))
    WHERE IdNotas IS NOT NULL GROUP BY IdNotas"""

EXACT_DISTINCT_APPLICANTS = f"""
    SELECT ['state_month', 'state', 'month', 'all'][grouping(uf, applied_month) + 1] AS grain, uf, applied_month,
        count(*) AS n_rows, count(DISTINCT person_no) AS n_people
    FROM (
        SELECT {sql.blank_to_null("uf")} AS uf, {sql.clean_cpf("cpf2")} AS person_no,
            date_trunc('month', {sql.form_date("data_inscricao")})::DATE AS applied_month
        FROM ({records.BOTH_EXPORTS}))
    WHERE person_no IS NOT NULL GROUP BY CUBE (uf, applied_month)"""

EXACT_COLUMN_CARDINALITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, field, count(raw_value) AS n_values, count(DISTINCT raw_value) AS n_distinct
    FROM (SELECT * EXCLUDE ({excluded_cols}) FROM {table}) UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS(*)))
    GROUP BY field"""
    for table, excluded_cols in (
        ("applicants_a", "row_no"),
        ("applicants_b", "row_no"),
        ("students", "idiomas, experiencia_profissional"),
        ("grades", "created_at"),
    )
)

EXACT_VALUE_COUNTS = f"""
    SELECT field, raw_value, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS n_total
    FROM (
        {records.unpivot(records.BOTH_EXPORTS, ["cpf2", "email2", "cep", "data_nascimento"])}
        UNION ALL {records.unpivot("FROM grades", ["id_notas"])})
    WHERE {sql.blank_to_null("raw_value")} IS NOT NULL GROUP BY field, raw_value"""

SORTED_GRADES = f"""
    SELECT disciplina, list(nota ORDER BY nota) AS grades
    FROM ({records.GRADE_ROWS}) WHERE nota BETWEEN 0 AND 10 GROUP BY disciplina"""

_APPLICANT_REASONS = ", ".join(
    f"""CASE WHEN {sql.blank_to_null(source_column)} IS NOT NULL AND {read(source_column)} IS NULL
        THEN '{target_column} is no {_EXPECTED_TYPES[read]}' END"""
    for target_column, source_column in zip(
        schemas.APPLICANTS.names, schemas.EXPORT_COLUMNS
    )
    if (read := records.STRICT_READERS.get(source_column))
)

REJECTION_COUNTS = f"""
    SELECT source, reason, count(*) AS n_rows
    FROM (
        SELECT 'applicants' AS source, concat_ws('; ', {_APPLICANT_REASONS}) AS reason FROM ({records.MERGED_EXPORTS})
        UNION ALL SELECT 'education_docs', 'not a JSON object'
        FROM education_docs ANTI JOIN ({records.EDUCATION_OBJECTS}) USING (_id)
        UNION ALL SELECT 'students', 'filhos is no bigint' FROM students ANTI JOIN ({records.STUDENT_ROWS}) USING (_id)
        UNION ALL SELECT 'grades', 'nota is no double' FROM grades WHERE NOT {records.GRADE_IS_VALID})
    WHERE reason <> '' GROUP BY ALL"""

RECOVERED_ANSWERS = rf"""
    WITH readings AS (
        SELECT *, coalesce({sql.day_first_date("raw_value")}, {sql.lenient_timestamp("raw_value")}::DATE) AS reading
        FROM ({records.unpivot(records.BOTH_EXPORTS, ["cep", "esta_empregado", *DATE_COLUMNS])})
    ), salvaged AS (
        SELECT field, raw_value, CASE field
            WHEN 'cep' THEN CASE WHEN regexp_full_match(raw_value, ' *\d{{4,5}}-\d{{3}} *')
                THEN lpad(translate(raw_value, '- ', ''), 8, '0') END
            WHEN 'esta_empregado' THEN CASE WHEN lower({sql.strip("raw_value")}) = 'não' THEN 'Nao' END
            ELSE CASE WHEN {sql.form_date("raw_value")} IS NULL AND year(reading) <= 2024 THEN reading::VARCHAR END
            END AS salvaged
        FROM readings
    )
    SELECT *, count(*) AS n_rows FROM salvaged WHERE salvaged.salvaged IS NOT NULL GROUP BY ALL"""

HEADER_ALIASES = f"""
    WITH found AS (
        SELECT name, answer, name IN ({sql.literal_list(schemas.APPLICANT_HEADERS)}) AS is_known
        FROM (
            SELECT unnest(header[2:]) AS name, unnest(fields[2:len(header)]) AS answer
            FROM (SELECT header, unnest(records) AS fields FROM ({records.SPLIT_FILES})))
        WHERE {sql.blank_to_null("answer")} IS NOT NULL
    ), compared AS (
        SELECT lost.name AS header, lost.n_values, known.name AS closest, count(known.name) / lost.n_values AS share
        FROM (SELECT *, count(*) OVER (PARTITION BY name) AS n_values FROM found WHERE NOT is_known) lost
        LEFT JOIN (SELECT DISTINCT * FROM found WHERE is_known) known USING (answer)
        GROUP BY lost.name, lost.n_values, known.name
    )
    SELECT header, n_values, CASE WHEN share >= 0.5 THEN closest END AS alias_of, share
    FROM compared QUALIFY row_number() OVER (PARTITION BY header ORDER BY share DESC, closest) = 1"""
