"""DuckDB equivalents of the record cleaning logic, as queries over views named after the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from peneira import schemas
from peneira.functions import sql
from peneira.functions.missing import NOT_INFORMED, NULL_TOKENS
from peneira.schemas import source_name

TITLE_CASE_COLUMNS = (
    "cidade",
    "bairro",
    "logradouro",
    "status_inscricao",
    "chapa_parceiro",
    "lideranca_parceiro",
    "nome2",
)
TEXT_CLEANERS: dict[str, Callable[[str], str]] = {
    **dict.fromkeys(TITLE_CASE_COLUMNS, sql.title_case),
    "orgao_expedidor": "upper({})".format,
    "esta_empregado": sql.normalize_yes_no,
    "pais": sql.normalize_country,
    "cep": sql.zero_pad_code,
}
STRICT_READERS = {
    **dict.fromkeys(
        ("media_teste_logico", "media_teste_tecnico", "nota_dinamica"), sql.read_double
    ),
    **dict.fromkeys(("laudo", "colaborador_parceiro"), sql.read_boolean),
}
_READERS = {
    **STRICT_READERS,
    **dict.fromkeys(
        ("data_nascimento", "data_expedicao", "data_inscricao"), sql.form_date
    ),
    "data_assinatura_distrato": sql.signature_time,
}


def clean_answer(name: str) -> str:
    """Return the SQL expression that cleans and casts one raw export column."""
    answer = sql.blank_to_null(name)
    if name in _READERS:
        return sql.let(answer, _READERS[name])
    cleaner = {**TEXT_CLEANERS, "curso_formacao": sql.normalize_course}.get(name)
    return f"nullif({cleaner(answer)}, '')" if cleaner else answer


def unpivot(query: str, columns: Iterable[str], keep: str = "") -> str:
    """Return a query that unpivots ``columns`` into ``field`` and ``raw_value`` rows."""
    columns = list(columns)
    return f"""SELECT unnest([{sql.literal_list(columns)}]) AS field, unnest([{", ".join(columns)}]) AS raw_value, {keep}
        FROM ({query})"""


CLEANED_ANSWERS = ", ".join(
    f"{clean_answer(source_name(name))} AS {name}" for name in schemas.APPLICANTS.names
)
ANSWERS_ARE_VALID = " AND ".join(
    f"({sql.blank_to_null(name)} IS NULL OR {parse(name)} IS NOT NULL)"
    for name, parse in STRICT_READERS.items()
)
_NULL_NORMALIZED_COLUMNS = ", ".join(
    f"{sql.token_to_null(name)} AS {name}" for name in schemas.EXPORT_COLUMNS
)

BOTH_EXPORTS = """
    SELECT 'applicants_a' AS source, * FROM applicants_a
    UNION ALL BY NAME SELECT 'applicants_b' AS source, * FROM applicants_b"""

MERGED_EXPORTS = f"SELECT DISTINCT {_NULL_NORMALIZED_COLUMNS} FROM ({BOTH_EXPORTS})"

LOADED_APPLICANTS = (
    f"SELECT {CLEANED_ANSWERS} FROM (FROM ({MERGED_EXPORTS}) WHERE {ANSWERS_ARE_VALID})"
)

APPLICATIONS = f"""
    WITH keyed AS (
        SELECT source, row_no, {sql.clean_cpf("cpf2")} AS person_no, {CLEANED_ANSWERS}
        FROM (FROM ({BOTH_EXPORTS}) WHERE {ANSWERS_ARE_VALID})
    ), winners AS (
        FROM keyed WHERE person_no IS NOT NULL AND dataInscricao IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY person_no, dataInscricao, source)
    )
    SELECT * EXCLUDE (source, row_no) REPLACE (max(nomeMae) OVER application AS nomeMae),
        CASE WHEN count(*) OVER application = 2 THEN 'both' ELSE source[-1] END AS origin
    FROM winners
    WINDOW application AS (PARTITION BY person_no, dataInscricao)
    QUALIFY source = max(source) OVER application"""

_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))"""

SPLIT_FILES = rf"""
    SELECT file_id, csv_text, coalesce(records[1], []) AS header, records[2:] AS records
    FROM (
        SELECT *, list_transform(
            list_filter(
                regexp_extract_all(
                    regexp_replace(coalesce(csv_text, ''), '^\x{{feff}}', '') || chr(10),
                    '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                lambda line: line <> ''),
            lambda line: {_FIELDS}) AS records
        FROM applicant_files)"""

_COLUMNS_BY_HEADER = ", ".join(
    f"fields[list_position(header[2:], {sql.literal(header)}) + 1] AS {source_name(name)}"
    for header, name in schemas.APPLICANT_HEADERS.items()
)

LOADED_FILE_RECORDS = f"""
    WITH records AS (SELECT header, unnest(records) AS fields FROM ({SPLIT_FILES})),
    bound AS (SELECT {_COLUMNS_BY_HEADER} FROM records WHERE len(fields) <= len(header))
    SELECT {CLEANED_ANSWERS} FROM (FROM (SELECT DISTINCT {_NULL_NORMALIZED_COLUMNS} FROM bound) WHERE {ANSWERS_ARE_VALID})"""


def _select_collection(table: str, columns: Iterable[str], **overrides: str) -> str:
    select_list = ", ".join(
        overrides.get(name, f"nullif({source_name(name)}, '')") + f" AS {name}"
        for name in columns
    )
    return f"SELECT _id, {select_list} FROM {table}"


GRADE_IS_VALID = (
    f"(coalesce(nota, '') IN ('', 'NaN') OR {sql.read_double('nota')} IS NOT NULL)"
)

# These three queries select the document's `_id` before the schema columns.
STUDENT_ROWS = _select_collection(
    f"(FROM students WHERE coalesce(filhos, '') = '' OR {sql.read_integer('filhos')} IS NOT NULL)",
    schemas.STUDENTS.names,
    cpf=f"nullif({sql.strip_id_punctuation('cpf')}, '')",
    cep=f"nullif({sql.strip_id_punctuation('cep')}, '')",
    filhos=sql.read_integer("filhos"),
    dataNascimento=sql.lenient_timestamp("data_nascimento"),
    idiomas="CASE WHEN idiomas IS NOT NULL THEN to_json(idiomas)::VARCHAR END",
    experienciaProfissional=(
        "CASE WHEN experiencia_profissional IS NOT NULL THEN to_json(experiencia_profissional)::VARCHAR END"
    ),
)
GRADE_ROWS = _select_collection(
    f"(FROM grades WHERE {GRADE_IS_VALID})",
    schemas.GRADES.names,
    nota=sql.read_double("nota"),
    dataInscricao=sql.lenient_timestamp("data_inscricao"),
)
BOOTCAMP_ROWS = _select_collection("bootcamps", schemas.BOOTCAMPS.names)


def select_latest_per_key(query: str, key: str) -> str:
    """Return a query that selects the row with the highest ``_id`` for each non-null key."""
    return f"FROM ({query}) WHERE {key} IS NOT NULL QUALIFY _id = max(_id) OVER (PARTITION BY {key})"


CURRENT_STUDENTS = f"SELECT * EXCLUDE (_id), _id AS source_id FROM ({select_latest_per_key(STUDENT_ROWS, 'IdEstudante')})"
SHEET_OWNERS = select_latest_per_key(
    "FROM students WHERE id_estudante IS NOT NULL", "id_notas"
)
VALID_CHANGES = """
    SELECT DISTINCT * FROM student_changes WHERE id_estudante IS NOT NULL AND op IN ('insert', 'update', 'delete')"""

EDUCATION_OBJECTS = """
    FROM (SELECT _id, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc FROM education_docs)
    WHERE json_type(doc) = 'OBJECT'"""


def select_education_values(keys: Iterable[str]) -> str:
    """Return a query with one row per object and key: JSON ``value``, type (``kind``) and, for strings, ``raw_value``."""
    return f"""
        SELECT _id, field, json_extract(doc, field) AS value, coalesce(json_type(value), 'NULL') AS kind,
            CASE WHEN kind = 'VARCHAR' THEN json_extract_string(doc, field) END AS raw_value
        FROM (SELECT *, unnest([{sql.literal_list(keys)}]) AS field FROM ({EDUCATION_OBJECTS}))"""


def _select_education(parse_date: Callable[[str], str], tokens_are_null: bool) -> str:
    def build_field_expr(key: str) -> str:
        text = f"json_extract_string(doc, '{key}')"
        value = f"json_extract(doc, '{key}')"
        if key.startswith("data"):
            return parse_date(text)
        if key == "IdFormacao":
            return sql.token_to_null(text) if tokens_are_null else text
        is_null_token = (
            f"{text} IN ({sql.literal_list(NULL_TOKENS)})"
            if tokens_are_null
            else "false"
        )
        return f"""CASE WHEN {text} IS NULL OR {is_null_token} THEN '{NOT_INFORMED}'
            WHEN json_type({value}) = 'VARCHAR' THEN {sql.repaired_title(text)}
            ELSE {sql.clean_json(value, sql.repaired_title)} END"""

    select_list = ", ".join(
        f"{build_field_expr(key)} AS {key}" for key in schemas.EDUCATION_KEYS
    )
    return f"SELECT _id AS source_id, {select_list} FROM ({EDUCATION_OBJECTS})"


WAREHOUSE_EDUCATION_ROWS = _select_education(
    sql.lenient_timestamp, tokens_are_null=True
)
RELATIONAL_EDUCATION_ROWS = _select_education(sql.day_first_date, tokens_are_null=False)
