"""DuckDB SQL equivalents of the step previews."""

from collections.abc import Callable, Iterable

from peneira import schemas
from peneira.functions import sql
from peneira.records import sql as records
from peneira.records.applicants import COURSE_COLUMN, DATE_COLUMNS, SIGNATURE_COLUMN

_RAW = "raw_value"


def _preview_export_column(name: str, result_expr: str) -> str:
    return f"SELECT *, {result_expr} AS result FROM (SELECT row_no, {name} AS raw_value FROM applicants_a)"


def _preview_document_field(table: str, name: str, result_expr: str) -> str:
    return f"SELECT *, {result_expr} AS result FROM (SELECT _id, {name} AS raw_value FROM {table})"


def _preview_education_field(key: str, result_expr: str) -> str:
    return _preview_document_field(
        f"({records.select_education_values([key])})", _RAW, result_expr
    )


def _select_list(names: Iterable[str], clean: Callable[[str], str]) -> str:
    return ", ".join(f"{clean(name)} AS {name}" for name in names)


FILLED_COURSES = _preview_export_column(
    COURSE_COLUMN, "coalesce(raw_value, 'Não Informado')"
)
ALLOWED_ANSWERS = _preview_export_column(
    "esta_empregado", "CASE WHEN raw_value IN ('sim', 'nao') THEN raw_value END"
)
RECODED_COUNTRIES = _preview_export_column(
    "pais", "if(raw_value IN ('brazil', 'brasilien'), 'brasil', raw_value)"
)
LOWER_CASE_COURSES = _preview_export_column(COURSE_COLUMN, "lower(raw_value)")
UPPER_CASE_AGENCIES = _preview_export_column("orgao_expedidor", "upper(raw_value)")
STRIPPED_COURSES = _preview_export_column(COURSE_COLUMN, sql.strip(_RAW))
TITLE_CASE_STREETS = _preview_export_column("logradouro", sql.title_case(_RAW))
CAPITALIZED_COUNTRIES = _preview_export_column("pais", sql.capitalize(_RAW))
UNPUNCTUATED_TAX_IDS = _preview_document_field(
    "students", "cpf", sql.strip_id_punctuation(_RAW)
)
TIMES_WITHOUT_COMMAS = _preview_export_column(
    SIGNATURE_COLUMN, "replace(raw_value, ',', '')"
)
PADDED_POSTAL_CODES = _preview_export_column("cep", sql.zero_pad_code(_RAW))
REPAIRED_SCHOOLS = _preview_education_field("instituicao", sql.repair_mojibake(_RAW))
BIRTH_YEARS = _preview_export_column("data_nascimento", sql.parse_form_year(_RAW))
PAST_BIRTH_YEARS = f"SELECT * REPLACE (CASE WHEN result <= 2024 THEN result END AS result) FROM ({BIRTH_YEARS})"
VALID_BIRTH_DATES = _preview_export_column(
    "data_nascimento",
    f"CASE WHEN {sql.parse_form_year(_RAW)} > 0 THEN {sql.parse_form_date_unbounded(_RAW)}::VARCHAR END",
)
DAY_FIRST_ENROLMENTS = _preview_document_field(
    "grades",
    "data_inscricao",
    sql.null_if_out_of_range(sql.parse_day_first_timestamp_unbounded(_RAW)),
)
DAY_FIRST_COURSE_STARTS = _preview_education_field(
    "dataInicio", sql.day_first_date(_RAW)
)
LENIENT_ENROLMENTS = _preview_document_field(
    "grades", "data_inscricao", sql.lenient_timestamp(_RAW)
)
ISO_ENROLMENTS = _preview_document_field(
    "grades", "data_inscricao", f"{sql.lenient_timestamp(_RAW)}::VARCHAR"
)
LISTS_AS_JSON = f"""
    SELECT _id, {_select_list(["idiomas", "experiencia_profissional"], "if({0} IS NULL, NULL, to_json({0})::VARCHAR)".format)}
    FROM students"""
REPAIRED_LANGUAGES = _preview_document_field(
    "students",
    "idiomas",
    f"list_transform(raw_value, lambda entry: {sql.repair_mojibake('entry')})",
)
CLEAN_EARLIER_COURSES = _preview_education_field(
    "curso", f"coalesce({sql.repaired_title(_RAW)}, 'Não Informado')"
)
YES_NO_ANSWERS = _preview_export_column("esta_empregado", sql.normalize_yes_no(_RAW))
NORMALIZED_COUNTRIES = _preview_export_column("pais", sql.normalize_country(_RAW))
NORMALIZED_COURSES = _preview_export_column(COURSE_COLUMN, sql.normalize_course(_RAW))
TERMINATION_TIMES = _preview_export_column(SIGNATURE_COLUMN, sql.signature_time(_RAW))

BIRTH_DATE_PARTS = f"""
    SELECT row_no, raw_value, if(result IS NULL, NULL, raw_value[1:2])::INT AS day,
        if(result IS NULL, NULL, raw_value[4:5])::INT AS month, result AS year_digits
    FROM ({_preview_export_column("data_nascimento", sql.year_digits(_RAW))})"""

EDUCATION_FIELDS = f"""
    SELECT _id, {", ".join(f"doc ->> '{key}' AS {schemas.source_name(key)}" for key in schemas.EDUCATION_KEYS)}
    FROM ({records.EDUCATION_OBJECTS})"""
GRADES_WITHOUT_ID = "SELECT * EXCLUDE (_id) FROM grades"
EXPORT_WITHOUT_ROW_NUMBER = "SELECT * EXCLUDE (row_no) FROM applicants_b"
EXPORT_WITH_NULL_MOTHER = "SELECT *, NULL::VARCHAR AS nome_mae FROM applicants_b"
EXPORT_WITH_DECLARED_NAMES = f"SELECT * FROM applicants_a AS renamed(row_no, {', '.join(schemas.APPLICANTS.names)})"
DECLARED_GRADE_FIELDS = "SELECT * EXCLUDE (_id, created_at) FROM grades"
TITLE_CASE_ANSWERS = f"SELECT row_no, {_select_list(records.TITLE_CASE_COLUMNS, sql.title_case)} FROM applicants_a"
FORM_DATES = (
    f"SELECT row_no, {_select_list(DATE_COLUMNS, sql.form_date)} FROM applicants_a"
)
EXPORT_WITH_UNANSWERED_AS_NULL = f"""
    SELECT row_no, {_select_list(schemas.EXPORT_COLUMNS, "nullif({}, 'undefined')".format)} FROM applicants_a"""
DISTINCT_EXPORT_ROWS = "SELECT DISTINCT * EXCLUDE (row_no) FROM applicants_a"
ALL_EXPORT_ROWS = (
    "SELECT * FROM applicants_a UNION ALL BY NAME SELECT * FROM applicants_b"
)
CONFORMED_GRADES = f"""
    SELECT _id, id_notas AS IdNotas, number AS nota, nota IS NULL OR number IS NOT NULL AS fits
    FROM (SELECT *, {sql.read_double("nota")} AS number FROM grades)"""
EXPORT_CSV_ROUND_TRIP = f"""SELECT row_no, {_select_list(schemas.EXPORT_COLUMNS, "nullif({}, '')".format)} FROM applicants_a"""
PUBLISHED_EDUCATION = f"""
    SELECT * EXCLUDE (source_id)
        REPLACE ({_select_list(["IdFormacao", "status", "curso", "instituicao", "areaFormacao"], "nullif({}, '')".format)})
    FROM ({records.RELATIONAL_EDUCATION_ROWS})"""
LATEST_EXPORT = "SELECT * FROM applicants_b"
