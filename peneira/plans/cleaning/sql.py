"""DuckDB queries for the value dictionaries and cleaning reports."""

from pyspark.sql.types import StringType

from peneira.functions import sql
from peneira.functions.vocabulary import COURSE_RULES
from peneira.records import sql as records
from peneira.records.applicants import DATE_COLUMNS, SIGNATURE_COLUMN
from peneira.records.education import DATE_FIELDS, TEXT_FIELDS
from peneira.schemas import APPLICANTS, EXPORT_COLUMNS


def _value_counts_sql(fields) -> str:
    return f"""
        SELECT field, raw_value, count(*) AS n_rows FROM ({records.unpivot(records.BOTH_EXPORTS, fields)})
        WHERE {sql.blank_to_null("raw_value")} IS NOT NULL GROUP BY ALL"""


def _case_by_field_sql(cleaners) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {cleaner('raw_value')}"
        for name, cleaner in cleaners.items()
    )
    return f"CASE field {cases} END"


APPLICANT_TEXTS = f"""
    SELECT field, raw_value, {_case_by_field_sql(records.TEXT_CLEANERS)} AS cleaned, n_rows
    FROM ({_value_counts_sql(records.TEXT_CLEANERS)})"""

COURSE_NAMES = f"""
    SELECT raw_value, {sql.normalize_course("raw_value")} AS cleaned, n_rows
    FROM (
        SELECT {sql.blank_to_null("curso_formacao")} AS raw_value, count(*) AS n_rows
        FROM ({records.BOTH_EXPORTS}) GROUP BY ALL)"""

APPLICANT_DATES = rf"""
    WITH readings AS (
        SELECT *, {sql.parse_form_year("raw_value")} IS NOT NULL AS is_match,
            {sql.parse_form_year("raw_value")} > 2024 AS is_future, {sql.parse_form_date_unbounded("raw_value")}::TIMESTAMP AS reading
        FROM ({_value_counts_sql(DATE_COLUMNS)})
        UNION ALL
        SELECT *, regexp_full_match(replace(raw_value, ',', ''), '\d\d?/\d\d?/\d{{4}} +\d\d?:\d\d?:\d\d?'), false,
            {sql.parse_day_first_timestamp_unbounded("replace(raw_value, ',', '')")}
        FROM ({_value_counts_sql([SIGNATURE_COLUMN])})
    ), judged AS (
        SELECT *, CASE WHEN NOT is_match THEN 'no_match' WHEN is_future THEN 'future_year'
            WHEN reading IS NULL THEN 'impossible'
            WHEN {sql.null_if_out_of_range("reading")} IS NULL THEN 'out_of_range' ELSE 'ok' END AS verdict
        FROM readings
    )
    SELECT field, raw_value, verdict, CASE WHEN verdict = 'ok' THEN reading END AS parsed, n_rows FROM judged"""

DOCUMENT_DATES = f"""
    WITH found AS (
        {records.unpivot("FROM students", ["data_nascimento"])}
        UNION ALL {records.unpivot("FROM grades", ["data_inscricao"])}
        UNION ALL SELECT field, raw_value FROM ({records.select_education_values(DATE_FIELDS)})
    ), readings AS (
        SELECT field, raw_value, {sql.lenient_timestamp("raw_value")} AS lenient,
            {sql.day_first_date("raw_value")} AS day_first
        FROM found WHERE raw_value IS NOT NULL
    )
    SELECT *, coalesce(lenient::DATE <> day_first, false) AS conflicting, count(*) AS n_rows
    FROM readings GROUP BY ALL"""

EDUCATION_TEXTS = f"""
    SELECT field, raw_value, {sql.repair_mojibake("raw_value")} AS repaired,
        coalesce({sql.repaired_title("raw_value")}, 'Não Informado') AS cleaned, n_rows
    FROM (
        SELECT field, raw_value, count(*) AS n_rows
        FROM ({records.select_education_values(TEXT_FIELDS)}) WHERE kind IN ('VARCHAR', 'NULL') GROUP BY ALL)"""

REPAIRED_LISTS = f"""
    SELECT _id AS source_id, field, {sql.clean_json("value", sql.repair_mojibake)} AS repaired,
        len(strings) AS n_strings,
        len(list_filter(strings, lambda item: item <> {sql.repair_mojibake("item")})) AS n_changed
    FROM (
        SELECT *, {sql.extract_json_strings("value")} AS strings
        FROM ({records.select_education_values(TEXT_FIELDS)}) WHERE kind = 'ARRAY')"""

_MARKED_RULES = ", ".join(
    f"({rule_no}, {sql.literal_list([term, *sql.marked_rule(term, replacement)])})"
    for rule_no, (term, replacement) in enumerate(COURSE_RULES, start=1)
)

RULE_USAGE = f"""
    WITH RECURSIVE rules(rule_no, rule_key, find, new) AS (VALUES {_MARKED_RULES}),
    steps(rule_no, start, n_rows, text, fired, cascaded) AS (
        SELECT 0, start, sum(n_rows), start, false, false
        FROM (SELECT {sql.mark_words(f"lower({sql.strip('raw_value')})")} AS start, n_rows
            FROM ({_value_counts_sql(["curso_formacao"])}))
        GROUP BY start
        UNION ALL
        SELECT rules.rule_no, start, n_rows, replace(replace(text, find, new), {sql.literal_list(sql.JOIN_WORDS)}),
            contains(text, find), NOT contains(start, find)
        FROM steps JOIN rules ON rules.rule_no = steps.rule_no + 1
    )
    SELECT rule_no, rule_key, coalesce(sum(n_rows), 0)::BIGINT AS n_rows, count(start) AS n_values,
        coalesce(sum(n_rows) FILTER (cascaded), 0)::BIGINT AS n_cascaded
    FROM rules LEFT JOIN (FROM steps WHERE fired) USING (rule_no) GROUP BY rule_no, rule_key"""

RULE_STABILITY = f"""
    WITH RECURSIVE passes(cleaned, n_rows, n_changes, final_text) AS (
        SELECT cleaned, sum(n_rows)::BIGINT, 0, cleaned FROM ({COURSE_NAMES}) GROUP BY cleaned
        UNION ALL
        SELECT cleaned, n_rows, n_changes + 1, again
        FROM (SELECT *, {sql.normalize_course("final_text")} AS again FROM passes)
        WHERE n_changes < 5 AND again <> final_text
    )
    SELECT *, n_changes < 5 AS settled FROM passes QUALIFY n_changes = max(n_changes) OVER (PARTITION BY cleaned)"""

LIKELY_TYPOS = rf"""
    WITH words AS (
        SELECT word, count(*) AS n
        FROM (
            SELECT unnest(regexp_extract_all(lower(cursoFormacao), '\pL+')) AS word
            FROM ({records.LOADED_APPLICANTS}) WHERE cursoFormacao <> 'Não Informado')
        WHERE length(word) >= 5 GROUP BY word
    ), spelled AS ({sql.with_single_byte_encoding("words", "word")})
    SELECT rare.word, common.word AS suggestion, levenshtein(rare.spelling, common.spelling)::INT AS distance,
        rare.n AS n_word, common.n AS n_suggestion
    FROM spelled rare JOIN spelled common ON common.n >= 10 * rare.n
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY rare.word ORDER BY distance, common.n DESC, common.word) = 1"""

CITIES_BY_SECTOR = f"""
    WITH places AS (
        SELECT row_no, CASE WHEN length(code) = 8 THEN code[:5] END AS sector, given
        FROM (
            SELECT row_no, {records.clean_answer("cep")} AS code, {records.clean_answer("cidade")} AS given
            FROM applicants_a)
    ), usual_cities AS (
        SELECT sector, given AS usual FROM places WHERE given IS NOT NULL GROUP BY sector, given
        QUALIFY row_number() OVER (PARTITION BY sector ORDER BY count(*) DESC, given) = 1
    )
    SELECT row_no, sector, coalesce(given, usual) AS cidade, given IS NULL AND usual IS NOT NULL AS filled,
        coalesce(given <> usual, false) AS disagrees
    FROM places LEFT JOIN usual_cities USING (sector)"""

CELL_OUTCOMES = f"""
    WITH compared AS (
        SELECT unnest([{sql.literal_list(EXPORT_COLUMNS)}]) AS field,
            unnest([{", ".join(str(field.dataType == StringType()) for field in APPLICANTS)}]) AS is_text,
            unnest([{", ".join(map(sql.blank_to_null, EXPORT_COLUMNS))}]) AS given,
            unnest([{", ".join(f"({records.clean_answer(name)})::VARCHAR" for name in EXPORT_COLUMNS)}]) AS loaded
        FROM ({records.MERGED_EXPORTS}) WHERE {records.ANSWERS_ARE_VALID}
    )
    SELECT field,
        count(is_text) FILTER (given IS NULL AND loaded IS NULL) AS n_blank,
        count(loaded) FILTER (given IS NULL) AS n_filled,
        count(given) FILTER (loaded IS NULL) AS n_lost,
        count(*) FILTER (is_text AND given <> loaded) AS n_changed,
        count(given) - n_lost - n_changed AS n_kept,
        n_lost / nullif(count(given), 0) AS lost_share
    FROM (SELECT unnest([{sql.literal_list(EXPORT_COLUMNS)}]) AS field) LEFT JOIN compared USING (field) GROUP BY field"""

_SAMPLED_CLEANERS = {**records.TEXT_CLEANERS, "curso_formacao": sql.normalize_course}

# The population from which the sample of changed cells is drawn.
CHANGED_CELLS = f"""
    SELECT *, count(*) OVER (PARTITION BY field) AS n_population
    FROM (
        SELECT field, row_no, raw_value, {_case_by_field_sql(_SAMPLED_CLEANERS)} AS cleaned
        FROM ({records.unpivot("FROM applicants_a", _SAMPLED_CLEANERS, keep="row_no")})
        WHERE {sql.blank_to_null("raw_value")} IS NOT NULL)
    WHERE cleaned IS DISTINCT FROM raw_value"""
