"""Previews of each cell cleaner in isolation, returning the ID, ``raw_value`` and ``result`` for each source row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions import cleaners, dates, identifiers, missing, text
from peneira.functions.encoding import repair_mojibake
from peneira.functions.expressions import Cleaner
from peneira.functions.nested import clean_elements, to_json_text
from peneira.functions.rules import replace_terms
from peneira.functions.vocabulary import COURSE_ABBREVIATIONS, COURSE_TERMS
from peneira.operators.columns import cleaned
from peneira.records.applicants import COURSE_COLUMN, EXPORT_YEAR, SIGNATURE_COLUMN
from peneira.records.education import parse_education, string_field
from peneira.sources.documents import ID_COLUMN, PARSED_COLUMN
from peneira.sources.raw_tables import OLDER_EXPORT, read_raw


def preview(df: DataFrame, name: str, clean: Cleaner) -> DataFrame:
    """Select the first column of ``df``, plus column ``name`` before and after applying ``clean``."""
    return df.select(
        df.columns[0],
        cleaned(name, alias="raw_value"),
        cleaned(name, clean, alias="result"),
    )


def _preview_export_column(
    spark: SparkSession, data_dir: str, name: str, clean: Cleaner
) -> DataFrame:
    return preview(read_raw(spark, data_dir, OLDER_EXPORT), name, clean)


def _preview_enrolment_date(
    spark: SparkSession, data_dir: str, clean: Cleaner
) -> DataFrame:
    return preview(read_raw(spark, data_dir, "grades"), "data_inscricao", clean)


def _preview_education_field(
    spark: SparkSession, data_dir: str, key: str, clean: Cleaner
) -> DataFrame:
    parsed = parse_education(
        read_raw(spark, data_dir, "education_docs", spread=True), [key]
    )
    return preview(
        parsed.where(f"{PARSED_COLUMN} is not null").select(
            ID_COLUMN, string_field(key).alias(key)
        ),
        key,
        clean,
    )


def preview_fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null course names with a placeholder."""
    return _preview_export_column(spark, data_dir, COURSE_COLUMN, missing.fill_null)


def preview_keep_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw employment answers that are exactly "sim" or "nao" and set the rest to null."""
    return _preview_export_column(
        spark,
        data_dir,
        "esta_empregado",
        partial(missing.keep_allowed, allowed=cleaners.YES_NO),
    )


def preview_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode foreign spellings of Brazil in the country column, matching whole values only."""
    return _preview_export_column(
        spark,
        data_dir,
        "pais",
        partial(missing.recode, mapping=cleaners.COUNTRY_SPELLINGS),
    )


def preview_lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert course names to lower case."""
    return _preview_export_column(spark, data_dir, COURSE_COLUMN, text.lower_case)


def preview_upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the names of ID card issuing agencies to upper case."""
    return _preview_export_column(spark, data_dir, "orgao_expedidor", text.upper_case)


def preview_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from course names."""
    return _preview_export_column(spark, data_dir, COURSE_COLUMN, text.strip)


def preview_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert street names to title case."""
    return _preview_export_column(spark, data_dir, "logradouro", text.title_case)


def preview_capitalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize the first letter of each country name and lowercase the rest."""
    return _preview_export_column(spark, data_dir, "pais", text.capitalize)


def preview_strip_id_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dots and hyphens from students' CPFs (tax IDs)."""
    return preview(
        read_raw(spark, data_dir, "students"), "cpf", identifiers.strip_id_punctuation
    )


def preview_remove_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas from termination times."""
    return _preview_export_column(
        spark, data_dir, SIGNATURE_COLUMN, partial(text.remove_literal, unwanted=",")
    )


def preview_zero_pad_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros in postal codes."""
    return _preview_export_column(spark, data_dir, "cep", identifiers.zero_pad_code)


def preview_repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in institution names."""
    return _preview_education_field(spark, data_dir, "instituicao", repair_mojibake)


def preview_replace_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the typo and job title replacement rules to course names, matching case-insensitively."""
    return _preview_export_column(
        spark, data_dir, COURSE_COLUMN, partial(replace_terms, terms=COURSE_TERMS)
    )


def preview_expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in course names, matching case-insensitively."""
    return _preview_export_column(
        spark,
        data_dir,
        COURSE_COLUMN,
        partial(replace_terms, terms=COURSE_ABBREVIATIONS),
    )


def _year(raw: Column) -> Column:
    return dates.expand_two_digit_year(dates.extract_date_parts(raw).year_digits)


def preview_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading day, month and year digits of each birth date into separate columns instead of ``result``."""
    parts = [
        part.alias(name)
        for name, part in dates.extract_date_parts("data_nascimento")._asdict().items()
    ]
    return read_raw(spark, data_dir, OLDER_EXPORT).select(
        "row_no", F.col("data_nascimento").alias("raw_value"), *parts
    )


def preview_full_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract birth years, expanding two-digit years to four digits."""
    return _preview_export_column(spark, data_dir, "data_nascimento", _year)


def preview_null_future_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract birth years, setting those after the export year to null."""
    return _preview_export_column(
        spark,
        data_dir,
        "data_nascimento",
        lambda raw: dates.null_if_future_year(_year(raw), EXPORT_YEAR),
    )


def preview_calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate birth dates against the calendar. Results are strings because the year range is unbounded."""

    def normalize_date(raw: Column) -> Column:
        day, month, _ = dates.extract_date_parts(raw)
        return dates.format_date(
            dates.try_make_date(F.nullifzero(_year(raw)), month, day)
        )

    return _preview_export_column(spark, data_dir, "data_nascimento", normalize_date)


def preview_day_first_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enrolment dates strictly as day/month/year timestamps."""
    return _preview_enrolment_date(spark, data_dir, dates.day_first_timestamp)


def preview_day_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse course start dates strictly as day/month/year."""
    return _preview_education_field(spark, data_dir, "dataInicio", dates.day_first_date)


def preview_lenient_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enrolment dates as ISO, falling back to month-first and then day-first formats."""
    return _preview_enrolment_date(spark, data_dir, dates.lenient_timestamp)


def preview_format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format enrolment dates as ISO strings with second precision."""
    return _preview_enrolment_date(
        spark,
        data_dir,
        lambda raw: dates.format_timestamp(dates.lenient_timestamp(raw)),
    )


def preview_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize students' language and job arrays to JSON strings."""
    json_columns = [
        cleaned(name, to_json_text) for name in ("idiomas", "experiencia_profissional")
    ]
    return read_raw(spark, data_dir, "students").select(ID_COLUMN, *json_columns)


def preview_repair_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in each element of students' language arrays."""
    students = read_raw(spark, data_dir, "students")
    repair = partial(
        clean_elements,
        data_type=students.schema["idiomas"].dataType,
        clean=repair_mojibake,
    )
    return preview(students, "idiomas", repair)


def preview_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prior course names: repair mojibake, convert to title case and fill missing values with a placeholder."""
    return _preview_education_field(spark, data_dir, "curso", cleaners.clean_text)


def preview_normalize_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize employment answers to "Sim", "Nao" or null."""
    return _preview_export_column(
        spark, data_dir, "esta_empregado", cleaners.normalize_yes_no
    )


def preview_normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize country names."""
    return _preview_export_column(spark, data_dir, "pais", cleaners.normalize_country)


def preview_normalize_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize course names."""
    return _preview_export_column(
        spark, data_dir, COURSE_COLUMN, cleaners.normalize_course
    )


def preview_signature_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse termination times as timestamps."""
    return _preview_export_column(
        spark, data_dir, SIGNATURE_COLUMN, dates.signature_time
    )
