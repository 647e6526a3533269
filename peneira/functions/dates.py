"""Date and timestamp parsers. Unparseable text returns null and never raises an error.

Each result depends only on its input value, not on other rows or the session time zone.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column, let, matches
from peneira.functions.text import remove_literal

# The date range of a nanosecond timestamp. Dates outside it have a mistyped year and would break
# the DataFrame libraries that read the warehouse.
MIN_DATE = dt.date(1677, 9, 22)
MAX_DATE = dt.date(2262, 4, 11)
# Two-digit years below this are in the 2000s.
CENTURY_PIVOT = 25

_SLASH_DATE = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_TIME = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_DATE_AND_TIME = f"{_SLASH_DATE} +({_TIME})"
_SLASH_TIMESTAMP = f" *{_SLASH_DATE}((?: {_TIME})?) *"
_ISO_TIMESTAMP = (
    r" *([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:([T ][0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)? *"
)


class DateParts(NamedTuple):
    day: Column
    month: Column
    year_digits: Column


def extract_date_parts(text: ColumnOrName) -> DateParts:
    """Extract the parts of a leading DD/MM/ date with a two- to four-digit year. Trailing text is ignored."""
    date_text = F.regexp_substr(
        as_column(text), F.lit(r"\A[0-9]{2}/[0-9]{2}/[0-9]{2,4}")
    )
    day, month = (F.substring(date_text, start, 2).cast("int") for start in (1, 4))
    return DateParts(day, month, F.substring(date_text, 7, 4))


def expand_two_digit_year(year_digits: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Cast the year to an integer, mapping two-digit years into the 100-year window starting at ``1900 + pivot``."""
    year = year_digits.cast("int")
    return F.when(
        F.length(year_digits) == 2, F.pmod(year - pivot, 100) + (1900 + pivot)
    ).otherwise(year)


def is_future_year(year: Column, current_year: int | None) -> Column:
    """Check whether the year is after ``current_year``, or after the current date's year if that is None."""
    return year > (F.year(F.current_date()) if current_year is None else current_year)


def null_if_future_year(year: Column, current_year: int | None = None) -> Column:
    """Return the year, or null if it is after ``current_year``. Later dates in that year are not treated as typos."""
    return F.when(~is_future_year(year, current_year), year)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian calendar date, or return null if it is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def is_in_supported_range(moment: Column) -> Column:
    """Check whether a date or timestamp falls between ``MIN_DATE`` and ``MAX_DATE``, inclusive."""
    return moment.cast("date").between(MIN_DATE, MAX_DATE)


def _null_if_out_of_range(moment: Column) -> Column:
    return F.when(is_in_supported_range(moment), moment)


def _replace_full_match(text: ColumnOrName, pattern: str, template: str) -> Column:
    """Substitute the capture groups of ``pattern`` into ``template``. Return null unless the whole string matches."""
    return F.when(
        matches(text, pattern),
        F.regexp_replace(as_column(text), rf"\A{pattern}\z", template),
    )


def form_date(
    text: ColumnOrName, current_year: int | None = None, pivot: int = CENTURY_PIVOT
) -> Column:
    """Parse a day-first date from the application form. Dates in a future year return null."""
    day, month, year_digits = extract_date_parts(text)
    year = let(
        year_digits,
        lambda digits: null_if_future_year(
            expand_two_digit_year(digits, pivot), current_year
        ),
    )
    return let(try_make_date(year, month, day), _null_if_out_of_range)


def form_date_parse_status(
    text: ColumnOrName, current_year: int | None = None
) -> Column:
    """Return the parse status for ``form_date``: ok, no_match, future_year, impossible or out_of_range."""
    day, month, year_digits = extract_date_parts(text)
    year = expand_two_digit_year(year_digits)
    return (
        F.when(year_digits.isNull(), "no_match")
        .when(is_future_year(year, current_year), "future_year")
        .otherwise(_date_validation_status(try_make_date(year, month, day)))
    )


def _date_validation_status(moment: Column) -> Column:
    return (
        F.when(moment.isNull(), "impossible")
        .when(is_in_supported_range(moment), "ok")
        .otherwise("out_of_range")
    )


def _parse_day_first_timestamp_unbounded(text: ColumnOrName) -> Column:
    return _replace_full_match(text, _DATE_AND_TIME, "$3-$2-$1 $4").try_cast(
        "timestamp_ntz"
    )


def day_first_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``day/month/year hour:minute:second`` as a timestamp without time zone."""
    return _null_if_out_of_range(_parse_day_first_timestamp_unbounded(text))


def signature_time(text: ColumnOrName) -> Column:
    """The time stamped on a signed document, such as ``05/03/2024, 14:30:00``."""
    return day_first_timestamp(remove_literal(text, ","))


def signature_time_parse_status(text: ColumnOrName) -> Column:
    """Return the parse status for ``signature_time``: ok, no_match, impossible or out_of_range."""
    without_commas = remove_literal(text, ",")
    status = _date_validation_status(
        _parse_day_first_timestamp_unbounded(without_commas)
    )
    return F.when(matches(without_commas, _DATE_AND_TIME), status).otherwise("no_match")


def day_first_date(text: ColumnOrName) -> Column:
    """Parse ``day/month/year`` with no time component. Single-digit days and months are accepted."""
    return _null_if_out_of_range(
        _replace_full_match(text, f" *{_SLASH_DATE} *", "$3-$2-$1").try_cast("date")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Strictly parse a YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        as_column(text).try_cast("date"),
    )


def lenient_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp by trying ISO, month-first and day-first formats in order, each with an optional time.

    Fractional seconds and UTC offsets are dropped, leaving the wall-clock time in whole seconds.
    """
    starts_with_month = as_column(text).rlike(r"\A *(?:0?[1-9]|1[0-2])/")
    iso_text = F.coalesce(
        _replace_full_match(text, _ISO_TIMESTAMP, "$1$2"),
        F.when(
            starts_with_month, _replace_full_match(text, _SLASH_TIMESTAMP, "$3-$1-$2$4")
        ),
        _replace_full_match(text, _SLASH_TIMESTAMP, "$3-$2-$1$4"),
    )
    return _null_if_out_of_range(iso_text.try_cast("timestamp_ntz"))


def as_utc(wall_clock: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    since_epoch = as_column(wall_clock) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp)) / 86_400).cast("int")
    )


def format_date(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as YYYY-MM-DD."""
    return as_column(moment).cast("date").cast("string")


def format_timestamp(wall_clock: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS, dropping fractional seconds."""
    return F.substring_index(
        as_column(wall_clock).cast("timestamp_ntz").cast("string"), ".", 1
    )
