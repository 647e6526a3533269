import datetime as dt
import itertools
from functools import partial

import pytest
from pyspark.sql import functions as F

from peneira.functions import dates
from peneira.session import temporary_settings
from tests.support import assert_column_results, evaluate_column_function


def _date_or_none(year, month, day):
    try:
        date = dt.date(year, month, day)
    except ValueError:
        return None
    return date if dates.MIN_DATE <= date <= dates.MAX_DATE else None


DATE_PARTS = list(
    itertools.product((0, 1677, 1900, 2000, 2023, 2024), range(14), range(33))
)


def test_form_date_accepts_only_valid_dates(spark):
    expected = {
        f"{day:02}/{month:02}/{year:04}": _date_or_none(year, month, day)
        for year, month, day in DATE_PARTS
    }
    assert_column_results(spark, partial(dates.form_date, current_year=2024), expected)


def test_day_first_date_accepts_only_valid_dates(spark):
    expected = {
        f"{day}/{month}/{year:04}": _date_or_none(year, month, day)
        for year, month, day in DATE_PARTS
    }
    assert_column_results(
        spark,
        dates.day_first_date,
        expected | {"2020-04-03": None, "03/04/2020 10:00:00": None},
    )


def test_lenient_timestamp_tries_month_first_then_day_first(spark):
    expected = {
        f"{first}/{second}/2023": _date_or_none(2023, first, second)
        or _date_or_none(2023, second, first)
        for first, second in itertools.product(range(33), repeat=2)
    }
    assert_column_results(
        spark, lambda text: dates.lenient_timestamp(text).cast("date"), expected
    )


def test_form_date_parse_status_matches_parsed_value(spark):
    expected = {
        "05/03/24": (dt.date(2024, 3, 5), "ok"),
        "05/03/25": (dt.date(1925, 3, 5), "ok"),
        "31/12/2024 10:00": (dt.date(2024, 12, 31), "ok"),
        "01/01/2025": (None, "future_year"),
        "31/04/2020": (None, "impossible"),
        "05/03/199": (None, "out_of_range"),
        "29/02/0000": (None, "out_of_range"),
        "5/3/2020": (None, "no_match"),
        " 05/03/2020": (None, "no_match"),
    }
    assert_column_results(
        spark,
        lambda raw: F.struct(
            dates.form_date(raw, 2024), dates.form_date_parse_status(raw, 2024)
        ),
        expected,
    )


def test_current_year_defaults_to_system_clock(spark):
    year = dt.date.today().year
    assert_column_results(
        spark,
        dates.form_date,
        {f"01/01/{year - 1}": dt.date(year - 1, 1, 1), f"01/01/{year + 2}": None},
    )


def test_parses_signature_timestamps(spark):
    expected = {
        "05/03/2024, 14:30:00": dt.datetime(2024, 3, 5, 14, 30),
        "5/3/2099   1:2:3": dt.datetime(2099, 3, 5, 1, 2, 3),
        "05/03/2024,14:30:00": None,
        "05/03/2024": None,
        "05/03/2024 14:30:60": None,
    }
    assert_column_results(spark, dates.signature_time, expected)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parsing_preserves_wall_clock_time_in_any_session_timezone(spark, zone):
    # The second timestamp falls in a daylight saving time gap in São Paulo.
    texts = ["2020-04-03T10:20:30.900-03:00", "2018-11-04 00:30:00", "25/04/1700"]
    expected = [
        dt.datetime(2020, 4, 3, 10, 20, 30),
        dt.datetime(2018, 11, 4, 0, 30),
        dt.datetime(1700, 4, 25),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        formatted = evaluate_column_function(
            spark,
            lambda text: dates.format_timestamp(dates.lenient_timestamp(text)),
            texts,
        )
        epoch_seconds = evaluate_column_function(
            spark,
            lambda text: F.unix_seconds(dates.as_utc(dates.lenient_timestamp(text))),
            texts,
        )
    assert formatted == list(map(str, expected))
    assert epoch_seconds == [ts.replace(tzinfo=dt.UTC).timestamp() for ts in expected]
