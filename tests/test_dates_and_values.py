from datetime import UTC, date, datetime, timedelta
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql.functions import col

from terrace.functions import dates
from terrace.operators import cleaning
from terrace.plans.care.definitions import AGE_BANDS, AGE_UNKNOWN
from tests.building import make_single_column_df, make_df, march_timestamp


def values(df, column):
    return df.toArrow()[column].to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_dates_matches_python(spark, ansi):
    def parse_with_python(text):
        try:
            return date.fromisoformat(text)
        except (TypeError, ValueError):
            return None

    years = ["0000", "0001", "1582", "2009", "2015", "2016", "2020", "2021", "9999"]
    week_dates = map(
        "".join,
        product(
            years,
            ["-W", "W"],
            ["00", "01", "52", "53", "54"],
            ["", "-1", "7", "-7", "-0", "8"],
        ),
    )
    calendar_dates = (
        sep.join(parts)
        for sep in ("-", "")
        for parts in product(years, ["02", "10", "13"], ["00", "10", "29"])
    )
    inputs = [
        *week_dates,
        *calendar_dates,
        "2015",
        "2015-5-9",
        " 2015-05-19",
        "2015-05-19\n",
        "2015-05-19T10:00",
        "",
        None,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert values(
        cleaning.parse_iso_dates(
            make_single_column_df(session, "d string", inputs), "d"
        ),
        "d",
    ) == list(map(parse_with_python, inputs))


def test_parse_dmy_dates_returns_null_for_invalid_input(spark):
    inputs = [
        "1/2/2014",
        "01/02/2014",
        "29/2/2012",
        "31/02/2013",
        "7/8/13",
        " 1/2/2014",
        "1/2/2014\n",
        "",
        None,
    ]
    parsed_df = cleaning.parse_dmy_dates(
        make_single_column_df(spark, "d string", inputs), ["d", "absent"], "null"
    )
    assert values(parsed_df, "d_dt") == [
        date(2014, 2, 1),
        date(2014, 2, 1),
        date(2012, 2, 29),
        *[None] * 6,
    ]


def test_strict_date_parsing_accepts_blanks_and_reports_invalid_column(spark):
    assert (
        values(
            cleaning.parse_dmy_dates(
                make_single_column_df(spark, "d string", ["", " \t", None]), "d"
            ),
            "d_dt",
        )
        == [None] * 3
    )
    with pytest.raises(Exception, match="bad date in column dob"):
        cleaning.parse_dmy_dates(
            make_single_column_df(spark, "dob string", ["31/02/2014"]), "dob"
        ).collect()


def test_parse_timestamps_requires_seconds_and_timezone(spark):
    inputs = [
        "2025-03-01T06:00:00Z",
        "2025-03-01T11:30:00.0+05:30",
        "2025-03-01T06:00:00",
        "2025-03-01T06:00Z",
    ]
    parsed_df = cleaning.parse_timestamps(
        make_single_column_df(spark, "t string", inputs), "t"
    )
    assert values(parsed_df, "t") == [
        march_timestamp(1, 6),
        march_timestamp(1, 6),
        None,
        None,
    ]


def test_age_in_years_matches_dateutil_around_leap_days(spark):
    days = [
        date(year, 2, 27) + timedelta(offset)
        for year in (2008, 2011, 2012, 2013)
        for offset in range(4)
    ]
    date_pairs = list(product(days, days))
    ages_df = cleaning.age_in_years(
        make_df(spark, "born date, today date", date_pairs), "born", col("today")
    )
    assert values(ages_df, "age") == [
        relativedelta(as_of_date, birth_date).years
        for birth_date, as_of_date in date_pairs
    ]


def test_business_days_match_numpy_in_both_directions(spark):
    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 25), date(2014, 3, 1))
        for offset in range(12)
    ]
    date_pairs = list(product(days, days))
    result_df = cleaning.business_days_between(
        make_df(spark, "a date, b date", [*date_pairs, (days[0], None)]), "a", "b"
    )
    assert values(result_df, "business_days") == [
        *(np.busday_count(start, end) for start, end in date_pairs),
        None,
    ]


def test_calendar_days_are_signed_and_truncate_toward_zero(spark):
    timestamps_df = make_df(
        spark,
        "a timestamp, b timestamp",
        [
            (march_timestamp(1), march_timestamp(2, 23)),
            (march_timestamp(2, 23), march_timestamp(1)),
        ],
    )
    dates_df = make_df(
        spark, "a_dt date, b date", [(date(2014, 1, 1), date(2013, 12, 30))]
    )
    assert values(
        cleaning.calendar_days_between(timestamps_df, "a", "b"), "calendar_days"
    ) == [1, -1]
    assert values(
        cleaning.calendar_days_between(dates_df, "a_dt", "b"), "calendar_days"
    ) == [-2]
    assert values(cleaning.with_year(dates_df, "a_dt"), "a_year") == [2014]


def test_utc_date_parts_handle_pre_epoch_timestamps(spark):
    timestamps_df = make_single_column_df(
        spark, "t timestamp", [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    )
    parts_df = timestamps_df.select(
        *[
            extract(col("t"))
            for extract in (dates.utc_date, dates.utc_hour, dates.utc_hour_start)
        ]
    )
    expected = [date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, tzinfo=UTC)]
    assert [column[0].as_py() for column in parts_df.toArrow()] == expected


def test_age_bands_cover_negative_and_unknown_ages(spark):
    ages_df = make_single_column_df(
        spark, "age double", [-1, 0, 1, 5, 10, 15, 16, None, nan]
    )
    labels = values(
        cleaning.age_bands(ages_df, "age", AGE_BANDS, AGE_UNKNOWN), "age_band"
    )
    assert "".join(label[0] for label in labels) == "aabcddeff"


def test_map_codes_requires_exact_match(spark):
    codes_df = make_single_column_df(spark, "code string", ["A", "a", "A ", None])
    assert values(
        cleaning.map_codes(codes_df, "code", {"A": "first"}, "null"), "code"
    ) == ["first", None, None, None]
    with pytest.raises(Exception, match="unknown code in column code"):
        cleaning.map_codes(codes_df, "code", {"A": "first"}).collect()
    with pytest.raises(ValueError):
        cleaning.map_codes(codes_df, "code", {}, "ignore")


def test_coerce_numeric_returns_finite_numbers(spark):
    raw_rows = [
        (" 2.5 ", True, nan),
        ("1d", False, inf),
        ("NaN", None, -3.0),
        ("true", True, None),
    ]
    coerced_df = cleaning.coerce_numeric(
        make_df(spark, "s string, b boolean, d double", raw_rows), ["s", "b", "d"]
    )
    assert coerced_df.collect() == [(2.5, 1, 0), (0, 0, 0), (0, 0, -3), (0, 1, 0)]
