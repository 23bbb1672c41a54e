"""Tests for the parsing, text and date column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealhouse.functions import dates, parsing, text
from tests.support.compare import rows
from tests.support.tables import make_calendar_row

CASES = {
    parsing.parse_whole: {
        **dict.fromkeys(["7", " 7 ", "007", "+7", "0" * 30 + "7"], 7),
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "+",
                "7.0",
                "7.",
                "1e3",
                "#7",
                "7 7",
                "\t7",
                "7\n",
                "\u0663",
                "7L",
                str(2**63),
            ]
        ),
    },
    parsing.parse_money: {
        " 12 ": Decimal(12),
        "12.505": Decimal("12.51"),
        "-12.505": Decimal("-12.51"),
        "+0.00499999999999999999999999999999999999999999": Decimal(0),
        "0" * 50 + "1.5": Decimal("1.5"),
        **dict.fromkeys(
            [
                None,
                "",
                "12.",
                ".5",
                "1e2",
                "NaN",
                "$12.50",
                "12,50",
                "9999999999999999.995",
                "1" * 50,
            ]
        ),
    },
    parsing.parse_time: {
        **dict.fromkeys(
            ["2024-02-29", " 02/29/2024 ", "2024-02-29T00:00:00"], datetime(2024, 2, 29)
        ),
        **dict.fromkeys(
            ["2024-03-10 02:30:00", "03/10/2024T02:30:00"], datetime(2024, 3, 10, 2, 30)
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "now",
                "2024",
                "2024-2-9",
                "2023-02-29",
                "29/02/2024",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            f"2024-01-05 {time_str}"
            for time_str in ("10:00", "24:00:00", "23:59:60", "10:00:00Z", "10:00:00.5")
        ),
    },
    parsing.extract_date: {
        **dict.fromkeys(
            ["deals_2024-02-29.xlsx", "a/b/deals_2024-02-29.xlsx"], date(2024, 2, 29)
        ),
        **dict.fromkeys(
            [
                "deals_2023-02-29.xlsx",
                "~$deals_2024-02-29.xlsx",
                "deals_2024-02-29.XLSX",
                "",
            ]
        ),
        **dict.fromkeys(
            [
                "deals_2024-02-29 (1).xlsx",
                "deals_2024-02-29.xlsx/x",
                "deals_2024-02-29.xlsx\n",
            ]
        ),
    },
    parsing.parent_folder: {"a/b/c": "a/b", "c": "", "/c": "", "a\nb/": "a\nb"},
    text.split_list: {"a,,b,": ["a", "", "b", ""], "": [""], None: None},
    text.strip_white_space: {
        "\t\u00a0 a  b\r\n\u3000": "a  b",
        " \u0085": "",
        "\u200ba\x1f": "\u200ba\x1f",
        "à": "à",
    },
    text.fold_case_and_spacing: {
        " TOO\t\u00a0Late\n": "too late",
        "ÉCHEC": "échec",
        "\u2003": "",
    },
    text.or_unknown: {None: "Unknown", "": ""},
}


@pytest.fixture(
    params=[("UTC", "true"), ("America/Los_Angeles", "false")],
    ids=["default", "other_zone_without_ansi"],
)
def any_settings(request, settings):
    settings(
        {
            "spark.sql.session.timeZone": request.param[0],
            "spark.sql.ansi.enabled": request.param[1],
        }
    )


@pytest.mark.usefixtures("any_settings")
@pytest.mark.parametrize("function", CASES)
def test_string_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "cell string"
    )
    assert dict(input_df.select("cell", function("cell")).collect()) == CASES[function]


@pytest.mark.usefixtures("any_settings")
def test_calendar_columns_match_python_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(28 * 366)]
    spine_df = spark.range(1).select(
        F.explode(dates.day_range(F.lit(days[0]), F.lit(days[-1]))).alias("full_date")
    )
    calendar_df = spine_df.withColumns(dates.calendar_attributes("full_date"))
    assert rows(calendar_df) == [
        tuple(make_calendar_row(0, day).values())[1:] for day in days
    ]
    features_df = spine_df.withColumns(dates.model_features("full_date"))
    assert rows(features_df) == [
        (day, day.day, day.month, day.weekday()) for day in days
    ]


def test_day_range_is_empty_when_start_is_after_end(spark):
    assert (
        spark.range(1)
        .select(
            F.explode(dates.day_range(F.lit(date(2020, 1, 2)), F.lit(date(2020, 1, 1))))
        )
        .isEmpty()
    )
