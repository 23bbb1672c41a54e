"""Tests for parsing timestamps with explicit format patterns."""

from datetime import datetime

import pytest

from dealhouse.functions.parsing import parse_time, match_time_format
from dealhouse.ingest.queries import EXTRA_TIME_FORMATS

FORMATS = (*EXTRA_TIME_FORMATS, "d MMM yyyy[ 'at' HH.mm]")
EXPECTED_PARSE_RESULTS = {
    "03/04/2025": (datetime(2025, 3, 4), 0),
    " 2025-03-30 02:30 ": (datetime(2025, 3, 30, 2, 30), 1),
    "12/31/2024 23:59": (datetime(2024, 12, 31, 23, 59), 2),
    "31/12/2024": (datetime(2024, 12, 31), 3),
    "2024-02": (datetime(2024, 2, 1), 4),
    "7 Feb 2025": (datetime(2025, 2, 7), 5),
    "17 Feb 2025 at 09.15": (datetime(2025, 2, 17, 9, 15), 5),
}
UNPARSEABLE_VALUES = [
    None,
    "",
    "2024-13",
    "2024-00",
    "2024-2",
    "0000-01",
    "+12024-01",
    "-2024-01",
    "2024-02\n",
    "30/02/2024",
]
UNPARSEABLE_VALUES += [
    "2025-01-05 24:00",
    "2025-01-05 9:30",
    "2025-01-05T09:30",
    "31/12/2024 10:00",
    "2023-02-29 10:00",
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_parse_time_uses_first_format_matching_entire_value(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    input_df = spark.createDataFrame(
        [(text,) for text in (*EXPECTED_PARSE_RESULTS, *UNPARSEABLE_VALUES)],
        "text string",
    )
    parsed_rows = input_df.select(
        "text", parse_time("text", FORMATS), match_time_format("text", FORMATS)
    ).collect()
    assert {
        text: (timestamp, format_index) for text, timestamp, format_index in parsed_rows
    } == EXPECTED_PARSE_RESULTS | dict.fromkeys(UNPARSEABLE_VALUES, (None, None))
