"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pytest

from dealhouse.cli import JOBS, main
from dealhouse.sources.store import Store
from tests.support.compare import rows
from tests.support.tables import generate_edge_case_tables, write_snapshot
from tests.support.workbooks import build_workbook, write_files

# Synthetic extract with two won deals.
EXTRACT = build_workbook(
    [
        ["Deal_ID", "Deal_Value", "Deal_Created_Date", "Won_Time"],
        [1, 100, "2019-12-31", "2025-02-07"],
        [2, 40, "2020-01-01", "2025-02-09"],
    ]
)


def test_setup_run_and_query_end_to_end(spark, store, tmp_path):
    deliveries_dir = write_files(
        tmp_path / "deliveries", {"deals_2025-02-10.xlsx": EXTRACT}
    )
    main([store.root, "setup"])
    main([store.root, "run", "--deliveries", deliveries_dir, "--date", "2025-02-10"])
    main(
        [store.root, "query", "daily_won_series", "--output", str(tmp_path / "series")]
    )
    assert [y for _, y in rows(spark.read.parquet(str(tmp_path / "series")))] == [
        100,
        0,
        40,
    ]
    facts = rows(
        store.read("fact_deals"), "deal_id_sk_pk", "date_fk", "predicted_won_time"
    )
    assert facts == [(-2, None, date(2025, 2, 11)), (1, -1, None), (2, 1, None)]


def test_watch_stream_and_load_with_earlier_calendar_start(store, tmp_path):
    main(
        [
            store.root,
            "watch",
            "--deliveries",
            write_files(tmp_path / "deliveries", {"deals_2025-02-10.xlsx": EXTRACT}),
        ]
    )
    main([store.root, "stream", "daily-won-value"])
    main(
        [store.root, "load", "--first", "2025-02-10", "--calendar-start", "2019-12-30"]
    )
    assert rows(store.read("daily_won_value")) == [
        (date(2025, 2, 7), 1, 100),
        (date(2025, 2, 9), 1, 40),
    ]
    assert rows(store.read("fact_deals"), "deal_id_nk", "date_fk") == [(1, 2), (2, 3)]


def test_all_jobs_can_be_applied_to_one_warehouse(spark, tmp_path):
    store = Store(spark, write_snapshot(tmp_path, **generate_edge_case_tables(seed=4)))
    for job in JOBS:
        main([store.root, "apply", job])
    assert all(
        map(
            store.holds,
            ["forecast_row", "organization_forecasts", "organization_history"],
        )
    )
    assert (
        rows(store.read("deal_mart"), "deal_id_sk_pk")
        == rows(store.read("fact_deals"), "deal_id_sk_pk")[1:]
    )


def test_run_fails_when_no_workbook_can_be_loaded(store, tmp_path):
    # Synthetic invalid inputs: a corrupt file and a workbook with a non-numeric deal value.
    files = {
        "a/deals_2025-02-10.xlsx": b"junk",
        "b/deals_2025-02-10.xlsx": build_workbook([["Deal_Value"], ["TBD"]]),
    }
    files["a/deals_2025-02-11.xlsx"] = build_workbook([["Deal_ID"]])
    command = [
        store.root,
        "run",
        "--deliveries",
        write_files(tmp_path / "deliveries", files),
        "--date",
    ]
    with pytest.raises(
        SystemExit,
        match="No workbook of 2025-02-10.* 1 bad_number, such as b/.* 1 unreadable",
    ):
        main([*command, "2025-02-10"])
    assert not Path(store.root).exists()
    main([*command, "2025-02-11"])
    assert rows(store.read("skipped_files"), "reason") == [("empty",)]


def test_custom_time_formats_are_parsed_in_addition_to_defaults(
    store, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    timestamps = [
        "2025-02-09",
        "2025-02-10 14:30",
        " 30.03.2025 02:30",
        "31.02.2025 10:00",
    ]
    files = {
        "deals_2025-04-01.xlsx": build_workbook(
            [["Deal_ID", "Won_Time"], *map(list, enumerate(timestamps))]
        )
    }
    format_args = [
        "--time-format",
        "yyyy-MM-dd HH:mm",
        "--time-format",
        "dd.MM.yyyy HH:mm",
    ]
    main(
        [
            store.root,
            "watch",
            "--deliveries",
            write_files(tmp_path / "deliveries", files),
            *format_args,
        ]
    )
    expected = [
        datetime(2025, 2, 9),
        datetime(2025, 2, 10, 14, 30),
        datetime(2025, 3, 30, 2, 30),
        None,
    ]
    assert rows(store.staged(), "deal_id", "won_time") == list(enumerate(expected))
