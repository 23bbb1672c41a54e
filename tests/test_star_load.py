"""Tests comparing the star schema load and daily run with a pure-Python reference that loads one date at a time."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from dealhouse.forecasting.publishing import refresh_forecast
from dealhouse.forecasting.series import (
    aggregate_daily_totals,
    union_history_and_batch,
    fill_missing_days,
)
from dealhouse.operators.versions import first_versions
from dealhouse.plans import queries
from dealhouse.plans.daily import run_day
from dealhouse.schemas import STAR_TABLES, TABLES
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.warehouse.dimensions import ORGANIZATIONS, OWNERS, new_members
from dealhouse.warehouse.facts import new_deals
from dealhouse.warehouse.star import create_warehouse, load_dates, load_staged_rows
from tests.support.compare import rows
from tests.support.failures import stop_at_write
from tests.support.star_model import StarModel, read_records
from tests.support.tables import (
    generate_edge_case_tables,
    make_dataframe,
    write_snapshot,
)
from tests.support.workbooks import build_workbook, write_files, read_archive

# Two synthetic extracts with a duplicate deal, a deal re-sent as won, a renamed owner, invalid IDs and an invalid date.
HEADER = [
    "Deal_ID",
    "Product_Name",
    "Deal_Value",
    "Deal_Created_Date",
    "Won_Time",
    "Lost_Reason",
]
HEADER += ["Status_Id", "Status", "Owner_Id", "Owner", "Organization_ID"]
EXTRACTS = {
    "2025-02-10": [
        [
            101,
            "CRM, Leads",
            100,
            "2025-02-01",
            "2025-02-07",
            None,
            2,
            "Won",
            7,
            "A",
            10,
        ],
        [102, "Leads", 50, "2025-02-02", None, "Price", 3, "Lost", 8, "B", 10],
        [103, "CRM,,CRM", 70, "2019-12-31", None, None, 1, "Open", "x", "C", None],
        [104, "Audit", 30, "junk", "2025-02-09", None, 2, "Won", 7, "A", 20],
        [104, None, 40, "junk", "2025-02-09", None, 2, "Won", 7, "A", 20],
        [105, "CRM", 0, "2025-02-03", "2025-02-10", None, 2, "Won", 8, "B", 20],
    ],
    "2025-02-11": [
        [
            103,
            "CRM, Support",
            70,
            "2019-12-31",
            "2025-02-11",
            None,
            2,
            "Won",
            7,
            "Renamed",
            None,
        ],
        [106, "Leads", 25, "2025-02-12", "2025-02-11", None, 2, "Won", 9, "D", 30],
    ],
    "2025-02-12": [],
}


@pytest.fixture
def deliveries(spark, tmp_path):
    files = {
        f"deals_{day}.xlsx": build_workbook([HEADER, *records])
        for day, records in EXTRACTS.items()
    }
    return DeliveryFolder(spark, write_files(tmp_path / "deliveries", files))


@pytest.fixture(scope="module")
def awkward_model(awkward_dir):
    return StarModel(awkward_dir).load(read_records(awkward_dir, "staging_deals"))


def forecast_row(store):
    (row,) = store.read("fact_deals").filter("deal_id_sk_pk = -2").collect()
    return row


@pytest.mark.parametrize("seed", [2, 3])
def test_bulk_load_matches_daily_loads_and_is_idempotent(spark, tmp_path, seed):
    data_dir = write_snapshot(tmp_path, **generate_edge_case_tables(seed))
    model = StarModel(data_dir).load(read_records(data_dir, "staging_deals"))
    store = Store(spark, data_dir)
    assert all(added_df.count() > 0 for added_df in load_dates(store).added.values())
    assert all(added_df.count() == 0 for added_df in load_dates(store).added.values())
    model.assert_matches(store)


def test_pruning_by_batch_keys_does_not_change_results(
    awkward_store, awkward_model, monkeypatch
):
    monkeypatch.setattr("dealhouse.operators.joins.MIN_BYTES_TO_PRUNE", 0)
    load_dates(awkward_store)
    awkward_model.assert_matches(awkward_store)


@pytest.mark.parametrize(
    "max_new_keys, compared_ids", [(2, [2, 2, 3]), (1, [1, 1, 1, 2, 2, 3])]
)
def test_large_load_deduplicates_only_new_deals_when_within_broadcast_limit(
    spark, monkeypatch, max_new_keys, compared_ids
):
    captured_ids = []

    def spy_first_versions(staged_df, columns):
        captured_ids.extend(
            row.deal_id for row in staged_df.filter("deal_id IS NOT NULL").collect()
        )
        return first_versions(staged_df, columns)

    monkeypatch.setattr("dealhouse.operators.joins.MIN_BYTES_TO_PRUNE", 0)
    monkeypatch.setattr(
        "dealhouse.operators.joins.MAX_BROADCAST_NEW_KEYS", max_new_keys
    )
    monkeypatch.setattr("dealhouse.warehouse.facts.first_versions", spy_first_versions)
    staged_rows = [
        {
            "deal_id": deal_id,
            "staging_raw_id": row_id,
            "product_quantity": row_id,
            "ingestion_date": date(2020, 1, 1),
        }
        for row_id, deal_id in enumerate([1, 2, 1, None, 2, 3, 1])
    ]
    facts_df = make_dataframe(
        spark,
        "fact_deals",
        [{"deal_id_sk_pk": 5, "deal_id_nk": 1}, {"deal_id_sk_pk": -2}],
    )
    deals_df = new_deals(make_dataframe(spark, "staging_deals", staged_rows), facts_df)
    assert rows(deals_df, "deal_id_sk_pk", "deal_id_nk", "product_quantity") == [
        (6, 2, 4),
        (7, 3, 5),
    ]
    assert sorted(captured_ids) == compared_ids


@pytest.mark.parametrize(
    "dimension, text_id, attribute",
    [(OWNERS, "owner_id", "owner"), (ORGANIZATIONS, "organization_id", "region")],
)
def test_large_load_builds_only_new_members_across_id_formats(
    spark, monkeypatch, dimension, text_id, attribute
):
    captured_ids = []

    def spy_members(staged_df):
        captured_ids.extend(row[text_id] for row in staged_df.collect())
        return dimension.members(staged_df)

    monkeypatch.setattr("dealhouse.operators.joins.MIN_BYTES_TO_PRUNE", 0)
    staged_rows = [
        {
            text_id: id_str,
            attribute: f"row {row_id}",
            "staging_raw_id": row_id,
            "ingestion_date": date(2020, 1, 1),
        }
        for row_id, id_str in enumerate(["7", "8", " 008", "+7", "x", None])
    ]
    existing_df = make_dataframe(
        spark, dimension.table, [{dimension.surrogate_key: 1, dimension.natural_key: 7}]
    )
    members_df = new_members(
        replace(dimension, members=spy_members),
        make_dataframe(spark, "staging_deals", staged_rows),
        existing_df,
    )
    assert rows(
        members_df, dimension.surrogate_key, dimension.natural_key, attribute
    ) == [(2, 8, "row 2")]
    assert set(captured_ids) == {"8", " 008"}


def test_disabling_coalescing_and_auto_broadcast_does_not_change_results(
    awkward_store, awkward_model, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    load_dates(awkward_store)
    awkward_model.assert_matches(awkward_store)


def test_date_ranges_can_be_loaded_incrementally(awkward_store, awkward_model):
    audits = [
        load_dates(awkward_store, *bounds).audit
        for bounds in [(None, date(2020, 1, 2)), (date(2020, 1, 3), None)]
    ]
    assert list(map(len, audits)) == [4, 7]
    awkward_model.assert_matches(awkward_store)


@pytest.mark.parametrize("table", ["dim_owners", "fact_deals", "bridge_deal_product"])
def test_interrupted_load_completes_on_retry(awkward_store, awkward_model, table):
    with stop_at_write(table):
        load_dates(awkward_store)
    load_dates(awkward_store)
    awkward_model.assert_matches(awkward_store)


def test_late_arriving_batch_resolves_dimension_members_from_newer_batch(spark, store):
    deal = {
        "owner_id": "7",
        "owner": "Ann",
        "organization_id": "9",
        "deal_created_date": datetime(2020, 1, 1),
    }
    for deal_id, day in ((1, date(2020, 1, 9)), (2, date(2020, 1, 2))):
        load_staged_rows(
            store,
            make_dataframe(
                spark,
                "staging_deals",
                [{**deal, "deal_id": deal_id, "ingestion_date": day}],
            ),
        )
    assert (
        rows(store.read("fact_deals"), "organization_sk", "owner_id_fk", "date_fk")
        == [(1, 1, 1)] * 2
    )


def test_setup_creates_all_tables_and_forecast_row_idempotently(spark, store):
    create_warehouse(store)
    create_warehouse(store)
    for name in STAR_TABLES:
        assert spark.read.parquet(store.path(name)).drop("write").schema == TABLES[name]
    assert rows(store.read("fact_deals")) == [(-2, *[None] * 16)]


def test_two_daily_runs_build_expected_warehouse(store, deliveries, caplog):
    caplog.set_level(logging.INFO, "dealhouse")
    first_run = run_day(store, deliveries, "2025-02-10")
    assert (
        caplog.messages
        == first_run.load.audit
        == ["Update complete. Checked 6 staging rows for ingestion_date 2025-02-10."]
    )
    assert rows(first_run.forecast, "series_total", "ds", "predicted_won_time") == [
        (140, date(2025, 2, 10), date(2025, 2, 11))
    ]
    combined_df = union_history_and_batch(
        store.read("fact_deals"), first_run.upload.staged
    )
    assert [
        y
        for _, y in rows(
            fill_missing_days(aggregate_daily_totals(combined_df)), "ds", "y"
        )
    ] == [200, 0, 110]

    second_run = run_day(store, deliveries, "2025-02-11", include_raw_batch=True)
    assert rows(second_run.forecast, "series_total") == [(165 + 70 + 25,)]
    tables = {name: store.read(name).drop("added_on") for name in STAR_TABLES}
    assert rows(tables["dim_owners"]) == [(1, 7, "A"), (2, 8, "B"), (3, 9, "D")]
    assert rows(tables["dim_products"]) == list(
        enumerate(["", "Audit", "CRM", "Leads", "Support"], start=1)
    )
    assert [row[:4] for row in rows(tables["dim_organizations"])] == [
        (1, 10, 1, 1),
        (2, 20, 1, 0),
        (3, 30, 1, 0),
    ]
    assert rows(tables["dim_deal_status"]) == [
        (1, 1, "Open"),
        (2, 2, "Won"),
        (3, 3, "Lost"),
    ]
    assert tables["dim_date"].count() == 1869
    assert [
        (*row[:2], row[4], *row[8:12]) for row in rows(tables["fact_deals"])[1:]
    ] == [
        (1, 101, 100, 1, 1, 2, 1859),
        (2, 102, 50, 1, 2, 3, 1860),
        (3, 103, 70, -1, -1, 1, -1),
        (4, 104, 40, 2, 1, 2, -1),
        (5, 105, 0, 2, 2, 2, 1861),
        (6, 106, 25, 3, 3, 2, -1),
    ]
    assert rows(tables["bridge_deal_product"]) == [
        (1, 3),
        (1, 4),
        (2, 4),
        (3, 1),
        (3, 3),
        (3, 5),
        (4, 2),
        (5, 3),
        (6, 4),
    ]
    forecast = forecast_row(store)
    assert (forecast.predicted_won_time, forecast.prediction_model) == (
        date(2025, 2, 12),
        "additive_regression",
    )
    assert abs(forecast.prediction_timestamp - datetime.now()) < timedelta(minutes=10)


def test_retrying_interrupted_run_duplicates_only_staging_rows(store, deliveries):
    with stop_at_write("bridge_deal_product"):
        run_day(store, deliveries, "2025-02-10")
    run_day(store, deliveries, "2025-02-10")
    assert [store.read(name).count() for name in ("staging_deals", *STAR_TABLES)] == [
        12,
        2,
        4,
        2,
        3,
        1868,
        6,
        7,
    ]


@pytest.mark.parametrize(
    "day, error",
    [
        ("2025-02-13", FileNotFoundError),
        ("20250210", ValueError),
        ("2025-02-30", ValueError),
    ],
)
def test_invalid_date_or_missing_file_fails_before_any_write(
    store, deliveries, day, error
):
    with pytest.raises(error):
        run_day(store, deliveries, day)
    assert not Path(store.root).exists()


def test_empty_extract_skips_star_load(store, deliveries):
    run = run_day(store, deliveries, "2025-02-12")
    assert run.load is None and rows(run.upload.skipped, "reason") == [("empty",)]
    assert not any(map(store.holds, STAR_TABLES))


def test_refresh_overwrites_forecast_row_without_changing_deals(awkward_store):
    deals = rows(awkward_store.read("fact_deals"))[1:]
    timestamp = datetime(2021, 3, 4, 5, tzinfo=UTC)
    refresh_forecast(awkward_store, date(2021, 1, 1))
    ((prediction,),) = rows(
        refresh_forecast(awkward_store, date(2021, 1, 5), as_of=timestamp),
        "predicted_deal_value",
    )
    expected_forecast = (
        -2,
        *[None] * 11,
        prediction,
        date(2021, 1, 6),
        "additive_regression",
        timestamp,
        None,
    )
    assert rows(awkward_store.read("fact_deals")) == [expected_forecast, *deals]


def test_refresh_keeps_existing_forecast_when_no_deals_are_won(spark, tmp_path):
    facts = [
        {"deal_id_sk_pk": -2, "predicted_deal_value": 5.0},
        {"deal_id_sk_pk": 1, "deal_value": Decimal(9)},
    ]
    store = Store(spark, write_snapshot(tmp_path, fact_deals=facts))
    assert refresh_forecast(store, date(2021, 1, 1)).isEmpty()
    assert forecast_row(store).predicted_deal_value == 5 and not store.holds(
        "forecast_row"
    )


def test_daily_runs_on_sample_workbooks_match_reference_model(spark, sample_dir):
    model, (_, staged_rows) = StarModel(sample_dir), read_archive(sample_dir)
    expected = []
    for day in sorted({row["ingestion_date"] for row in staged_rows}):
        batch = [row for row in staged_rows if row["ingestion_date"] == day]
        insert_counts = [
            sum(row.get("added_on") == day for row in table)
            for table in model.load(batch).tables.values()
        ]
        expected.append(
            (
                day,
                len(batch),
                *insert_counts,
                sum(row["deal_value"] for row in model.wins()),
                day + timedelta(days=1),
            )
        )
    runs = rows(queries.daily_run(spark, sample_dir))
    assert [run[:-1] for run in runs] == expected
    assert all(0 < run[-1] < 1e6 for run in runs)


def test_reprocessed_date_reports_no_inserted_rows(spark, store, tmp_path):
    files = {
        "deals_2020-01-03.xlsx": build_workbook(
            [["Deal_ID", "Deal_Value", "Won_Time"], [8, 40, "2020-01-02"]]
        )
    }
    run_day(
        store,
        DeliveryFolder(spark, write_files(tmp_path / "deliveries", files)),
        "2020-01-03",
    )
    store.table("deal_workbooks").append(
        spark.createDataFrame(list(files.items()), "file_path string, content binary")
    )
    assert rows(queries.daily_run(spark, store.root)) == [
        (date(2020, 1, 3), 1, *[0] * 7, 40, date(2020, 1, 4), 40.0)
    ]
