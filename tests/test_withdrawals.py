"""Tests for withdrawing (rolling back) a loaded ingestion date from the warehouse."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from dealhouse.cli import main
from dealhouse.maintenance.withdrawals import withdraw_date
from dealhouse.sources.store import Store
from dealhouse.warehouse.star import create_warehouse, load_dates
from tests.support.compare import rows
from tests.support.failures import stop_at_write
from tests.support.tables import make_dataframe

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
COLUMNS = (
    "ingestion_date",
    "staging_raw_id",
    "deal_id",
    "deal_value",
    "product_name",
    "organization_id",
)
STAGED_ROWS = [
    (FIRST, 1, 10, Decimal(1), "Desk", None),
    (SECOND, 1, 10, Decimal(2), "Desk,Lamp,Rug", None),
    (SECOND, 2, 20, Decimal(3), "Desk,Lamp", None),
    (SECOND, 3, 30, Decimal(4), "Desk,Lamp", None),
    (THIRD, 1, 10, Decimal(5), "Rug", None),
    (THIRD, 2, 30, Decimal(6), "Lamp", "7"),
    (THIRD, 3, 40, Decimal(7), "Desk", None),
]
EXPECTED_REPORT = [
    (1, 10, "unlinked", 1, None, 1, 2),
    (2, 20, "deleted", None, None, 2, 0),
    (3, 30, "rebuilt", 6, None, 1, 1),
]


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    store.table("staging_deals").append(
        make_dataframe(
            spark, "staging_deals", [dict(zip(COLUMNS, row)) for row in STAGED_ROWS]
        )
    )
    create_warehouse(store)
    load_dates(store)
    return store


@pytest.fixture
def loaded(loaded_once, store):
    shutil.copytree(loaded_once.root, store.root)
    return store


def assert_second_date_withdrawn(store):
    facts = rows(
        store.read("fact_deals"),
        "deal_id_sk_pk",
        "deal_value",
        "organization_sk",
        "added_on",
    )
    assert facts == [
        (-2, None, None, None),
        (1, 1, -1, FIRST),
        (3, 6, 1, THIRD),
        (4, 7, -1, THIRD),
    ]
    assert rows(store.read("bridge_deal_product")) == [
        (1, 1, FIRST),
        (1, 3, THIRD),
        (3, 2, THIRD),
        (4, 1, THIRD),
    ]
    assert rows(store.staged(), *COLUMNS) == [
        row for row in STAGED_ROWS if row[0] != SECOND
    ]


def test_withdrawal_preserves_surrogate_keys_and_is_idempotent(loaded):
    assert rows(withdraw_date(loaded, SECOND)) == EXPECTED_REPORT
    assert_second_date_withdrawn(loaded)
    files_before = set(Path(loaded.root).rglob("*"))
    assert (
        rows(withdraw_date(loaded, SECOND)) == []
        and set(Path(loaded.root).rglob("*")) == files_before
    )


def test_withdrawing_later_date_removes_rows_reassigned_to_it(loaded):
    for day in (SECOND, THIRD):
        main([loaded.root, "withdraw", "--date", day.isoformat()])
    assert rows(loaded.read("fact_deals"), "deal_id_sk_pk") == [(-2,), (1,)]
    assert rows(loaded.read("bridge_deal_product")) == [(1, 1, FIRST)]


@pytest.mark.parametrize("table", ["fact_deals", "staging_deals"])
def test_interrupted_withdrawal_completes_on_retry(loaded, table):
    with stop_at_write(table):
        withdraw_date(loaded, SECOND)
    assert rows(withdraw_date(loaded, SECOND)) == EXPECTED_REPORT
    assert_second_date_withdrawn(loaded)
