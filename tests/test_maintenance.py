"""Tests for the output and idempotency of the maintenance jobs."""

import pytest

from dealhouse.maintenance.duplicates import merge_copies
from dealhouse.maintenance.integrity import audit_keys
from dealhouse.maintenance.links import sync_links
from dealhouse.maintenance.owners import split_shared_keys
from dealhouse.maintenance.repairs import repair_keys
from dealhouse.maintenance.updates import find_ignored_changes, upsert_facts
from dealhouse.maintenance.variants import find_product_variants
from dealhouse.schemas import STAR_TABLES
from dealhouse.sources.store import Store
from dealhouse.warehouse.facts import KEY_COLUMNS
from tests.support.compare import rows
from tests.support.failures import stop_at_write
from tests.support.tables import make_dataframe, write_snapshot

EMPTY_FORECAST_ROW = (-2, *[None] * 16)


def read_star_tables(store):
    return {name: rows(store.read(name)) for name in STAR_TABLES}


def violations(store):
    audit_df = audit_keys(store.read_star())
    return {(column, rule): count for _, column, rule, count in rows(audit_df)}


def test_upsert_persists_all_changes_and_is_idempotent(awkward_store):
    merged_df = upsert_facts(awkward_store, awkward_store.staged())
    facts_df = awkward_store.read("fact_deals")
    assert set(rows(merged_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert (
        rows(facts_df) == rows(merged_df, *facts_df.columns)
        and rows(facts_df)[0] == EMPTY_FORECAST_ROW
    )
    assert find_ignored_changes(facts_df, awkward_store.staged()).isEmpty()

    assert set(rows(upsert_facts(awkward_store, awkward_store.staged()), "action")) == {
        ("unchanged",)
    }
    assert len(awkward_store.table("fact_deals").writes()) == 1
    assert rows(awkward_store.read("fact_deals")) == rows(facts_df)


def test_repair_updates_only_reported_keys(awkward_store):
    before_df = awkward_store.read("fact_deals")
    repairs_df = repair_keys(awkward_store)
    after_df = awkward_store.read("fact_deals")
    keys = ("deal_id_sk_pk", *KEY_COLUMNS)
    assert rows(after_df.drop(*KEY_COLUMNS)) == rows(before_df.drop(*KEY_COLUMNS))
    assert (
        set(rows(after_df, *keys)) - set(rows(before_df, *keys))
        == set(rows(repairs_df, *keys))
        != set()
    )
    assert (
        repair_keys(awkward_store).isEmpty()
        and len(awkward_store.table("fact_deals").writes()) == 1
    )


def test_sync_links_applies_reported_changes_and_is_idempotent(awkward_store):
    keys = ("deal_id_fk", "product_id_fk")
    before = rows(awkward_store.read("bridge_deal_product"), *keys)
    changes_df = sync_links(awkward_store, awkward_store.staged())
    added, removed = (
        rows(changes_df.filter(changes_df.action == action), *keys)
        for action in ("add", "remove")
    )
    assert (
        added and set(added).isdisjoint(before) and set() < set(removed) < set(before)
    )
    expected = sorted([link for link in before if link not in removed] + added)
    assert sync_links(awkward_store, awkward_store.staged()).isEmpty()
    assert rows(awkward_store.read("bridge_deal_product"), *keys) == expected


def test_merge_deduplicates_without_creating_orphans_and_is_idempotent(awkward_store):
    before = violations(awkward_store)
    merge_copies(awkward_store)
    after = violations(awkward_store)
    merged_tables = read_star_tables(awkward_store)
    for column in ("organization_id_nk", "deal_id_nk"):
        assert before[column, "repeated"] > 0 == after[column, "repeated"]
    assert all(
        after[check] <= before[check] for check in before if check[1] == "orphan"
    )
    assert merged_tables["fact_deals"][0] == EMPTY_FORECAST_ROW
    assert len(set(merged_tables["bridge_deal_product"])) == len(
        merged_tables["bridge_deal_product"]
    )

    merge_copies(awkward_store)
    assert (
        read_star_tables(awkward_store) == merged_tables
        and len(awkward_store.table("fact_deals").writes()) == 1
    )


@pytest.mark.parametrize("table", ["fact_deals", "dim_organizations"])
def test_interrupted_merge_completes_on_retry(awkward_store, table):
    baseline_store = awkward_store.parent.working_copy("test")
    merge_copies(baseline_store)
    with stop_at_write(table):
        merge_copies(awkward_store)
    merge_copies(awkward_store)
    assert read_star_tables(awkward_store) == read_star_tables(baseline_store)


def test_interrupted_split_produces_unique_owner_keys_on_retry(awkward_store):
    before = violations(awkward_store)
    with stop_at_write("dim_owners"):
        split_shared_keys(awkward_store)
    changes = rows(split_shared_keys(awkward_store))
    after = violations(awkward_store)
    assert [change[:-1] for change in changes] == [(7, 1, 1, "Zed"), (8, 1, 2, "Abe")]
    assert sum(change[-1] for change in changes) > 0
    assert after["owner_id_sk_pk", "repeated"] == 0
    assert after["owner_id_fk", "orphan"] == before["owner_id_fk", "orphan"]
    assert rows(awkward_store.read("dim_owners"))[0] == (1, None, "Unknown", None)
    assert split_shared_keys(awkward_store).isEmpty()


def test_splits_only_shared_surrogate_keys_into_one_per_natural_key(spark, tmp_path):
    owners = [
        (1, 10, "Ann"),
        (1, 10, "Ann Lee"),
        (2, 20, "Bo"),
        (2, 20, "BO"),
        (2, 30, "Cy"),
    ]
    deals = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    snapshot_dir = write_snapshot(
        tmp_path,
        dim_owners=[
            dict(zip(("owner_id_sk_pk", "owner_id_nk", "owner"), owner))
            for owner in owners
        ],
        fact_deals=[
            {"deal_id_sk_pk": deal_id, "deal_id_nk": deal_id, "owner_id_fk": key}
            for deal_id, key in deals
        ],
        staging_deals=[
            {"deal_id": 3, "owner_id": "20"},
            {"deal_id": 4, "owner_id": "30"},
        ],
    )
    store = Store(spark, snapshot_dir)
    split_shared_keys(store)
    unchanged_rows = owners[:2]
    split_rows = [(2, None, "Unknown"), (3, 20, "BO"), (3, 20, "Bo"), (4, 30, "Cy")]
    assert (
        rows(store.read("dim_owners").drop("added_on")) == unchanged_rows + split_rows
    )
    assert rows(store.read("fact_deals"), "deal_id_nk", "owner_id_fk") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 2),
    ]


def test_product_variants_map_to_most_linked_spelling(spark):
    names = [
        "Café Pack",
        "CAFE  PACK",
        "Cafe\u0301\tpack",
        "Cafe Packs",
        "",
        "crm",
        "CRM",
    ]
    products_df = make_dataframe(
        spark,
        "dim_products",
        [{"product_sk_pk": key, "product": name} for key, name in enumerate(names)],
    )
    bridge_df = make_dataframe(
        spark,
        "bridge_deal_product",
        [{"product_id_fk": key} for key in (0, 1, 1, 3, 3, 3, 99)],
    )
    assert rows(
        find_product_variants(products_df, bridge_df),
        "product_sk_pk",
        "links",
        "usual_sk",
    ) == [(0, 1, 1), (2, 0, 1), (6, 0, 5)]
