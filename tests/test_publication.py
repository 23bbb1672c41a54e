"""Tests for the published star schema as read by non-Spark consumers."""

from datetime import timedelta

import pyarrow.parquet as pq

from dealhouse.cli import main
from dealhouse.plans.publication import publish_star
from dealhouse.plans.queries import publish_warehouse
from dealhouse.schemas import STAR_TABLES, TABLES
from dealhouse.sources.store import Store
from tests.support.compare import assert_same_result, rows, run_sql
from tests.support.failures import stop_at_write
from tests.support.tables import generate_edge_case_tables, write_snapshot

PUBLISHED_DEALS_SQL = """
SELECT deal_id_sk_pk, deal_id_nk, deal_value, won_time,
       len([found FOR found IN [organization_sk IN (SELECT organization_id_sk_pk FROM dim_organizations),
                                owner_id_fk IN (SELECT owner_id_sk_pk FROM dim_owners),
                                status_id_fk IN (SELECT status_id_sk_pk FROM dim_deal_status),
                                date_fk IN (SELECT date_sk_pk FROM dim_date)] IF found])::INT AS resolved_keys,
       (SELECT count(DISTINCT product_id_fk) FROM bridge_deal_product JOIN dim_products ON product_id_fk = product_sk_pk
        WHERE deal_id_fk = deal_id_sk_pk) AS product_links,
       predicted_won_time, predicted_deal_value, false AS stamped
FROM fact_deals WHERE deal_id_sk_pk <> -2
"""


def test_published_facts_contain_deals_and_one_forecast_row(spark, awkward_dir):
    facts_df = publish_warehouse(spark, awkward_dir)
    assert_same_result(
        facts_df.filter("deal_id_sk_pk != -2"),
        run_sql(awkward_dir, PUBLISHED_DEALS_SQL),
    )
    (forecast,) = facts_df.filter("deal_id_sk_pk = -2").collect()
    assert forecast.predicted_won_time == Store(
        spark, awkward_dir
    ).latest_staged_date() + timedelta(1)
    assert forecast.stamped and forecast.predicted_deal_value >= 0


def test_republish_replaces_all_tables_or_none_if_interrupted(spark, tmp_path):
    store = Store(
        spark,
        write_snapshot(tmp_path / "warehouse", **generate_edge_case_tables(seed=2)),
    )
    target_dir = tmp_path / "out"

    def read_forecast_keys(subdir):
        facts_table = pq.read_table(target_dir / subdir / "fact_deals")
        return [
            key
            for key, model in rows(facts_table, "deal_id_sk_pk", "prediction_model")
            if model
        ]

    publish_star(store, str(target_dir))
    with stop_at_write("earlier"):
        main([store.root, "publish", "--target", str(target_dir)])
    assert read_forecast_keys("current") == []
    publish_star(store, str(target_dir))
    assert (
        read_forecast_keys("current") == [-2]
        and read_forecast_keys("earlier/00000001") == []
    )
    for name in STAR_TABLES:
        published_table = pq.read_table(target_dir / "current" / name)
        source_df = store.read(name).drop("prediction_timestamp")
        assert published_table.column_names == TABLES[name].names
        assert rows(published_table, *source_df.columns) == rows(source_df)
