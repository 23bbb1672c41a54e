"""Tests for scan pruning, shuffles and skew handling in the physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from dealhouse.forecasting import queries as forecasting
from dealhouse.forecasting.fitting import forecast_with_fallback
from dealhouse.forecasting.series import (
    aggregate_daily_totals,
    pack_series,
    get_sorted_won_deals,
)
from dealhouse.ingest.staging import profile_columns
from dealhouse.maintenance.history import organization_versions
from dealhouse.operators import joins
from dealhouse.operators.numbering import number_rows
from dealhouse.reports import queries as reports
from dealhouse.sources.store import Store
from dealhouse.warehouse.dimensions import (
    organization_members,
    owner_members,
    status_members,
)
from dealhouse.warehouse.facts import read_dimensions, resolve_keys
from dealhouse.warehouse.views import allocate_product_shares, with_organization


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_share(df):
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that a few thousand rows get the same plan as terabyte-scale data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )


@pytest.fixture
def skewed(spark, tmp_path):
    """Return a Parquet-backed DataFrame for a single ``day`` in which a third of the rows have ``key`` 1."""
    spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id",
        "IF(id % 3 = 0, 1, id) AS key",
        "xxhash64(id) AS noise",
        "DATE '2020-01-02' AS day",
    ).write.parquet(str(tmp_path / "skewed"))
    return spark.read.parquet(str(tmp_path / "skewed"))


def test_forecast_prunes_fact_columns_and_pushes_down_won_deal_filter(
    spark, awkward_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(forecasting.forecast_additive(spark, awkward_dir))
    assert (
        "ReadSchema: struct<deal_value:decimal(18,2),won_time:date,organization_sk:bigint>"
        in plan
    )
    assert "GreaterThan(deal_value,0.00)" in plan and "partial_sum(deal_value" in plan


def test_deduplication_uses_partial_aggregation_and_prunes_columns(spark, awkward_dir):
    plan = get_final_plan(forecasting.staged_won_series(spark, awkward_dir))
    assert "partial_max(struct(" in plan and "lost_reason" not in plan


def test_date_filter_prunes_staging_partitions(spark, store, awkward_dir):
    store.table("staging_deals").append(Store(spark, awkward_dir).staged())
    plan = get_final_plan(store.staged(date(2020, 1, 1), date(2020, 1, 1)))
    assert (
        re.search(r"PartitionFilters: \[isnotnull\(ingestion_date", plan)
        and "DataFilters: []" in plan
    )


def test_batch_keys_are_broadcast_only_within_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    existing_df = spark.range(joins.MIN_BYTES_TO_PRUNE // 8)
    assert joins.prune_by_keys(existing_df, spark.range(11)) is existing_df
    pruned_df = joins.prune_by_keys(existing_df, spark.range(10))
    assert pruned_df.count() == 10 and "hashpartitioning" not in get_final_plan(
        pruned_df
    )


def test_duplicate_keys_do_not_disable_pruning(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    duplicate_keys_df = spark.range(1000).selectExpr("int(id % 3) AS id")
    assert (
        joins.prune_by_keys(
            spark.range(joins.MIN_BYTES_TO_PRUNE // 8), duplicate_keys_df
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    "members",
    [owner_members, status_members, organization_members, organization_versions],
)
def test_staging_is_hash_aggregated_before_parsing_or_sorting(awkward_store, members):
    scan_subplan = get_final_plan(members(awkward_store.staged())).rpartition(
        "HashAggregate"
    )[2]
    assert "FileScan" in scan_subplan and not re.search("Sort|RLIKE", scan_subplan)


def test_filtering_forecast_evaluates_udf_once(awkward_store):
    forecast_df = forecast_with_fallback(
        pack_series(aggregate_daily_totals(awkward_store.read("fact_deals")))
    )
    assert (
        get_final_plan(forecast_df.filter("error IS NULL")).count("ArrowEvalPython")
        == 1
    )


def test_top_organizations_limits_before_shuffle_and_scans_facts_once(
    spark, awkward_dir
):
    plan = get_final_plan(reports.top_organizations(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert len(re.findall(r"FileScan parquet \[deal_value", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_dimension_key_lookups_use_skew_joins(skewed, awkward_store):
    deals_df = skewed.selectExpr(
        "noise",
        *(
            f"key AS {name}"
            for name in ("organization_id", "owner_id", "status_id", "owner", "status")
        ),
        *(f"day AS {name}" for name in ("deal_created_date", "added_on")),
    )
    assert (
        get_final_plan(resolve_keys(deals_df, read_dimensions(awkward_store))).count(
            "SortMergeJoin(skew=true)"
        )
        == 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_daily_totals_by_region_use_skew_join(skewed, awkward_store):
    facts_df = skewed.selectExpr(
        "key AS organization_sk", "day AS won_time", "abs(noise) / 7 AS deal_value"
    )
    daily_df = aggregate_daily_totals(
        with_organization(facts_df, awkward_store.read("dim_organizations")), ["region"]
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(daily_df)


@pytest.mark.usefixtures("as_if_large")
def test_product_share_allocation_uses_skew_join(skewed):
    facts_df = skewed.selectExpr(
        "id AS deal_id_sk_pk", "day AS won_time", "1 AS deal_value"
    )
    bridge_df = skewed.selectExpr("key AS deal_id_fk", "noise AS product_id_fk")
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        allocate_product_shares(facts_df, bridge_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_numbering_and_sorting_balance_skewed_date_across_partitions(skewed):
    assert get_max_partition_share(number_rows(skewed, ["day", "id"], "number")) < 0.1
    facts_df = skewed.selectExpr(
        "id AS deal_id_sk_pk", "day AS won_time", "key AS deal_value"
    )
    assert get_max_partition_share(get_sorted_won_deals(facts_df)) < 0.1


def test_staging_profile_repartitions_before_aggregating(spark, awkward_dir):
    profile_df = profile_columns(
        spark.read.parquet(f"{awkward_dir}/staging_deals.parquet")
    )
    scan_subplan = (
        profile_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert "REPARTITION_BY_NUM" in scan_subplan and "Aggregate" not in scan_subplan
