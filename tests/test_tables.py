"""Tests for tables, stores and the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from dealhouse.schemas import TABLES
from dealhouse.session import new_folder, run_concurrently, shared_folder
from dealhouse.sources.store import Store
from tests.support.compare import rows
from tests.support.failures import stop_at_write
from tests.support.tables import make_dataframe


def products(spark, *keys):
    return make_dataframe(
        spark, "dim_products", [{"product_sk_pk": key} for key in keys]
    ).select("product_sk_pk")


def keys(df):
    return [key for (key,) in rows(df, "product_sk_pk")]


def test_missing_table_is_empty_for_writer_but_raises_for_readers(store):
    target_df = store.table("dim_products").read()
    assert target_df.collect() == [] and target_df.schema == TABLES["dim_products"]
    for reader in (store, store.working_copy("test")):
        with pytest.raises(FileNotFoundError, match=store.root):
            reader.read("dim_products")


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, store):
    written_df = store.table("dim_owners").append(
        spark.sql("SELECT 'Ann' AS owner, 3 AS owner_id_sk_pk, 0 AS extra")
    )
    assert (
        rows(written_df) == rows(store.read("dim_owners")) == [(3, None, "Ann", None)]
    )


def test_reads_are_snapshot_isolated_from_append_and_replace(spark, store):
    table = store.table("dim_products")
    table.append(products(spark, 1, 2))
    snapshot_df = table.read()
    table.append(products(spark, 3))
    table.replace(table.read().filter("product_sk_pk > 1"))
    table.append(products(spark, 4))
    assert (keys(snapshot_df), keys(table.read())) == ([1, 2], [2, 3, 4])


def test_idempotency_token_persists_after_replace(spark, store):
    table = store.table("dim_products")
    table.append(products(spark, 1), "load-1")
    table.replace(products(spark, 2), "load-10")
    assert keys(table.append(products(spark, 3), "load-1")) == [1]
    assert (
        keys(table.replace(products(spark, 4), "load-10")) == keys(table.read()) == [2]
    )


def test_uncommitted_write_is_not_visible(spark, store):
    table = store.table("dim_products")
    table.append(products(spark, 1))
    with stop_at_write("dim_products"):
        table.replace(products(spark, 2))
    assert keys(table.read()) == keys(spark.read.parquet(table.path)) == [1]


def test_working_copy_inherits_from_parent_without_modifying_it(spark, awkward_dir):
    source = Store(spark, awkward_dir)
    files_before = sorted(Path(awkward_dir).rglob("*"))
    copy = source.working_copy("test", inherited=["dim_products"])
    copy.table("dim_products").append(products(spark, 99))
    assert keys(copy.read("dim_products")) == [*keys(source.read("dim_products")), 99]
    assert copy.read("dim_owners").isEmpty()
    assert sorted(Path(awkward_dir).rglob("*")) == files_before


def test_stream_reads_initial_snapshot_then_appends_and_ignores_rewrites(spark, store):
    staging = store.table("staging_deals")
    streamed_rows = []
    for deal_id in (4, 5):
        row = {
            "deal_id": deal_id,
            "staging_raw_id": 1,
            "ingestion_date": date(2025, 1, 1),
        }
        staging.append(make_dataframe(spark, "staging_deals", [row]))
        staging.replace(staging.read())
        writer = staging.stream(store.path("_bookmark")).writeStream.trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: streamed_rows.extend(rows(batch_df))
        )
        writer.start(checkpointLocation=store.path("_progress")).awaitTermination()
        assert streamed_rows == rows(staging.read())


def test_invalid_cast_fails_entire_write(spark, store):
    table = store.table("dim_products")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.append(
            spark.createDataFrame([("7",), ("seven",)], "product_sk_pk string")
        )
    assert table.find() is None


def make_stub_session(master, checkpoint_dir=None):
    sc = SimpleNamespace(master=master, folder=None, getCheckpointDir=lambda: sc.folder)
    sc.setCheckpointDir = lambda folder: setattr(sc, "folder", folder)
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folders_are_under_configured_shared_folder():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    first = new_folder(cluster_session, "job")
    second = new_folder(cluster_session, "job")
    assert first != second and first.startswith("hdfs:///shared/dealhouse/job-")
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: counts.append(spark.range(5).count()),
            },
        )
    assert counts == [5]
