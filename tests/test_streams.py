"""Streaming results match batch results regardless of input batching, ordering and restarts."""

import os
import random
import shutil
import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from dealhouse.definitions import sql_definition
from dealhouse.maintenance.updates import upsert_facts
from dealhouse.schemas import STAR_TABLES
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.streaming import forecasts, ledgers, loads, monitors, queries
from dealhouse.streaming.replay import replay_staging
from dealhouse.warehouse.star import load_dates
from tests.support.compare import assert_same_result, rows, run_sql
from tests.support.failures import stop_at_write
from tests.support.star_model import StarModel, read_records
from tests.support.tables import (
    generate_edge_case_tables,
    make_dataframe,
    write_snapshot,
)
from tests.support.workbooks import build_workbook, write_files, read_archive


@pytest.fixture
def stream_store(spark, awkward_dir, tmp_path):
    return Store(
        spark,
        str(tmp_path / "warehouse"),
        Store(spark, awkward_dir),
        inherited=STAR_TABLES,
    )


def run(store, start):
    start(store, store.table("staging_deals")).awaitTermination()


def upload(store, records):
    store.table("staging_deals").append(
        make_dataframe(store.spark, "staging_deals", records)
    )


@pytest.mark.parametrize(
    "query, start, table",
    [
        (queries.stream_deal_state, monitors.start_deal_states, "deal_states"),
        (
            queries.stream_daily_won_value,
            monitors.start_daily_won_value,
            "daily_won_value",
        ),
        (
            queries.stream_region_activity,
            monitors.start_region_activity,
            "region_activity",
        ),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    stream_store, awkward_dir, query, start, table
):
    staged = read_records(awkward_dir, "staging_deals")
    random.Random(7).shuffle(staged)
    upload(stream_store, staged[:300])
    run(stream_store, start)
    for batch, after_publishing in ((staged[300:600], False), (staged[600:900], True)):
        upload(stream_store, batch)
        with stop_at_write(table, after_publishing):
            run(stream_store, start)
        run(stream_store, start)
    upload(stream_store, staged[900:])
    run(stream_store, start)
    result_df = (
        monitors.current_deal_states(stream_store)
        if table == "deal_states"
        else stream_store.read(table)
    )
    assert_same_result(result_df, run_sql(awkward_dir, sql_definition(query)))


def test_deal_state_compaction_keeps_latest_records(spark, store):
    for rows_seen in range(1, ledgers.WRITES_BETWEEN_COMPACTIONS + 2):
        updates_df = make_dataframe(
            spark, "deal_states", [{"deal_id": rows_seen % 2, "rows_seen": rows_seen}]
        )
        monitors.upsert_deal_states(store, updates_df, f"batch-{rows_seen}")
    assert rows(store.read("deal_states"), "rows_seen") == [
        (rows_seen - 1,),
        (rows_seen,),
    ]


def test_star_load_recovers_from_failure_between_fact_and_bridge_writes(
    stream_store, awkward_dir
):
    staged = read_records(awkward_dir, "staging_deals")
    upload(
        stream_store,
        [row for row in staged if row["ingestion_date"] <= date(2020, 1, 2)],
    )
    with stop_at_write("bridge_deal_product"):
        run(stream_store, loads.start_star_load)
    upload(
        stream_store,
        [row for row in staged if row["ingestion_date"] > date(2020, 1, 2)],
    )
    run(stream_store, loads.start_star_load)
    StarModel(awkward_dir).load(staged).assert_matches(stream_store)


def test_forecast_uses_history_as_of_each_ingestion_date(
    spark, stream_store, awkward_dir
):
    staged = read_records(awkward_dir, "staging_deals")
    model = StarModel(awkward_dir)
    expected = []
    for day in sorted({row["ingestion_date"] for row in staged}):
        wins = model.load(
            [row for row in staged if row["ingestion_date"] == day]
        ).wins()
        start = min(row["won_time"] for row in wins)
        end = max(row["won_time"] for row in wins) + timedelta(days=1)
        expected.append(
            (
                day,
                (end - start).days,
                sum(row["deal_value"] for row in wins),
                end,
                day + timedelta(days=1),
            )
        )
    two_batch_result = rows(queries.stream_forecast_refresh(spark, awkward_dir))
    assert [row[:-1] for row in two_batch_result] == expected

    upload(
        stream_store,
        [row for row in staged if row["ingestion_date"] < date(2020, 1, 1)],
    )
    with stop_at_write("forecast_log", after_publishing=True):
        run(stream_store, forecasts.start_forecast_refresh)
    for month in (1, 2):
        upload(
            stream_store,
            [row for row in staged if row["ingestion_date"].month == month],
        )
        run(stream_store, forecasts.start_forecast_refresh)
    assert (
        rows(stream_store.read("forecast_log").drop("prediction_model"))
        == two_batch_result
    )
    forecast_row_df = stream_store.read("fact_deals").filter("deal_id_sk_pk = -2")
    assert rows(forecast_row_df, "predicted_won_time", "predicted_deal_value") == [
        two_batch_result[-1][-2:]
    ]


def test_forecasts_are_independent_of_star_load_progress(
    spark, awkward_store, awkward_dir
):
    load_dates(awkward_store)
    replay_staging(
        awkward_store, awkward_store.staged(), forecasts.start_forecast_refresh, parts=1
    )
    forecast_log_df = awkward_store.read("forecast_log").drop("prediction_model")
    assert rows(forecast_log_df) == rows(
        queries.stream_forecast_refresh(spark, awkward_dir)
    )


def test_sample_workbooks_are_staged_exactly_once(spark, sample_dir):
    rows_by_file = {}
    for row in read_archive(sample_dir)[1]:
        rows_by_file.setdefault((row["file_path"], row["ingestion_date"]), []).append(
            row
        )
    assert rows(queries.stream_workbook_ingest(spark, sample_dir)) == [
        (
            *file_key,
            len(file_rows),
            len({row["deal_id"] for row in file_rows} - {None}),
            sum(max(row["deal_value"] or 0, 0) for row in file_rows if row["won_time"]),
        )
        for file_key, file_rows in sorted(rows_by_file.items())
    ]


def test_restarted_workbook_stream_stages_and_reports_each_file_once(
    spark, store, tmp_path
):
    folder = DeliveryFolder(spark, str(tmp_path / "deliveries"))
    # Synthetic files: one valid, one deliberately corrupt and one empty.
    contents = [build_workbook([["Deal_ID"], [1]]), b"not a workbook", b""]
    for desk in ("a", "b"):
        write_files(
            tmp_path / "deliveries",
            {
                f"{desk}/deals_2025-01-0{day}.xlsx": contents[day - 1]
                for day in (1, 2, 3)
            },
        )
        with stop_at_write("staging_deals", after_publishing=desk == "a"):
            loads.start_workbook_ingest(
                store, folder, files_per_batch=2
            ).awaitTermination()
        loads.start_workbook_ingest(store, folder, files_per_batch=2).awaitTermination()
    assert rows(store.staged(), "file_path") == [
        ("a/deals_2025-01-01.xlsx",),
        ("b/deals_2025-01-01.xlsx",),
    ]
    assert rows(store.read("skipped_files"), "file_path", "reason") == [
        (f"{desk}/deals_2025-01-0{day}.xlsx", "unreadable")
        for desk in "ab"
        for day in (2, 3)
    ]


def test_running_streams_load_new_workbook_into_star_schema(spark, store, tmp_path):
    folder = DeliveryFolder(spark, str(tmp_path / "deliveries"))
    streams = [
        loads.start_workbook_ingest(store, folder, interval="200 milliseconds"),
        loads.start_star_load(
            store, store.table("staging_deals"), interval="200 milliseconds"
        ),
    ]
    try:
        write_files(
            tmp_path / "desk",
            {
                "deals_2020-01-03.xlsx": build_workbook(
                    [["Deal_ID", "Product_Name"], [8, "A,B"]]
                )
            },
        )
        (tmp_path / "desk").rename(tmp_path / "deliveries" / "desk")
        for stream in streams * 2:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert rows(store.read("fact_deals"), "deal_id_nk", "added_on") == [
        (8, date(2020, 1, 3))
    ]
    assert store.read("bridge_deal_product").count() == 2


def test_old_and_hidden_workbooks_are_staged_once_across_restarts(
    spark, store, tmp_path
):
    root = tmp_path / "deliveries"
    workbook = build_workbook([["Deal_ID"], [1]])
    folder = DeliveryFolder(
        spark, write_files(root, {"a/deals_2025-01-01.xlsx": workbook})
    )
    loads.start_workbook_ingest(store, folder).awaitTermination()
    late_paths = [
        "_west/deals_2025-01-02.xlsx",
        "a/_deals_2025-01-03.xlsx",
        "b/deals_2024-12-01.xlsx",
    ]
    write_files(root, dict.fromkeys(late_paths, workbook))
    os.utime(root / late_paths[2], (time.time() - 30 * 86400,) * 2)
    with stop_at_write("overlooked_files"):
        loads.start_workbook_ingest(store, folder).awaitTermination()
    for _ in range(2):
        loads.start_workbook_ingest(store, folder).awaitTermination()
    assert rows(store.staged(), "file_path") == [
        (late_paths[0],),
        ("a/deals_2025-01-01.xlsx",),
        (late_paths[2],),
    ]
    assert rows(store.read("skipped_files"), "file_path", "reason") == [
        (late_paths[1], "bad_name")
    ]


@pytest.mark.parametrize("origin", ["snapshot", "compacted", "parent"])
def test_new_stream_reads_all_staged_rows_without_reprocessing_compactions(
    spark, awkward_dir, tmp_path, origin
):
    tables = generate_edge_case_tables(seed=1)
    staged = tables["staging_deals"]
    store = Store(
        spark, write_snapshot(tmp_path, **tables | {"staging_deals": staged[:500]})
    )
    if origin == "parent":
        store = Store(spark, str(tmp_path / "copy"), store)
    staging = store.table("staging_deals")
    upload(store, staged[500:700])
    if origin == "compacted":
        staging.replace(staging.read())
        shutil.rmtree(f"{staging.path}/{staging.writes()[0].folder}")
    run(store, monitors.start_deal_states)
    upload(store, staged[700:])
    run(store, monitors.start_daily_won_value)
    staging.replace(staging.read())
    for start in (monitors.start_deal_states, monitors.start_daily_won_value):
        run(store, start)
    expected_states = run_sql(awkward_dir, sql_definition(queries.stream_deal_state))
    expected_daily = run_sql(
        awkward_dir, sql_definition(queries.stream_daily_won_value)
    )
    assert_same_result(monitors.current_deal_states(store), expected_states)
    assert_same_result(store.read("daily_won_value"), expected_daily)


def test_forecast_stream_reflects_upserted_facts(awkward_store):
    run(awkward_store, forecasts.start_forecast_refresh)
    total_before = rows(
        awkward_store.read("forecast_log"), "ingestion_date", "series_total"
    )[-1][1]
    upsert_facts(awkward_store, awkward_store.staged())
    wins_df = awkward_store.read("fact_deals").filter(
        "won_time IS NOT NULL AND deal_value > 0"
    )
    total_after = sum(value for (value,) in rows(wins_df, "deal_value"))
    won_deal = {
        "deal_id": 10**9,
        "deal_value": Decimal(5),
        "won_time": datetime(2021, 5, 1),
        "staging_raw_id": 1,
    }
    upload(awkward_store, [won_deal | {"ingestion_date": date(2021, 5, 2)}])
    run(awkward_store, forecasts.start_forecast_refresh)
    assert total_after != total_before
    logged_totals = rows(
        awkward_store.read("forecast_log"), "ingestion_date", "series_total"
    )
    assert logged_totals[-1] == (date(2021, 5, 2), total_after + 5)


def test_small_batch_avoids_full_scan_and_rewrite_of_large_ledger(
    spark, store, monkeypatch
):
    monkeypatch.setattr(ledgers, "WRITES_BETWEEN_COMPACTIONS", 2)
    state_table = store.table("deal_states")
    ledgers.overwrite_ledger(
        state_table, spark.range(400_000).selectExpr("id AS deal_id", "1 AS rows_seen")
    )
    for rows_seen in (2, 3, 4):
        batch_df = make_dataframe(
            spark,
            "deal_states",
            [
                {"deal_id": key, "rows_seen": rows_seen}
                for key in (7, 399_000, 2**63 - 1)
            ],
        )
        monitors.upsert_deal_states(store, batch_df, f"batch-{rows_seen}")
    assert [write.mode for write in state_table.writes()] == [
        "replace",
        "append",
        "append",
        "append",
    ]
    assert rows(monitors.current_deal_states(store).groupBy("rows_seen").count()) == [
        (1, 399_998),
        (4, 3),
    ]

    entries_df = ledgers.read_entries_for_batch(state_table, batch_df)
    assert [row.deal_id for row in entries_df.collect()].count(399_000) == 4
    scan = entries_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_ledger_compaction_preserves_results(
    spark, stream_store, awkward_dir, monkeypatch
):
    expected = rows(queries.stream_forecast_refresh(spark, awkward_dir))
    monkeypatch.setattr(ledgers, "WRITES_BETWEEN_COMPACTIONS", 1)
    staged = read_records(awkward_dir, "staging_deals")
    for is_after_cutoff in (False, True):
        upload(
            stream_store,
            [
                row
                for row in staged
                if (row["ingestion_date"] > date(2020, 1, 2)) == is_after_cutoff
            ],
        )
        run(stream_store, forecasts.start_forecast_refresh)
    assert rows(stream_store.read("forecast_log").drop("prediction_model")) == expected
    for batch_id in range(3):
        monitors.count_wins(
            stream_store,
            make_dataframe(spark, "staging_deals", staged[batch_id::3]),
            f"part-{batch_id}",
        )
    assert stream_store.table("counted_wins").live_writes()[0].mode == "replace"
    expected_daily = run_sql(
        awkward_dir, sql_definition(queries.stream_daily_won_value)
    )
    assert_same_result(stream_store.read("daily_won_value"), expected_daily)


def test_stream_file_listing_caps_tasks_at_default_parallelism_in_any_session(
    spark, tmp_path
):
    sc = spark.sparkContext
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    for desk in range(40 + sc.defaultParallelism):
        (tmp_path / f"desk_{desk}").mkdir()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        DeliveryFolder(session, str(tmp_path)).stream()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= sc.defaultParallelism
    )
