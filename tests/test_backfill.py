"""Tests for backfilling from delivery folders. All generated files are synthetic, and some are deliberately invalid."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from dealhouse.cli import main
from dealhouse.plans.backfill import backfill
from dealhouse.plans.queries import backfill_folders
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from tests.support.compare import rows
from tests.support.failures import stop_at_write
from tests.support.workbooks import build_workbook, write_files, read_archive


def build_extract(*deal_ids):
    return build_workbook(
        [["Deal_ID", "Product_Name"], *([deal_id, "Desk"] for deal_id in deal_ids)]
    )


def build_file_tree(**folders):
    """Map file paths to contents, dating each folder's files consecutively from 2025-03-01. None skips a day."""
    entries = (
        (folder, day, content)
        for folder, files in folders.items()
        for day, content in enumerate(files, start=1)
    )
    return {
        f"{folder}/deals_2025-03-{day:02d}.xlsx": content
        for folder, day, content in entries
        if content is not None
    }


def read_log_by_folder(store):
    log = defaultdict(list)
    for folder, _, *result in rows(store.read("backfill_log")):
        log[folder].append(tuple(result))
    return log


def test_each_folder_stops_at_first_failure_and_resumes_after_fix(store, tmp_path):
    files = build_file_tree(
        a=[build_extract(1, 1, 2), build_extract(), build_extract(2, 3, None)],
        b=[build_extract(2), None, build_extract(4)],
        c=[b"", build_extract("TBD"), build_extract(6)],
    )
    command = [
        store.root,
        "backfill",
        "--deliveries",
        write_files(tmp_path / "in", files),
    ]
    with pytest.raises(SystemExit, match="workbook: 2"):
        main(command)
    first_log = read_log_by_folder(store)
    assert first_log == {
        "a": [("loaded", 3, 2), ("loaded", 0, 0), ("loaded", 3, 1)],
        "b": [("loaded", 1, 1), ("missing", 0, 0), ("held", 0, 0)],
        "c": [("unreadable", 0, 0), ("held", 0, 0), ("held", 0, 0)],
    }
    assert rows(store.read("fact_deals"), "deal_id_nk") == [(1,), (2,), (3,)]

    write_files(
        tmp_path / "in",
        build_file_tree(
            b=[None, build_extract(4)], c=[build_extract(5), build_extract(5)]
        ),
    )
    main(command)
    main(command)
    assert read_log_by_folder(store) == {
        "a": first_log["a"],
        "b": [("loaded", 1, 1), ("loaded", 1, 1), ("loaded", 1, 0)],
        "c": [("loaded", 1, 1), ("loaded", 1, 0), ("loaded", 1, 1)],
    }
    assert (
        store.staged().count() == 12 and store.read("bridge_deal_product").count() == 6
    )


def test_rerun_after_interruption_stages_late_arriving_files_without_duplicates(
    spark, store, tmp_path
):
    files = build_file_tree(
        a=[build_extract(1), build_extract(2)], b=[None, build_extract(4)]
    ) | {"c/notes.txt": b"no extract"}
    deliveries = DeliveryFolder(spark, write_files(tmp_path / "in", files))
    with stop_at_write("bridge_deal_product"):
        backfill(store, deliveries)
    write_files(tmp_path / "in", build_file_tree(b=[build_extract(3)]))
    backfill(store, deliveries)
    loaded = [("loaded", 1, 1)] * 2
    assert read_log_by_folder(store) == {
        "a": loaded,
        "b": loaded,
        "c": [("missing", 0, 0), ("held", 0, 0)],
    }
    assert rows(store.staged(), "deal_id") == [(1,), (2,), (3,), (4,)]
    assert store.read("bridge_deal_product").count() == 4


def test_sample_archive_backfill_log_matches_sequential_reference(spark, sample_dir):
    validation_results, staging_rows = read_archive(sample_dir)
    status_by_path = {path: status for path, _, status, *_ in validation_results}
    ids_by_path = defaultdict(list)
    for row in staging_rows:
        ids_by_path[row["file_path"]].append(row["deal_id"])
    seen_ids = {None} | {
        deal_id
        for (deal_id,) in rows(
            Store(spark, sample_dir).read("fact_deals"), "deal_id_nk"
        )
    }
    dates = sorted(day for _, day, *_ in validation_results if isinstance(day, date))
    failed_folders, expected = set(), []
    for day in (
        dates[0] + timedelta(offset)
        for offset in range((dates[-1] - dates[0]).days + 1)
    ):
        prior_ids = set(seen_ids)
        for folder in {path.rpartition("/")[0] for path in status_by_path}:
            path = f"{folder}/deals_{day}.xlsx"
            outcome = (
                "held"
                if folder in failed_folders
                else status_by_path.get(path, "missing")
            )
            if outcome in ("ok", "incomplete", "empty"):
                expected.append(
                    (
                        folder,
                        day,
                        "loaded",
                        len(ids_by_path[path]),
                        len(set(ids_by_path[path]) - prior_ids),
                    )
                )
                seen_ids.update(ids_by_path[path])
            else:
                expected.append((folder, day, outcome, 0, 0))
                failed_folders.add(folder)
    assert failed_folders and rows(backfill_folders(spark, sample_dir)) == sorted(
        expected
    )
