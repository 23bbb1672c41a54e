"""Tests for workbook ingestion. All files built here are synthetic, and some are deliberately corrupt."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from dealhouse.ingest import queries
from dealhouse.ingest.cells import stage_rows
from dealhouse.ingest.workbooks import validate_files, stage_files
from dealhouse.schemas import EXTRACT_COLUMNS
from dealhouse.sources.deliveries import DeliveryFolder, restore_files
from dealhouse.sources.xlsx import FirstWorksheet, number_text
from tests.support.compare import sort_rows, rows
from tests.support.tables import make_dataframe
from tests.support.workbooks import RawCell, build_workbook, write_files, read_archive

DAY = date(2025, 2, 10)
FILE_NAME = "deals_2025-02-10.xlsx"
VALID_WORKBOOK = build_workbook([["Deal_ID", "Deal_Value"], [1, 10], [2, 20]])
FILES = {
    f"ok/{FILE_NAME}": build_workbook([EXTRACT_COLUMNS, [7]]),
    f"incomplete/{FILE_NAME}": VALID_WORKBOOK,
    f"header only/{FILE_NAME}": build_workbook(
        [EXTRACT_COLUMNS, [None, ""], [RawCell("e", "<v>#N/A</v>")]]
    ),
    f"no rows/{FILE_NAME}": build_workbook([]),
    f"word/{FILE_NAME}": build_workbook([["Deal_Value"], [1], ["TBD"]]),
    f"fraction/{FILE_NAME}": build_workbook([["Deal_ID"], [1], [2.5]]),
    f"overflow/{FILE_NAME}": build_workbook([["Won_Deals"], [2**63]]),
    f"truth/{FILE_NAME}": build_workbook([["Lost_Deals"], [RawCell("b", "<v>1</v>")]]),
    f"zero bytes/{FILE_NAME}": b"",
    f"text file/{FILE_NAME}": b"Deal_ID\n1\n",
    f"cut archive/{FILE_NAME}": VALID_WORKBOOK[:-40],
    f"cut sheet/{FILE_NAME}": build_workbook(
        [["Deal_ID"], *([deal_id] for deal_id in range(9000))], cut=30
    ),
    "misnamed/deals_2025-02-30.xlsx": VALID_WORKBOOK,
    f"misnamed/~${FILE_NAME}": VALID_WORKBOOK,
}
EXPECTED_VERDICTS = [
    "ok",
    "incomplete",
    *["empty"] * 2,
    *["bad_number"] * 4,
    *["unreadable"] * 4,
    *["bad_name"] * 2,
]


def make_workbooks_df(spark, files):
    return make_dataframe(
        spark,
        "deal_workbooks",
        [{"file_path": path, "content": content} for path, content in files.items()],
    )


@pytest.mark.parametrize("layout", [{}, {"inline": True}, {"addresses": False}])
def test_reads_cells_from_first_worksheet(layout):
    rich_text = RawCell(
        "inlineStr",
        "<is><r><t>A_x000D_</t></r><r><rPr><b/></rPr><t>b</t></r><rPh><t>hint</t></rPh></is>",
    )
    formula, error = RawCell("n", "<f>1+2</f><v>3</v>"), RawCell("e", "<v>#DIV/0!</v>")
    cells = [
        [" <a> & b ", None, 1.5, "", rich_text],
        [],
        [formula, error, RawCell("str", "<v>x</v>"), *[None] * 24, 0],
    ]
    assert list(FirstWorksheet(build_workbook(cells, **layout)).rows()) == [
        {1: " <a> & b ", 3: Decimal("1.5"), 5: "A\rb"},
        {},
        {1: 3, 3: "x", 28: 0},
    ]


@pytest.mark.parametrize(
    "serial, from_1904, expected",
    [
        ("45698.5", False, "2025-02-10T12:00:00"),
        ("44236.5", True, "2025-02-10T12:00:00"),
        ("45698.99999999", False, "2025-02-11T00:00:00"),
        ("1", False, "1900-01-01T00:00:00"),
        ("59", False, "1900-02-28T00:00:00"),
        ("60", False, None),
        ("61", False, "1900-03-01T00:00:00"),
        ("0", True, "1904-01-01T00:00:00"),
        ("0.5", False, None),
        ("-1", True, None),
        ("2958465", False, "9999-12-31T00:00:00"),
        ("2958466", False, None),
        ("1E+300", False, None),
    ],
)
def test_serial_dates_use_workbook_date_system(serial, from_1904, expected):
    assert (
        FirstWorksheet(build_workbook([], from_1904=from_1904)).time_text(
            Decimal(serial)
        )
        == expected
    )


@pytest.mark.parametrize(
    "stored, text",
    [("240.0", "240"), ("5E+9", "5000000000"), ("1.5E-3", "0.0015"), ("-0.0", "0")],
)
def test_numbers_are_formatted_in_plain_decimal_notation(stored, text):
    assert number_text(Decimal(stored)) == text


def test_validate_files_assigns_first_matching_verdict(spark):
    results_by_path = {
        row.file_path: row
        for row in validate_files(make_workbooks_df(spark, FILES)).collect()
    }
    assert [results_by_path[path].verdict for path in FILES] == EXPECTED_VERDICTS
    assert [results_by_path[path].data_rows for path in FILES] == [
        1,
        2,
        0,
        0,
        2,
        2,
        1,
        1,
        *[None] * 6,
    ]
    assert results_by_path[f"ok/{FILE_NAME}"].missing_columns == ""
    assert results_by_path[f"no rows/{FILE_NAME}"].missing_columns == ",".join(
        EXTRACT_COLUMNS
    )
    assert results_by_path[f"cut sheet/{FILE_NAME}"].missing_columns is None


def test_invalid_files_are_reported_and_not_staged(spark, store, tmp_path):
    upload = stage_files(
        store, DeliveryFolder(spark, write_files(tmp_path / "in box", FILES)).read()
    )
    assert rows(upload.staged, "file_path", "deal_id") == [
        (f"incomplete/{FILE_NAME}", 1),
        (f"incomplete/{FILE_NAME}", 2),
        (f"ok/{FILE_NAME}", 7),
    ]
    assert rows(store.read("skipped_files"), "file_path", "reason") == sorted(
        list(zip(FILES, EXPECTED_VERDICTS))[2:]
    )


def test_staging_casts_cells_and_assigns_row_numbers(spark, store):
    sheet = [
        ["WON_TIME", "Notes", "deal_value", "Owner_Id", "Deal_ID", "Deal_ID"],
        [45698.25, "call back", 12.505, 7.0, 5e9, "a second column of that name"],
        [None, "", RawCell("e", "<v>#REF!</v>")],
        [" 02/09/2025 ", None, -0.005, " 7.0 ", " 8 "],
        ["soon", None, " ", 7.25, None],
        [None, "only a note"],
    ]
    staged_df = stage_files(
        store, make_workbooks_df(spark, {FILE_NAME: build_workbook(sheet)})
    ).staged
    assert rows(
        staged_df,
        "staging_raw_id",
        "deal_id",
        "deal_value",
        "won_time",
        "owner_id",
        "region",
        "ingestion_date",
    ) == [
        (1, 5_000_000_000, Decimal("12.51"), datetime(2025, 2, 10, 6), "7", None, DAY),
        (2, 8, Decimal("-0.01"), datetime(2025, 2, 9), " 7.0 ", None, DAY),
        (3, None, None, None, "7.25", None, DAY),
        (4, None, None, None, None, None, DAY),
    ]


def test_uploads_append_unless_idempotency_token_is_reused(spark, store):
    files_df = make_workbooks_df(spark, {FILE_NAME: VALID_WORKBOOK})
    for token in ("", "", "monday", "monday"):
        stage_files(store, files_df, token)
    assert rows(store.staged(DAY, DAY), "deal_id") == [(1,)] * 3 + [(2,)] * 3


def test_read_by_date_returns_only_matching_files(spark, tmp_path):
    files = {
        FILE_NAME: VALID_WORKBOOK,
        f"a/old_{FILE_NAME}": VALID_WORKBOOK,
        "a/deals_2025-02-11.xlsx": VALID_WORKBOOK,
        "a/~$deals_2025-02-12.xlsx": VALID_WORKBOOK,
    }
    folder = DeliveryFolder(spark, write_files(tmp_path, files))
    assert rows(folder.read(DAY), "file_path") == [(FILE_NAME,)]
    with pytest.raises(FileNotFoundError):
        folder.read(date(2025, 2, 12))


def test_restore_files_preserves_paths_and_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../up",
        "/rooted",
        "_old/.x",
        "a//b",
        "a/",
        "c:\\d",
        "50% + more",
        "[x]{y}*?",
        "day=1/é \U0001f4c8",
        "e.gz",
        "new\nline",
    ]
    files = {path: path.encode() for path in paths} | {"_old/ze%ro": b""}
    folder = restore_files(
        make_workbooks_df(spark, files),
        DeliveryFolder(spark, str(tmp_path / "in box"), escaped=True),
    )
    assert rows(folder.read()) == sorted(files.items())
    assert list(tmp_path.iterdir()) == [Path(folder.path)]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_sample_workbooks_match_reference_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_verdicts, expected_rows = read_archive(data_dir)
    assert rows(queries.validate_workbooks(spark, data_dir)) == sort_rows(
        expected_verdicts
    )
    assert rows(queries.ingest_workbooks(spark, data_dir)) == sort_rows(
        tuple(row.values()) for row in expected_rows
    )


def test_decoded_rows_are_either_staged_or_quarantined_unchanged(awkward_store):
    decoded_df = awkward_store.read("extract_rows")
    initial_count = awkward_store.staged().count()
    staged_count = stage_rows(awkward_store, decoded_df).count()
    quarantined_df = awkward_store.read("quarantined_rows")
    assert (
        staged_count > 0 and staged_count + quarantined_df.count() == decoded_df.count()
    )
    assert awkward_store.staged().count() == initial_count + staged_count
    assert set(rows(quarantined_df.drop("reason"))) < set(rows(decoded_df))
    assert {
        reason.partition(":")[0] for (reason,) in rows(quarantined_df, "reason")
    } == {"bad_name", "bad_number"}
