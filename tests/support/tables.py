"""Small test tables. All names, IDs and amounts are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dealhouse.schemas import STAR_TABLES, TABLES

SNAPSHOT_TABLES = ("deal_workbooks", "extract_rows", "staging_deals", *STAR_TABLES)
MAX_MONEY = Decimal("9999999999999999.99")


def make_dataframe(
    spark: SparkSession, table_name: str, records: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the given table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[table_name])),
        TABLES[table_name],
    )


def write_snapshot(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each input and star schema table as one Parquet file, excluding columns added at load time."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SNAPSHOT_TABLES:
        audit_column = "file_path" if name == "staging_deals" else "added_on"
        schema = pa.schema(
            [
                field
                for field in to_arrow_schema(TABLES[name])
                if field.name != audit_column
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from small pools of edge-case values, so nulls, ties and duplicate keys are common."""
    rng = random.Random(seed)
    facts = _generate_fact_rows(rng)
    bridge_keys = {
        (rng.choice([-2, *range(1, 150)]), rng.choice([1, 2, 2, 3, 3, 5, 8, 10, -7]))
        for _ in range(700)
    }
    return {
        "deal_workbooks": _files(rng),
        "extract_rows": _generate_extract_rows(rng),
        "staging_deals": _generate_staging_rows(rng),
        "dim_owners": _make_records(
            "dim_owners",
            (1, 1, "Zed"),
            (1, 2, "Abe"),
            (2, 1, "Old"),
            (4, None, "Nobody"),
            (6, 3, "Éa"),
        ),
        "dim_products": _make_records(
            "dim_products",
            (1, ""),
            (2, "CRM"),
            (3, "crm"),
            (5, "Leads"),
            (8, "\U0001f4de"),
            (10, "\uff21"),
        ),
        "dim_organizations": _make_records(
            "dim_organizations",
            (2, 1, 0, 0, "North", "1-10", "Retail"),
            (3, 1, 5, 0, "NORTH", "1-10", "Legal"),
            (5, 2, 0, 1, "North ", "240.0", "Retail"),
            (6, None, 0, 0, "Unknown", "Unknown", "Unknown"),
            (7, None, 0, 0, "North", "11-50", "Legal"),
            (9, 3, 0, 0, "North", "1-10", "Legal"),
            (12, 99, 0, 0, "Idle", "1-10", "Idle"),
        ),
        "dim_deal_status": _make_records(
            "dim_deal_status",
            (3, 1, "Open"),
            (2, 1, "open"),
            (4, 2, "Won"),
            (9, None, "Lost"),
        ),
        "dim_date": [
            make_calendar_row(key, day)
            for key, day in enumerate([*_DAYS[1:7], _DAYS[2], _DAYS[-1]], start=3)
        ],
        "fact_deals": facts,
        "bridge_deal_product": _make_records(
            "bridge_deal_product", *sorted(bridge_keys), *sorted(bridge_keys)[::40]
        ),
    }


_DAYS = [
    date(2019, 12, 29) + timedelta(days=offset)
    for offset in (-365, 0, 2, 3, 4, 6, 7, 9, 20, 35, 36, 62, 370)
]
_MONEY_VALUES = [
    None,
    Decimal(0),
    Decimal("-5.50"),
    Decimal("0.01"),
    Decimal(10),
    Decimal(10),
    Decimal("99.99"),
    Decimal(250),
]
_LOST_REASONS = [
    None,
    None,
    None,
    None,
    "",
    " ",
    "Price",
    " PRICE\t",
    "Too\u00a0 late",
    "too late",
    "Unknown",
    "ÉCHEC",
]
_IDS = [
    None,
    "",
    "1",
    " 1 ",
    "001",
    "+2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "-8",
    "7.0",
    "#7",
    "\t3",
    "3\n",
    "\u0663",
    "9" * 20,
    str(2**63 - 1),
]
_PRODUCT_NAMES = [
    "",
    " ",
    "CRM",
    " CRM\t",
    "crm",
    "\u00a0Leads\n",
    "Lead  list",
    "Café",
    "Cafe\u0301",
    "\U0001f4de",
    "\uff21",
    "\u3000New\u0085",
]


def _make_records(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLES[table_name].names, row)) for row in rows]


def make_calendar_row(date_key: int, day: date) -> dict:
    date_parts = (
        day.year,
        (day.month + 2) // 3,
        day.month,
        day.day,
        f"{day:%A}",
        f"{day:%B}",
        int(f"{day:%U}"),
    )
    return _make_records("dim_date", (date_key, day, *date_parts, day.weekday() > 4))[0]


def _generate_staging_rows(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        return datetime.combine(rng.choice(_DAYS), datetime.min.time()) + timedelta(
            seconds=rng.choice([0, 86_399])
        )

    def random_id() -> str | None:
        return rng.choice(
            [rng.choice(_IDS), rng.choice(_IDS), str(rng.randrange(10, 60))]
        )

    def random_fields() -> dict:
        return {
            "product_name": rng.choice(
                [
                    None,
                    "CRM",
                    ",".join(rng.choices(_PRODUCT_NAMES, k=rng.randint(1, 4))),
                ]
            ),
            "product_amount": rng.choice(_MONEY_VALUES),
            "product_quantity": rng.choice([None, 1, 2]),
            "deal_value": rng.choice([*_MONEY_VALUES, *_MONEY_VALUES, MAX_MONEY]),
            "deal_created_date": rng.choice(
                [None, random_timestamp(), random_timestamp()]
            ),
            "won_time": rng.choice([None, random_timestamp()]),
            "lost_reason": rng.choice([None, rng.choice(_LOST_REASONS)]),
            "status_id": random_id(),
            "status": rng.choice([None, "Open", "OPEN ", "Won", "", "Lost"]),
            "owner_id": random_id(),
            "owner": rng.choice(
                [None, None, "Ann", "ann", "Ümit", "\U0001f600", "\uff21"]
            ),
            "organization_id": random_id(),
            "won_deals": rng.choice([None, None, -1, 0, 4]),
            "lost_deals": rng.choice([None, None, 0, 2]),
            "region": rng.choice([None, "Unknown", "North", "North "]),
            "employee_count": rng.choice([None, "1-10"]),
            "industry": rng.choice([None, "Retail", ""]),
        }

    staging_rows = [
        {
            "deal_id": rng.choice([None, -3, 2**62, *range(1, 140)]),
            "staging_raw_id": rng.randint(1, 3),
            "ingestion_date": rng.choice(_DAYS[1:-1]),
            **random_fields(),
        }
        for _ in range(450)
    ]
    updates = [
        row | dict(rng.sample(sorted(random_fields().items()), 2))
        for row in rng.choices(staging_rows, k=450)
    ]
    staging_rows += updates + rng.choices(staging_rows, k=60)
    rng.shuffle(staging_rows)
    return staging_rows


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    deals = [
        {
            "deal_id_sk_pk": surrogate_key,
            "deal_id_nk": rng.choice(
                [None, rng.randint(1, 40), rng.randint(1, 60), 1000 + surrogate_key]
            ),
            "product_amount": rng.choice(_MONEY_VALUES),
            "product_quantity": rng.choice([None, 0, -1, 1, 2]),
            "deal_value": rng.choice(_MONEY_VALUES),
            "won_time": rng.choice([None, rng.choice(_DAYS), rng.choice(_DAYS)]),
            "deal_created_date": rng.choice([None, *_DAYS]),
            "lost_reason": rng.choice(_LOST_REASONS),
            "organization_sk": rng.choice([None, -1, 2, 3, 5, 6, 7, 9, 11]),
            "owner_id_fk": rng.choice([None, -1, 1, 2, 5]),
            "status_id_fk": rng.choice([None, -1, 2, 4, 8]),
            "date_fk": rng.choice([None, -1, 1, 3, 5, 10]),
        }
        for surrogate_key in [*rng.sample(range(1, 150), 130), 150]
    ]
    return [*deals, {"deal_id_sk_pk": -2}]


_PATHS = [
    "deals_2024-02-28.xlsx",
    "a/deals_2024-02-29.xlsx",
    "a/deals_2024-03-03.xlsx",
    "A/deals_2024-03-01.xlsx",
    "a/b c/deals_2024-03-02.xlsx",
    "a/deals_2023-02-29.xlsx",
    "a/old_deals_2024-03-01.xlsx",
    "odd/Deals_2024-03-01.xlsx",
    "odd/deals_2024-03-01.xlsx\n",
]


def _files(rng: random.Random) -> list[dict]:
    modified_at = datetime(2024, 3, 4, tzinfo=UTC)
    return [
        {"file_path": path, "modified_at": modified_at, "content": rng.randbytes(9)}
        for path in _PATHS
    ]


def _generate_extract_rows(rng: random.Random) -> list[dict]:
    integers = ["7", " 7 ", "+007", "-0", None, "", " ", str(-(2**63))] * 8
    integers += ["7.0", "1e3", "\t7", "7\n", "\u0663", str(2**63), "-"]
    amounts = [
        "12",
        "12.505",
        "-12.505",
        " +0.004 ",
        "0." + "4" * 50,
        None,
        "",
        "9999999999999999.994",
    ] * 8
    amounts += [
        "9999999999999999.995",
        "12.",
        ".5",
        "NaN",
        "1e2",
        "$12.50",
        "12,50",
        "1" * 45,
    ]
    timestamps = [
        None,
        "",
        "2024-02-29",
        " 02/29/2024 ",
        "2024-03-10T02:30:00",
        "12/31/1999 23:59:59",
        "0001-01-01",
        "1582-10-10",
    ]
    timestamps += [
        "2023-02-29",
        "13/01/2024",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 10:00",
    ]
    timestamps += [
        "2024-01-05T10:00:00Z",
        "2024-01-05 10:00:00.5",
        "0000-01-01",
        "today",
        "2024-01-05\t",
    ]
    values_by_column = {
        **dict.fromkeys(
            ["deal_id", "product_quantity", "won_deals", "lost_deals"], integers
        ),
        **dict.fromkeys(["product_amount", "deal_value"], amounts),
        **dict.fromkeys(["deal_created_date", "won_time"], timestamps),
        **dict.fromkeys(["status_id", "owner_id", "organization_id"], _IDS),
        "product_name": _PRODUCT_NAMES,
        "lost_reason": _LOST_REASONS,
    }
    return [
        {
            "file_path": rng.choice(_PATHS),
            "sheet_row": row_number,
            **{
                column: rng.choice(values)
                for column, values in values_by_column.items()
            },
        }
        for row_number in rng.sample(range(-70_000, 300_000), 500)
    ]
