"""Pure-Python reference for the single-pass star schema load, processing ingestion dates sequentially."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq

from dealhouse.schemas import EXTRACT_COLUMNS, STAR_TABLES, TABLES
from dealhouse.sources.store import Store
from tests.support.compare import sort_rows, rows
from tests.support.tables import make_calendar_row


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class StarModel:
    def __init__(self, data_dir: str):
        self.tables = {name: read_records(data_dir, name) for name in STAR_TABLES}

    def load(self, staged_rows: list[dict]) -> "StarModel":
        for ingestion_date in sorted({row["ingestion_date"] for row in staged_rows}):
            batch = [
                row for row in staged_rows if row["ingestion_date"] == ingestion_date
            ]
            self._load_dimensions(batch, ingestion_date)
            self._load_facts(batch, ingestion_date)
            self._load_links(batch, ingestion_date)
        return self

    def assert_matches(self, store: Store) -> None:
        """Assert that the store's seven star schema tables match the model exactly, ignoring any saved forecast."""
        for name, records in self.tables.items():
            expected = sort_rows(
                tuple(map(record.get, TABLES[name].names)) for record in records
            )
            assert rows(store.table(name).read()) == expected, name

    def wins(self) -> list[dict]:
        return [
            row
            for row in self.tables["fact_deals"]
            if row["won_time"] and (row["deal_value"] or 0) > 0
        ]

    def _load_dimensions(self, batch: list[dict], ingestion_date: date) -> None:
        for table, column in (("dim_owners", "owner"), ("dim_deal_status", "status")):
            rows_by_id = _group_by(
                [row for row in batch if row[column] is not None],
                lambda row: _parse_int(row[f"{column}_id"]),
            )
            self._insert(
                table,
                ingestion_date,
                {
                    key: {column: _get_latest_record(group, [column])[column]}
                    for key, group in rows_by_id.items()
                },
            )
        self._insert(
            "dim_products",
            ingestion_date,
            {
                product_name: {}
                for row in batch
                for product_name in _split_product_names(row)
            },
        )
        calendar_dates = (
            date(2020, 1, 1) + timedelta(days=offset)
            for offset in range((ingestion_date - date(2019, 12, 31)).days)
        )
        self._insert(
            "dim_date",
            ingestion_date,
            {day: make_calendar_row(0, day) for day in calendar_dates},
        )

        attributes = ["region", "employee_count", "industry"]
        organizations = {}
        for key, group in _group_by(
            batch, lambda row: _parse_int(row["organization_id"])
        ).items():
            latest = _get_latest_record(group, attributes)
            organizations[key] = {
                column: "Unknown" if latest[column] is None else latest[column]
                for column in attributes
            }
            for count_column, indicator_column in (
                ("won_deals", "won_time"),
                ("lost_deals", "lost_reason"),
            ):
                organizations[key][count_column] = max(
                    (
                        int(row[indicator_column] is not None)
                        if row[count_column] is None
                        else row[count_column]
                    )
                    for row in group
                )
        self._insert("dim_organizations", ingestion_date, organizations)

    def _load_facts(self, batch: list[dict], ingestion_date: date) -> None:
        organization_keys, owner_keys, status_keys, date_keys = map(
            self._keys,
            ("dim_organizations", "dim_owners", "dim_deal_status", "dim_date"),
        )
        deals = {}
        for deal_id, group in _group_by(batch, lambda row: row["deal_id"]).items():
            row = _get_latest_record(group, EXTRACT_COLUMNS)
            dates = {
                column: row[column] and row[column].date()
                for column in ("won_time", "deal_created_date")
            }
            deals[deal_id] = {
                **row,
                **dates,
                "organization_sk": min(
                    organization_keys.get(_parse_int(row["organization_id"]), [-1])
                ),
                "owner_id_fk": min(owner_keys.get(_parse_int(row["owner_id"]), [-1])),
                "status_id_fk": min(
                    status_keys.get(_parse_int(row["status_id"]), [-1])
                ),
                "date_fk": min(date_keys.get(dates["deal_created_date"], [-1])),
            }
        self._insert("fact_deals", ingestion_date, deals)

    def _load_links(self, batch: list[dict], ingestion_date: date) -> None:
        deal_keys, product_keys, bridge = (
            self._keys("fact_deals"),
            self._keys("dim_products"),
            self.tables["bridge_deal_product"],
        )
        batch_pairs = {
            (deal_key, product_key)
            for row in batch
            for deal_key in deal_keys.get(row["deal_id"], [])
            for product_name in _split_product_names(row)
            for product_key in product_keys[product_name]
        }
        new_pairs = batch_pairs - {
            (link["deal_id_fk"], link["product_id_fk"]) for link in bridge
        }
        bridge += [
            {
                "deal_id_fk": deal_key,
                "product_id_fk": product_key,
                "added_on": ingestion_date,
            }
            for deal_key, product_key in new_pairs
        ]

    def _keys(self, table: str) -> dict[object, list[int]]:
        surrogate_key_column, natural_key_column = TABLES[table].names[:2]
        groups = _group_by(self.tables[table], lambda row: row[natural_key_column])
        return {
            key: [row[surrogate_key_column] for row in group]
            for key, group in groups.items()
        }

    def _insert(
        self, table: str, ingestion_date: date, records_by_key: dict[object, dict]
    ) -> None:
        surrogate_key_column, natural_key_column = TABLES[table].names[:2]
        max_surrogate_key = max(
            [0, *(row[surrogate_key_column] for row in self.tables[table])]
        )
        for surrogate_key, natural_key in enumerate(
            sorted(records_by_key.keys() - self._keys(table).keys()),
            start=max_surrogate_key + 1,
        ):
            self.tables[table].append(
                {
                    **records_by_key[natural_key],
                    surrogate_key_column: surrogate_key,
                    natural_key_column: natural_key,
                    "added_on": ingestion_date,
                }
            )


def _group_by(records: list[dict], key_fn) -> dict[object, list[dict]]:
    groups = {}
    for record in records:
        groups.setdefault(key_fn(record), []).append(record)
    groups.pop(None, None)
    return groups


def _get_latest_record(records: list[dict], tiebreak_columns) -> dict:
    return max(
        records,
        key=lambda row: [
            (row[column] is not None, row[column])
            for column in ("staging_raw_id", *tiebreak_columns)
        ],
    )


def _parse_int(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _split_product_names(row: dict) -> list[str]:
    return (
        []
        if row["product_name"] is None
        else [name.strip() for name in row["product_name"].split(",")]
    )
