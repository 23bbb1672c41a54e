"""Schemas for all stored tables, and their shared sentinel values."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

UNRESOLVED_KEY = -1
"""Foreign key of a fact whose dimension lookup failed."""

FORECAST_KEY = -2
"""Surrogate key of the single fact row that holds the latest forecast."""

UNKNOWN = "Unknown"
"""Placeholder for a missing descriptive attribute."""

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _build_schema(*inherited: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*inherited, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


EXTRACT_SCHEMA = _build_schema(
    deal_id=LONG,
    product_name=TEXT,
    product_amount=MONEY,
    product_quantity=LONG,
    deal_value=MONEY,
    deal_created_date=TIMESTAMP_NTZ,
    won_time=TIMESTAMP_NTZ,
    lost_reason=TEXT,
    status_id=TEXT,
    status=TEXT,
    owner_id=TEXT,
    owner=TEXT,
    organization_id=TEXT,
    won_deals=LONG,
    lost_deals=LONG,
    region=TEXT,
    employee_count=TEXT,
    industry=TEXT,
)
EXTRACT_COLUMNS = tuple(EXTRACT_SCHEMA.names)
NUMBER_COLUMNS = tuple(
    field.name for field in EXTRACT_SCHEMA if field.dataType in (LONG, MONEY)
)
TIME_COLUMNS = tuple(
    field.name for field in EXTRACT_SCHEMA if field.dataType == TIMESTAMP_NTZ
)
TEXT_ID_COLUMNS = ("status_id", "owner_id", "organization_id")
STAGING_COLUMNS = (*EXTRACT_COLUMNS, "staging_raw_id", "ingestion_date")

_INPUT_TABLES = {
    "deal_workbooks": _build_schema(
        file_path=TEXT, modified_at=TimestampType(), content=BinaryType()
    ),
    "extract_rows": _build_schema(
        file_path=TEXT, sheet_row=LONG, **dict.fromkeys(EXTRACT_COLUMNS, TEXT)
    ),
    "staging_deals": _build_schema(
        *EXTRACT_SCHEMA, staging_raw_id=LONG, ingestion_date=DATE, file_path=TEXT
    ),
}

# ``added_on`` is the ingestion date of the load that inserted the row. It is null for rows imported from a snapshot.
_STAR_TABLES = {
    "dim_owners": _build_schema(
        owner_id_sk_pk=LONG, owner_id_nk=LONG, owner=TEXT, added_on=DATE
    ),
    "dim_products": _build_schema(product_sk_pk=LONG, product=TEXT, added_on=DATE),
    "dim_organizations": _build_schema(
        organization_id_sk_pk=LONG,
        organization_id_nk=LONG,
        won_deals=LONG,
        lost_deals=LONG,
        region=TEXT,
        employee_count=TEXT,
        industry=TEXT,
        added_on=DATE,
    ),
    "dim_deal_status": _build_schema(
        status_id_sk_pk=LONG, status_id_nk=LONG, status=TEXT, added_on=DATE
    ),
    "dim_date": _build_schema(
        date_sk_pk=LONG,
        full_date=DATE,
        year=LONG,
        quarter=LONG,
        month=LONG,
        day=LONG,
        day_name=TEXT,
        month_name=TEXT,
        week=LONG,
        is_weekend=BooleanType(),
        added_on=DATE,
    ),
    "fact_deals": _build_schema(
        deal_id_sk_pk=LONG,
        deal_id_nk=LONG,
        product_amount=MONEY,
        product_quantity=LONG,
        deal_value=MONEY,
        won_time=DATE,
        deal_created_date=DATE,
        lost_reason=TEXT,
        organization_sk=LONG,
        owner_id_fk=LONG,
        status_id_fk=LONG,
        date_fk=LONG,
        predicted_deal_value=DoubleType(),
        predicted_won_time=DATE,
        prediction_model=TEXT,
        prediction_timestamp=TimestampType(),
        added_on=DATE,
    ),
    "bridge_deal_product": _build_schema(
        deal_id_fk=LONG, product_id_fk=LONG, added_on=DATE
    ),
}

_OUTPUT_TABLES = {
    "quarantined_rows": _build_schema(*_INPUT_TABLES["extract_rows"], reason=TEXT),
    "skipped_files": _build_schema(
        file_path=TEXT, ingestion_date=DATE, reason=TEXT, detail=TEXT
    ),
    "backfill_log": _build_schema(
        folder=TEXT, ingestion_date=DATE, outcome=TEXT, staged_rows=LONG, new_deals=LONG
    ),
    "forecast_row": _STAR_TABLES["fact_deals"],
    "organization_forecasts": _build_schema(
        organization_sk=LONG,
        series_days=LONG,
        series_total=MONEY_TOTAL,
        ds=DATE,
        priority=IntegerType(),
        yhat=DoubleType(),
        model=TEXT,
        predicted_at=TimestampType(),
    ),
    "organization_history": _build_schema(
        organization_id_nk=LONG,
        version_no=IntegerType(),
        region=TEXT,
        employee_count=TEXT,
        industry=TEXT,
        valid_from=DATE,
        valid_to=DATE,
    ),
    "deal_mart": _build_schema(
        deal_id_sk_pk=LONG,
        deal_id_nk=LONG,
        deal_value=MONEY,
        won_time=DATE,
        region=TEXT,
        industry=TEXT,
        employee_count=TEXT,
        status=TEXT,
        owner=TEXT,
        created_year=LONG,
        created_quarter=LONG,
        products=TEXT,
        product_count=LONG,
    ),
}

# Write-ahead change logs for the maintenance jobs: each change is recorded before it is applied.
_CHANGE_TABLES = {
    "key_repairs": _build_schema(
        deal_id_sk_pk=LONG,
        organization_sk=LONG,
        owner_id_fk=LONG,
        status_id_fk=LONG,
        date_fk=LONG,
        repaired_keys=IntegerType(),
    ),
    "owner_key_changes": _build_schema(
        old_key=LONG, owner_id_sk_pk=LONG, owner_id_nk=LONG, owner=TEXT, added_on=DATE
    ),
    "link_changes": _build_schema(
        deal_id_fk=LONG, product_id_fk=LONG, action=TEXT, added_on=DATE
    ),
    "merged_organizations": _build_schema(key=LONG, survivor=LONG, merged_rows=LONG),
    "merged_deals": _build_schema(key=LONG, survivor=LONG, merged_rows=LONG),
    "withdrawn_facts": _build_schema(
        *_STAR_TABLES["fact_deals"], action=TEXT, withdrawn_date=DATE
    ),
    "withdrawn_links": _build_schema(
        *_STAR_TABLES["bridge_deal_product"], action=TEXT, withdrawn_date=DATE
    ),
}

_STREAM_TABLES = {
    "overlooked_files": _build_schema(file_path=TEXT),
    "deal_states": _build_schema(
        deal_id=LONG,
        status=TEXT,
        deal_value=MONEY,
        won_time=TIMESTAMP_NTZ,
        lost_reason=TEXT,
        first_seen=DATE,
        last_seen=DATE,
        rows_seen=LONG,
    ),
    "counted_wins": _build_schema(
        deal_id=LONG,
        ingestion_date=DATE,
        staging_raw_id=LONG,
        deal_value=MONEY,
        won_time=TIMESTAMP_NTZ,
        replaced_value=MONEY,
        replaced_won_time=TIMESTAMP_NTZ,
    ),
    "daily_won_value": _build_schema(ds=DATE, deals=LONG, won_value=MONEY_TOTAL),
    "region_activity": _build_schema(
        region=TEXT,
        period_start=DATE,
        staged_rows=LONG,
        won_rows=LONG,
        unmatched_rows=LONG,
    ),
    "forecast_inputs": _build_schema(
        deal_id=LONG, added_on=DATE, won_time=DATE, deal_value=MONEY
    ),
    "forecast_origin": _build_schema(deals=LONG),
    "forecast_totals": _build_schema(added_on=DATE, ds=DATE, total=MONEY_TOTAL),
    "forecast_log": _build_schema(
        ingestion_date=DATE,
        series_days=LONG,
        series_total=MONEY_TOTAL,
        ds=DATE,
        predicted_won_time=DATE,
        predicted_deal_value=DoubleType(),
        prediction_model=TEXT,
    ),
}

STAR_TABLES = tuple(_STAR_TABLES)
WAREHOUSE_TABLES = (*STAR_TABLES, "forecast_row")
TABLES = _INPUT_TABLES | _STAR_TABLES | _OUTPUT_TABLES | _CHANGE_TABLES | _STREAM_TABLES
PARTITION_COLUMNS = {"staging_deals": ("ingestion_date",)}
