"""Access to the tables of a warehouse under a single root directory."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_deal
from dealhouse.schemas import FORECAST_KEY, PARTITION_COLUMNS, STAR_TABLES, TABLES
from dealhouse.session import new_folder
from dealhouse.sources.table import Table


@dataclass(frozen=True)
class Store:
    """A stateless catalog of the tables under ``root``. All state lives on the file system.

    To support migrating an existing warehouse, each table uses the snapshot ``<root>/<name>.parquet``, if
    present, as its initial data. Writes go to ``<root>/<name>/``. If ``parent`` is set, the ``inherited``
    tables start from the parent's rows instead, and the others start empty.
    """

    spark: SparkSession
    root: str
    parent: "Store | None" = None
    inherited: Collection[str] = tuple(TABLES)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the root directory."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return a writable handle to the named table, which need not exist yet."""
        parent = (
            self.parent.table(name) if self.parent and name in self.inherited else None
        )
        return Table(
            self.spark,
            self.path(name),
            TABLES[name],
            PARTITION_COLUMNS.get(name, ()),
            parent,
        )

    def holds(self, name: str) -> bool:
        """Return whether the named table exists."""
        return self.table(name).find() is not None

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows. For ``fact_deals``, the reserved row contains the latest forecast.

        A missing table raises ``FileNotFoundError``, so a mistyped path is not mistaken for an empty store.
        """
        df = (
            self.table(name).find()
            if name in self.inherited
            else self.table(name).read()
        )
        if df is None:
            raise FileNotFoundError(
                f"There is no table {name} in {(self.parent or self).root}"
            )
        forecast = self.table("forecast_row").find() if name == "fact_deals" else None
        return df if forecast is None else df.filter(is_deal()).union(forecast)

    def reserved_row(self) -> DataFrame:
        """Return the reserved forecast row, reading the fact table only if no forecast has been saved."""
        forecast = self.table("forecast_row").find()
        return (
            self.read("fact_deals").filter(~is_deal()) if forecast is None else forecast
        )

    def read_star(self) -> dict[str, DataFrame]:
        """Return the five dimensions, the fact table and the bridge table, keyed by name."""
        return {name: self.read(name) for name in STAR_TABLES}

    def staged(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the staged rows in an inclusive ingestion date range, using partition pruning."""
        df = self.read("staging_deals")
        if start_date:
            df = df.filter(F.col("ingestion_date") >= start_date)
        if end_date:
            df = df.filter(F.col("ingestion_date") <= end_date)
        return df

    def latest_staged_date(self) -> date | None:
        """Return the latest ingestion date in staging, or None if staging is empty."""
        return self.staged().agg(F.max("ingestion_date")).first()[0]

    def save_forecast(self, forecast: DataFrame, as_of: datetime | None = None) -> None:
        """Overwrite the reserved fact row with a single-row ``forecast``, timestamped ``as_of`` (default: now).

        The row is stored in a separate table so that the daily forecast never rewrites the fact table.
        """
        self.table("forecast_row").replace(
            forecast.select(
                F.lit(FORECAST_KEY).alias("deal_id_sk_pk"),
                "predicted_deal_value",
                "predicted_won_time",
                "prediction_model",
                (F.lit(as_of) if as_of else F.current_timestamp()).alias(
                    "prediction_timestamp"
                ),
            )
        )

    def working_copy(
        self, purpose: str, inherited: Collection[str] = tuple(TABLES)
    ) -> "Store":
        """Return a writable zero-copy clone in the shared directory. Writes to it do not affect this store."""
        return Store(self.spark, new_folder(self.spark, purpose), self, inherited)


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the store at ``root``."""
    return list(map(Store(spark, root).read, names))
