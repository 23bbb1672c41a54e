"""SCD Type 2 history of organization attributes, which the insert-only dimension does not track."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.text import or_unknown
from dealhouse.operators.versions import top_row_per_key
from dealhouse.sources.store import Store
from dealhouse.warehouse.dimensions import ORGANIZATION_ATTRIBUTES, attribute_versions


def organization_versions(staged: DataFrame) -> DataFrame:
    """Create a version whenever an organization's last row for a date differs from that of its previous date.

    Rows are first deduplicated to one per date, so window partitions stay small even for the largest buyer.
    """
    daily_snapshots = top_row_per_key(
        attribute_versions(
            staged, "organization_id", "organization_id_nk", ORGANIZATION_ATTRIBUTES
        ),
        ["organization_id_nk", "ingestion_date"],
        [F.col("staging_raw_id")],
        ORGANIZATION_ATTRIBUTES,
    ).withColumns({name: or_unknown(name) for name in ORGANIZATION_ATTRIBUTES})
    attributes = F.struct(*ORGANIZATION_ATTRIBUTES)
    window = Window.partitionBy("organization_id_nk").orderBy("ingestion_date")
    changes = daily_snapshots.withColumn(
        "is_same", attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter(~F.col("is_same"))
    return changes.select(
        "organization_id_nk",
        F.row_number().over(window).alias("version_no"),
        *ORGANIZATION_ATTRIBUTES,
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(window).alias("valid_to"),
    )


def publish_history(store: Store) -> DataFrame:
    """Rebuild the ``organization_history`` table from the full staging log and return its rows."""
    return store.table("organization_history").replace(
        organization_versions(store.staged())
    )
