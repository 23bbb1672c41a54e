"""Load auditing and row count reconciliation per ingestion date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Audit log message, formatted with the staged row count and the ingestion date.
AUDIT_LINE_TEMPLATE = "Update complete. Checked %s staging rows for ingestion_date %s."


def _audit_line() -> Column:
    return F.format_string(
        AUDIT_LINE_TEMPLATE,
        F.col("staged_rows").cast("string"),
        F.col("ingestion_date").cast("string"),
    )


def audit_lines(staged: DataFrame) -> DataFrame:
    """Return the row count, including duplicates, and the audit message for each ingestion date."""
    return (
        staged.groupBy("ingestion_date")
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("log", _audit_line())
    )


def reconcile_row_counts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Break down each date's row count into null IDs, new deals, existing deals and same-day duplicate IDs."""
    existing_ids = facts.select(
        F.col("deal_id_nk").alias("deal_id"), F.lit(True).alias("stored")
    ).distinct()
    deal_counts = (
        staged.groupBy("deal_id", "ingestion_date")
        .count()
        .withColumn(
            "first_seen", F.min("ingestion_date").over(Window.partitionBy("deal_id"))
        )
        .join(existing_ids, "deal_id", "left")
    )
    has_id = F.col("deal_id").isNotNull()
    is_new = F.col("stored").isNull() & (F.col("ingestion_date") == F.col("first_seen"))
    daily_counts = deal_counts.groupBy("ingestion_date").agg(
        F.sum("count").alias("staged_rows"),
        F.sum(F.when(has_id, 0).otherwise(F.col("count"))).alias("no_id_rows"),
        F.count_if(has_id & is_new).alias("new_deals"),
        F.count_if(has_id & ~is_new).alias("known_deals"),
        F.sum(F.when(has_id, F.col("count") - 1).otherwise(0)).alias("surplus_rows"),
    )
    return daily_counts.withColumn("log", _audit_line())
