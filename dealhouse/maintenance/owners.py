"""Resolve surrogate key collisions where earlier loads assigned the same key to different owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.dates import earliest_first_rank
from dealhouse.operators.joins import join_lookup, union_all
from dealhouse.operators.numbering import assign_surrogate_keys
from dealhouse.operators.versions import top_row_per_key
from dealhouse.schemas import UNKNOWN
from dealhouse.sources.store import Store
from dealhouse.warehouse.dimensions import with_valid_id


def reassign_shared_keys(owners: DataFrame) -> DataFrame:
    """Return the rows whose surrogate key is shared by several owner ids, with ``old_key`` and a new key per owner.

    An id with several names is one owner, who keeps their key if no other id uses it. Rows with a null id are
    identified by name; they can never have matched a deal lookup, so they do not count as a key collision.
    """
    owner_rows = owners.withColumnRenamed("owner_id_sk_pk", "old_key")
    shared_keys = (
        owner_rows.groupBy("old_key")
        .agg(F.count_distinct("owner_id_nk").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    owner_identity = F.struct(
        "old_key",
        "owner_id_nk",
        F.when(F.isnull("owner_id_nk"), F.col("owner")).alias("name"),
    )
    affected_owners = join_lookup(
        owner_rows, shared_keys, ["old_key"], "semi"
    ).withColumn("person", owner_identity)
    new_keys = assign_surrogate_keys(
        affected_owners.select("person").distinct(),
        ["person"],
        owners,
        "owner_id_sk_pk",
    )
    return affected_owners.join(new_keys, "person").drop("person")


def reassign_deals(
    facts: DataFrame, staged: DataFrame, changes: DataFrame
) -> DataFrame:
    """Remap deals from a shared key to the new key of their earliest staged owner; other deals are unchanged."""
    first_owners = top_row_per_key(
        with_valid_id(staged, "owner_id", "owner_id_nk").withColumnRenamed(
            "deal_id", "deal_id_nk"
        ),
        ["deal_id_nk"],
        [earliest_first_rank("ingestion_date"), F.col("staging_raw_id")],
        ["owner_id_nk"],
    )
    new_keys = changes.groupBy(
        F.col("old_key").alias("owner_id_fk"), "owner_id_nk"
    ).agg(F.min("owner_id_sk_pk").alias("new_key"))
    deals = join_lookup(
        join_lookup(facts, first_owners, ["deal_id_nk"]),
        new_keys,
        ["owner_id_fk", "owner_id_nk"],
    )
    return deals.withColumn("owner_id_fk", F.coalesce("new_key", "owner_id_fk")).select(
        *facts.columns
    )


def split_shared_keys(store: Store) -> DataFrame:
    """Split shared keys in the owner and fact tables, and return the key changes with ``moved_deals`` per new key.

    Each shared key is retained as an ``'Unknown'`` owner, so deals that staging cannot resolve are not
    misattributed. The owner dimension is written last, so an interrupted job can safely be rerun.
    """
    owners = store.table("dim_owners")
    facts = store.table("fact_deals")
    changes = store.table("owner_key_changes").append(
        reassign_shared_keys(owners.read())
    )
    if not changes.isEmpty():
        facts.replace(reassign_deals(facts.read(), store.staged(), changes))
        unknown_owners = changes.select(
            F.col("old_key").alias("owner_id_sk_pk"), F.lit(UNKNOWN).alias("owner")
        ).distinct()
        owners.replace(
            union_all(
                [
                    join_lookup(
                        owners.read(), unknown_owners, ["owner_id_sk_pk"], "left_anti"
                    ),
                    unknown_owners,
                    changes,
                ]
            )
        )

    deal_counts = (
        facts.read()
        .groupBy(F.col("owner_id_fk").alias("owner_id_sk_pk"))
        .agg(F.count("*").alias("moved_deals"))
    )
    return (
        changes.join(deal_counts, "owner_id_sk_pk", "left")
        .fillna(0, ["moved_deals"])
        .drop("added_on")
    )
