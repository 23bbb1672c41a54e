"""Revenue retention: year-over-year change in won value, broken down by buyer movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_win, money_total
from dealhouse.session import materialize


def buyer_movements(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Aggregate buyer counts and current- and prior-year won value by region, year and ``movement``.

    A buyer is ``new`` in its first year with wins, ``returned`` after a year without wins, and ``lapsed`` in the first
    year without wins after an active year. Otherwise it is ``grown``, ``shrunk`` or ``flat``. The report ends at the
    year of the latest win. Organizations that share a natural key count as one buyer, using the region of the row
    with the lowest surrogate key. Wins without a known buyer are excluded.
    """
    buyer_window = Window.partitionBy("organization_id_nk").orderBy("year")
    year, total = F.col("year"), F.col("total")
    yearly_df = _yearly_totals(facts, organizations).withColumns(
        {
            "is_first": F.lag(year).over(buyer_window).isNull(),
            "prior": F.when(
                F.lag(year).over(buyer_window) == year - 1,
                F.lag(total).over(buyer_window),
            ),
            "goes_on": F.lead(year).over(buyer_window).eqNullSafe(year + 1),
        }
    )
    movement = (
        F.when(F.col("is_first"), "new")
        .when(F.isnull("prior"), "returned")
        .when(total > F.col("prior"), "grown")
        .when(total < F.col("prior"), "shrunk")
        .otherwise("flat")
    )
    current_movement = _movement_struct(year, movement, F.col("prior"), total)
    lapsed_movement = F.when(
        ~F.col("goes_on"),
        _movement_struct(year + 1, F.lit("lapsed"), total, F.lit(None)),
    )
    first_region = F.min_by("region", "organization_id_sk_pk").alias("region")
    report = materialize(
        yearly_df.join(
            organizations.groupBy("organization_id_nk").agg(first_region),
            "organization_id_nk",
        )
        .select(
            "region",
            F.inline(F.array_compact(F.array(current_movement, lapsed_movement))),
        )
        .groupBy("region", "year", "movement")
        .agg(
            F.count("*").alias("buyers"),
            *(money_total(name).alias(name) for name in ("prior_value", "won_value"))
        )
    )
    return report.filter(
        year <= report.filter(F.col("movement") != "lapsed").agg(F.max(year)).scalar()
    )


def _yearly_totals(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Sum won value per buyer and year, pre-aggregating before the join to avoid skew from high-volume buyers."""
    grouped_wins = facts.filter(is_win()).groupBy(
        "organization_sk", F.year("won_time").alias("year")
    )
    buyers = organizations.select(
        F.col("organization_id_sk_pk").alias("organization_sk"), "organization_id_nk"
    )
    return (
        grouped_wins.agg(F.sum("deal_value").alias("total"))
        .join(buyers.dropna(), "organization_sk")
        .groupBy("organization_id_nk", "year")
        .agg(money_total("total").alias("total"))
    )


def _movement_struct(
    year: Column, movement: Column, prior_value: Column, won_value: Column
) -> Column:
    fields = {
        "year": year,
        "movement": movement,
        "prior_value": prior_value,
        "won_value": won_value,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
