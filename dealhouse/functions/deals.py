"""Business definitions shared by loads, reports and forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.schemas import FORECAST_KEY, MONEY_TOTAL, UNRESOLVED_KEY


def is_deal() -> Column:
    """Return whether a fact row is a deal rather than the reserved forecast row."""
    return F.col("deal_id_sk_pk") != FORECAST_KEY


def is_won() -> Column:
    """Return whether the deal has a ``won_time``. Status is ignored because the two can disagree."""
    return F.col("won_time").isNotNull()


def is_lost() -> Column:
    """Return whether the deal has a ``lost_reason`` and no ``won_time``."""
    return F.col("won_time").isNull() & F.col("lost_reason").isNotNull()


def is_open() -> Column:
    """Return whether the deal is neither won nor lost."""
    return F.col("won_time").isNull() & F.col("lost_reason").isNull()


def is_win() -> Column:
    """Return whether the deal is a win: a won deal with a positive value. Only wins count as revenue."""
    return is_won() & (F.col("deal_value") > 0)


def positive_value() -> Column:
    """Return the deal's value if it is positive, else null."""
    return F.when(F.col("deal_value") > 0, F.col("deal_value"))


def win_value() -> Column:
    """Return the deal's value if it is a win, else null."""
    return F.when(is_win(), F.col("deal_value"))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, returning 0 instead of null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def coalesce_to_unresolved_key(key: Column | str) -> Column:
    """Replace a null dimension key with ``UNRESOLVED_KEY``, the sentinel for a failed lookup."""
    return F.coalesce(key, F.lit(UNRESOLVED_KEY))


def imputed_count(reported_count: Column | str, indicator: Column | str) -> Column:
    """Return the reported deal count. If it is null, impute 1 when ``indicator`` is non-null and 0 otherwise."""
    return F.coalesce(reported_count, F.isnotnull(indicator).cast("long"))
