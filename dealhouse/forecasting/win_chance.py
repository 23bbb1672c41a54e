"""Win probability model trained on closed deals."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import (
    is_deal,
    is_lost,
    is_open,
    is_won,
    money_total,
    positive_value,
)
from dealhouse.operators.joins import join_lookup
from dealhouse.session import materialize
from dealhouse.warehouse.views import with_grouping_key, with_organization

TEST_FROM = date(2024, 1, 1)
CATEGORIES = ("owner_id_fk", "region", "industry", "employee_count")

# Prior weight for target encoding, in deals. Shrinks rare categories toward the base rate.
SMOOTHING_PRIOR_DEALS = 20
# Training deals are encoded out-of-fold to prevent target leakage.
NUM_FOLDS = 5


def predict_win_probabilities(
    facts: DataFrame, organizations: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Score every deal with a logistic regression trained on the closed deals created before ``test_from``.

    Features are limited to what is known while a deal is open: its size, its discount, and the win rates of its
    owner and its buyer's region, industry and size in other training deals. Target encoding keeps the model at
    ten coefficients regardless of the number of owners.
    """
    role = (
        F.when(is_open(), "open")
        .when(F.col("deal_created_date") >= test_from, "test")
        .otherwise("train")
    )
    fold = F.pmod(F.hash(F.coalesce("deal_id_nk", "deal_id_sk_pk")), F.lit(NUM_FOLDS))
    size_features = _build_size_features()
    deals = materialize(
        with_organization(
            with_grouping_key(facts.filter(is_deal()), "owner_id_fk"), organizations
        ).select(
            "deal_id_sk_pk",
            role.alias("role"),
            F.when(is_won(), 1).when(is_lost(), 0).alias("label"),
            F.when(role == "train", fold).otherwise(NUM_FOLDS).alias("fold"),
            *CATEGORIES,
            *(expr.alias(name) for name, expr in size_features.items()),
        )
    )
    train_df = deals.filter(F.col("role") == "train")
    num_closed, num_won = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (num_won + 1) / (num_closed + 2)
    if not 0 < num_won < num_closed:
        return deals.select(
            "deal_id_sk_pk", "role", "label", F.lit(base_rate).alias("probability")
        )

    for category_col in CATEGORIES:
        deals = _target_encode(deals, train_df, category_col, base_rate)
    deals = materialize(deals)
    probability = _fit_logistic_regression(
        deals.filter(F.col("role") == "train"), [*CATEGORIES, *size_features]
    )
    return deals.select(
        "deal_id_sk_pk", "role", "label", probability.alias("probability")
    )


def compute_expected_open_value(
    facts: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Aggregate each owner's open deals, both unweighted and weighted by win probability."""
    probabilities = predict_win_probabilities(
        facts, organizations, test_from=date.max
    ).filter(F.col("role") == "open")
    return (
        with_grouping_key(facts.filter(is_open()), "owner_id_fk")
        .join(probabilities, "deal_id_sk_pk")
        .groupBy("owner_id_fk")
        .agg(
            F.count("*").alias("open_deals"),
            money_total(positive_value()).alias("open_value"),
            F.sum("probability").alias("expected_wins"),
            F.coalesce(
                F.sum(positive_value() * F.col("probability")), F.lit(0.0)
            ).alias("expected_value"),
        )
    )


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return it as a column expression, so scoring does not need to build feature vectors."""
    vectors = train_df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(vectors)
    log_odds = (
        sum(
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_size_features() -> dict[str, Column]:
    amount = F.when(F.col("product_amount") > 0, F.col("product_amount").cast("double"))
    value = positive_value().cast("double")
    features = {
        "log_amount": F.log(F.coalesce(amount, value)),
        "log_quantity": F.log("product_quantity"),
        "discount": 1 - F.least(value / amount, F.lit(1)),
        "no_amount": amount.isNull().cast("double"),
        "no_value": value.isNull().cast("double"),
        "no_quantity": F.isnull("product_quantity").cast("double"),
    }
    return {name: F.coalesce(feature, F.lit(0.0)) for name, feature in features.items()}


def _target_encode(
    deals: DataFrame, train_df: DataFrame, category_col: str, base_rate: float
) -> DataFrame:
    """Replace each category with its smoothed out-of-fold win rate minus the base rate."""

    def encode_out_of_fold(fold: int) -> Column:
        residual = F.when(F.col("fold") != fold, F.col("label") - base_rate)
        return F.sum(residual) / (F.count(residual) + SMOOTHING_PRIOR_DEALS)

    encodings = train_df.groupBy(category_col).agg(
        F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("edges")
    )
    encoded_value = F.coalesce(F.get("edges", "fold"), F.lit(0.0))
    return (
        join_lookup(deals, encodings, [category_col])
        .withColumn(category_col, encoded_value)
        .drop("edges")
    )
