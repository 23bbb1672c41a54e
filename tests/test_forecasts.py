"""Tests for the forecast queries: expected values on synthetic series and holdout accuracy on the sample tables."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from dealhouse.forecasting import pooled, queries
from dealhouse.forecasting.models import additive
from tests.support.compare import assert_same_result, run_sql
from tests.support.tables import write_snapshot

WEEKLY_SEASONALITY = np.array([0, 5, 10, 5, 0, -10, -10])
LAST_DAY = date(2024, 5, 19)


def rising(t):
    return 100 + 2 * t + WEEKLY_SEASONALITY[t % 7]


SYNTHETIC_SERIES = {
    "constant": np.full(60, 100),
    "rising": rising(np.arange(140)),
    "falling": 295 - 10 * np.arange(30),
    "bent": 100 + np.arange(400) + 4 * np.maximum(np.arange(400) - 191, 0),
    "fortnight": np.full(14, 7),
    "short": np.array([3, 0, 0, 9, 4, 4, 4, 0, 1, 2, 0, 0, 5]),
    "pair": np.array([10, 30]),
    "single": np.array([42]),
}
SERIES_KEYS = {name: key for key, name in enumerate(SYNTHETIC_SERIES, start=1)}


def write_series(folder, series_by_name):
    """Write a snapshot with a separate organization, region, industry, owner and product for each synthetic series."""
    won_deals = [
        (
            SERIES_KEYS[name],
            LAST_DAY - timedelta(days=len(values) - 1 - t),
            Decimal(int(value)),
        )
        for name, values in series_by_name.items()
        for t, value in enumerate(values)
    ]
    return write_snapshot(
        folder,
        fact_deals=[
            {
                "deal_id_sk_pk": deal_sk,
                "organization_sk": key,
                "owner_id_fk": key,
                "won_time": day,
                "deal_value": value,
            }
            for deal_sk, (key, day, value) in enumerate(won_deals)
        ],
        bridge_deal_product=[
            {"deal_id_fk": deal_sk, "product_id_fk": deal[0]}
            for deal_sk, deal in enumerate(won_deals)
        ],
        dim_organizations=[
            {
                "organization_id_sk_pk": SERIES_KEYS[name],
                "region": name,
                "industry": name,
            }
            for name in series_by_name
        ],
        staging_deals=[{"staging_raw_id": 1, "ingestion_date": date(2024, 6, 30)}],
    )


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    return write_series(tmp_path_factory.mktemp("shapes"), SYNTHETIC_SERIES)


@pytest.fixture(scope="module")
def spiked_dir(tmp_path_factory):
    """Write the synthetic series with the values of their last seven days multiplied by 9."""
    spiked = {
        name: np.append(values[:-7], values[-7:] * 9)
        for name, values in SYNTHETIC_SERIES.items()
    }
    return write_series(tmp_path_factory.mktemp("spiked"), spiked)


def table(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def reference_daily_sums(data_dir, key_expr):
    """Compute reference daily won-value totals per key as pandas Series, filling missing days with zero."""
    daily_totals = run_sql(
        data_dir,
        f"""SELECT {key_expr} AS key, won_time::TIMESTAMP AS ds, sum(deal_value)::DOUBLE AS y
            FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
            WHERE won_time IS NOT NULL AND deal_value > 0 GROUP BY 1, 2 ORDER BY 1, 2""",
    ).to_pandas()
    return {
        name: group.set_index("ds").y.asfreq("D", fill_value=0.0)
        for name, group in daily_totals.groupby("key")
    }


def filter_active_series(daily_sums):
    return {name: y for name, y in daily_sums.items() if (y[-56:] > 0).sum() >= 42}


WEEK_AHEAD_CASES = [
    (queries.forecast_additive, "region", 2),
    (queries.forecast_holt_winters, "industry", 14),
]


@pytest.mark.parametrize("query, key, min_days", WEEK_AHEAD_CASES)
def test_week_ahead_forecast_extrapolates_synthetic_series(
    spark, shapes_dir, query, key, min_days
):
    result = table(query(spark, shapes_dir), key, "ds")
    assert list(result.yhat["rising"].index) == [
        LAST_DAY + timedelta(days=step) for step in range(1, 8)
    ]
    assert list(result.yhat["constant"]) == pytest.approx([100] * 7, rel=1e-3)
    assert list(result.yhat["rising"]) == pytest.approx(
        rising(np.arange(140, 147)), rel=1e-3
    )
    assert list(result.yhat["falling"]) == [0] * 7
    for name, values in SYNTHETIC_SERIES.items():
        assert (
            list(result.failed[name])
            == list(result.yhat[name].isna())
            == [len(values) < min_days] * 7
        )


@pytest.mark.parametrize("query, key, min_days", WEEK_AHEAD_CASES)
def test_week_ahead_forecast_is_close_to_recent_mean(
    spark, large_dir, query, key, min_days
):
    result = table(query(spark, large_dir), key, "ds")
    daily_sums = reference_daily_sums(large_dir, f"coalesce({key}, 'Unknown')")
    assert dict(result.failed.groupby(key).sum()) == {
        name: 7 * (len(y) < min_days) for name, y in daily_sums.items()
    }
    ratios = [
        result.yhat[name].mean() / y[-56:].mean()
        for name, y in filter_active_series(daily_sums).items()
    ]
    assert len(ratios) > 3 and 0.67 < min(ratios) and max(ratios) < 1.5


@pytest.mark.parametrize("tables", ["shapes_dir", "awkward_dir", "sample_dir"])
def test_boosted_trees_fit_better_than_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = table(queries.forecast_boosted_trees(spark, data_dir), "region", "ds")
    for region, y in reference_daily_sums(
        data_dir, "coalesce(region, 'Unknown')"
    ).items():
        region_rows = result.loc[region]
        assert list(region_rows.y[:-1]) == pytest.approx(list(y)) and np.isnan(
            region_rows.y.iloc[-1]
        )
        assert region_rows.yhat.min() >= 0
        assert (
            region_rows.groupby(lambda day: f"{day:%d %m %a}").yhat.nunique().max() == 1
        )
        if y.nunique() == 1:
            assert list(region_rows.yhat) == pytest.approx(
                [y.iloc[0]] * len(region_rows)
            )
        else:
            assert ((region_rows.y - region_rows.yhat) ** 2).mean() < y.var(ddof=0)


def test_every_model_returns_forecast_or_error_per_owner(spark, shapes_dir):
    result = table(
        queries.forecast_all_models(spark, shapes_dir), "owner_id_fk", "priority"
    )
    for name, values in SYNTHETIC_SERIES.items():
        owner_rows = result.loc[SERIES_KEYS[name]]
        assert list(owner_rows.failed) == [
            len(values) < min_days for min_days in (2, 14, 1)
        ]
        assert (
            list(owner_rows.failed)
            == list(owner_rows.yhat.isna())
            == list(owner_rows.error.notna())
        )
        assert set(owner_rows.series_days) == {len(values)} and set(owner_rows.ds) == {
            LAST_DAY + timedelta(days=1)
        }
    assert list(result.yhat[SERIES_KEYS["constant"]]) == pytest.approx([100] * 3)


@pytest.mark.parametrize(
    "query, key",
    [
        (queries.organization_forecasts, "organization_sk"),
        (queries.product_forecasts, "product_id_fk"),
    ],
)
def test_selects_first_model_with_sufficient_history(spark, shapes_dir, query, key):
    result = table(query(spark, shapes_dir), key).set_axis(list(SYNTHETIC_SERIES))
    assert dict(result.priority) == {
        name: 3 if name == "single" else 1 for name in SYNTHETIC_SERIES
    }
    assert list(result.series_total) == [
        int(values.sum()) for values in SYNTHETIC_SERIES.values()
    ]
    expected = {"constant": 100, "rising": 380, "falling": 0, "pair": 50, "single": 42}
    assert dict(result.yhat[list(expected)]) == pytest.approx(expected, rel=1e-3)


def test_forecast_is_independent_of_other_series(spark, shapes_dir, tmp_path):
    combined = table(
        queries.forecast_all_models(spark, shapes_dir), "owner_id_fk", "priority"
    )
    isolated_dir = write_series(tmp_path, {"rising": SYNTHETIC_SERIES["rising"]})
    isolated = table(
        queries.forecast_all_models(spark, isolated_dir), "owner_id_fk", "priority"
    )
    assert list(isolated.yhat) == list(combined.yhat[SERIES_KEYS["rising"]])


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(
    "query, key, total, source",
    [
        (
            queries.organization_forecasts,
            "organization_sk",
            "sum(deal_value)::DECIMAL(28, 2)",
            "fact_deals",
        ),
        (
            queries.product_forecasts,
            "product_id_fk",
            "sum(deal_value::DOUBLE / links)",
            "fact_deals JOIN (SELECT *, count(*) OVER (PARTITION BY deal_id_fk) AS links FROM bridge_deal_product)"
            " ON deal_id_fk = deal_id_sk_pk",
        ),
    ],
    ids=["organizations", "products"],
)
def test_keyed_forecasts_cover_every_series(
    spark, request, tables, query, key, total, source
):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT coalesce({key}, -1) AS {key}, max(won_time) - min(won_time) + 1 AS series_days, {total} AS series_total,
               max(won_time) + 1 AS ds, if(series_days = 1, 3, 1) AS priority
        FROM {source} WHERE won_time IS NOT NULL AND deal_value > 0 GROUP BY 1"""
    assert_same_result(
        query(spark, data_dir).where("yhat BETWEEN 0 AND 1e12").drop("yhat"),
        run_sql(data_dir, expected_sql),
    )


def test_next_day_forecast_date_is_based_on_ingestion_date(spark, tmp_path):
    (row,) = queries.next_day_forecast(
        spark, write_series(tmp_path, {"rising": SYNTHETIC_SERIES["rising"]})
    ).collect()
    assert row[:-1] == (
        -2,
        140,
        int(SYNTHETIC_SERIES["rising"].sum()),
        date(2024, 5, 20),
        date(2024, 7, 1),
        1,
    )
    assert row.predicted_deal_value == pytest.approx(380, rel=1e-3)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_next_day_forecast_is_close_to_recent_same_weekday_mean(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (row,) = queries.next_day_forecast(spark, data_dir).collect()
    (y,) = reference_daily_sums(data_dir, "'all'").values()
    assert (row.series_days, float(row.series_total)) == pytest.approx(
        (len(y), y.sum())
    )
    assert 0.5 < row.predicted_deal_value / y[-56::7].mean() < 2


@pytest.mark.parametrize(
    "query, index, predictions",
    [
        (queries.forecast_backtest, ["region", "priority", "ds"], ["yhat"]),
        (
            queries.forecast_intervals,
            ["region", "ds"],
            ["yhat", "yhat_lower", "yhat_upper"],
        ),
        (queries.pooled_trees_forecast, ["owner_id_fk", "ds"], ["owner_mean", "yhat"]),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, shapes_dir, spiked_dir, query, index, predictions
):
    baseline, spiked = (
        table(query(spark, data_dir), *index) for data_dir in (shapes_dir, spiked_dir)
    )
    assert spiked.y.sum() > baseline.y.sum()
    pd.testing.assert_frame_equal(
        baseline[predictions], spiked[predictions], check_exact=True
    )


def test_backtest_outperforms_training_mean_baseline(spark, large_dir):
    result = table(
        queries.forecast_backtest(spark, large_dir), "region", "priority", "ds"
    )
    daily_sums = reference_daily_sums(large_dir, "coalesce(region, 'Unknown')")
    assert len(result) == 3 * 28 * sum(len(y) >= 42 for y in daily_sums.values())
    assert result.yhat.notna().all() and result.yhat.min() >= 0
    squared_errors = dict.fromkeys([1, 2, "mean"], 0.0)
    for region, y in filter_active_series(daily_sums).items():
        for priority in (1, 2):
            model_rows = result.loc[region, priority]
            assert list(model_rows.y) == pytest.approx(list(y[-28:]))
            assert list(model_rows.origin) == list(np.repeat(y.index.date[-29:-1:7], 7))
            squared_errors[priority] += ((model_rows.y - model_rows.yhat) ** 2).sum()
        squared_errors["mean"] += (
            (model_rows.y - [y[: str(origin)].mean() for origin in model_rows.origin])
            ** 2
        ).sum()
    assert max(squared_errors[1], squared_errors[2]) < 0.8 * squared_errors["mean"]


def test_lowest_error_model_is_refitted(spark, shapes_dir):
    selected = table(queries.select_model_by_error(spark, shapes_dir), "industry")
    refitted = table(
        queries.forecast_all_models(spark, shapes_dir), "owner_id_fk", "priority"
    )
    assert list(selected.index) == ["bent", "constant", "rising"]
    for name, row in selected.iterrows():
        assert row.yhat == refitted.yhat[SERIES_KEYS[name], row.priority]
    assert (
        selected.mae_1["rising"] < 0.01
        and selected.mae_2["rising"] < 0.01 < selected.mae_3["rising"]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_model_selection_reports_error_metrics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    selected = table(queries.select_model_by_error(spark, data_dir), "industry")
    daily_sums = {
        name: y
        for name, y in reference_daily_sums(
            data_dir, "coalesce(industry, 'Unknown')"
        ).items()
        if len(y) >= 42
    }
    naive_mae = {
        name: np.abs(y[-28:] - np.tile(y[-35:-28], 4)).mean()
        for name, y in daily_sums.items()
    }
    assert dict(selected.naive_mae) == pytest.approx(naive_mae)
    assert dict(selected.ds) == {
        name: y.index.date[-1] + timedelta(days=1) for name, y in daily_sums.items()
    }
    assert list(selected.priority) == list(
        selected[["mae_1", "mae_2", "mae_3"]].to_numpy().argmin(axis=1) + 1
    )
    assert selected.notna().all().all() and selected.yhat.min() >= 0


def test_prediction_interval_coverage_is_about_80_percent(spark, large_dir):
    result = table(queries.forecast_intervals(spark, large_dir), "region", "ds")
    daily_sums = {
        name: y
        for name, y in reference_daily_sums(
            large_dir, "coalesce(region, 'Unknown')"
        ).items()
        if len(y) >= 112
    }
    assert list(result.y) == pytest.approx(
        [value for name in sorted(daily_sums) for value in daily_sums[name][-56:]]
    )
    assert result.eval("0 <= yhat_lower <= yhat <= yhat_upper").all()
    assert (result.outside == result.eval("y < yhat_lower or y > yhat_upper")).all()
    assert 0.12 < result.outside[list(filter_active_series(daily_sums))].mean() <= 0.29


@pytest.mark.parametrize("tables", ["shapes_dir", "awkward_dir", "sample_dir"])
def test_decomposition_is_additive_with_piecewise_linear_trend_and_periodic_seasonality(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = table(queries.series_decomposition(spark, data_dir), "region", "ds")
    daily_sums = {
        name: y
        for name, y in reference_daily_sums(
            data_dir, "coalesce(region, 'Unknown')"
        ).items()
        if len(y) >= 14
    }
    assert set(result.index.unique("region")) == set(daily_sums)
    for region, y in daily_sums.items():
        _, trend, weekly, yearly, residual = result.loc[region].to_numpy().T
        tolerance = 1e-9 * y.max()
        assert np.allclose(
            trend + weekly + yearly + residual, y, rtol=0, atol=tolerance
        )
        changepoints = np.flatnonzero(np.abs(np.diff(trend, 2)) > tolerance) + 1
        assert len(changepoints) <= 25 and (changepoints < 0.8 * len(y)).all()
        assert (
            np.allclose(weekly[7:], weekly[:-7], rtol=0, atol=tolerance)
            and abs(weekly[:7].sum()) < tolerance
        )
        assert yearly.any() == (len(y) >= 730)
        assert np.allclose(yearly[1461:], yearly[:-1461], rtol=0, atol=tolerance)
        assert np.mean(residual**2) <= y.var(ddof=0) + tolerance


def test_detects_changepoint_at_slope_change(spark, shapes_dir):
    result = table(queries.trend_changepoints(spark, shapes_dir), "region", "ds")
    assert list(result.index) == [("bent", LAST_DAY - timedelta(days=399 - 191))]
    assert list(result.iloc[0]) == pytest.approx([291, 1, 5, 4, 400, 400], rel=1e-3)


def test_detects_changepoint_in_sparse_series(spark, tmp_path):
    days = np.arange(1093)
    sparse_series = np.where(days % 12 == 0, 1 + np.maximum(days - 650, 0), 0)
    result = queries.trend_changepoints(
        spark, write_series(tmp_path, {"bent": sparse_series})
    ).collect()
    largest_change = max(result, key=lambda row: row.slope_change)
    assert (largest_change.win_days, largest_change.series_days) == (
        92,
        1093,
    ) and largest_change.slope_change > 0
    assert abs(largest_change.ds - (LAST_DAY - timedelta(days=1092 - 650))) < timedelta(
        days=90
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_pooled_trees_score_every_owner_with_history(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = table(queries.pooled_trees_forecast(spark, data_dir), "owner_id_fk", "ds")
    daily_sums = reference_daily_sums(data_dir, "coalesce(owner_id_fk, -1)")
    end_date = max(y.index[-1] for y in daily_sums.values())
    padded = {
        owner: y.reindex(pd.date_range(y.index[0], end_date), fill_value=0.0)
        for owner, y in daily_sums.items()
    }
    eligible_series = [y for _, y in sorted(padded.items()) if len(y) > 28]
    assert list(result.y) == pytest.approx(
        [value for y in eligible_series for value in y[-28:]]
    )
    assert list(result.owner_mean) == pytest.approx(
        np.repeat([y[:-28].mean() for y in eligible_series], 28)
    )
    assert result.yhat.notna().all() and result.yhat.min() >= 0


def test_pooled_trees_aggregate_all_training_days_into_bounded_row_count(
    spark, monkeypatch
):
    def raise_with_totals(self, train_df):
        raise RuntimeError(
            *train_df.selectExpr(
                "count(*)", "sum(weight)", "sum(weight * label)"
            ).first()
        )

    monkeypatch.setattr(pooled.GBTRegressor, "fit", raise_with_totals)
    won_deals = [
        (owner, LAST_DAY - timedelta(28 + owner % 10), Decimal(1000 + owner))
        for owner in range(3000)
    ]
    deals_df = spark.createDataFrame(
        [*won_deals, (0, LAST_DAY, Decimal(5))],
        "owner long, won_time date, deal_value decimal",
    )
    with pytest.raises(RuntimeError) as exc_info:
        pooled.forecast_pooled_holdout(deals_df, ["owner"])
    row_count, total_weight, weighted_label_sum = exc_info.value.args
    assert row_count <= 10 * pooled.GBT_PARAMS["maxBins"]
    assert total_weight == sum(1 + owner % 10 for owner in range(3000))
    assert weighted_label_sum == pytest.approx(sum(range(1000, 4000)))


def test_pooled_trees_outperform_zero_baseline(spark, large_dir):
    result = queries.pooled_trees_forecast(spark, large_dir).toArrow().to_pandas()
    assert 0.5 < result.yhat.sum() / result.y.sum() < 2
    assert ((result.y - result.yhat) ** 2).sum() < (result.y**2).sum()


@pytest.mark.parametrize("tables", ["shapes_dir", "awkward_dir", "large_dir"])
def test_reconciled_forecasts_are_coherent_and_close_to_recent_mean(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = (
        queries.reconciled_forecast(spark, data_dir).fillna("*").toArrow().to_pandas()
    )
    total, regions, segments = (
        result[result.level == level] for level in ("total", "region", "segment")
    )
    assert result.yhat.notna().all() and result.yhat.min() >= 0
    for parents, children, group_cols in (
        (total, regions, ["ds"]),
        (regions, segments, ["region", "ds"]),
    ):
        assert dict(children.groupby(group_cols).yhat.sum()) == pytest.approx(
            dict(parents.groupby(group_cols).yhat.sum())
        )

    region_expr = "coalesce(region, 'Unknown')"
    industry_expr = "coalesce(industry, 'Unknown')"
    daily_sums = {}
    for key_expr in (
        "'*/*'",
        f"{region_expr} || '/*'",
        f"{region_expr} || '/' || {industry_expr}",
    ):
        daily_sums |= reference_daily_sums(data_dir, key_expr)
    recent_days = pd.date_range(end=daily_sums["*/*"].index[-1], periods=56)
    recent_sums = {
        name: y.reindex(recent_days, fill_value=0.0) for name, y in daily_sums.items()
    }
    groups = result.astype({"recent_value": float}).groupby(
        result.region + "/" + result.industry
    )
    assert set(groups.size()) == {7} and result.ds.min() == recent_days.date[
        -1
    ] + timedelta(days=1)
    assert dict(groups.recent_value.max()) == pytest.approx(
        {name: y.sum() for name, y in recent_sums.items()}
    )
    forecast_means = groups.yhat.mean()
    assert all(
        0.5 < forecast_means[name] / y.mean() < 2
        for name, y in filter_active_series(recent_sums).items()
    )


@pytest.mark.parametrize("tables", ["shapes_dir", "awkward_dir"])
def test_every_deal_has_role_label_and_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """
        SELECT deal_id_sk_pk,
               CASE WHEN label IS NULL THEN 'open'
                    WHEN deal_created_date >= '2024-01-01' THEN 'test' ELSE 'train' END AS role,
               label
        FROM (SELECT *, CASE WHEN won_time IS NOT NULL THEN 1 WHEN lost_reason IS NOT NULL THEN 0 END AS label
              FROM fact_deals)
        WHERE deal_id_sk_pk <> -2"""
    scored_df = queries.deal_win_probability(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_result(scored_df.drop("probability"), run_sql(data_dir, expected_sql))


@pytest.mark.parametrize(
    "tables, least_area", [("sample_dir", 0.6), ("large_dir", 0.66)]
)
def test_win_probability_auc_and_calibration_on_test_set(
    spark, request, tables, least_area
):
    scored_df = queries.deal_win_probability(spark, request.getfixturevalue(tables))
    test_set = scored_df.where("role = 'test'").toArrow().to_pandas()
    n_won = test_set.label.sum()
    n_lost = (1 - test_set.label).sum()
    roc_auc = (
        test_set.probability.rank()[test_set.label == 1].sum() - n_won * (n_won + 1) / 2
    ) / (n_won * n_lost)
    assert roc_auc > least_area
    assert test_set.probability.mean() == pytest.approx(test_set.label.mean(), abs=0.04)


def test_open_deals_are_weighted_by_owner_win_rate(spark, tmp_path):
    outcomes = {
        1: 80 * ["won"] + 20 * ["lost"] + 10 * ["open"],
        None: 20 * ["won"] + 80 * ["lost"] + 5 * ["open"],
    }
    fields_by_outcome = {
        "won": {"won_time": LAST_DAY},
        "lost": {"lost_reason": "Price"},
        "open": {},
    }
    deals = [
        {"owner_id_fk": owner, **fields_by_outcome[outcome]}
        for owner in outcomes
        for outcome in outcomes[owner]
    ]
    facts = [
        {"deal_id_sk_pk": key, "deal_value": Decimal(100), **deal}
        for key, deal in enumerate(deals)
    ]
    result = table(
        queries.weighted_open_value(spark, write_snapshot(tmp_path, fact_deals=facts)),
        "owner_id_fk",
    )
    assert (dict(result.open_deals), dict(result.open_value)) == (
        {-1: 5, 1: 10},
        {-1: 500, 1: 1000},
    )
    assert list(result.expected_value) == pytest.approx([100, 800], rel=0.1)
    assert list(result.expected_value) == pytest.approx(
        list(100 * result.expected_wins)
    )


def test_accuracy_metrics_match_backtest_errors(spark, spiked_dir):
    backtest = table(queries.forecast_backtest(spark, spiked_dir), "region", "priority")
    metrics = table(queries.forecast_accuracy(spark, spiked_dir), "region", "priority")
    assert len(metrics) == 9
    for (region, priority), actual in metrics.iterrows():
        model_rows = backtest.loc[region, priority]
        error = model_rows.yhat - model_rows.y
        rank = metrics.mae[region].rank(method="first")[priority]
        expected = [
            error.abs().mean(),
            (error**2).mean() ** 0.5,
            error.mean(),
            error.abs().sum() / model_rows.y.sum(),
            rank,
        ]
        assert list(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    "shape, selected",
    [("rising", [True, False, False]), ("single", [False, False, True])],
)
def test_published_forecast_matches_selected_model(spark, tmp_path, shape, selected):
    data_dir = write_series(tmp_path, {shape: SYNTHETIC_SERIES[shape]})
    models = table(queries.select_forecast(spark, data_dir), "priority")
    assert list(models.selected) == selected
    assert list(models.yhat[selected]) == [
        queries.next_day_forecast(spark, data_dir).first().predicted_deal_value
    ]


def test_forecast_with_batch_adds_raw_batch_to_fact_history(spark, awkward_dir):
    daily_series = table(queries.daily_series_with_batch(spark, awkward_dir), "ds")
    (row,) = queries.next_day_forecast_with_batch(spark, awkward_dir).collect()
    assert (row.series_days, row.series_total) == (
        len(daily_series),
        daily_series.history_value.sum() + daily_series.batch_value.sum(),
    )
    (model,) = additive.fit_many([daily_series.y.to_numpy()])
    assert row.predicted_deal_value == pytest.approx(max(*model.forecast(1), 0))
