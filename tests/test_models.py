"""Validate fitted models against NumPy and evaluate forecasts on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from marketpanel.marts.access import INDEX_FEEDS, load_monthly
from marketpanel.marts.derived import affordability_index, supply_demand
from marketpanel.marts.series import zip_rents
from marketpanel.models import queries as models
from marketpanel.models.backcast import backcast_rents
from marketpanel.models.crossing import predict_crossing_risk
from marketpanel.models.income import nowcast_income
from marketpanel.models.linear import fit_logistic, fit_huber, fit_ols_by_key
from marketpanel.models.outlook import project_affordability
from marketpanel.models.rent_growth import GROWTH, PREDICTORS, forecast_growth
from marketpanel.models.similarity import (
    INDEX_FEATURES,
    SUPPLY_FEATURES,
    SEGMENT_FEATURES,
    market_segments,
)
from marketpanel.schemas import (
    CPI,
    DATE,
    INCOME,
    LABOR_FORCE,
    MARKETS,
    PERMITS,
    RAW_RENT,
    RENT,
    Table,
)
from marketpanel.settings import STORED_CALENDAR, Calendar
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import scan_table
from tests.support.compare import run_named_sql
from tests.support.tables import (
    make_dataframe,
    month,
    collect_sorted_tuples,
    write_input_tables,
)

KEY_COLUMNS = ["market_id", DATE]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def monthly(spark, sample_dir):
    return materialize(load_monthly(spark, sample_dir, INDEX_FEEDS))


def to_indexed_pandas(table, keys):
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return (
        arrow_table.to_pandas(date_as_object=False)
        .set_index(keys, verify_integrity=True)
        .sort_index()
    )


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), 1e-7, 1e-9
    )


def read_stored_scores(spark, output_dir, model_name):
    table = Table(f"{model_name}_scores", {"metric": "string", "value": "double"})
    return dict(collect_sorted_tuples(scan_table(spark, output_dir, table)))


def perturb_from_month(monthly_df, start_month, columns):
    """Scale the given base mart columns by a per-market factor from `start_month` onward."""
    factor = when(col(DATE) >= start_month, 1 + col("market_id") / 1000).otherwise(1.0)
    return monthly_df.withColumns({column: col(column) * factor for column in columns})


def fit_two_way_fixed_effects(rents: pd.DataFrame) -> np.ndarray:
    """Compute the rent index with a dense regression on month and series dummy variables."""
    month_dummies, series_dummies = (
        pd.get_dummies(rents[name]).to_numpy(float) for name in ("month", "region_id")
    )
    design = np.hstack([month_dummies, series_dummies])
    gram = design.T @ design
    gram_pinv = np.linalg.pinv(gram, 1e-10, hermitian=True)
    contrasts = np.eye(len(gram))[: month_dummies.shape[1]] - np.eye(len(gram))[0]
    estimable = np.abs(contrasts @ gram_pinv @ gram - contrasts).max(axis=1) < 1e-6
    effects = contrasts @ gram_pinv @ (design.T @ np.log(rents["rent"]))
    return np.where(estimable, 100 * np.exp(effects), np.nan)


def test_repeat_rent_index_matches_two_way_fixed_effects(spark, data_dir):
    result = to_indexed_pandas(models.repeat_rent_index(spark, data_dir), KEY_COLUMNS)
    rents = run_named_sql(data_dir, "zip_rents").to_pandas(date_as_object=False)
    assert (
        result["series_count"].to_dict()
        == rents.groupby(["market_id", "month"]).size().to_dict()
    )
    for market, rows in rents.groupby("market_id"):
        assert_close(result.loc[market, "rent_index"], fit_two_way_fixed_effects(rows))


def test_growth_regression_matches_numpy(spark, data_dir):
    result = to_indexed_pandas(
        models.rent_driver_regression(spark, data_dir), "market_id"
    )
    predictors = list(PREDICTORS.values())
    complete_cases = (
        run_named_sql(data_dir, "supply_demand")
        .to_pandas()
        .dropna(subset=[GROWTH, *predictors])
    )
    rows_by_market = {
        market: rows
        for market, rows in complete_cases.groupby("market_id")
        if len(rows) >= 24
    }
    assert list(result.index) == list(rows_by_market)
    for market, rows in rows_by_market.items():
        design = np.column_stack([np.ones(len(rows)), rows[predictors]])
        target = rows[GROWTH]
        coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
        assert_close(
            result.loc[market],
            [len(rows), *coefficients, 1 - rss / (target.var(ddof=0) * len(rows))],
        )


def test_ols_returns_null_for_undefined_estimates(spark):
    xs = [0.1, 0.2, 0.7, 1.3, 2.9]
    cases = {
        "dependent": [(x, 3 * x + 0.1, x * x) for x in xs],
        "exact": [(x, x * x, 1 + 2 * x - x * x) for x in xs],
        "flat predictor": [(0.1, x, x * x) for x in xs],
        "flat target": [(x, x * x, 0.3) for x in xs],
    }
    rows = [(name, *row) for name, case in cases.items() for row in case]
    df = make_dataframe(spark, "name string, a double, b double, y double", rows)
    fits = {
        name: fit
        for name, _, *fit in collect_sorted_tuples(
            fit_ols_by_key(df, ["name"], "y", dict(p="a", q="b"))
        )
    }
    assert fits["dependent"] == fits["flat predictor"] == [None] * 4
    assert fits["exact"] == pytest.approx([1, 2, -1, 1])
    assert (
        fits["flat target"][:3] == pytest.approx([0.3, 0, 0])
        and fits["flat target"][3] is None
    )


def test_growth_forecast_beats_both_baselines(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        models.rent_growth_forecast(spark, data_dir, tmp_path), KEY_COLUMNS
    )
    examples = to_indexed_pandas(run_named_sql(data_dir, "supply_demand"), KEY_COLUMNS)[
        [GROWTH, "rent_growth_lag_3m"]
    ].dropna()
    is_holdout = examples.index.get_level_values(DATE) >= "2023-01-01"
    assert result["actual"].to_dict() == examples[GROWTH][is_holdout].to_dict()
    assert np.isfinite(result["predicted"]).all()

    forecasts = {
        "model_loss": result["predicted"],
        "median_baseline_loss": examples[GROWTH][~is_holdout].median(),
        "previous_growth_baseline_loss": examples["rent_growth_lag_3m"][is_holdout],
    }
    losses = {
        name: (result["actual"] - y_pred).abs().clip(upper=5).mean()
        for name, y_pred in forecasts.items()
    }
    assert read_stored_scores(spark, tmp_path, "rent_growth_forecast") == pytest.approx(
        losses
    )
    if len(result) >= 1000:
        assert losses.pop("model_loss") <= 0.97 * min(losses.values())


def test_growth_forecast_lags_inputs_by_at_least_three_months(monthly):
    def collect_forecasts(monthly_df):
        predictions_df = forecast_growth(monthly_df, date(2023, 1, 1)).predictions
        return collect_sorted_tuples(
            predictions_df.where(col(DATE) < date(2023, 9, 1)),
            *KEY_COLUMNS,
            "predicted",
        )

    perturbed_df = perturb_from_month(
        monthly, date(2023, 6, 1), [RENT, LABOR_FORCE, PERMITS, CPI]
    )
    assert collect_forecasts(perturbed_df.repartition(3)) == collect_forecasts(monthly)


def test_crossing_risk_meets_auc_threshold(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        models.burden_crossing_risk(spark, data_dir, tmp_path), KEY_COLUMNS
    )
    flags = to_indexed_pandas(run_named_sql(data_dir, "rent_burden"), KEY_COLUMNS)[
        "is_above_30_pct_threshold"
    ].to_dict()
    assert result["crossed"].to_dict() == {
        (market, month_start): flags.get((market, month_start + pd.DateOffset(years=1)))
        for (market, month_start), is_above_threshold in flags.items()
        if is_above_threshold is False and month_start.year >= 2022
    }
    assert result["probability"].between(0, 1).all()

    positive_scores, negative_scores = (
        result["probability"][result["crossed"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    stored_scores = read_stored_scores(spark, tmp_path, "burden_crossing_risk")
    assert stored_scores == {"area_under_curve": pytest.approx(auc)}
    if min(len(positive_scores), len(negative_scores)) >= 30:
        assert auc >= 0.85


def test_crossing_risk_has_no_future_data_leakage(monthly):
    def collect_probabilities(monthly_df):
        predictions_df = predict_crossing_risk(monthly_df, date(2022, 1, 1)).predictions
        return collect_sorted_tuples(
            predictions_df.where(col(DATE) < date(2022, 2, 1)),
            *KEY_COLUMNS,
            "probability",
        )

    perturbed_df = perturb_from_month(
        monthly, date(2022, 2, 1), [RENT, LABOR_FORCE, PERMITS]
    )
    assert collect_probabilities(perturbed_df.repartition(3)) == collect_probabilities(
        monthly
    )


def test_income_nowcast_beats_carry_forward_baseline(spark, data_dir):
    result = to_indexed_pandas(
        models.income_nowcast(spark, data_dir), ["market_id", "target_year"]
    )
    monthly_income = to_indexed_pandas(
        run_named_sql(data_dir, "monthly_metrics"), KEY_COLUMNS
    )[INCOME]
    incomes = {
        (market, month_start.year): income
        for (market, month_start), income in monthly_income[monthly_income > 0].items()
    }
    assert result["previous_income"].to_dict() == {
        (
            market,
            year + 1,
        ): income
        for (market, year), income in incomes.items()
        if year in (2022, 2023)
    }
    assert_close(
        result["actual_income"], [incomes.get(key, np.nan) for key in result.index]
    )
    assert (
        np.isfinite(result["predicted_income"]) & (result["predicted_income"] > 0)
    ).all()

    eval_rows = result.dropna()
    errors = (eval_rows.div(eval_rows["actual_income"], axis=0) - 1).abs().median()
    if len(eval_rows) >= 50:
        assert errors["predicted_income"] <= 0.6 * errors["previous_income"]


def test_income_nowcast_has_no_target_leakage(monthly):
    def collect_nowcasts(monthly_df):
        return collect_sorted_tuples(
            nowcast_income(monthly_df, [2023]), "market_id", "predicted_income"
        )

    assert collect_nowcasts(
        perturb_from_month(monthly, date(2023, 1, 1), [INCOME])
    ) == collect_nowcasts(monthly)


def test_segments_are_converged_kmeans_on_standardized_features(spark, data_dir):
    result = to_indexed_pandas(models.market_segments(spark, data_dir), "market_id")
    medians = (
        run_named_sql(data_dir, mart)
        .to_pandas()
        .groupby("market_id")[list(features)]
        .median()
        for mart, features in (
            ("affordability_index", INDEX_FEATURES),
            ("supply_demand", SUPPLY_FEATURES),
        )
    )
    features = pd.concat(medians, axis=1).dropna().sort_index()
    assert list(result.index) == list(features.index)
    assert_close(result[list(SEGMENT_FEATURES)], features)

    points = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]
    centroids = points.groupby(result["segment"]).mean()
    assert list(centroids.index) == list(range(min(5, len(points.drop_duplicates()))))
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert_close(
        result["distance"], distances[np.arange(len(points)), result["segment"]]
    )
    assert np.mean(distances.argmin(axis=1) == result["segment"]) >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.5 * (points**2).to_numpy().sum()


def test_segments_are_independent_of_input_partitioning(monthly):
    def collect_segments(monthly_df):
        return collect_sorted_tuples(
            market_segments(affordability_index(monthly_df), supply_demand(monthly_df))
        )

    assert collect_segments(monthly.repartition(7, "market_id")) == collect_segments(
        monthly
    )


def test_principal_components_match_numpy(spark, data_dir):
    result = to_indexed_pandas(
        models.index_principal_components(spark, data_dir), "component"
    )
    scores = run_named_sql(data_dir, "index_scores").to_pandas()[
        ["burden", "cpi", "income", "supply"]
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(scores.dropna().corr())
    loadings = result.drop(columns="variance_share").to_numpy()
    assert list(result.index) == [1, 2, 3, 4]
    assert_close(result["variance_share"], eigenvalues[::-1] / 4)
    assert_close(np.abs(loadings @ eigenvectors[:, ::-1]), np.eye(4))
    assert (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()


def test_backcast_covers_exactly_the_months_before_first_observation(spark, data_dir):
    result = to_indexed_pandas(
        models.backcast_zip_rent(spark, data_dir), ["market_id", "region_id", DATE]
    )
    rents = run_named_sql(data_dir, "zip_rents").to_pandas(date_as_object=False)
    market_ids = {
        market
        for (market,) in collect_sorted_tuples(
            scan_table(spark, data_dir, MARKETS), "market_id"
        )
    }
    backcast_keys = [
        (*series_key, month_start)
        for series_key, first_month in rents.groupby(["market_id", "region_id"])[
            "month"
        ]
        .min()
        .items()
        for month_start in pd.date_range(rents["month"].min(), first_month, freq="MS")[
            :-1
        ]
    ]
    assert list(result.index) == [key for key in backcast_keys if key[0] in market_ids]
    assert result.eval("0 < rent_low <= estimated_rent <= rent_high").all()


def test_backcast_recovers_holdout_history(spark, sample_dir):
    rents_df = materialize(zip_rents(scan_table(spark, sample_dir, RAW_RENT)))
    is_holdout = (pmod(xxhash64("region_id"), lit(5)) == 0) & (
        col(DATE) < date(2020, 1, 1)
    )
    markets_df = scan_table(spark, sample_dir, MARKETS)
    keys = ["market_id", "region_id", DATE]
    estimates = to_indexed_pandas(
        backcast_rents(rents_df.where(~is_holdout), markets_df, STORED_CALENDAR), keys
    )
    first_observed_rent = (
        to_indexed_pandas(rents_df.where(~is_holdout), keys)["rent"]
        .groupby(keys[:2])
        .first()
        .rename("first")
    )
    eval_rows = estimates.join(
        to_indexed_pandas(rents_df.where(is_holdout), keys), how="inner"
    ).join(first_observed_rent)

    errors = (
        np.log(eval_rows[["estimated_rent", "first"]].div(eval_rows["rent"], axis=0))
        .abs()
        .median()
    )
    assert len(eval_rows) > 1000
    assert errors["estimated_rent"] < 0.25 * errors["first"]
    assert 0.8 <= eval_rows.eval("rent_low <= rent <= rent_high").mean() <= 0.97


def test_new_high_rent_zip_does_not_shift_balanced_median(spark, tmp_path):
    histories = {
        "a": (1000, range(24)),
        "b": (2000, [*range(3), *range(4, 24)]),
        "c": (4000, range(12, 24)),
    }
    rents = [
        {
            "market_id": 1,
            "region_id": region,
            DATE: month(i),
            "value": base_rent * 1.01**i,
        }
        for region, (base_rent, month_offsets) in histories.items()
        for i in month_offsets
    ]
    input_dir = write_input_tables(tmp_path, markets=[{"market_id": 1}], raw_rent=rents)
    result = to_indexed_pandas(
        models.balanced_market_rent(spark, input_dir, Calendar(month(23), month(0))),
        KEY_COLUMNS,
    )
    assert list(result["zip_count"]) == [3] * 24
    assert list(result["estimated_zips"]) == [1, 1, 1, 2] + [1] * 8 + [0] * 12
    assert list(result["median_rent"]) == pytest.approx(
        [2000 * 1.01**i for i in range(24)], 1e-4
    )


def test_outlook_has_ordered_intervals_for_every_market_with_burden_data(
    spark, data_dir
):
    result = to_indexed_pandas(
        models.affordability_outlook(spark, data_dir), ["market_id", "years_ahead"]
    )
    valid_burden = (
        run_named_sql(data_dir, "rent_burden")
        .to_pandas()
        .query(f"{RENT} > 0 and {INCOME} > 0")
    )
    assert list(result.index) == [
        (market, horizon)
        for market in sorted(set(valid_burden["market_id"]))
        for horizon in (1, 2)
    ]
    assert set(result["period_end"].dt.date) == {date(2025, 12, 1), date(2026, 12, 1)}
    assert result.eval("0 <= burden_low <= rent_burden_pct <= burden_high").all()
    assert result["probability_above_30"].between(0, 1).all()
    assert (
        result.dropna()
        .eval("0 <= index_low <= affordability_index <= index_high <= 100")
        .all()
    )


def test_outlook_backtest_beats_baseline_and_covers_actuals(monthly, sample_dir):
    outlook_df = project_affordability(monthly, Calendar(as_of=date(2019, 12, 1)))
    projections = to_indexed_pandas(outlook_df.where("years_ahead = 1"), "market_id")
    burden = run_named_sql(sample_dir, "rent_burden").to_pandas(date_as_object=False)
    yearly_medians = burden.pivot_table(
        [RENT, "rent_burden_pct"], "market_id", burden[DATE].dt.year, "median"
    )
    eval_rows = projections.assign(
        actual=yearly_medians["rent_burden_pct"][2020],
        new_rent=yearly_medians[RENT][2020],
        old_rent=yearly_medians[RENT][2019],
    ).dropna(subset=["actual", "old_rent"])

    errors = (
        np.log(eval_rows[["rent", "old_rent"]].div(eval_rows["new_rent"], axis=0))
        .abs()
        .median()
    )
    assert len(eval_rows) > 50
    assert errors["rent"] < 0.75 * errors["old_rent"]
    assert eval_rows.eval("burden_low <= actual <= burden_high").mean() >= 0.8


def test_outlook_intervals_maintain_coverage_during_out_of_sample_surge(
    monthly, sample_dir
):
    burden = run_named_sql(sample_dir, "rent_burden").to_pandas(date_as_object=False)
    actual = burden.groupby(["market_id", burden[DATE].dt.year.rename("year")])[
        "rent_burden_pct"
    ]
    outlook_dfs = (
        project_affordability(
            monthly.where(F.year(DATE) <= year), Calendar(date(year, 12, 1))
        )
        for year in (2019, 2020, 2021)
    )
    projections = pd.concat(
        df.withColumn("year", F.year("period_end")).toPandas() for df in outlook_dfs
    )
    eval_rows = projections.merge(
        actual.median().dropna().rename("actual"), on=["market_id", "year"]
    )
    coverage = (
        eval_rows.eval("burden_low <= actual <= burden_high")
        .groupby(eval_rows["years_ahead"])
        .mean()
    )
    assert len(eval_rows) > 300 and coverage.between(0.85, 0.99).all(), coverage


@pytest.mark.parametrize("last_year", [2016, 2024])
def test_outlook_supports_single_market_regardless_of_history_length(
    monthly, last_year
):
    calendar = Calendar(as_of=date(last_year, 12, 1))
    single_market_df = monthly.where("market_id = 1")
    outlook = to_indexed_pandas(
        project_affordability(single_market_df, calendar), "years_ahead"
    )
    assert list(outlook.index) == [1, 2]
    assert outlook.eval("0.8 * rent_burden_pct < burden_low < rent_burden_pct").all()


def test_small_sample_fit_falls_back_only_for_constant_target(spark, caplog):
    rows = [(1.0, 0.0, 1.0), (2.0, 1.0, 2.5), (3.0, 0.0, 2.9), (4.0, 1.0, 4.0)]
    train_df = make_dataframe(spark, "a double, b double, y double", rows)
    y = col("y")
    assert fit_huber(train_df, ["a", "b"], y).coefficients["a"] > 0.3
    assert fit_logistic(train_df, ["a", "b"], y > 2.7).coefficients["a"] > 0.3
    assert not caplog.records
    assert not fit_logistic(train_df, ["a", "b"], y > 9).coefficients
    assert "the model is a constant" in caplog.text
