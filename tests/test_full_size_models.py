"""Accuracy tests for the tree model queries with default hyperparameters, evaluated on the holdout month."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from rationcast.operators.features import feature_names
from rationcast.queries import features_sql, forecasting, history_sql
from rationcast.queries.shared_sql import HISTORY, panel_cte
from rationcast.sources.schemas import LAYOUTS
from tests.brute_force import load_csv
from tests.compare import connect

pytestmark = pytest.mark.slow

CARD_PANEL = features_sql.CARD_MONTHLY_PANEL
SHOP_PANEL = features_sql.SHOP_CALENDAR_FEATURES
SHOP_COMMODITY_PANEL = features_sql.SHOP_COMMODITY_PANEL
COMMODITY_PANEL = f"{HISTORY}{panel_cte(commodity_code='commodity_code')} FROM panel"
CARD_COMMODITY_PANEL = f"{HISTORY}{panel_cte(card_no='card_no', commodity_code='commodity_code')} FROM panel"


@pytest.fixture(scope="module")
def trainings(request, spark, medium_data):
    """Run the selected tests' queries concurrently and yield a mapping from query to future."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "trainings" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda q: q(spark, medium_data).toArrow().to_pandas(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(trainings, query):
    return trainings[query].result()


@pytest.fixture
def sql(medium_data):
    return lambda statement: connect(medium_data).execute(statement).df()


def pivot_by_month(long_panel):
    """Pivot a long-format panel to one row per entity and one column per month."""
    keys = [
        key for key in ("card_no", "home_fps", "commodity_code") if key in long_panel
    ]
    return long_panel.pivot(
        index=keys, columns="allotment_yearmonth", values="total_qty"
    )


def rmse(errors) -> float:
    return (errors**2).mean() ** 0.5


def mae_of_training_mean(monthly_qty) -> float:
    return (
        (monthly_qty.iloc[:, -1] - monthly_qty.iloc[:, 6:-1].mean(axis=None))
        .abs()
        .mean()
    )


@pytest.mark.parametrize(
    ("query", "panel_sql"),
    [
        (forecasting.forecast_run_shop, SHOP_PANEL),
        (forecasting.forecast_run_commodity, COMMODITY_PANEL),
        (forecasting.forecast_run_shop_commodity, SHOP_COMMODITY_PANEL),
    ],
    ids=["shop", "commodity", "both"],
)
def test_aggregate_forecasts_beat_training_mean_baseline(result, sql, query, panel_sql):
    monthly_qty = pivot_by_month(sql(panel_sql))
    forecast = result.set_index(monthly_qty.index.names).predicted_qty_kg
    assert sorted(forecast.index) == sorted(monthly_qty.index) and (forecast >= 0).all()
    assert (forecast - monthly_qty.iloc[:, -1]).abs().mean() < mae_of_training_mean(
        monthly_qty
    )


@pytest.mark.parametrize("query", [forecasting.boosting_parameter_search])
def test_tuned_model_beats_previous_month_baseline(result, sql, query):
    monthly_qty = pivot_by_month(sql(CARD_PANEL))
    assert len(result) == 12 and result.validation_rmse.is_monotonic_increasing
    assert result.test_rmse[0] < rmse(monthly_qty.iloc[:, -2] - monthly_qty.iloc[:, -1])


@pytest.mark.parametrize("query", [forecasting.model_comparison])
def test_all_models_are_evaluated_on_same_split(result, sql, query):
    features_df = sql(features_sql.CARD_FEATURE_TABLE).dropna()
    test_df = features_df[
        features_df.allotment_yearmonth == features_df.allotment_yearmonth.max()
    ]
    assert list(result.model_type) == ["gradient_boosting", "random_forest", "linear"]
    assert set(zip(result.num_train, result.num_test)) == {
        (len(features_df) - len(test_df), len(test_df))
    }
    assert (result.mae <= result.rmse).all() and (
        result.rmse < rmse(test_df.lag_1 - test_df.total_qty)
    ).all()
    assert list(result.r2) == pytest.approx(
        list(1 - result.rmse**2 / test_df.total_qty.var(ddof=0))
    )


@pytest.mark.parametrize("query", [forecasting.multi_level_scores])
def test_every_level_beats_training_mean_baseline(result, sql, query):
    assert list(result.level) == ["card", "fps", "fps_commodity"]
    for mae, panel_sql in zip(
        result.mae, [CARD_PANEL, SHOP_PANEL, SHOP_COMMODITY_PANEL], strict=True
    ):
        assert mae < mae_of_training_mean(pivot_by_month(sql(panel_sql)))
    assert result.actual_kg[1] == pytest.approx(
        pivot_by_month(sql(SHOP_PANEL)).iloc[:, -1].sum()
    )


@pytest.mark.parametrize("query", [forecasting.forecast_then_report])
def test_report_total_is_close_to_latest_month_total(result, sql, query):
    keys = ["home_fps", "card_type"]
    cards_df = sql("SELECT DISTINCT card_no FROM ration_txns WHERE card_no IS NOT NULL")
    for lookup_sql in (
        "SELECT card_no FROM ration_cards",
        history_sql.CARD_TYPE_MAP,
        history_sql.LATEST_SHOP,
    ):
        cards_df = cards_df.merge(sql(lookup_sql), how="left")
    expected = (
        cards_df.fillna({"home_fps": "UNKNOWN", "card_type": "PH"}).groupby(keys).size()
    )
    assert sorted(result.set_index(keys).num_cards.items()) == sorted(expected.items())
    assert result.total_qty_kg.sum() == pytest.approx(
        pivot_by_month(sql(SHOP_PANEL)).iloc[:, -1].sum(), rel=0.2
    )


@pytest.mark.parametrize("query", [forecasting.true_next_month_forecast])
def test_true_next_month_forecast_tracks_recent_quantities(result, sql, query):
    monthly_qty = (
        pivot_by_month(sql(CARD_PANEL)).loc[result.card_no].reset_index(drop=True)
    )
    assert list(result.lag_1) == pytest.approx(list(monthly_qty.iloc[:, -1]))
    assert result.predicted_qty_kg.corr(monthly_qty.iloc[:, -3:].mean(axis=1)) > 0.75
    assert result.predicted_qty_kg.sum() == pytest.approx(result.lag_1.sum(), rel=0.2)


@pytest.mark.parametrize("query", [forecasting.feature_importance])
def test_history_features_are_more_important_than_calendar_features(result, query):
    assert sorted(result.feature) == sorted(feature_names(["card_no"]))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    is_history, is_calendar = (
        result.feature.str.match(pattern)
        for pattern in ("lag|rolling|cumulative", "month_|quarter|is_")
    )
    assert result.importance[is_history].sum() > result.importance[is_calendar].sum()


@pytest.mark.parametrize("query", [forecasting.forecast_run_from_csv])
def test_csv_forecast_covers_every_loaded_card(result, sql, query):
    def load_records(kind):
        contents = sql(f"SELECT content FROM csv_files WHERE kind = '{kind}'").content
        rows = [row for content in contents for row in load_csv(kind, content)[1]]
        return pd.DataFrame(rows, columns=[field.name for field in LAYOUTS[kind]])

    txns_df = load_records("transactions")
    expected = (
        txns_df[["card_no"]]
        .dropna()
        .drop_duplicates()
        .merge(load_records("cards"), how="left")
    )
    assert sorted(result.card_no) == sorted(expected.card_no)
    month = pd.to_datetime(txns_df.allotment_date).dt.to_period("M")
    assert result.predicted_qty_kg.sum() == pytest.approx(
        txns_df.groupby(month).qty.sum().iloc[-1], rel=0.2
    )

    monthly_qty = (
        txns_df.groupby(["card_no", month])
        .qty.sum()
        .unstack()
        .reindex(result.card_no)
        .fillna(0)
    )
    actual = monthly_qty[month.max()].to_numpy()
    previous = monthly_qty[month.max() - 1].to_numpy()
    assert rmse(result.predicted_qty_kg - actual) < rmse(previous - actual)
