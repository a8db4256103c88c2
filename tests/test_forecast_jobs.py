"""Tests for the forecast jobs, using small models for speed. See `test_full_size_models` for the full-size models."""

import json
import random
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import SparkContext

from rationcast import (
    Boosting,
    Forecaster,
    Forest,
    Inputs,
    cli,
    forecast_with,
    load_model,
    save_model,
)
from rationcast.errors import NoTrainingRowsError
from rationcast.sources.snapshots import read_forecast
from tests.builders import (
    edge_case_tables,
    cards,
    lines,
    member,
    members,
    month,
    registered,
    monthly_lines,
    settings,
    write_data_folder,
)
from tests.compare import assert_same_rows, collect_rows
from tests.test_deliveries import TXN_HEADER

SMALL_TREE_MODELS = [Boosting(trees=4, depth=3), Forest(trees=4, depth=4)]


def make_synthetic_inputs(
    spark, last_month_factor: float = 1.0, shuffle: int = 0
) -> Inputs:
    """Build 12 months of inputs for 60 cards, each alternating between zero and a card-specific quantity."""
    rng = random.Random(5)
    rows = []
    for n in range(60):
        quantities = [
            (n + m) % 2 * (10 + 10 * (n % 3) + rng.randint(0, 2)) for m in range(12)
        ]
        rows += monthly_lines(
            f"C{n}",
            [*quantities[:-1], quantities[-1] * last_month_factor],
            shop=f"S{n % 4}",
        )
    random.Random(shuffle).shuffle(rows)
    return Inputs(
        lines(spark, rows).repartition(1 + shuffle),
        members(spark, [member(f"C{n}", 40) for n in range(59)]),
        cards(spark, [registered(f"C{n}") for n in [0, *range(60)]]),
    )


@pytest.mark.parametrize("learner", SMALL_TREE_MODELS, ids=["boosting", "forest"])
def test_tree_models_learn_synthetic_pattern_and_round_trip_through_save(
    spark, tmp_path, learner
):
    with Forecaster(make_synthetic_inputs(spark)) as forecaster:
        model = forecaster.train(learner)
        metrics = forecaster.evaluate(model)
        forecast = forecaster.predict(model)
    assert (metrics.num_train, metrics.num_test, forecast.count()) == (5 * 60, 60, 61)
    assert metrics.mae <= metrics.rmse < 2

    importances = model.importances()
    assert next(iter(importances)) in ("lag_2", "lag_6")
    assert sum(importances.values()) == pytest.approx(1) and importances["avg_age"] == 0

    save_model(spark, model, str(tmp_path / "model"))
    assert_same_rows(
        forecast_with(
            load_model(spark, str(tmp_path / "model")), make_synthetic_inputs(spark)
        ),
        forecast,
    )


@pytest.mark.parametrize("learner", SMALL_TREE_MODELS, ids=["boosting", "forest"])
def test_forecast_is_independent_of_holdout_month_and_row_order(spark, learner):
    def run_forecast(inputs):
        with Forecaster(inputs) as forecaster:
            return forecaster.predict(forecaster.train(learner))

    assert_same_rows(
        run_forecast(make_synthetic_inputs(spark)),
        run_forecast(make_synthetic_inputs(spark, last_month_factor=10, shuffle=2)),
    )


@pytest.mark.parametrize("learner", SMALL_TREE_MODELS, ids=["boosting", "forest"])
def test_model_is_independent_of_cluster_size(spark, monkeypatch, learner):
    def run_forecast(cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        exprs = [
            "abs(hash(id)) % 5000 AS x",
            "id % 97 AS y",
            "double(abs(hash(id)) % 5000 + id % 997) AS total_qty",
        ]
        df = spark.range(0, 25_000, 1, cores).selectExpr("id", *exprs)
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": str(cores)}):
            return collect_rows(
                learner.fit(df, ["x", "y"]).predict(df.filter("id < 300"))
            )

    assert_same_rows(run_forecast(1), run_forecast(4))


def test_duplicate_rows_count_towards_min_leaf_size(spark):
    df = spark.range(60).selectExpr("id % 2 AS x", "id % 2 * 100D AS total_qty")
    assert_same_rows(
        Boosting(trees=1).fit(df, ["x"]).predict(df).distinct(),
        [(0, 0, 0), (1, 100, 100)],
    )


def test_forecast_level_accepts_arbitrary_transaction_columns(spark):
    with Forecaster(
        make_synthetic_inputs(spark), ["home_fps", "card_no"]
    ) as forecaster:
        forecast = forecaster.predict(forecaster.train("linear"))
    assert len(forecaster.features) == 25
    assert (forecast.columns[:2], forecast.count()) == (["home_fps", "card_no"], 61)


def test_advance_scores_next_month_features_without_changing_training_rows(spark):
    def run_forecast(advance):
        with Forecaster(make_synthetic_inputs(spark), advance=advance) as forecaster:
            model = forecaster.train("linear")
            return (
                forecaster.evaluate(model),
                forecaster.predict(model, ["lag_1"]).filter("card_no = 'C2'").first(),
            )

    (default_metrics, default_row), (advanced_metrics, advanced_row) = run_forecast(
        False
    ), run_forecast(True)
    assert default_metrics == pytest.approx(advanced_metrics)
    assert default_row.prediction_month == advanced_row.prediction_month == "2026-01"
    assert default_row.lag_1 == 0 and default_row.predicted_qty_kg > 25
    assert advanced_row.lag_1 >= 30 and advanced_row.predicted_qty_kg < 5


@pytest.mark.parametrize("model_type", ["gradient_boosting", "random_forest", "linear"])
@pytest.mark.parametrize("months", [0, 7])
def test_short_history_raises_no_training_rows_error(spark, model_type, months):
    inputs = Inputs(lines(spark, monthly_lines("C1", range(months))))
    with pytest.raises(NoTrainingRowsError), Forecaster(inputs, "fps") as forecaster:
        forecaster.train(model_type)


def test_staged_rmse_matches_model_trained_with_fewer_trees(spark):
    with Forecaster(make_synthetic_inputs(spark)) as forecaster:
        large_model, small_model = (
            forecaster.train(Boosting(trees=n_trees, depth=1)) for n_trees in (4, 2)
        )
        assert large_model.rmse_by_tree_count(forecaster.test_rows())[
            2
        ] == pytest.approx(forecaster.evaluate(small_model).rmse)


def test_cli_runs_end_to_end_from_csv_to_report(spark, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    rows = [
        f"{5 * n},T{m},00{n},{month(m)} 10:00:00,S1,A,{month(m)},41"
        for n in (1, 2)
        for m in range(1, 10)
    ]
    header = "qty,TXN_NO,card_no,TXNDATETIME2,home_fps,card_category,ALLOTMENT_MONTH,COMMODITY_CODE"
    (data_dir / "transactions.csv").write_text("\n".join([header, *rows]))
    (data_dir / "members.csv").write_text(
        "card_no,age,gender,member_id\n001,30,Male,1\n002,40,Female,2"
    )
    (data_dir / "cards.csv").write_text(
        "card_no,CARD_TYPE,NO_OF_MEMBERS\n001,A,1\n002,S,1"
    )
    predictions_dir, reports_dir, stats_dir = (
        str(tmp_path / name) for name in ("predictions", "reports", "statistics")
    )

    for job in (["forecast", "--model", "linear"], ["report"]):
        cli.main(
            [
                *job,
                "--data-dir",
                str(data_dir),
                "--predictions-dir",
                predictions_dir,
                "--reports-dir",
                reports_dir,
            ]
        )
    cli.main(
        [
            "statistics",
            "--data-dir",
            str(data_dir),
            "--card-type",
            "S",
            "--output",
            stats_dir,
        ]
    )

    (snapshot,) = Path(predictions_dir).iterdir()
    expected = [("001", 5, "2025-10"), ("002", 10, "2025-10")]
    assert_same_rows(read_forecast(spark, str(snapshot)), expected, tolerance=0.1)
    assert len(list(Path(reports_dir).glob("report_*/view*"))) == 10
    assert_same_rows(
        spark.read.csv(stats_dir, header=True, inferSchema=True),
        [("S", 9, 10, 10, 0, 1)],
    )


def test_update_rerun_adds_no_duplicates_and_keeps_earlier_forecasts(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **edge_case_tables())
    predictions_dir = tmp_path / "predictions"
    path_args = [
        "--history-dir",
        str(tmp_path / "history"),
        "--predictions-dir",
        str(predictions_dir),
    ]
    for _ in range(2):
        cli.main(["update", "--model", "linear", "--data-dir", data_dir, *path_args])
    first, second = (
        read_forecast(spark, str(path)) for path in predictions_dir.iterdir()
    )
    assert_same_rows(first, second)
    assert first.first().prediction_month == "2026-05"


def test_update_ingests_appended_csv_rows_and_publishes_to_same_path(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "forecast.csv")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("card_no,age,gender,member_id\n001,30,Male,1")
    (input_dir / "b.csv").write_text("card_no,CARD_TYPE,NO_OF_MEMBERS\n001,A,1")
    (input_dir / "c.csv").write_text(TXN_HEADER)
    (input_dir / "d.csv").write_text("remarks")
    path_args = [
        "--data-dir",
        str(input_dir),
        "--history-dir",
        str(tmp_path / "store"),
        "--output",
        output,
    ]
    for months, prediction_month in [(range(1, 9), "2025-09"), ([9], "2025-10")]:
        with (input_dir / "c.csv").open("a") as txn_file:
            txn_file.writelines(f"\nT{m},001,,S1,A,{month(m)},41,5" for m in months)
        cli.main(["update", "--model", "linear", *path_args])
        assert_same_rows(read_forecast(spark, output), [("001", 5, prediction_month)])
    (rejected_files_csv,) = Path(output).glob("version=*/_refused_files/list.csv")
    assert_same_rows(
        spark.read.csv(str(rejected_files_csv), header=True),
        [("d.csv", None, "missing_column")],
    )


def test_model_trained_with_earlier_cutoff_rescores_full_history(
    spark, small_data, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions_dir = tmp_path / "predictions"
    common_args = [
        "--data-dir",
        small_data,
        "--level",
        "fps",
        "--predictions-dir",
        str(predictions_dir),
    ]
    cli.main(
        [
            "forecast",
            *common_args,
            "--model",
            "linear",
            "--last-month",
            "2025-06",
            "--save-model",
            model_dir,
        ]
    )
    cli.main(["rescore", *common_args, "--model-dir", model_dir])
    months = [
        read_forecast(spark, str(path), "fps").first().prediction_month
        for path in predictions_dir.iterdir()
    ]
    assert sorted(months) == ["2025-07", "2026-01"]


def test_cli_lists_queries_and_runs_them_by_name(spark, small_data, tmp_path, capsys):
    cli.main(["queries"])
    listing = capsys.readouterr().out
    assert "top_card_forecasts" in listing and "None" not in listing
    cli.main(
        [
            "query",
            "top_card_forecasts",
            "--data-dir",
            small_data,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
